"""A fixed public piece vocabulary and vectorised lookups in it."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
from sentencepiece import SentencePieceProcessor

from rewind.llm.shingles import mix

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class SortedKeys:
    """Finds the positions of 64-bit keys in a fixed set; -1 for others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.keys >> np.uint64(42)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.shape, -1, np.int32)
        probed = np.nonzero(self.known[keys >> np.uint64(42)])
        wanted = keys[probed]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[probed] = np.where(self.keys[at] == wanted, self.values[at], -1)
        return out


class Pieces:
    """Ids, scores and substring keys of the ordinary pieces of a model file."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        n = self.processor.get_piece_size()
        self.text = [self.processor.id_to_piece(k) for k in range(n)]
        self.score = np.array([self.processor.get_score(k) for k in range(n)])
        special = [self.processor.is_control(k) or self.processor.is_unknown(k) or self.processor.is_byte(k) for k in range(n)]
        self.ids = np.flatnonzero(~np.array(special))
        self.longest = max(len(self.text[k]) for k in self.ids)

    @cached_property
    def substrings(self) -> SortedKeys:
        keys = np.zeros(len(self.ids), np.uint64)
        for rows, codes in by_length([self.text[k] for k in self.ids]):
            for column in codes.T:
                keys[rows] = keys[rows] * _BASE + column
        return SortedKeys(mix(keys), self.ids)

    def ending_at(self, codes: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """For words of one length (rows of code points): (start, piece id or -1) of each substring up to ``end``."""
        key, power = np.zeros(len(codes), np.uint64), np.ones(1, np.uint64)
        for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
            key = key + codes[:, start] * power
            power = power * _BASE
            yield start, self.substrings.find(mix(key))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long words: their positions and a matrix of their code points."""
    groups = defaultdict(list)
    for k, word in enumerate(words):
        groups[len(word)].append(k)
    for length, rows in groups.items():
        joined = "".join([words[k] for k in rows]).encode("utf-32-le", "surrogatepass")
        yield np.array(rows), np.frombuffer(joined, np.uint32).reshape(len(rows), length).astype(np.uint64)


@lru_cache(maxsize=2)
def loaded(model: bytes) -> Pieces:
    """The pieces of a model, read once in each Python process."""
    return Pieces(model)


def read_model(path: str | None) -> bytes:
    """The bytes of a model file on the machine that runs the job."""
    with open(path or default_model(), "rb") as file:
        return file.read()


class WordNumbers:
    """Numbers distinct words in order of appearance, and starts afresh beyond ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__

    def number(self, texts: Iterable[list[str]]) -> tuple[int, list[str], np.ndarray, np.ndarray]:
        """How many earlier words still count, the new words, all words' numbers, and the texts' lengths."""
        if len(self.known) > self.limit:
            self.known.clear()
        before = len(self.known)
        found, sizes = [np.zeros(0, np.int32)], []
        for words in texts:
            found.append(np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)))
            sizes.append(len(words))
        return before, list(islice(self.known, before, None)), np.concatenate(found), np.array(sizes, np.int64)
