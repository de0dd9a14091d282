"""SentencePiece ids of whole texts, and texts from ids.

The encoder gives exactly the ids of the model's own library for byte-pair models. Words of
equal length advance together as rows of a matrix: in every step the keys of all adjacent
pairs are probed in a sorted table of merges, and each word makes its best merge.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rewind.llm.pieces import SPACE, Pieces, SortedKeys, WordNumbers, by_length, loaded, read_model
from rewind.llm.shingles import blocks, encoded, mix
from rewind.session import ship_package

#: Characters of a word up to which it is merged in a matrix; the library encodes longer ones.
LONGEST_WORD = 48
#: Bytes of text encoded at once; a longer text is encoded on its own.
BLOCK_BYTES = 1 << 20


class Tokenizer:
    """Encodes and decodes batches of texts with a byte-pair SentencePiece model."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        known = {pieces.text[k]: int(k) for k in pieces.ids}
        order = np.empty(len(pieces.text), np.int64)
        order[np.lexsort((np.arange(len(order)), -pieces.score))] = np.arange(len(order))
        self.rank = np.append(order, len(order))  # of merging into a piece; the last stands for none
        pairs = [(known[t[:k]], known[t[k:]], i) for t, i in known.items() for k in range(1, len(t)) if t[:k] in known and t[k:] in known]
        a, b, merged = np.array(pairs, np.uint64).reshape(-1, 3).T
        self.merges = SortedKeys(mix(a * np.uint64(1 << 32) + b), merged.astype(np.int32))
        self.characters = {t: i for t, i in known.items() if len(t) == 1}
        self.byte_ids = {bytes([k]): pieces.processor.piece_to_id(f"<0x{k:02X}>") for k in range(256)}
        self.bytes = [t.replace(SPACE, " ").encode() for t in pieces.text]
        for raw, k in self.byte_ids.items():
            self.bytes[k] = raw
        breaks = "".join(c for c in "\n\t" if not any(c in t for t in known))
        self.units = re.compile(f"[{breaks}]|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+") if breaks else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

        self.numbers = WordNumbers()
        self.encoded = self._words([])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours merge into, or -1."""
        return self.merges.find(mix(left.astype(np.uint64) * np.uint64(1 << 32) + right.astype(np.uint64)))

    def _merged(self, ids: np.ndarray) -> np.ndarray:
        """Merge the best pair of each row until no row has one; free places at the end hold -1."""
        rows, out = np.arange(len(ids)), np.full(ids.shape, -1, np.int32)
        pairs = self._pairs(ids[:, :-1], ids[:, 1:])
        while len(rows) and pairs.shape[1]:
            at = self.rank[pairs].argmin(1)
            row = np.arange(len(ids))
            done = pairs[row, at] < 0
            out[rows[done], : ids.shape[1]] = ids[done]
            ids, pairs, at, rows = ids[~done], pairs[~done], at[~done], rows[~done]
            row = row[: len(ids)]
            ids[row, at] = pairs[row, at]
            places = np.arange(pairs.shape[1])
            ids = np.take_along_axis(ids, places + (places > at[:, None]), 1)
            pairs = np.take_along_axis(pairs, places[:-1] + (places[:-1] >= at[:, None]), 1)
            for shift in (1, 0):
                row = np.flatnonzero((at >= shift) & (at - shift < pairs.shape[1]))
                place = at[row] - shift
                pairs[row, place] = self._pairs(ids[row, place], ids[row, place + 1])
        out[rows, : ids.shape[1]] = ids
        return out

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, with the start and the number of ids of each word."""
        starts, sizes = np.zeros((2, len(words)), np.int64)
        found, held = [np.zeros(0, np.int32)], 0
        for rows, codes in by_length(words):
            letters, where = np.unique(codes, return_inverse=True)
            first = np.array([self.characters.get(chr(c), -2) for c in letters], np.int32)[where].reshape(codes.shape)
            odd = (first < 0).any(1) if codes.shape[1] <= LONGEST_WORD else np.ones(len(rows), bool)
            merged = self._merged(first[~odd])
            lists = [self._long(words[k]) if len(words[k]) > LONGEST_WORD else self._with_bytes(words[k]) for k in rows[odd]]
            rows = np.concatenate((rows[~odd], rows[odd]))
            sizes[rows] = np.concatenate(((merged >= 0).sum(1), [len(x) for x in lists])).astype(np.int64)
            ends = held + np.cumsum(sizes[rows])
            starts[rows] = ends - sizes[rows]
            found += [merged[merged >= 0], *lists]
            held = ends[-1]
        return np.concatenate(found), starts, sizes

    def _with_bytes(self, word: str) -> np.ndarray:
        """Ids of a word with characters outside the vocabulary, which no merge crosses."""
        ids: list[int] = []
        for known, part in groupby(word, self.characters.__contains__):
            if known:
                row = self._merged(np.array([[self.characters[c] for c in part]], np.int32))
                ids += row[row >= 0].tolist()
            else:
                ids += self._raw("".join(part))
        return np.array(ids, np.int32)

    def _raw(self, text: str) -> list[int]:
        return [self.byte_ids[bytes([b])] for b in encoded(text)]

    def _long(self, word: str) -> np.ndarray:
        """A very long word by the library, which adds one word mark at the start itself."""
        marked = word.startswith(SPACE)
        ids = self.pieces.processor.encode(word[1:] if marked else "\n" + word)
        return np.array(ids if marked else ids[ids.index(self.byte_ids[b"\n"]) + 1 :], np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        before, words, order, sizes = self.numbers.number(self.units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts)
        ids, starts, lengths = self.encoded if before else self._words([])
        more = self._words(words)
        self.encoded = np.concatenate((ids, more[0])), np.concatenate((starts, more[1] + len(ids))), np.concatenate((lengths, more[2]))
        ids, starts, lengths = self.encoded
        lengths = lengths[order]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], lengths)
        return ids[places], np.diff(ends[np.concatenate(([0], np.cumsum(sizes)))])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no valid text become replacement characters."""
        return b"".join([self.bytes[k] for k in ids]).decode("utf-8", "replace")[1:]


_TOKENIZERS: dict[bytes, Tokenizer] = {}


def tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer of a model, built once in each Python process."""
    if model not in _TOKENIZERS:
        _TOKENIZERS[model] = Tokenizer(loaded(model))
    return _TOKENIZERS[model]


def encode(docs: DataFrame, model_path: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the piece ids of every whole text as ``ids_col``; all rows and columns stay.

    A null text has null ids and an empty one none. Characters outside the vocabulary are
    encoded as bytes. A column already called ``ids_col`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop(ids_col)
    at = docs.columns.index(text_col)
    model = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches):
        coder = tokenizer(model.value)
        for batch in batches:
            done = 0
            texts = batch.column(at)
            for block in blocks((encoded(t.as_py()) for t in texts), BLOCK_BYTES):
                rows = batch.slice(done, len(block))
                done += len(block)
                ids, sizes = coder.encode(rows.column(at).to_pylist())
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32(), mask=np.append(rows.column(at).is_null().to_numpy(False), False))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))], [*rows.schema.names, ids_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, model_path: str | None = None, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of the ids in ``ids_col`` as ``text_col``; null ids have a null text.

    This inverts ``encode`` for every text without the word mark U+2581, which the
    vocabulary itself uses for a space. A column already called ``text_col`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop(text_col)
    at = docs.columns.index(ids_col)
    model = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches):
        coder = tokenizer(model.value)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                texts = [None if ids is None else coder.decode(ids) for ids in rows.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, text_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(text_col, StringType())]))
