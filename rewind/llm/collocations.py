"""Phrases whose words occur together more often than by chance, after Toivonen.

A sample proposes frequent phrases. A pass over all documents then counts these and their
negative border: every phrase that is not proposed itself but whose first and last words but
one are. A border phrase that turns out frequent may have longer phrases that were not
counted, so a second pass adds those, whatever their length, which closes the set. The sample
thus only steers the work; it never changes a count.

The first pass counts hashes. A hash counts all phrases that share it, so it can only seem too
frequent, and the second pass counts the words themselves of what is left. Between passes,
phrases are marked in a bit set of fixed size, whose shared bits cost time but no accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewind.llm.shingles import blocks, mix
from rewind.llm.staging import stored
from rewind.session import ship_package

#: Share of the documents that proposes phrases, and the share of a phrase's expected count there that suffices.
SAMPLE, SLACK = 1 / 16, 1 / 2
#: Bits of the set of proposed phrases (16 MB).
SET_BITS = 1 << 27
#: Phrases are counted under so many different hashes.
HASHES = np.uint64(1 << 48)
#: Bytes of text counted at once.
BLOCK_BYTES = 1 << 20
#: Groups that a language's phrases are ranked in before the best of each are ranked together.
RANK_GROUPS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: between pieces
_KIND[[9, 32]], _KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 1, 2
_STEP = np.uint64(0xD1342543DE82EF95)


class _Block:
    """The words of some texts of one language, as numbers."""

    def __init__(self, lang: str, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], kind > 0)).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[kind == 0]])])
        coded = words.dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.hashes = pd.util.hash_array(np.array(self.words.to_pylist() or [b""], object), categorize=False)
        self.seed = mix(pd.util.hash_array(np.array([lang], object)))

    def hash(self, first: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start at ``first``."""
        h = self.seed
        for k in range(length):
            h = mix(h * _STEP + self.hashes[self.codes[first + k]])
        return h

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        parts = [self.words.take(pa.array(self.codes[first + k])) for k in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ")).cast(pa.string())


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(SET_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _phrases(block: _Block, longest: int, known: Callable, done: Callable | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases of a block, by length: (length, a start of each, its hash, its count).

    ``known`` takes (length, hashes). A longer phrase is counted if both phrases that lack its
    last or its first word are known. If ``done`` is given, all single words and all phrases
    whose two shorter ones it knows were counted before, and only known ones of these are
    returned. The others are new; all of them are returned, and so are longer ones made of them.
    """
    n = len(block.codes)
    at, keys, before = np.arange(n), block.codes, np.full(n + 1, done is not None)
    for length in range(1, longest + 1):
        if not len(at):
            return
        coded = pa.array(keys).dictionary_encode()
        codes = coded.indices.to_numpy()
        first = np.empty(len(coded.dictionary), np.int64)
        first[codes[::-1]] = at[::-1]
        hashes = block.hash(first, length)
        lives = known(length, hashes)
        counted = before[first] & before[first + 1]
        if done:
            lives |= ~counted
        kept = lives if done else slice(None)
        yield length, first[kept], hashes[kept], np.bincount(codes, minlength=len(first))[kept]
        ids, alive, before = np.zeros(n, np.int64), np.zeros(n, bool), np.zeros(n + 1, bool)
        ids[at], alive[at] = codes, lives[codes]
        if done:
            before[at] = (done(length, hashes) & counted)[codes]  # one marked by chance was not counted for that
        at = np.flatnonzero(alive[:-1] & alive[1:])
        at = at[at + length < n]
        at = at[block.piece[at] == block.piece[at + length]]
        keys = ids[at] * len(block.words) + block.codes[at + length]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for batch in batches:
        langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = texts.filter(pc.equal(langs.indices, code))
            for part in blocks((t.as_py() for t in own), BLOCK_BYTES):
                yield lang, _Block(lang, part)


def _everything(length: int, hashes: np.ndarray) -> np.ndarray:
    return np.full(len(hashes), True)


def _members(bits, shortest: int = 1, longest: int = 99) -> Callable:
    """Whether phrases are in a broadcast bit set; those of other lengths always count as members."""
    return lambda length, hashes: _has(bits.value, hashes) if shortest <= length <= longest else _everything(length, hashes)


def _bit_set(hashes: DataFrame) -> np.ndarray:
    """Bit set of a column ``hash``; at most SET_BITS / 64 rows reach the driver."""
    place = hashes.select(F.expr(f"hash & {SET_BITS - 1}L").alias("at"))
    rows = place.groupBy(F.expr("at >> 6").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(SET_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _frequent(docs: DataFrame, lengths: range, known: Callable, least: int) -> np.ndarray:
    """Bit set of the phrases of these lengths whose hash occurs ``least`` times; ``known`` is as in ``_phrases``."""

    def count(batches):
        for _, block in _blocks(batches):
            for length, _, hashes, counts in _phrases(block, lengths[-1], known):
                if length in lengths:
                    yield pa.RecordBatch.from_arrays([pa.array((hashes % HASHES).astype(np.int64)), pa.array(counts)], ["hash", "n"])

    return _bit_set(docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in the texts of their language.

    ``docs`` has lang and text (binary). Returns lang, phrase (its words, each followed by one
    space but the last) and n (all occurrences, overlapping ones too); the phrase '' holds the
    number of words of its language.
    """
    context = docs.sparkSession.sparkContext
    sample, enough = docs.sample(SAMPLE, 1), max(1, int(least * SAMPLE * SLACK))
    bits = _frequent(sample, range(1, min(longest, 2) + 1), _everything, enough)
    if longest > 2:  # longer phrases of frequent pairs
        bits |= _frequent(sample, range(3, longest + 1), _members(context.broadcast(bits), longest=2), enough)
    proposed = _members(context.broadcast(bits))
    frequent = _members(context.broadcast(_frequent(docs, range(1, longest + 1), proposed, least)))

    def count(batches):
        for lang, block in _blocks(batches):
            rows = [(pa.array([""]), np.array([len(block.codes)]))]
            rows += [(block.texts(first, length), counts) for length, first, _, counts in _phrases(block, longest, frequent, proposed)]
            for phrases, counts in rows:
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts)], ["lang", "phrase", "n"])

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("n") >= least), "phrases")


def score() -> Column:
    """1000 * a * total / (l * r) of whole columns with these names, rounded down; exact up to 38 digits."""
    return F.expr("cast(1000 as decimal(38,0)) * a * total div (cast(l as decimal(38,0)) * r)")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, keep: int = 2000, covered: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``keep`` best phrases of 2 to ``longest`` words for each language.

    A-Z are lower-cased; words are parted by spaces and tabs, and no phrase crosses one of
    ``.,;:!?`` or a line break. A phrase that occurs a times is cut in two where that lowers its
    score: 1000 * a * n / (l * r), rounded down, for n words in the language and parts that
    occur l and r times; of equal scores the first cut counts. Phrases that occur fewer than
    ``least`` times are left out, and so are those inside a longer phrase that occurs at least
    ``covered`` percent as often.

    Returns lang, rank (by score, then a, both falling, then phrase), phrase, a, l, r, n and
    score. A null language counts as ``und``, a null text as empty. Repeated rows count as
    often as they occur. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    counts = frequent_phrases(docs, longest, least)
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    longer = phrases.where(F.size("words") > 2)

    # the longest phrases inside a phrase suffice: what is inside those occurs at least as often
    inside = longer.select("lang", "n", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"))
    inside = inside.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("n").alias("most"))
    kept = phrases.where(F.size("words") > 1).join(inside, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {covered} * n")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"), F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"))
    cuts = cuts.join(counts.selectExpr("lang", "phrase left", "n l"), ["lang", "left"]).join(counts.selectExpr("lang", "phrase right", "n r"), ["lang", "right"])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", F.col("n").alias("total")), "lang")
    best = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score().alias("score"), "cut", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    groups = Window.partitionBy("lang", F.expr(f"pmod(xxhash64(phrase), {RANK_GROUPS})")).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= keep)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= keep)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
