"""Passages that occur more than once, found by refining buckets of sampled suffixes.

A passage of ``length`` bytes repeats if two suffixes share that prefix. Sorting all suffixes
of a corpus is not needed: the smallest hash of the q-grams in a passage picks one suffix to
stand for it, the same wherever the passage occurs. These suffixes start in buckets by their
q-gram. Buckets are refined by what follows and precedes: first by the whole stretch of
passages that a suffix stands for, and only where a bucket still splits, by each passage.
Suffixes alone in their bucket drop out before each refinement, so the work shrinks to the
edges of the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.llm.shingles import blocks, byte_values, encoded, mix, powers
from rewind.llm.staging import stored
from rewind.session import ship_package

#: Bytes of a q-gram. Longer ones pick more suffixes but leave fewer passages at the edges of a repeat.
GRAM = 112
_BYTES = byte_values()
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 18
_UP, _DOWN = powers(_BASE, 2 * _BLOCK), powers(_INVERSE, 2 * _BLOCK)


class Substrings:
    """Hashes of any substrings of a text."""

    def __init__(self, data: bytes):
        n = len(data)
        up, self.down = (_UP, _DOWN) if n < len(_UP) else (powers(_BASE, n + 1), powers(_INVERSE, n + 1))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * up[:n], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self) -> np.ndarray:
        n = len(self.sums) - GRAM
        return mix((self.sums[GRAM:] - self.sums[:n]) * self.down[:n])


def stretches(texts: list[bytes], length: int) -> tuple[Substrings, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the passage starts of joined texts into stretches with the same chosen q-gram.

    Returns the joined text's hashes, its q-gram hashes, and for each stretch its text, first
    start, last start (both in the joined text) and chosen q-gram position.
    """
    whole = Substrings(b"".join(texts))
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros(0, np.int64)
    if len(whole.sums) <= length:
        return whole, none.astype(np.uint64), none, none, none, none
    grams = whole.grams()
    places = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    span, reach = length - GRAM + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - span + reach], least[span - reach :])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    chosen = (least[starts] & places).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1 if len(first) else first
    return whole, grams, owner[first], starts[first], starts[last], chosen[first]


def _sampled(length: int) -> Callable:
    names = ["gram", "stretch", "doc", "first", "size"]

    def sample(batches):
        for batch in batches:
            docs, at = batch.column(0).to_numpy(), 0
            texts = batch.column(1).cast(pa.binary())  # a block's texts are taken out when it is its turn
            for block in blocks((t.as_py() or b"" for t in texts), _BLOCK):
                whole, grams, owner, first, last, chosen = stretches(block, length)
                offsets = np.concatenate(([0], np.cumsum([len(t) for t in block])))[owner]
                content = mix(whole.hash(first, last + length) + (chosen - first).astype(np.uint64) * np.uint64(512) + (last - first).astype(np.uint64))
                columns = [grams[chosen].view(np.int64), content.view(np.int64), docs[at + owner], first - offsets, last - first + 1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                at += len(block)

    return sample


def _edges(length: int) -> Callable:
    """Cut out the stretches whose single passages have to be compared."""

    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = encoded(text)
                for start, size in {(s["first"], s["size"]) for s in found}:
                    out.append((doc, start, data[start : start + size - 1 + length]))
            docs, firsts, parts = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(firsts, pa.int64()), pa.array(parts, pa.binary())], ["doc", "first", "part"])

    return cut


def _passages(length: int) -> Callable:
    """One row for each passage of the cut-out stretches: its hash, document and start."""

    def spread(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = batch.slice(at, 2000)
                parts = rows.column(2).to_pylist()
                sizes = np.array([len(p) for p in parts], np.int64)
                counts = sizes - length + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = within + np.repeat(np.cumsum(sizes) - sizes, counts)
                hashes = Substrings(b"".join(parts)).hash(starts, starts + length)
                docs, firsts = (np.repeat(rows.column(k).to_numpy(), counts) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(docs), pa.array(firsts + within)], ["passage", "doc", "start"])

    return spread


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Rows (doc, found): for documents (doc, text) with repeats, structs (first, size) of repeated passage starts.

    Rows that are repeated as a whole share their ``doc`` and get one row here, so ``found`` is a set.
    """
    sampled = docs.mapInArrow(_sampled(length), "gram long, stretch long, doc long, first long, size long")
    grams = sampled.groupBy("gram").count().where("count > 1").select("gram")
    buckets = stored(sampled.join(grams, "gram"), "buckets")
    kinds = buckets.groupBy("gram", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("one"))
    split = kinds.groupBy("gram").agg(F.count("*").alias("kinds"))
    refined = (
        buckets.join(kinds, ["gram", "stretch"])
        .join(split, "gram")
        .selectExpr("doc", "first", "size", "copies > 1 sure", "kinds > 1 and (copies = 1 or one = struct(doc, first)) compare")
    )
    refined = stored(refined, "refined")
    by_doc = refined.where("compare").groupBy("doc").agg(F.collect_set(F.struct("first", "size")).alias("found"))
    edges = stored(docs.join(by_doc, "doc").select("doc", "text", "found").mapInArrow(_edges(length), "doc long, first long, part binary"), "edges")
    passages = edges.mapInArrow(_passages(length), "passage long, doc long, start long")
    again = passages.groupBy("passage").count().where("count > 1").select("passage")
    single = passages.join(again, "passage").selectExpr("doc", "start first", "1L size")
    return refined.where("sure").select("doc", "first", "size").union(single).groupBy("doc").agg(F.collect_set(F.struct("first", "size")).alias("found"))


def removed_spans(n: int, found: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that repeated passages cover in a text of ``n`` bytes."""
    if not found:
        return []
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, [s["first"] for s in found], 1)
    np.add.at(change, [s["first"] + s["size"] - 1 + length for s in found], -1)
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _with_found(docs: DataFrame, text_at: int, length: int) -> DataFrame:
    """The documents with their repeated passages in a last column, ``found``."""
    ship_package(docs.sparkSession)
    names = [f"c{k}" for k in range(len(docs.columns))]
    docs = docs.toDF(*names)
    # Maps and variants can't be hashed. They need not be: equal texts repeat the same passages.
    hashed = [f.name for f in docs.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    keyed = docs.withColumn("doc", F.xxhash64(*hashed))
    found = repeated_stretches(keyed.select("doc", F.col(names[text_at]).alias("text")), length)
    return keyed.join(found, "doc", "left").select(*names, "found")


def repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the bytes of texts are covered by passages that also start anywhere else.

    Returns one row per input row: doc_id, n_bytes (of the text as UTF-8), spans (start and
    end of each maximal covered run) and kept_sha256 (of the remaining bytes joined). A
    passage has ``length`` bytes, may overlap itself, never crosses documents, and is judged
    on the input as it stands. Null texts count as empty; repeated rows repeat each other's
    passages; other columns are ignored.
    """
    docs = docs.select(F.col(id_col), F.col(text_col))
    id_type = docs.schema[0].dataType

    def digest(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = encoded(text)
                spans = removed_spans(len(data), found, length)
                rows.append((len(data), [{"start": a, "end": b} for a, b in spans], hashlib.sha256(_without(data, spans)).hexdigest()))
            sizes, spans, hashes = zip(*rows, strict=True) if rows else ((), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(hashes, pa.string())], ["doc_id", "n_bytes", "spans", "kept_sha256"])

    return _with_found(docs, 1, length).mapInArrow(digest, f"doc_id {id_type.simpleString()}, n_bytes long, spans array<struct<start: long, end: long>>, kept_sha256 string")


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in spans)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(data)], strict=True))


def without_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """The documents, all rows and columns kept, with repeated passages cut out of the text.

    Characters that a cut leaves incomplete go too; a null text stays null.
    """
    at, schema = docs.columns.index(text_col), docs.schema

    def cut(batches):
        for batch in batches:
            texts = []
            for text, found in zip(batch.column(at).to_pylist(), batch.column(len(schema)).to_pylist(), strict=True):
                data = encoded(text)
                spans = removed_spans(len(data), found, length)
                texts.append(_without(data, spans).decode("utf-8", "ignore") if spans else text)
            columns = [pa.array(texts, pa.string()) if k == at else batch.column(k) for k in range(len(schema))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return _with_found(docs, at, length).mapInArrow(cut, schema)
