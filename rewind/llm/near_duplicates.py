"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

One-permutation hashing fills the bins of a signature from a single hash of each shingle;
an empty bin copies the first filled bin in its own random order (optimal densification).
Bands of the signature are buckets. Within a bucket, candidates form stars around a few
centres instead of all pairs, and every candidate is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewind.llm.components import components
from rewind.llm.shingles import mix, shared, shingle_sets
from rewind.llm.staging import stored
from rewind.session import ship_package

BINS = 256
#: Rows of a band and number of bands: two sets of similarity 0.75 share no band with
#: probability (1 - 0.75**6)**42 = 0.0003, sets of similarity 0.8 with 0.000003.
ROWS, BANDS = 6, 42
#: Standard deviations of the estimate by which a pair may fall short of the wanted similarity
#: and still be compared on its full sets; chance exceeds them once in millions of pairs.
SLACK = 5
#: Bits of each bin in a sketch.
BITS = 4
#: Buckets of at most this many sets are compared pair by pair.
SMALL = 16
_ORDER = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of hashes."""
    at = np.searchsorted(hashes, _EDGES)
    ends = np.append(at[1:], len(hashes))
    filled = at < ends
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    step = 0
    while len(empty):
        tried = _ORDER[empty, step]
        good = filled[tried]
        source[empty[good]] = tried[good]
        empty, step = empty[~good], step + 1
    return hashes[at[source]]


def bands(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a set's signature."""
    rows = mix(signature(hashes))[: ROWS * BANDS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """A few bits for each bin of the signature, packed into 64-bit values.

    Sets of similarity s agree in (1 + s) / 2 of the bits on average.
    """
    mixed = mix(signature(hashes) ^ _EDGES)
    return np.packbits(np.concatenate([(mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8) for k in range(BITS)])).view(np.int64)


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))])).view(np.int64)[0])


def _signed(batches):
    for batch in batches:
        sets = list(shingle_sets(t.as_py() for t in batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
        )


def _confirmed(similarity_pct: int):
    def confirm(batches):
        for batch in batches:
            left, right = (shingle_sets(batch.column(k).to_pylist()) for k in (2, 3))
            keep = []
            for a, b in zip(left, right, strict=True):
                both = shared(a, b)
                keep.append(100 * both >= similarity_pct * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shingled(batches):
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = pa.array([s.view(np.int64) for s in shingle_sets(t.as_py() for t in part.column(3))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], sets], ["set_id", "root", "n", "shingles"])


def _sharing_rare(apart: DataFrame, similarity_pct: int) -> DataFrame:
    """Pairs (a, b) of different roots that can reach the similarity, from (set_id, root, n, text).

    Put the shingles of every set in one order, rarest first. What two sets share lies from
    their first common shingle on, so that shingle must stand early enough in both to leave
    room for the overlap that the similarity asks for. A passage that thousands of sets share
    stands last in each of them and pairs none that differ enough elsewhere. Of each shingle's
    most frequent root, members meet only those of other roots, never each other.
    """
    rows = apart.select("set_id", "root", "n", "text").mapInArrow(_shingled, "set_id long, root long, n long, shingles array<long>")
    rows = stored(rows.select("set_id", "root", "n", F.explode("shingles").alias("shingle")), "shingles")
    common = rows.groupBy("shingle").count().where("count > 1")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.coalesce("count", F.lit(1)), "shingle"))
    early = (
        rows.join(common, "shingle", "left")
        .withColumn("room", F.col("n") - place + 1)
        .where(f"count > 1 and room * 100 >= n * {similarity_pct}")
        .drop("count")
    )
    early = stored(early, "early-shingles")
    by_root = early.groupBy("shingle", "root").count().groupBy("shingle")
    mixed = by_root.agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1").selectExpr("shingle", "most.root main")
    return (
        early.join(mixed, "shingle")
        .where("root != main")
        .selectExpr("shingle", "set_id x", "root rx", "n nx", "room room_x")
        .join(early.selectExpr("shingle", "set_id y", "root ry", "n ny", "room room_y"), "shingle")
        .where(f"rx != ry and least(room_x, room_y) * {100 + similarity_pct} >= (nx + ny) * {similarity_pct}")
        .selectExpr("least(x, y) a", "greatest(x, y) b")
        .distinct()
    )


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The labels (node, root) after adding links (a, b)."""
    if links.isEmpty():
        return roots
    ends = links.join(roots.selectExpr("node a", "root ra"), "a", "left").join(roots.selectExpr("node b", "root rb"), "b", "left")
    merged = components(ends.selectExpr("coalesce(ra, a) a", "coalesce(rb, b) b"))
    everyone = roots.union(links.selectExpr("explode(array(a, b)) node").selectExpr("node", "node root")).groupBy("node").agg(F.min("root").alias("root"))
    return stored(everyone.join(merged.selectExpr("node root", "root top"), "root", "left").selectExpr("node", "coalesce(top, root) root"), "roots")


def near_duplicates(docs: DataFrame, similarity_pct: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap enough.

    Two documents are linked if 100 times the size of the intersection of their sets is at
    least ``similarity_pct`` times the size of the union. Returns one row per input row:
    doc_id, n_shingles (set size), component_id (smallest id reachable by links) and kept
    (the document is the one that stands for its component). Documents without words (or
    with a null text) are linked with nothing; equal sets are one node however many
    documents have them. Other columns are ignored. An empty table gives an empty result.

    Each member of a bucket is first compared with the bucket's smallest node, then, where the
    bucket still holds several components, with the member that has most links (in a small
    bucket with all). Large groups of real copies connect here, so their pairs are never
    listed. What is left apart in large buckets is paired by rare shingles, which no pair of
    the wanted similarity can do without.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signed, f"doc_id {id_type}, n_shingles long, set_id long, bands array<long>, sketch array<long>"), "signed")
    in_band = signed.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))
    shared_bands = in_band.groupBy("band").agg(F.min("set_id").alias("center"), F.max("set_id").alias("other")).where("center != other")
    members = stored(in_band.join(shared_bands.select("band", "center"), "band").distinct(), "members")

    nodes = members.select("set_id").distinct()
    owners = signed.join(nodes, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("owner"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    owners = stored(owners, "owners")
    texts = docs.join(owners.select("set_id", "owner"), F.col("doc_id") == F.col("owner")).select("set_id", "text").mapInArrow(_own_text, "set_id long, text string")
    unnamed = docs.where("doc_id is null").select("text").mapInArrow(_named_by_set, "set_id long, text string")
    texts = texts.union(unnamed.join(owners.where("owner is null").select("set_id"), "set_id"))
    texts = stored(texts.dropDuplicates(["set_id"]), "texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        full = (
            pairs.join(texts.selectExpr("set_id a", "text text_a"), "a")
            .join(texts.selectExpr("set_id b", "text text_b"), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return stored(full.mapInArrow(_confirmed(similarity_pct), "a long, b long"), "confirmed")

    links = confirm(members.where("set_id != center").selectExpr("center a", "set_id b").distinct())
    roots = components(links)
    degree = links.selectExpr("explode(array(a, b)) set_id").groupBy("set_id").count()
    measured = owners.join(degree, "set_id", "left").selectExpr("set_id", "n", "sketch", "coalesce(count, 0) degree")
    inside = members.select("band", "set_id").join(measured, "set_id")
    wanted = similarity_pct / 100
    deviation = ((wanted * (1 - wanted) / 4 + (1 - wanted) / (4 * BITS)) / BINS) ** 0.5
    least_bits = BINS * BITS * ((1 + wanted) / 2 - SLACK * deviation)
    alike = f"nx * 100 >= ny * {similarity_pct} and ny * 100 >= nx * {similarity_pct} and {BINS * BITS} - {' - '.join(f'bit_count(sx[{k}] ^ sy[{k}])' for k in range(BINS * BITS // 64))} >= {least_bits}"

    def still_open(members: DataFrame, size: int) -> DataFrame:
        """Members of buckets of more than ``size`` that hold several components, labelled anew."""
        named = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        buckets = (
            named.groupBy("band")
            .agg(F.count("*").alias("size"), F.max(F.struct("degree", "set_id")).alias("hub"), F.min("root").alias("r0"), F.max("root").alias("r1"))
            .where(f"r0 != r1 and size > {size}")
            .selectExpr("band", "size", "hub.set_id hub")
        )
        return stored(named.join(buckets, "band"), "open-members")

    inside = still_open(inside, 2)
    pairs = (
        inside.where(f"size <= {SMALL} or set_id = hub")
        .selectExpr("band", "set_id x", "root rx", "n nx", "sketch sx")
        .join(inside.selectExpr("band", "set_id y", "root ry", "n ny", "sketch sy"), "band")
        .where(f"rx != ry and {alike}")
        .selectExpr("least(x, y) a", "greatest(x, y) b")
        .distinct()
    )
    roots = _merged(roots, confirm(pairs))
    inside = still_open(inside.select("band", *measured.columns), SMALL)
    if not inside.isEmpty():
        apart = inside.select("set_id", "root", "n").distinct()
        roots = _merged(roots, confirm(_sharing_rare(apart.join(texts, "set_id"), similarity_pct)))

    grouped = signed.select("doc_id", "n_shingles", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(first, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("first_id", "doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, similarity_pct: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    A row is known by its id and text together: ids can be null, or stand for several texts.
    The smallest id of a group stays, a null only if there is no other. Rows that repeat both
    id and text are one document, of which any one row stays. Other columns may have any name.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = near_duplicates(docs.select(key.alias("doc_id"), F.col(text_col).alias("text")), similarity_pct)
    rows = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.first("kept").alias("kept"))
    marked = stored(rows.where("not kept or n > 1").withColumnRenamed("doc_id", "row_key"), "marked")
    names = [f"c{k}" for k in range(len(docs.columns))]
    keyed = docs.select("*", key).toDF(*names, "row_key")
    single = keyed.join(marked, "row_key", "left_anti")
    repeated = keyed.join(marked.where("kept"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.union(repeated).select(names).toDF(*docs.columns)


def _named_by_set(batches):
    """Texts with words, each with the id of its set."""
    for batch in batches:
        texts = batch.column(0).to_pylist()
        rows = [(set_id(s), t) for s, t in zip(shingle_sets(texts), texts, strict=True) if len(s)]
        ids, texts = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["set_id", "text"])


def _own_text(batches):
    """Keep the rows whose text has the set that the row names (ids can repeat)."""
    for batch in batches:
        sets = shingle_sets(t.as_py() for t in batch.column(1))
        same = [len(s) > 0 and set_id(s) == wanted for s, wanted in zip(sets, batch.column(0).to_pylist(), strict=True)]
        yield batch.filter(pa.array(same, pa.bool_()))
