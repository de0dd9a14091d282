"""Near-duplicate embeddings by search in all shards within reach.

Every vector lives in the shard of its nearest pivot and is sent as a query to each shard
that can hold a vector close enough to it. There it is compared in double precision with all
that live there. Links are counted, not listed: of those between a query and a shard, only
as many are kept as connect the same vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewind.llm.components import components
from rewind.llm.staging import stored
from rewind.session import ship_package

#: One of this many distinct vectors is a pivot, so as many live in a shard on average.
SHARD_ROWS = 1000
#: Components of pivots sent to the tasks at once (8 bytes each).
BLOCK_VALUES = 4_000_000
#: Queries that one task compares with a shard, and those compared at once.
QUERIES, BLOCK = 20_000, 128
#: Radians by which rounding may shift an angle.
ROUNDING = 1e-6


def unit(vectors) -> np.ndarray:
    """Vectors (a series of lists) scaled to length 1, in double precision."""
    x = np.stack([np.asarray(v, float) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pivot_blocks(pivots: DataFrame) -> Iterator[dict]:
    """The pivots (node, label, embedding) in blocks of bounded size: ids and unit vectors by label."""
    held, values = [], 0
    for row in pivots.toLocalIterator():
        held.append(row.asDict())
        values += len(row["embedding"])
        if values >= BLOCK_VALUES:
            yield _by_label(held)
            held, values = [], 0
    if held:
        yield _by_label(held)


def _by_label(pivots: list[dict]) -> dict:
    return {label: (rows["node"].to_numpy(), unit(rows["embedding"])) for label, rows in pd.DataFrame(pivots).groupby("label")}


def _within_reach(block, reach: float) -> Callable:
    """The pivots of a block up to ``reach`` farther from a vector (node, label, embedding) than its nearest one there."""

    def search(batches):
        for batch in batches:
            for label, rows in batch.to_pandas().groupby("label"):
                if label not in block.value:
                    continue
                ids, centers = block.value[label]
                nodes, x = rows["node"].to_numpy(), unit(rows["embedding"])
                for at in range(0, len(x), BLOCK):
                    far = np.arccos(np.clip(x[at : at + BLOCK] @ centers.T, -1, 1))
                    which, near = np.nonzero(far <= far.min(1, keepdims=True) + reach)
                    columns = [nodes[at + which], far[which, near], ids[near]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "far", "shard"])

    return search


def sharded(nodes: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """The shards that each vector (node, label, embedding) has to be compared with: rows (node, label, shard, home).

    ``home`` marks the shard a vector lives in, that of its nearest pivot. Let a vector x be
    within an angle t of y. By the triangle inequality x's pivot is at most 2 t farther from
    y than y's own, so y meets x there. All vectors of a label without a pivot form one shard.
    """
    spark = nodes.sparkSession
    reach = 2 * float(np.arccos(np.clip(min_cosine, -1, 1))) + ROUNDING
    near = spark.createDataFrame([], "node long, far double, shard long")
    for block in pivot_blocks(nodes.where(f"pmod(xxhash64(node), {SHARD_ROWS}) = 0")):
        near = near.union(nodes.mapInArrow(_within_reach(spark.sparkContext.broadcast(block), reach), near.schema))
    shards = near.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("far", "shard"))).alias("near"))
    shards = shards.select("node", F.expr(f"transform(filter(near, p -> p.far <= near[0].far + {reach!r}D), p -> p.shard)").alias("shards"))
    alone = F.array(F.lit(0).cast("long"))
    return nodes.select("node", "label").join(shards, "node", "left").select("node", "label", F.posexplode(F.coalesce("shards", alone)).alias("place", "shard")).selectExpr("node", "label", "shard", "place = 0 home")


def _kind(label_col: str, vector_col: str) -> Column:
    """Label and length of a vector as text; only vectors of one kind can be compared."""
    return F.concat(F.size(vector_col).cast("string"), F.lit(" "), F.col(label_col).cast("string"))


def _compared(min_cosine: float) -> Callable:
    """Links of queries to the vectors that live in a shard: how many, and enough of them to connect the same vectors."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x, lives = rows["node"].to_numpy(), unit(rows["embedding"]), rows["lives"].to_numpy()
        here, queries = np.flatnonzero(lives), np.flatnonzero(~lives)
        copies, there = rows["copies"].to_numpy(float)[here], x[here].T
        group = np.arange(len(here))  # the first of those already connected
        found = []
        for at in range(0, len(queries), BLOCK):
            own = queries[at : at + BLOCK]
            near = (x[own] @ there >= min_cosine) & (ids[own][:, None] != ids[here])
            linked = near @ copies
            for k in np.flatnonzero(linked):
                groups = np.unique(group[near[k]])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
                found.append((ids[own[k]], int(linked[k]), ids[here[groups]]))
        return pd.DataFrame(found, columns=["node", "linked", "near"])

    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest id reachable by links, its own included) and kept (vec_id =
    component_id). Labels may have any type that casts to text, and vectors of different length
    are never linked. Rows with a null label, and vectors that are null, empty, all zero or
    hold null or non-finite components, link with nothing. Rows with the same label and
    vector are one node and are counted, not listed. An empty table gives an empty result.

    No link is missed, which ``recall`` can confirm. Where vectors have no clusters, many
    shards are within reach, and the work grows with the square of a label's distinct vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col(id_col).alias("vec_id"), _kind(label_col, vector_col).alias("label"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.expr("label is not null and size(embedding) > 0 and forall(embedding, v -> v is not null and abs(v) < double('infinity')) and exists(embedding, v -> v != 0)")
    vectors = vectors.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    nodes = vectors.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = stored(nodes, "nodes")
    visits = stored(sharded(nodes, min_cosine), "visits")
    tasks = visits.groupBy("label", "shard").agg(F.ceil(F.count("*") / QUERIES).alias("tasks"))
    visits = visits.join(F.broadcast(tasks), ["label", "shard"])
    queries = visits.select("node", "label", "shard", F.expr("pmod(xxhash64(node, 1), tasks)").alias("task"), F.lit(False).alias("lives"))
    living = visits.where("home").select("node", "label", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), F.lit(True).alias("lives"))
    meeting = queries.union(living).join(nodes.select("node", "embedding", "copies"), "node")
    found = stored(meeting.groupBy("label", "shard", "task").applyInPandas(_compared(min_cosine), "node long, linked long, near array<long>"), "vector-links")
    links = found.select(F.col("node").alias("a"), F.explode("near").alias("b"))

    copies = nodes.select("node", "copies")
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    labels = components(links)
    grouped = (
        vectors.select("vec_id", "node")
        .join(copies.join(linked, "node", "left").join(labels, "node", "left").selectExpr("node", "copies - 1 + coalesce(linked, 0) n_links", "coalesce(root, node) root"), "node", "left")
    )
    first = grouped.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("first_id"))
    own = F.coalesce("first_id", "vec_id")
    return grouped.join(first, "root", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept"))


def recall(vectors: DataFrame, found: DataFrame, min_cosine: float = 0.93, block: int = 2000) -> float:
    """Share of true links that ``found`` (from ``near_vectors``) has, over all rows whose id is divisible by 100.

    The queries are compared by brute force with all rows, a block of them at a time.
    """
    def count(queries):
        def compare(batches):
            for batch in batches:
                for label, rows in batch.to_pandas().groupby("label"):
                    own = queries.value[queries.value["label"] == label]
                    if len(own):
                        near = unit(own["embedding"]) @ unit(rows["embedding"]).T >= min_cosine
                        yield pa.RecordBatch.from_pandas(pd.DataFrame({"vec_id": own["vec_id"], "n": near.sum(1)}), preserve_index=False)

        return compare

    usable = vectors.select("vec_id", _kind("label", "embedding").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where("label is not null and size(embedding) > 0 and exists(embedding, v -> v != 0)")
    rows = usable.where("vec_id % 100 = 0").toLocalIterator()
    true = got = 0
    while part := [r.asDict() for _, r in zip(range(block), rows, strict=False)]:
        queries = pd.DataFrame(part)
        counts = usable.mapInArrow(count(vectors.sparkSession.sparkContext.broadcast(queries)), "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
        sums = counts.join(found, "vec_id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
        true, got = true + (sums[0] or 0), got + (sums[1] or 0)
    return got / true if true else 1.0
