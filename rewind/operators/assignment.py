"""Greedy largest-first assignment of weighted keys to destinations, in parallel.

Keys are taken by weight descending (ties by key ascending); each goes to the
destination with the smallest load so far (ties: the lowest number) and its weight
is added to that load. The walk looks sequential, but keys of equal weight ``w``
form a block whose outcome has a closed form: with incoming loads ``L``, the
``t``-th key of the block (0-based) goes to the destination of the ``t``-th smallest
pair ``(L_i + j*w, i)``, ``j >= 0`` -- taking the least loaded destination again
and again just merges those arithmetic sequences. So:

1. Keys are counted per distinct weight. A fold over that small table (at most
   ``sqrt(2 * total weight)`` rows, whatever the number of keys) gives each block's
   incoming loads.
2. Keys are range-partitioned and sorted by (weight desc, key asc); a key's rank in
   its block is its position in its task plus the block's keys in earlier tasks.
3. Each key's destination and the load right after it follow from its rank and its
   block's incoming loads (vectorized numpy over whole blocks).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewind.session import checkpoint_root, ship_package


def _count_le(loads: np.ndarray, w: int, v: np.ndarray) -> np.ndarray:
    """Pairs (L_i + j*w, i) with value <= v, for each v."""
    d = v[:, None] - loads[None, :]
    return np.where(d >= 0, d // w + 1, 0).sum(axis=1)


def pair_at(loads: np.ndarray, w: int, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Destination and value of the t-th smallest pair (0-based), for each t."""
    t = np.asarray(t, dtype=np.int64)
    lo = np.full(len(t), loads.min(), dtype=np.int64)
    hi = np.full(len(t), loads.max() + (t.max(initial=0) + 1) * w, dtype=np.int64)
    while np.any(lo < hi):
        mid = (lo + hi) // 2
        ok = _count_le(loads, w, mid) >= t + 1
        hi = np.where(ok, mid, hi)
        lo = np.where(ok, lo, mid + 1)
    v = lo
    before = _count_le(loads, w, v - 1)
    at_v = (v[:, None] >= loads[None, :]) & ((v[:, None] - loads[None, :]) % w == 0)
    order = np.cumsum(at_v, axis=1) - 1
    pick = (t - before)[:, None]
    dest = np.argmax(at_v & (order == pick), axis=1)
    return dest, v


def block_outcome(loads: np.ndarray, w: int, m: int) -> np.ndarray:
    """Loads after a block of m keys of weight w."""
    if m == 0:
        return loads.copy()
    _, v = pair_at(loads, w, np.array([m - 1]))
    v = int(v[0])
    below = np.where(v > loads, -((loads - v) // w), 0)
    at_v = (v >= loads) & ((v - loads) % w == 0)
    taken = m - int(below.sum())
    extra = np.zeros(len(loads), dtype=np.int64)
    extra[np.nonzero(at_v)[0][:taken]] = 1
    return loads + (below + extra) * w


def greedy_sequential(weights: list[tuple[str, int]], n: int) -> dict[str, tuple[int, int]]:
    """The plain sequential walk (key -> (destination, load after))."""
    import heapq

    heap = [(0, d) for d in range(n)]
    out = {}
    for key, w in sorted(weights, key=lambda kw: (-kw[1], kw[0].encode("utf-8"))):
        load, d = heapq.heappop(heap)
        heapq.heappush(heap, (load + w, d))
        out[key] = (d, load + w)
    return out


def greedy_assign(weights: DataFrame, n: int, key: str = "key", weight: str = "weight") -> DataFrame:
    """Assign every key with positive weight; returns key, weight, eh_partition, load_after."""
    spark = weights.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    w = weights.select(F.col(key).alias("key"), F.col(weight).cast("long").alias("weight")).where(
        F.col("weight") > 0
    )

    # 1. Incoming loads of every block, from the per-weight counts.
    blocks = w.groupBy("weight").agg(F.count(F.lit(1)).alias("m"))
    load_schema = T.StructType(
        [T.StructField("weight", T.LongType()), T.StructField("loads_in", T.ArrayType(T.LongType()))]
    )

    def fold(batches):
        loads = np.zeros(n, dtype=np.int64)
        for pdf in batches:
            rows = []
            for wv, m in zip(pdf["weight"].tolist(), pdf["m"].tolist()):
                rows.append((int(wv), loads.tolist()))
                loads = block_outcome(loads, int(wv), int(m))
            yield pd.DataFrame(rows, columns=["weight", "loads_in"])

    # One row per distinct weight: at most sqrt(2 * total weight) rows, walked in order.
    block_loads = (
        blocks.repartition(1).sortWithinPartitions(F.desc("weight")).mapInPandas(fold, load_schema).checkpoint(eager=True)
    )

    # 2. Rank of every key inside its block.
    ordered = (
        w.repartitionByRange(F.desc("weight"), F.asc("key"))
        .sortWithinPartitions(F.desc("weight"), F.asc("key"))
        .withColumn("_pid", F.spark_partition_id())
    )
    ordered = ordered.withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    ).checkpoint(eager=True)
    spans = ordered.groupBy("_pid", "weight").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = F.sum("_n").over(
        Window.partitionBy("weight").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    # (task, weight) pairs: at most tasks + distinct weights rows.
    spans = spans.select("_pid", "weight", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    ranked = ordered.join(spans, on=["_pid", "weight"]).select(
        "key", "weight", (F.col("_offset") + F.col("_row") - F.col("_first")).alias("_t")
    )
    with_loads = ranked.join(block_loads, on="weight")

    # 3. Destination and load after, per block, vectorized.
    out_schema = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("weight", T.LongType()),
            T.StructField("eh_partition", T.IntegerType()),
            T.StructField("load_after", T.LongType()),
        ]
    )

    def label(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            dest = np.empty(len(pdf), dtype=np.int64)
            after = np.empty(len(pdf), dtype=np.int64)
            for wv, idx in pdf.groupby("weight").indices.items():
                loads = np.asarray(pdf["loads_in"].iloc[idx[0]], dtype=np.int64)
                d, v = pair_at(loads, int(wv), pdf["_t"].to_numpy()[idx])
                dest[idx] = d
                after[idx] = v + int(wv)
            yield pd.DataFrame(
                {"key": pdf["key"], "weight": pdf["weight"], "eh_partition": dest, "load_after": after}
            )

    return with_loads.mapInPandas(label, out_schema)
