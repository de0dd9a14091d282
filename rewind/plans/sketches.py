"""Cheap, bounded-memory estimates over the archive for capacity planning."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewind.functions.timeparse import capture_time, utc_date
from rewind.operators.events import partition_key
from rewind.plans.tables import capture_records
from rewind.session import ship_package

# Counters kept per task by the heavy-hitter summary; a key's count is under-estimated
# by at most (task rows) / (HOT_KEY_COUNTERS + 1), so by at most n / 1001 overall.
HOT_KEY_COUNTERS = 1000


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sending devices per UTC day (HyperLogLog++, 1% rsd)."""
    rec = capture_records(spark, tables_dir).select(
        partition_key().alias("key"), capture_time("EnqueuedTimeUtc").alias("ts")
    ).where(F.col("key").isNotNull() & F.col("ts").isNotNull())
    return rec.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("key", rsd=0.01).cast("long").alias("est_devices")
    )


def approx_body_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of body size per source hub."""
    rec = capture_records(spark, tables_dir).select(
        "eventhub", F.octet_length("Body").cast("long").alias("n")
    ).where(F.col("n").isNotNull())
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return rec.groupBy("eventhub").agg(F.count(F.lit(1)).alias("n_bodies"), q.alias("_q")).select(
        "eventhub",
        "n_bodies",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Heavy-hitter partition keys from per-task Misra-Gries summaries.

    Every task keeps at most ``HOT_KEY_COUNTERS`` counters (counts reduced by the
    (k+1)-th largest), the summaries are summed per key, and keys whose estimate
    reaches ``threshold`` of all rows are reported.
    """
    ship_package(spark)
    rec = capture_records(spark, tables_dir).select(partition_key().alias("key"))
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("c", T.LongType()), T.StructField("rows", T.LongType())])
    k = HOT_KEY_COUNTERS

    def summarize(batches):
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for key, c in pdf["key"].dropna().value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        out = [(key, c, 0) for key, c in counts.items()] + [(None, 0, rows)]
        yield pd.DataFrame(out, columns=["key", "c", "rows"])

    summ = rec.mapInPandas(summarize, schema).checkpoint(eager=True)
    n = summ.agg(F.sum("rows")).first()[0] or 0
    est = summ.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("c").cast("long").alias("est_events"))
    return est.where(F.col("est_events") >= F.lit(threshold * n))


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives."""
    if len(counts) <= k:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[k]
    return {key: c - cut for key, c in counts.items() if c > cut}
