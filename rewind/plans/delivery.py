"""Reports over the delivery log written by earlier replay runs.

One log row is one send attempt of a group (run, slice, destination partition):
statistics when it succeeded, an error class and message when it failed. Log rows
may be stored twice (same ``log_id``); every report counts such copies once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewind.plans.tables import read_table

GROUP = ("run_id", "slice_start", "partition")


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with repeated rows (same ``log_id``) counted once."""
    return read_table(spark, tables_dir, "delivery_log").dropDuplicates(["log_id"])


def _ok():
    return F.col("stats").isNotNull()


def _target_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A registry of destinations, a handful of rows: broadcast to every task.
    return read_table(spark, tables_dir, "target_hubs")


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known outcome of every group of every run."""
    log = delivery_log(spark, tables_dir)
    return log.groupBy(*GROUP).agg(
        F.first("hub_id").alias("hub_id"),
        F.countDistinct("attempt").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max(_ok()).alias("delivered"),
        F.max_by(F.struct(F.col("exceptionClass").alias("c"), _ok().alias("ok")), "attempt")
        .alias("_last"),
        F.max_by(F.col("stats.numberOfEvents"), F.when(_ok(), F.col("attempt"))).alias("n_events"),
    ).select(
        *GROUP,
        "hub_id",
        "attempts",
        "last_attempt",
        "delivered",
        F.when(~F.col("_last.ok"), F.col("_last.c")).alias("last_error_class"),
        "n_events",
    )


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups a run tried but never delivered."""
    log = delivery_log(spark, tables_dir)
    g = log.groupBy(*GROUP).agg(
        F.first("hub_id").alias("hub_id"),
        F.max("slice_end").alias("slice_end"),
        F.countDistinct("attempt").alias("attempts"),
        F.max_by("exceptionClass", "attempt").alias("last_error_class"),
        F.max(_ok()).alias("_delivered"),
    )
    return g.where(~F.col("_delivered")).drop("_delivered")


def missing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of a run's grid (slice starts x partitions) without any log row."""
    log = delivery_log(spark, tables_dir)
    runs = log.groupBy("run_id").agg(
        F.first("hub_id").alias("hub_id"),
        F.min("slice_start").alias("first"),
        F.max("slice_start").alias("last"),
        F.min(F.unix_millis("slice_end") - F.unix_millis("slice_start")).alias("step_ms"),
    )
    runs = runs.join(
        _target_hubs(spark, tables_dir).select("hub_id", "partition_count"), on="hub_id"
    )
    grid = runs.select(
        "run_id",
        "hub_id",
        "partition_count",
        F.explode(F.sequence(F.unix_millis("first"), F.unix_millis("last"), F.col("step_ms"))).alias("ms"),
    ).select(
        "run_id",
        "hub_id",
        F.timestamp_millis("ms").alias("slice_start"),
        F.explode(F.sequence(F.lit(0), F.col("partition_count") - 1)).alias("partition"),
    )
    seen = log.select(*GROUP).distinct()
    return grid.join(seen, on=list(GROUP), how="left_anti").select("run_id", "hub_id", "slice_start", "partition")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: groups, failures, events, bytes, batches, span and send time."""
    log = delivery_log(spark, tables_dir)
    ok = _ok()
    per_group = log.groupBy(*GROUP).agg(
        F.first("hub_id").alias("hub_id"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(ok, 0).otherwise(1)).alias("failed"),
        F.max(ok).alias("delivered"),
        F.sum(F.when(ok, F.col("stats.numberOfEvents"))).alias("events"),
        F.sum(F.when(ok, F.col("stats.sizeInBytes"))).alias("bytes"),
        F.sum(F.when(ok, F.col("stats.numberOfBatches"))).alias("batches"),
        F.sum(F.when(ok, F.col("stats.processingTimeInNanos"))).alias("nanos"),
        F.max("slice_end").alias("slice_end"),
        F.max("logged_at").alias("logged_at"),
    )
    return per_group.groupBy("run_id").agg(
        F.first("hub_id").alias("hub_id"),
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("failed").cast("long").alias("n_failed_attempts"),
        F.sum(F.when(F.col("delivered"), 0).otherwise(1)).cast("long").alias("n_undelivered"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("n_events"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce(F.sum("batches"), F.lit(0)).cast("long").alias("n_batches"),
        (F.coalesce(F.sum("nanos"), F.lit(0)) / F.lit(1e9)).alias("processing_s"),
        F.min("slice_start").alias("first_slice"),
        F.max("slice_end").alias("last_slice_end"),
        F.max("logged_at").alias("last_logged"),
    )


def throughput_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered MB/s per hub and partition against the hub's ingress quota."""
    log = delivery_log(spark, tables_dir).where(_ok())
    per = log.groupBy("hub_id", "partition").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("stats.sizeInBytes").cast("long").alias("size_bytes"),
        F.sum("stats.numberOfEvents").cast("long").alias("n_events"),
        F.sum("stats.processingTimeInNanos").alias("_nanos"),
    )
    hubs = _target_hubs(spark, tables_dir).select("hub_id", "throughput_units", "partition_count")
    return per.join(hubs, on="hub_id").select(
        "hub_id",
        "partition",
        "n_groups",
        "size_bytes",
        "n_events",
        (F.col("size_bytes") / F.lit(1e6) / (F.col("_nanos") / F.lit(1e9))).alias("mb_per_s"),
        (F.col("throughput_units") / F.col("partition_count")).cast("double").alias("quota_mb_per_s"),
    ).withColumn("over_quota", F.col("mb_per_s") > F.col("quota_mb_per_s"))


def duplicate_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups delivered successfully more than once to the same hub."""
    log = delivery_log(spark, tables_dir).where(_ok())
    return (
        log.groupBy("hub_id", "slice_start", "slice_end", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.countDistinct("run_id").alias("n_runs"),
            F.sum("stats.numberOfEvents").cast("long").alias("events_sent"),
        )
        .where(F.col("n_deliveries") > 1)
    )


def error_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed sends per hub and error class (as stored; empty text is its own class)."""
    log = delivery_log(spark, tables_dir).where(~_ok())
    return log.groupBy("hub_id", F.col("exceptionClass").alias("error_class")).agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.countDistinct(*GROUP).alias("n_groups"),
        F.countDistinct("run_id").alias("n_runs"),
    )


def failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed attempt, and whether the same run tried that group again later."""
    log = delivery_log(spark, tables_dir)
    # A group holds a few attempts, so a window per group is small.
    last = F.max("attempt").over(Window.partitionBy(*GROUP))
    return (
        log.withColumn("_last", last)
        .where(~_ok())
        .select(
            "log_id",
            "run_id",
            "hub_id",
            "slice_start",
            "partition",
            "attempt",
            F.col("exceptionClass").alias("error_class"),
            F.col("exceptionMessage").alias("error_message"),
            (F.col("_last") > F.col("attempt")).alias("retried"),
        )
    )


TIME_MODEL_TERMS = ("intercept", "batches", "megabytes", "events")


def publish_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares model of a group's send seconds from batches, megabytes and events.

    The normal equations need only sums of products, gathered in one aggregate pass;
    the 4x4 solve is done on the driver.
    """
    log = delivery_log(spark, tables_dir).where(_ok())
    xs = [
        F.lit(1.0),
        F.col("stats.numberOfBatches").cast("double"),
        F.col("stats.sizeInBytes") / F.lit(1e6),
        F.col("stats.numberOfEvents").cast("double"),
    ]
    y = F.col("stats.processingTimeInNanos") / F.lit(1e9)
    aggs = []
    for i in range(4):
        for j in range(i, 4):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    aggs += [F.sum(y * y).alias("yy"), F.sum(y).alias("ys"), F.count(F.lit(1)).alias("n")]
    r = log.agg(*aggs).first()
    rows = []
    if r is not None and r["n"]:
        xtx = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        xty = np.array([r[f"xy_{i}"] for i in range(4)])
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        sse = r["yy"] - 2 * beta @ xty + beta @ xtx @ beta
        sst = r["yy"] - r["ys"] ** 2 / r["n"]
        r2 = float(1 - sse / sst) if sst > 0 else None
        rows = [(t, float(b)) for t, b in zip(TIME_MODEL_TERMS, beta)] + [("r2", r2)]
    return spark.createDataFrame(rows, "term string, coef double")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the reports above return
# ---------------------------------------------------------------------------

_LOG = "(SELECT DISTINCT ON (log_id) * FROM delivery_log)"

DELIVERY_STATUS_SQL = f"""
SELECT run_id, slice_start AT TIME ZONE 'UTC' AS slice_start, partition,
       any_value(hub_id) AS hub_id,
       count(DISTINCT attempt) AS attempts,
       max(attempt) AS last_attempt,
       bool_or(stats IS NOT NULL) AS delivered,
       arg_max_null(CASE WHEN stats IS NULL THEN exceptionClass END, attempt) AS last_error_class,
       arg_max(stats.numberOfEvents, CASE WHEN stats IS NOT NULL THEN attempt END) AS n_events
FROM {_LOG} GROUP BY run_id, slice_start, partition
"""

RETRY_CANDIDATES_SQL = f"""
SELECT run_id, slice_start AT TIME ZONE 'UTC' AS slice_start, partition, any_value(hub_id) AS hub_id,
       max(slice_end) AT TIME ZONE 'UTC' AS slice_end, count(DISTINCT attempt) AS attempts,
       arg_max_null(exceptionClass, attempt) AS last_error_class
FROM {_LOG} GROUP BY run_id, slice_start, partition
HAVING NOT bool_or(stats IS NOT NULL)
"""

MISSING_GROUPS_SQL = f"""
WITH log AS {_LOG},
runs AS (
  SELECT l.run_id, any_value(l.hub_id) AS hub_id, min(l.slice_start) AS first, max(l.slice_start) AS last,
         min(l.slice_end - l.slice_start) AS step
  FROM log l GROUP BY l.run_id),
grid AS (
  SELECT r.run_id, r.hub_id, unnest(generate_series(r.first, r.last, r.step)) AS slice_start, h.partition_count
  FROM runs r JOIN target_hubs h USING (hub_id)),
cells AS (
  SELECT run_id, hub_id, slice_start, unnest(range(partition_count)) AS partition FROM grid)
SELECT c.run_id, c.hub_id, c.slice_start AT TIME ZONE 'UTC' AS slice_start, CAST(c.partition AS INTEGER) AS partition
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.run_id = c.run_id AND l.slice_start = c.slice_start
                  AND l.partition = c.partition)
"""

RUN_SUMMARY_SQL = f"""
WITH log AS {_LOG},
g AS (SELECT run_id, slice_start, partition, bool_or(stats IS NOT NULL) AS delivered FROM log GROUP BY ALL)
SELECT l.run_id, any_value(l.hub_id) AS hub_id, count(*) AS n_rows,
       count(DISTINCT (l.slice_start, l.partition)) AS n_groups,
       count(*) FILTER (WHERE l.stats IS NULL) AS n_failed_attempts,
       (SELECT count(*) FROM g WHERE g.run_id = l.run_id AND NOT g.delivered) AS n_undelivered,
       CAST(coalesce(sum(l.stats.numberOfEvents), 0) AS BIGINT) AS n_events,
       CAST(coalesce(sum(l.stats.sizeInBytes), 0) AS BIGINT) AS size_bytes,
       CAST(coalesce(sum(l.stats.numberOfBatches), 0) AS BIGINT) AS n_batches,
       coalesce(sum(l.stats.processingTimeInNanos), 0) / 1e9 AS processing_s,
       min(l.slice_start) AT TIME ZONE 'UTC' AS first_slice,
       max(l.slice_end) AT TIME ZONE 'UTC' AS last_slice_end,
       max(l.logged_at) AT TIME ZONE 'UTC' AS last_logged
FROM log l GROUP BY l.run_id
"""

THROUGHPUT_BY_HUB_SQL = f"""
SELECT l.hub_id, l.partition, count(*) AS n_groups,
       CAST(sum(l.stats.sizeInBytes) AS BIGINT) AS size_bytes,
       CAST(sum(l.stats.numberOfEvents) AS BIGINT) AS n_events,
       sum(l.stats.sizeInBytes) / 1e6 / (sum(l.stats.processingTimeInNanos) / 1e9) AS mb_per_s,
       any_value(h.throughput_units) / any_value(h.partition_count) AS quota_mb_per_s,
       sum(l.stats.sizeInBytes) / 1e6 / (sum(l.stats.processingTimeInNanos) / 1e9)
         > any_value(h.throughput_units) / any_value(h.partition_count) AS over_quota
FROM {_LOG} l JOIN target_hubs h USING (hub_id)
WHERE l.stats IS NOT NULL GROUP BY l.hub_id, l.partition
"""

DUPLICATE_DELIVERY_CHECK_SQL = f"""
SELECT hub_id, slice_start AT TIME ZONE 'UTC' AS slice_start, slice_end AT TIME ZONE 'UTC' AS slice_end, partition,
       count(*) AS n_deliveries, count(DISTINCT run_id) AS n_runs,
       CAST(sum(stats.numberOfEvents) AS BIGINT) AS events_sent
FROM {_LOG} WHERE stats IS NOT NULL
GROUP BY hub_id, slice_start, slice_end, partition HAVING count(*) > 1
"""

ERROR_CLASS_COUNTS_SQL = f"""
SELECT hub_id, exceptionClass AS error_class, count(*) AS n_failures,
       count(DISTINCT (run_id, slice_start, partition)) AS n_groups, count(DISTINCT run_id) AS n_runs
FROM {_LOG} WHERE stats IS NULL GROUP BY hub_id, exceptionClass
"""

FAILURE_REPORT_SQL = f"""
WITH log AS {_LOG}
SELECT l.log_id, l.run_id, l.hub_id, l.slice_start AT TIME ZONE 'UTC' AS slice_start, l.partition, l.attempt,
       l.exceptionClass AS error_class, l.exceptionMessage AS error_message,
       EXISTS (SELECT 1 FROM log o WHERE o.run_id = l.run_id AND o.slice_start = l.slice_start
               AND o.partition = l.partition AND o.attempt > l.attempt) AS retried
FROM log l WHERE l.stats IS NULL
"""


def publish_latency_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each destination takes to accept a batch, beside its hub's present pause.

    The batch log has a row for each send, resends included; rows with the same ``send_id``
    count once. Percentiles are latencies that occur, the smallest that enough accepted
    sends do not exceed; they are null where nothing was accepted.
    """
    sends = read_table(spark, tables_dir, "batch_log").dropDuplicates(["send_id"])
    latency = (F.unix_micros("replied_at") - F.unix_micros("sent_at")) / 1000
    sends = sends.withColumn("ms", F.when(F.col("exceptionClass").isNull(), latency))
    by_destination = sends.groupBy("hub_id", "partition").agg(
        F.count("*").alias("n_sends"),
        F.count("ms").alias("n_accepted"),
        F.count_if(F.col("exceptionClass") == "ServerBusyException").alias("n_busy"),
        F.count_if(F.col("replied_at").isNull()).alias("n_unanswered"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )
    hubs = _target_hubs(spark, tables_dir).select("hub_id", "wait_ms")
    return by_destination.join(hubs, "hub_id", "left")


PUBLISH_LATENCY_BY_BATCH_SQL = """
WITH sends AS (SELECT DISTINCT ON (send_id) *, CASE WHEN exceptionClass IS NULL
                      THEN (epoch_us(replied_at) - epoch_us(sent_at)) / 1000.0 END AS ms FROM batch_log)
SELECT s.hub_id, s.partition, count(*) AS n_sends, count(ms) AS n_accepted,
       count(*) FILTER (WHERE exceptionClass = 'ServerBusyException') AS n_busy,
       count(*) FILTER (WHERE replied_at IS NULL) AS n_unanswered,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms,
       any_value(t.wait_ms) AS wait_ms
FROM sends s LEFT JOIN target_hubs t USING (hub_id) GROUP BY s.hub_id, s.partition
"""
