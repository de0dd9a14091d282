"""Keyed replay plans of the capture archive and the reports built on them.

Events are capture records whose time parses (duplicates kept), routed by the
Java string hash of the sender's partition key (absent key: empty text). A group is
(slice, destination); inside a group events go in (ts, namespace, eventhub,
partition_id, SequenceNumber) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewind.operators import reports
from rewind.operators.events import CAPTURE_ID, keyed_capture_events
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES, ReplayPlan, plan_replay
from rewind.operators.slicing import DAY_MS, anchor_millis, assign_slices
from rewind.plans.tables import capture_records, hub_settings
from rewind.plans.duck_sql import hub_by_id as _hub, keyed_walk as _walk, single_hub as _one

CAPTURE_ORDER = ("ts", "namespace", "eventhub", "partition_id", "SequenceNumber")
DEFAULT_PARTITIONS = 12


def keyed_plan(
    records: DataFrame,
    n: int = DEFAULT_PARTITIONS,
    limit: int = DEFAULT_MAX_BATCH_BYTES,
    step=DAY_MS,
    per_event: bool = False,
    carry=(),
    start=None,
    end=None,
    t0_ms=None,
) -> ReplayPlan:
    events = keyed_capture_events(records, n)
    return plan_replay(
        events,
        step=step,
        limit=limit,
        order=CAPTURE_ORDER,
        start=start,
        end=end,
        t0_ms=t0_ms,
        carry=[*CAPTURE_ID, *carry],
        per_event=per_event,
    )


def ordered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's 0-based send position inside its (slice, destination) group."""
    plan = keyed_plan(capture_records(spark, tables_dir), per_event=True)
    return plan.events.select(*CAPTURE_ID, "ts", "slice_idx", "eh_partition", "pos")


def pack_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-fit batch of every event (null in groups that fail)."""
    plan = keyed_plan(capture_records(spark, tables_dir), per_event=True)
    return plan.events.select(
        *CAPTURE_ID, "slice_idx", "eh_partition", "pos", "size", "batch_idx", "group_failed"
    )


def slice_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per non-empty (slice, destination) group of the keyed plan."""
    return reports.slice_stats(keyed_plan(capture_records(spark, tables_dir)))


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per destination over all slices of the keyed plan."""
    return reports.partition_summary(keyed_plan(capture_records(spark, tables_dir)))


def dry_run_plan(spark: SparkSession, tables_dir: str, hub_id: int = 6) -> DataFrame:
    """Every event's slice, destination, position, batch and planned offset; nothing is sent."""
    hub = hub_settings(spark, tables_dir, hub_id)[0]
    plan = keyed_plan(
        capture_records(spark, tables_dir), n=hub["partition_count"], limit=hub["max_batch_bytes"],
        per_event=True,
    )
    return plan.events.select(
        *CAPTURE_ID,
        "slice_idx",
        "eh_partition",
        "pos",
        "batch_idx",
        (F.col("batch_idx") * F.lit(int(hub["wait_ms"]))).alias("planned_offset_ms"),
    )


def paced_publish(spark: SparkSession, tables_dir: str, hub_id: int = 1) -> DataFrame:
    """The paced send schedule per batch: start offset and the group's total pause."""
    hub = hub_settings(spark, tables_dir, hub_id)[0]
    wait = int(hub["wait_ms"])
    plan = keyed_plan(
        capture_records(spark, tables_dir), n=hub["partition_count"], limit=hub["max_batch_bytes"],
        per_event=True,
    )
    batches = (
        plan.events.where(~F.col("group_failed"))
        .groupBy("slice_idx", "eh_partition", "batch_idx")
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("size").cast("long").alias("size_bytes"))
    )
    groups = plan.groups.where(F.col("error_class").isNull()).select(
        "slice_idx", "eh_partition", "n_batches"
    )
    return batches.join(groups, on=["slice_idx", "eh_partition"]).select(
        "slice_idx",
        "eh_partition",
        "batch_idx",
        "n_events",
        "size_bytes",
        (F.col("batch_idx") * wait).cast("long").alias("planned_offset_ms"),
        ((F.col("n_batches") - 1) * wait).cast("long").alias("group_wait_ms"),
    )


def calendar_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed events counted per (year, day of year, hour, destination), with their order."""
    ev = keyed_capture_events(capture_records(spark, tables_dir), DEFAULT_PARTITIONS)
    utc = F.to_utc_timestamp(F.col("ts"), F.current_timezone())
    counts = ev.groupBy(
        F.year(utc).alias("year"),
        F.dayofyear(utc).alias("day_of_year"),
        F.hour(utc).alias("hour"),
        "eh_partition",
    ).agg(F.count(F.lit(1)).alias("n_events"))
    # One row per (hour, destination): a small table, ranked globally.
    w = Window.orderBy("year", "day_of_year", "hour", "eh_partition")
    return counts.withColumn("ord", F.row_number().over(w).cast("long"))


def colocate_partitions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Place every destination's events in its own data partition (task = destination).

    Rows are placed by destination number directly, so no two destinations share a
    task, which hash partitioning of a dozen small integers cannot promise.
    """
    ev = keyed_capture_events(capture_records(spark, tables_dir), n)
    placed = ev.select("eh_partition").repartitionById(n, F.col("eh_partition"))
    tagged = placed.withColumn("task", F.spark_partition_id())
    return tagged.groupBy("eh_partition").agg(
        F.min("task").alias("task"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("task").alias("n_tasks_with_rows"),
    )


def replay_skew_plan(spark: SparkSession, tables_dir: str, chunk_events: int = 20) -> DataFrame:
    """Size of each (slice, destination) group in chunks of the batch planner, and its skew.

    ``chunk_events`` is the most events that the planner handles as one chunk. Skew is the
    group's events over the mean of its slice's groups: a high value is a hot destination.
    """
    events = keyed_capture_events(capture_records(spark, tables_dir), DEFAULT_PARTITIONS)
    events = events.select("ts", "eh_partition", F.coalesce(F.octet_length("body"), F.lit(0)).alias("size"))
    groups = (
        assign_slices(events, anchor_millis(events) or 0, DAY_MS)
        .groupBy("slice_idx", "eh_partition")
        .agg(F.count("*").alias("n_events"), F.sum("size").alias("size_bytes"))
        .withColumn("n_chunks", F.ceil(F.col("n_events") / chunk_events))
    )
    of_slice = Window.partitionBy("slice_idx")  # one row per destination
    return groups.select(
        "*",
        F.sum("n_chunks").over(of_slice).alias("slice_chunks"),
        (F.col("n_events") / F.avg("n_events").over(of_slice)).alias("skew"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the plans above return
# ---------------------------------------------------------------------------


SLICE_STATS_SQL = f"""
WITH RECURSIVE {_walk(_one(12))}
SELECT slice_idx, eh_partition, n_events, size_bytes, CASE WHEN failed THEN NULL ELSE n_batches END AS n_batches,
       start_ts, end_ts FROM grp
"""

PARTITION_SUMMARY_SQL = f"""
WITH RECURSIVE {_walk(_one(12))},
per AS (SELECT eh_partition,
               CAST(coalesce(sum(n_events) FILTER (WHERE NOT failed), 0) AS BIGINT) AS n_events,
               CAST(coalesce(sum(n_batches) FILTER (WHERE NOT failed), 0) AS BIGINT) AS n_batches,
               CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT failed), 0) AS BIGINT) AS size_bytes,
               count(*) FILTER (WHERE failed) AS n_failed_groups
        FROM grp GROUP BY eh_partition)
SELECT *, row_number() OVER (ORDER BY eh_partition) AS ord FROM per
"""

ORDERED_EVENTS_SQL = f"""
WITH RECURSIVE {_walk(_one(12))}
SELECT namespace, eventhub, partition_id, SequenceNumber, ts, slice_idx, eh_partition, rn - 1 AS pos FROM packed
"""

PACK_BATCHES_SQL = f"""
WITH RECURSIVE {_walk(_one(12))}
SELECT namespace, eventhub, partition_id, SequenceNumber, slice_idx, eh_partition, rn - 1 AS pos,
       CAST(sz AS BIGINT) AS size, b AS batch_idx, failed AS group_failed FROM packed
"""

DRY_RUN_PLAN_SQL = f"""
WITH RECURSIVE {_walk(_hub(6))}
SELECT namespace, eventhub, partition_id, SequenceNumber, slice_idx, eh_partition, rn - 1 AS pos,
       b AS batch_idx, b * (SELECT wait_ms FROM target_hubs WHERE hub_id = 6) AS planned_offset_ms FROM packed
"""

PACED_PUBLISH_SQL = f"""
WITH RECURSIVE {_walk(_hub(1))}
SELECT p.slice_idx, p.eh_partition, p.b AS batch_idx, count(*) AS n_events, CAST(sum(p.sz) AS BIGINT) AS size_bytes,
       p.b * any_value(t.wait_ms) AS planned_offset_ms, (any_value(g.n_batches) - 1) * any_value(t.wait_ms) AS group_wait_ms
FROM packed p JOIN grp g USING (hub_id, slice_idx, eh_partition), target_hubs t
WHERE t.hub_id = 1 AND NOT p.failed
GROUP BY p.slice_idx, p.eh_partition, p.b
"""

COLOCATE_PARTITIONS_SQL = f"""
WITH RECURSIVE {_walk(_one(12))}
SELECT eh_partition, eh_partition AS task, count(*) AS n_events, 1 AS n_tasks_with_rows FROM packed GROUP BY eh_partition
"""

REPLAY_SKEW_PLAN_SQL = f"""
WITH RECURSIVE {_walk(_one(12))},
sized AS (SELECT slice_idx, eh_partition, count(*) AS n_events, CAST(sum(coalesce(sz, 0)) AS BIGINT) AS size_bytes
          FROM packed GROUP BY slice_idx, eh_partition)
SELECT *, CAST(ceil(n_events / 20.0) AS BIGINT) AS n_chunks,
       CAST(sum(ceil(n_events / 20.0)) OVER (PARTITION BY slice_idx) AS BIGINT) AS slice_chunks,
       n_events / avg(n_events) OVER (PARTITION BY slice_idx) AS skew
FROM sized
"""
