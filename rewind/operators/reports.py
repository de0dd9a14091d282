"""Reports over a replay plan: group statistics and per-destination totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewind.operators.replay_plan import ReplayPlan


def slice_stats(plan: ReplayPlan) -> DataFrame:
    """Per non-empty group, failed ones included: events, body bytes, batches, first/last ts."""
    extra = [k for k in plan.group_keys if k not in ("slice_idx", "eh_partition")]
    return plan.groups.select(
        *extra,
        "slice_idx",
        "eh_partition",
        "n_events",
        "size_bytes",
        F.when(F.col("error_class").isNull(), F.col("n_batches")).alias("n_batches"),
        "start_ts",
        "end_ts",
    )


def partition_summary(plan: ReplayPlan) -> DataFrame:
    """Totals per destination over successful groups, with the count of failed groups."""
    ok = F.col("error_class").isNull()
    totals = plan.groups.groupBy("eh_partition").agg(
        F.sum(F.when(ok, F.col("n_events")).otherwise(0)).cast("long").alias("n_events"),
        F.sum(F.when(ok, F.col("n_batches")).otherwise(0)).cast("long").alias("n_batches"),
        F.sum(F.when(ok, F.col("size_bytes")).otherwise(0)).cast("long").alias("size_bytes"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_failed_groups"),
    )
    # One row per destination: a handful of rows, so a global rank is cheap.
    return totals.withColumn("ord", F.row_number().over(Window.orderBy("eh_partition")).cast("long"))


def group_offsets(plan: ReplayPlan) -> DataFrame:
    """Events a destination is sent before each of its groups (slices in order)."""
    extra = [k for k in plan.group_keys if k not in ("slice_idx", "eh_partition")]
    w = (
        Window.partitionBy(*extra, "eh_partition")
        .orderBy("slice_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sent = plan.groups.where(F.col("error_class").isNull())
    return sent.select(
        *plan.group_keys,
        F.coalesce(F.sum("n_events").over(w), F.lit(0)).cast("long").alias("seq_offset"),
    )
