"""The replay plan: which slice, destination, position and batch every event gets.

A plan is computed without sending anything. Groups are (slice, destination) pairs,
optionally prefixed by extra keys such as a hub id when one event set is planned for
several hubs at once. Group statistics are partial aggregates; batches come from the
chunked next-fit operator, so even a hot destination is planned by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.operators import slicing
from rewind.operators.batching import next_fit

DEFAULT_MAX_BATCH_BYTES = 262_144
NULL_BODY_ERROR = "NullBodyError"
OVERSIZED_ERROR = "MessageSizeExceededError"


@dataclass
class ReplayPlan:
    """Per-group statistics and, when asked for, per-event batches of a replay."""

    t0_ms: int | None
    step_ms: int
    group_keys: list[str]
    groups: DataFrame
    events: DataFrame | None
    stored: tuple = ()

    def release(self) -> None:
        """Drop the stored helper tables of the plan; they are recomputed if used again."""
        for item in self.stored:
            if hasattr(item, "release"):
                item.release()
            else:
                item.unpersist()

    def slices(self, successful_only: bool = False) -> list[int]:
        """Indexes of the non-empty slices, in order (one small value per slice).

        With ``successful_only``, only slices that hold a group that can be sent.
        """
        groups = self.groups.where(F.col("error_class").isNull()) if successful_only else self.groups
        return [r["slice_idx"] for r in groups.select("slice_idx").distinct().orderBy("slice_idx").collect()]


def plan_replay(
    events: DataFrame,
    step=slicing.DAY_MS,
    limit=DEFAULT_MAX_BATCH_BYTES,
    order: Sequence[str] = ("ts",),
    start=None,
    end=None,
    t0_ms: int | None = None,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    per_event: bool = False,
    chunk_rows: int | None = None,
    partitions: int | None = None,
) -> ReplayPlan:
    """Plan a replay of ``events`` (``ts`` non-null, ``body``, ``eh_partition``).

    Events without their bodies need the column ``body_bytes`` instead, null for a missing body.

    Without dates the grid is anchored at ``t0_ms`` or, if that is not given, at the
    earliest event. With ``start`` and ``end`` (UTC dates) events outside
    ``[start, start + n*step)`` are dropped. ``order`` lists the columns that order a
    group after ``ts``; ``limit`` is an int or a column name (per-group limit).
    An event whose destination is null, negative or, with ``partitions`` (N), not below N
    is an error raised before anything is planned or sent; the check shares the pass
    that finds the earliest event.
    """
    step_ms = slicing.step_millis(step)
    events = events.where(F.col("ts").isNotNull())
    if start is not None or end is not None:
        lo, hi, _n = slicing.date_range(start, end, step_ms)
        events = slicing.within(events, lo, hi)
        t0_ms = lo
    facts = _scan_facts(events, t0_ms is None, partitions)
    if t0_ms is None:
        t0_ms = facts.get("t0")
    if facts.get("bad"):
        top = "" if partitions is None else partitions - 1
        raise ValueError(f"{facts['bad']} event(s) have a destination that is null or outside 0..{top}")
    # Slice first: the sorted plan then lists whole slices in order, ready to publish.
    keys = ["slice_idx", *extra_keys, "eh_partition"]
    if t0_ms is None:
        empty = events.sparkSession.createDataFrame([], _GROUP_SCHEMA_DDL(extra_keys, events))
        return ReplayPlan(None, step_ms, keys, empty, None)

    size = F.octet_length("body") if "body" in events.columns else F.col("body_bytes")
    sliced = slicing.assign_slices(events, t0_ms, step_ms).withColumn("_size", size.cast("long"))
    lim_col = limit if isinstance(limit, str) else None
    if lim_col is None:
        sliced = sliced.withColumn("_limit", F.lit(int(limit)).cast("long"))
    else:
        sliced = sliced.withColumn("_limit", F.col(lim_col).cast("long"))
    order_cols = list(dict.fromkeys(["ts", *order]))
    kwargs = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    nf = next_fit(
        sliced,
        keys,
        order_cols,
        "_size",
        "_limit",
        carry_cols=["_limit", "slice_start", *carry],
        per_event=per_event,
        **kwargs,
    )
    stats = nf.sorted_events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.coalesce(F.col("_nf_size"), F.lit(0))).cast("long").alias("size_bytes"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum(F.when(F.col("_nf_size").isNull(), 1).otherwise(0)).alias("_n_null"),
        F.max("_nf_size").alias("_max_size"),
        F.first("_nf_limit").alias("max_batch_bytes"),
    )
    groups = (
        stats.join(nf.groups.select(*keys, "n_batches", "failed"), on=keys, how="inner")
        .withColumn(
            "slice_start", F.timestamp_millis(F.lit(t0_ms) + F.col("slice_idx") * F.lit(step_ms))
        )
        .withColumn(
            "error_class",
            F.when(F.col("_n_null") > 0, F.lit(NULL_BODY_ERROR)).when(
                F.col("_max_size") > F.col("max_batch_bytes"), F.lit(OVERSIZED_ERROR)
            ),
        )
        .withColumn(
            "error_message",
            F.when(
                F.col("_n_null") > 0,
                F.format_string("%d event(s) of the group have no body", F.col("_n_null")),
            ).when(
                F.col("_max_size") > F.col("max_batch_bytes"),
                F.format_string(
                    "an event of %d bytes exceeds the batch limit of %d bytes",
                    F.col("_max_size"),
                    F.col("max_batch_bytes"),
                ),
            ),
        )
        .drop("_n_null", "_max_size")
    )
    # One row per group (slices x destinations): kept for the several passes over it.
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    ev = None
    if per_event:
        ev = nf.events.withColumnRenamed("_limit", "max_batch_bytes")
    return ReplayPlan(t0_ms, step_ms, keys, groups, ev, (nf, groups))


def _scan_facts(events: DataFrame, need_t0: bool, partitions: int | None) -> dict:
    """Earliest event (ms) and count of events without a valid destination, in one pass."""
    aggs = []
    if need_t0:
        aggs.append(F.min(F.unix_millis("ts")).alias("t0"))
    p = F.col("eh_partition")
    invalid = p.isNull() | (p < 0)
    if partitions is not None:
        invalid = invalid | (p >= F.lit(int(partitions)))
    aggs.append(F.sum(F.when(invalid, 1).otherwise(0)).alias("bad"))
    row = events.agg(*aggs).first()
    facts = row.asDict() if row is not None else {}
    if facts.get("t0") is not None:
        facts["t0"] = int(facts["t0"])
    return facts


def _GROUP_SCHEMA_DDL(extra_keys, events: DataFrame) -> str:
    extra = ", ".join(f"`{k}` {events.schema[k].dataType.simpleString()}" for k in extra_keys)
    base = (
        "slice_idx bigint, eh_partition int, n_events bigint, size_bytes bigint, "
        "start_ts timestamp, end_ts timestamp, max_batch_bytes bigint, n_batches bigint, "
        "failed boolean, slice_start timestamp, error_class string, error_message string"
    )
    return f"{extra}, {base}" if extra else base


def outcomes(plan: ReplayPlan) -> DataFrame:
    """One outcome row per non-empty group; statistics are null for a failed group."""
    ok = F.col("error_class").isNull()
    extra = [k for k in plan.group_keys if k not in ("slice_idx", "eh_partition")]
    return plan.groups.select(
        *extra,
        "slice_idx",
        "slice_start",
        "eh_partition",
        F.when(ok, F.col("n_events")).alias("n_events"),
        F.when(ok, F.col("size_bytes")).alias("size_bytes"),
        F.when(ok, F.col("n_batches")).alias("n_batches"),
        F.when(ok, F.col("start_ts")).alias("start_ts"),
        F.when(ok, F.col("end_ts")).alias("end_ts"),
        "error_class",
        "error_message",
    )
