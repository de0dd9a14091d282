"""Time slicing: bounds, the slice grid and slice assignment.

With ``start`` and ``end`` in epoch milliseconds there are
``n = floor((end - start) / step) + 1`` slices and slice ``k`` is
``[start + k*step, start + (k+1)*step)``. Without dates the grid is anchored on
the earliest event (not on midnight), and an end exactly on an edge opens one more
slice. With dates the replayed range is ``[start, start + n*step)``. Events are
filtered to the range before their index is computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def step_millis(step) -> int:
    """A slice width (timedelta or milliseconds) as a positive number of milliseconds."""
    ms = int(step.total_seconds() * 1000) if isinstance(step, dt.timedelta) else int(step)
    if ms <= 0:
        raise ValueError("the slice step must be positive")
    return ms


def _date_millis(d) -> int:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if isinstance(d, dt.datetime):
        d = d.date()
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def date_range(start, end, step) -> tuple[int, int, int]:
    """Validated date-bounded grid: (start_ms, stop_ms, n_slices), stop exclusive.

    Both dates are UTC midnights. A lone date, a non-positive step or an end before
    the start is an error.
    """
    if (start is None) != (end is None):
        raise ValueError("give both a start date and an end date, or neither")
    step_ms = step_millis(step)
    lo, hi = _date_millis(start), _date_millis(end)
    if hi < lo:
        raise ValueError("the end date lies before the start date")
    n = (hi - lo) // step_ms + 1
    return lo, lo + n * step_ms, n


def time_bounds(events: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: earliest and latest event time and the number of timed events."""
    return events.agg(
        F.min(ts).alias("ts_min"), F.max(ts).alias("ts_max"), F.count(ts).alias("n_events")
    )


def anchor_millis(events: DataFrame, ts: str = "ts") -> int | None:
    """The earliest event time in ms (a single scalar), or None for no events."""
    row = events.agg(F.min(F.unix_millis(F.col(ts))).alias("t0")).first()
    return None if row is None or row["t0"] is None else int(row["t0"])


def slice_index(ts, t0_ms: int, step_ms: int):
    """``floor((ts - t0) / step)`` for events at or after the anchor."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_millis(c) - F.lit(t0_ms)) / F.lit(step_ms)).cast("long")


def assign_slices(events: DataFrame, t0_ms: int, step_ms: int, ts: str = "ts") -> DataFrame:
    """Add ``slice_idx`` and ``slice_start`` on a grid anchored at ``t0_ms``."""
    idx = slice_index(ts, t0_ms, step_ms)
    return events.withColumn("slice_idx", idx).withColumn(
        "slice_start", F.timestamp_millis(F.lit(t0_ms) + F.col("slice_idx") * F.lit(step_ms))
    )


def within(events: DataFrame, lo_ms: int, hi_ms: int, ts: str = "ts") -> DataFrame:
    """Events with ``lo <= ts < hi``; a plain range predicate Spark can push down."""
    c = F.col(ts)
    return events.where((c >= F.timestamp_millis(F.lit(lo_ms))) & (c < F.timestamp_millis(F.lit(hi_ms))))


def slice_grid(spark: SparkSession, start_ms: int, end_ms: int, step_ms: int) -> DataFrame:
    """Every slice from the one holding ``start`` through the one holding ``end``."""
    n = (end_ms - start_ms) // step_ms + 1
    return spark.range(0, n).select(
        F.col("id").alias("slice_idx"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * step_ms).alias("slice_start"),
        F.timestamp_millis(F.lit(start_ms) + (F.col("id") + 1) * step_ms).alias("slice_end"),
    )
