"""Binding query results to events, slice grids and date-bounded replays."""

from __future__ import annotations

import datetime as dt

import pytest

from rewind.operators import slicing
from rewind.operators.events import EventSchemaError, conform_events


def test_conform_binds_by_name_and_casts(spark):
    # Made-up rows: text times out of order and text bodies.
    df = spark.createDataFrame(
        [(1, "blablabla", "2018-01-26T01:04:03.000Z"), (2, "blablabla", "2018-01-26T01:01:03.000Z")],
        "eh_partition int, body string, ts string",
    )
    out = conform_events(df).orderBy("ts").collect()
    assert [r.ts for r in out] == [dt.datetime(2018, 1, 26, 1, 1, 3), dt.datetime(2018, 1, 26, 1, 4, 3)]
    assert out[0].body == bytearray(b"blablabla")


def test_conform_refuses_missing_column_and_int_body(spark):
    with pytest.raises(EventSchemaError, match="body"):
        conform_events(spark.createDataFrame([("x", 1)], "ts string, eh_partition int"))
    with pytest.raises(EventSchemaError, match="text or bytes"):
        conform_events(spark.createDataFrame([("x", 1, 1)], "ts string, body int, eh_partition int"))


def test_slice_grid_five_slices(spark):
    grid = slicing.slice_grid(spark, 1000, 5000, 1000).orderBy("slice_idx").collect()
    assert len(grid) == 5
    assert grid[0].slice_start == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert grid[-1].slice_end == dt.datetime(1970, 1, 1, 0, 0, 6)


@pytest.mark.parametrize("hours, n, stop", [(24, 3, "2024-01-13"), (1, 49, "2024-01-12T01:00"), (48, 2, "2024-01-14")])
def test_date_range_grid(hours, n, stop):
    lo, hi, count = slicing.date_range("2024-01-10", "2024-01-12", hours * slicing.HOUR_MS)
    assert count == n
    assert hi == int(dt.datetime.fromisoformat(stop).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_date_range_rejects_bad_settings():
    with pytest.raises(ValueError):
        slicing.date_range("2024-01-10", None, slicing.DAY_MS)
    with pytest.raises(ValueError):
        slicing.date_range("2024-01-10", "2024-01-12", 0)
    with pytest.raises(ValueError):
        slicing.date_range("2024-01-12", "2024-01-10", slicing.DAY_MS)


def test_event_before_start_is_dropped_not_slice_zero(spark):
    lo, hi, _ = slicing.date_range("2024-01-10", "2024-01-12", slicing.DAY_MS)
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 9, 23, 59, 59),), (dt.datetime(2024, 1, 10),), (dt.datetime(2024, 1, 12, 23, 0),)],
        "ts timestamp",
    )
    kept = slicing.within(df, lo, hi).select(slicing.slice_index("ts", lo, slicing.DAY_MS).alias("k")).collect()
    assert sorted(r.k for r in kept) == [0, 2]
