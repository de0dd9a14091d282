"""Transactions of the event table: all events of a write are visible or none."""

from __future__ import annotations

import os

import pytest

from rewind.sources.event_sink import save_events, saved_events


@pytest.fixture()
def events(spark):
    return spark.range(100).selectExpr("timestamp_seconds(id) ts", "cast(cast(id as string) as binary) body", "cast(id % 3 as int) eh_partition", "id extra").repartition(4)


def test_writes_add_up_and_failed_ones_stay_hidden(spark, scratch_dir, events):
    table = f"file:{scratch_dir}/table"
    assert saved_events(spark, table) is None

    def dies_late(batches):
        yield from batches
        raise RuntimeError("made-up failure after all rows of the task were handed over")

    with pytest.raises(Exception, match="made-up failure"):
        save_events(events.mapInArrow(dies_late, events.schema), table)
    assert saved_events(spark, table) is None
    save_events(events, table)
    before = saved_events(spark, table)
    save_events(events.where("extra < 10"), table)
    assert sorted(r.extra for r in before.collect()) == list(range(100))
    assert sorted(r.extra for r in saved_events(spark, table).collect()) == sorted([*range(100), *range(10)])
    save_events(events.limit(0), table)
    assert saved_events(spark, table).count() == 110 and saved_events(spark, table).dtypes == events.dtypes


def test_a_write_without_events_gives_an_empty_table(spark, scratch_dir, events):
    save_events(events.limit(0), f"{scratch_dir}/table")
    table = saved_events(spark, f"{scratch_dir}/table")
    assert table.count() == 0 and table.dtypes == events.dtypes


def test_an_event_set_without_an_event_column_is_refused(spark, scratch_dir, events):
    with pytest.raises(Exception, match="eh_partition"):
        save_events(events.drop("eh_partition"), f"{scratch_dir}/refused")
    assert not os.path.exists(f"{scratch_dir}/refused")
