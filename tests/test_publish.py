"""Publishing: table sink round trip, failed groups, pacing and busy retries."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from rewind.operators.publish import ServerBusyError, publish_with, read_sink
from rewind.operators.replay_plan import plan_replay
from rewind.plans.replay import ReplayFailed, replay
from rewind.plans.settings import run_from_settings


def _events(spark):
    # Made-up events: ties on ts broken by seq, one null body, one body over the limit.
    base = dt.datetime(2024, 1, 10)
    rows = []
    for i in range(30):
        rows.append((base + dt.timedelta(hours=i), i, bytes(5 + i % 7), i % 3))
    rows.append((base + dt.timedelta(hours=1), 100, bytes(4), 0))  # same ts as seq 1
    rows.append((base + dt.timedelta(hours=50), 101, None, 1))  # null body fails its group
    rows.append((base + dt.timedelta(hours=2), 102, bytes(80), 2))  # over the 64-byte limit
    return spark.createDataFrame(rows, "ts timestamp, seq int, body binary, eh_partition int")


def test_table_sink_roundtrip(spark, scratch_dir):
    sink = os.path.join(scratch_dir, "sink")
    res = replay(spark, _events(spark), sink_path=sink, max_batch_bytes=64, order=("ts", "seq"))
    out = {(r.slice_idx, r.eh_partition): r for r in res.outcomes.collect()}
    failed = {k for k, r in out.items() if r.error_class is not None}
    assert failed == {(2, 1), (0, 2)}
    assert res.failed and res.totals() is None
    back = spark.read.parquet(sink).collect()
    planned = sum(r.n_events for k, r in out.items() if k not in failed)
    assert len(back) == planned
    for p in {r.eh_partition for r in back}:
        rows = sorted((r for r in back if r.eh_partition == p), key=lambda r: r.seq)
        assert [r.seq for r in rows] == list(range(len(rows)))
        assert [r.original_ts for r in rows] == sorted(r.original_ts for r in rows)
    # The outcome rows are computed: reading them again does not write again.
    res.outcomes.collect()
    assert spark.read.parquet(sink).count() == len(back)


class RecordingPublisher:
    """A made-up destination that logs every batch to a file; busy once on request."""

    def __init__(self, folder, n, busy_partition=None):
        self.folder, self.n, self.busy_partition = folder, n, busy_partition

    def partition_count(self):
        return self.n

    def open(self):
        self._busy_done = False

    def send_batch(self, partition, key, messages):
        if partition == self.busy_partition and not self._busy_done:
            self._busy_done = True
            raise ServerBusyError("server busy")
        with open(os.path.join(self.folder, f"p{partition}.jsonl"), "a") as fh:
            fh.write(json.dumps({"t": time.time(), "n": len(messages), "key": key,
                                 "props": messages[0]["properties"]}) + "\n")

    def close(self):
        pass


def test_publisher_paces_and_retries(spark, scratch_dir):
    ev = _events(spark).where(F.col("body").isNotNull() & (F.octet_length("body") <= 64))
    plan = plan_replay(ev, limit=16, order=("ts", "seq"), carry=["seq", "body"], per_event=True)
    pub = RecordingPublisher(scratch_dir, 3, busy_partition=1)
    out = publish_with(spark, plan, pub, wait_ms=50, busy_wait_s=0.2,
                       properties={"source": "replay", "original_ts": "x"}).collect()
    assert all(r.error_class is None for r in out)
    expected = {(r.slice_idx, r.eh_partition): r.n_batches for r in plan.groups.collect()}
    assert {(r.slice_idx, r.eh_partition): r.n_batches for r in out} == expected
    for p in range(3):
        lines = [json.loads(x) for x in open(os.path.join(scratch_dir, f"p{p}.jsonl"))]
        assert sum(x["n"] for x in lines) == ev.where(F.col("eh_partition") == p).count()
        assert all(x["key"] == str(p) for x in lines)
        assert all(x["props"]["source"] == "replay" and x["props"]["original_ts"] != "x" for x in lines)


class RefusingPublisher(RecordingPublisher):
    """A made-up destination whose partition 1 refuses everything."""

    def send_batch(self, partition, key, messages):
        if partition == 1:
            raise ConnectionError("refused")
        super().send_batch(partition, key, messages)


def test_configured_replay_sends_all_groups_then_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events")
    good = F.col("body").isNotNull() & (F.octet_length("body") <= 64)
    _events(spark).where(good).write.parquet(path)
    conf = {
        "inputs.made_up.path": path,
        "inputs.made_up.format": "parquet",
        "query": "SELECT * FROM made_up",
        "transform.order": "seq",
        "output.max_batch_bytes": "16",
        "output.wait_ms": "40",
    }
    for k, v in conf.items():
        spark.conf.set(f"spark.rewind.{k}", v)
    sent, refused = os.path.join(scratch_dir, "sent"), os.path.join(scratch_dir, "refused")
    os.makedirs(sent), os.makedirs(refused)
    try:
        result = run_from_settings(spark, RecordingPublisher(sent, 3), {"source": "settings"})
        with pytest.raises(ReplayFailed) as failure:
            run_from_settings(spark, RefusingPublisher(refused, 3))
    finally:
        for k in conf:
            spark.conf.unset(f"spark.rewind.{k}")
    assert {r.eh_partition: r.n_events for r in result.totals().collect()} == {0: 11, 1: 10, 2: 10}
    first_group = result.outcomes.where("slice_idx = 0 and eh_partition = 0").first()
    batches = [json.loads(x) for x in open(os.path.join(sent, "p0.jsonl"))][: first_group.n_batches]
    assert len(batches) > 1 and all(b["t"] - a["t"] >= 0.04 for a, b in zip(batches, batches[1:]))
    assert all(b["props"]["source"] == "settings" for b in batches)
    tried = failure.value.result
    assert tried.totals() is None
    rows = tried.outcomes.collect()
    assert len(rows) == result.outcomes.count()
    assert all((r.error_class == "ConnectionError") == (r.eh_partition == 1) for r in rows)
    assert sorted(os.listdir(refused)) == ["p0.jsonl", "p2.jsonl"]


def test_destination_out_of_range_stops_before_sending(spark, scratch_dir):
    sink = os.path.join(scratch_dir, "sink")
    bad = _events(spark).withColumn("eh_partition", F.when(F.col("seq") == 5, 7).otherwise(F.col("eh_partition")))
    with pytest.raises(ValueError, match="outside 0..2"):
        replay(spark, bad, sink_path=sink, max_batch_bytes=64, order=("ts", "seq"), partitions=3)
    assert not os.path.exists(sink)


def test_validation_gates_the_replay(spark, scratch_dir):
    from rewind.plans.archive import UnsendableRecords
    from rewind.plans.replay import validated_replay_of
    from tests.conftest import data_dir

    records = spark.read.parquet(f"{data_dir('sf0.01')}/capture_records.parquet")
    with pytest.raises(UnsendableRecords):
        validated_replay_of(spark, records, sink_path=os.path.join(scratch_dir, "refused"))
    assert not os.path.exists(os.path.join(scratch_dir, "refused"))
    quarantine = os.path.join(scratch_dir, "quarantine")
    res = validated_replay_of(spark, records, quarantine_path=quarantine, sink_path=os.path.join(scratch_dir, "sink"))
    bad = spark.read.parquet(quarantine)
    assert bad.count() > 0 and not res.failed
    assert res.outcomes.agg(F.sum("n_events")).first()[0] == records.count() - bad.count()


def test_empty_event_set_gives_an_empty_report(spark, scratch_dir):
    from rewind.operators import slicing

    none = _events(spark).where(F.lit(False))
    res = replay(spark, none, sink_path=os.path.join(scratch_dir, "sink"), order=("ts", "seq"))
    assert res.outcomes.count() == 0 and not res.failed
    # Made-up rows whose times are all missing.
    untimed = spark.createDataFrame([(None,), (None,)], "ts timestamp")
    row = slicing.time_bounds(untimed).first()
    assert row.ts_min is None and row.ts_max is None and row.n_events == 0


def test_a_sink_that_got_no_message_is_an_empty_table(spark, scratch_dir):
    events = _events(spark)
    for name, unsent in (("failed", events.withColumn("body", F.lit(None).cast("binary"))), ("none", events.limit(0))):
        sink = os.path.join(scratch_dir, name)
        res = replay(spark, unsent, sink_path=sink, order=("ts", "seq"))
        assert res.failed == (name == "failed") and read_sink(spark, sink).count() == 0


def test_bodies_attached_at_the_end_give_the_same_messages(spark, scratch_dir):
    events = _events(spark)
    bodies = events.select(F.col("seq").cast("long").alias("event_id"), "body")
    light = events.select("ts", "seq", "eh_partition", F.col("seq").cast("long").alias("event_id"), F.octet_length("body").alias("body_bytes"))
    whole, later = (os.path.join(scratch_dir, name) for name in ("whole", "later"))
    options = {"max_batch_bytes": 64, "order": ("ts", "seq")}
    a = replay(spark, events, sink_path=whole, **options)
    b = replay(spark, light, sink_path=later, bodies=bodies, **options)
    assert "body" not in b.plan.events.columns
    assert sorted(map(tuple, read_sink(spark, later).collect())) == sorted(map(tuple, read_sink(spark, whole).collect()))
    columns = ["slice_idx", "eh_partition", "n_events", "size_bytes", "n_batches", "error_class"]
    assert sorted(map(str, a.outcomes.select(*columns).collect())) == sorted(map(str, b.outcomes.select(*columns).collect()))


def test_a_stored_event_set_is_planned_without_bodies(spark, scratch_dir):
    options = {"max_batch_bytes": 64, "order": ("ts", "seq")}
    sinks = {cache: os.path.join(scratch_dir, f"sink-{cache}") for cache in (True, False)}
    planned = [replay(spark, _events(spark), sink_path=sinks[cache], cache=cache, **options).plan for cache in sinks]
    assert ["body" in plan.events.columns for plan in planned] == [False, True]
    stored, carried = (sorted(map(tuple, read_sink(spark, sink).collect())) for sink in sinks.values())
    assert stored == carried and stored
    sent = [replay(spark, _events(spark), publisher=RecordingPublisher(scratch_dir, 3), wait_ms=0, cache=cache, **options) for cache in sinks]
    assert "body" not in sent[0].plan.events.columns
    stored, carried = (sorted(map(str, res.outcomes.drop("elapsed_ns", "started_at", "finished_at").collect())) for res in sent)
    assert stored == carried
