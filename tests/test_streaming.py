"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rewind.streaming import capture_stream as cs

SCHEMA = (
    "SequenceNumber bigint, EnqueuedTimeUtc string, SystemProperties map<string,string>, "
    "Body binary, namespace string, eventhub string, partition_id int"
)


def _rows(start, n, hub="telemetry"):
    # Made-up capture records: one bad time text, and keys shared by several records.
    out = []
    for i in range(start, start + n):
        minute = i % 60
        text = f"3/4/2026 2:{minute:02d}:09 PM" if i % 17 else "not a time"
        out.append((i, text, {"x-opt-partition-key": f"dev-{i % 5}"}, bytes(10 + i % 3), "ns", hub, i % 2))
    return out


def _drop(spark, folder, name, rows):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    tmp = os.path.join(folder, f"_{name}")
    df.write.parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}.parquet"))


def test_dedup_ingest_survives_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    clean, bad, ck = (os.path.join(scratch_dir, p) for p in ("clean", "bad", "ck"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, src, "a", _rows(0, 40))
    cs.stream_dedup(spark, cs.capture_stream(spark, src, schema), clean, bad, ck)
    # Re-captured copies of earlier records arrive after the restart, with new ones.
    _drop(spark, src, "b", _rows(30, 40))
    cs.stream_dedup(spark, cs.capture_stream(spark, src, schema), clean, bad, ck)
    cs.stream_dedup(spark, cs.capture_stream(spark, src, schema), clean, bad, ck)
    out = spark.read.parquet(clean)
    ids = [r.SequenceNumber for r in out.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {i for i in range(70) if i % 17}
    quarantined = [r.SequenceNumber for r in spark.read.parquet(bad).collect()]
    assert sorted(quarantined) == sorted([i for i in range(40) if i % 17 == 0] + [i for i in range(30, 70) if i % 17 == 0])


def test_window_counts_and_replay_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, src, "a", _rows(0, 50))
    win, wck = os.path.join(scratch_dir, "win"), os.path.join(scratch_dir, "wck")
    rep = [os.path.join(scratch_dir, p) for p in ("sink", "outcomes", "rck")]
    anchor = 1772582400000  # 2026-03-04 00:00 UTC
    for name, rows in (("a", None), ("b", _rows(50, 50))):
        if rows:
            _drop(spark, src, name, rows)
        cs.stream_window_counts(spark, cs.capture_stream(spark, src, schema), win, wck)
        cs.stream_replay(spark, cs.capture_stream(spark, src, schema), *rep, anchor, 3_600_000)
    timed = [i for i in range(100) if i % 17]
    windows = cs.window_totals(spark, win)
    assert windows.agg(F.sum("n_events")).first()[0] == len(timed)
    totals = cs.replay_totals(spark, rep[1])
    assert totals.agg(F.sum("n_events")).first()[0] == len(timed)
    assert spark.read.parquet(rep[0]).count() == len(timed)
