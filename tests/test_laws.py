"""Queries whose output is random, approximate or timed, checked by their laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rewind.plans import event_jobs, replay, sketches
from tests.brute import capture_time, java_partition
from tests.conftest import data_dir


def _records(sf):
    return pq.read_table(f"{data_dir(sf)}/capture_records.parquet").to_pylist()


def test_random_routing_is_uniform_and_in_range(spark):
    tables = data_dir("sf0.1")
    n = spark.read.parquet(f"{tables}/capture_records.parquet").count()
    counts = {r.eh_partition: r["count"] for r in event_jobs.random_partition(spark, tables).groupBy("eh_partition").count().collect()}
    assert set(counts) == set(range(12))
    for c in counts.values():
        assert abs(c - n / 12) <= 5 * math.sqrt(n / 12) + 2
    ev = event_jobs.capture_to_events(spark, tables)
    shares = [r["count"] / n for r in ev.groupBy("eh_partition").count().collect()]
    assert all(0.05 <= s <= 0.12 for s in shares) and ev.count() == n


def test_seeded_draw_repeats(spark):
    tables = data_dir("sf0.01")
    a = event_jobs.random_partition(spark, tables, seed=11).collect()
    b = event_jobs.random_partition(spark, tables, seed=11).collect()
    assert sorted(a) == sorted(b)


def test_stored_event_set_keeps_its_draws(spark):
    out = event_jobs.materialize_events(spark, data_dir("sf0.01"))
    assert out.where(~F.col("same_draw")).count() == 0
    assert out.count() == spark.read.parquet(f"{data_dir('sf0.01')}/capture_records.parquet").count()


def test_sql_functions_agree_with_column_functions(spark):
    tables = data_dir("sf0.01")
    rows = event_jobs.sql_functions(spark, tables).collect()
    recs = _records("sf0.01")
    by_id = {(r["namespace"], r["eventhub"], r["partition_id"], r["SequenceNumber"]): r for r in recs}
    for row in rows:
        rec = by_id[(row.namespace, row.eventhub, row.partition_id, row.SequenceNumber)]
        key = dict(rec["SystemProperties"] or []).get("x-opt-partition-key")
        assert row.kp == (None if key is None else java_partition(key, 12))
        expected = capture_time(rec["EnqueuedTimeUtc"])
        assert (row.ts is None) == (expected is None)
        assert 0 <= row.rp < 12


def test_sample_size_and_membership(spark):
    tables = data_dir("sf0.1")
    kept = replay.sampled_replay(spark, tables).collect()
    recs = _records("sf0.1")
    n = sum(1 for r in recs if capture_time(r["EnqueuedTimeUtc"]) is not None)
    assert abs(len(kept) - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 3
    ids = Counter((r["namespace"], r["eventhub"], r["partition_id"], r["SequenceNumber"]) for r in recs)
    assert all(ids[(k.namespace, k.eventhub, k.partition_id, k.SequenceNumber)] for k in kept)


def test_distinct_device_estimates(spark):
    tables = data_dir("sf0.1")
    exact = defaultdict(set)
    for r in _records("sf0.1"):
        ts = capture_time(r["EnqueuedTimeUtc"])
        key = dict(r["SystemProperties"] or []).get("x-opt-partition-key")
        if ts is not None and key is not None:
            exact[ts.date()].add(key)
    got = {r.day: r.est_devices for r in sketches.approx_distinct_devices(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys) + 2


def test_body_size_quantiles(spark):
    tables = data_dir("sf0.1")
    sizes = defaultdict(list)
    for r in _records("sf0.1"):
        if r["Body"] is not None:
            sizes[r["eventhub"]].append(len(r["Body"]))
    for row in sketches.approx_body_size_quantiles(spark, tables).collect():
        values = sorted(sizes[row.eventhub])
        n = len(values)
        assert row.n_bodies == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_capture_replay_laws_and_slice_barrier(spark):
    tables = data_dir("sf0.01")
    rows = replay.capture_replay_of(spark, spark.read.parquet(f"{tables}/capture_records.parquet")).outcomes.collect()
    recs = [r for r in _records("sf0.01") if capture_time(r["EnqueuedTimeUtc"]) is not None]
    t0 = min(capture_time(r["EnqueuedTimeUtc"]) for r in recs)
    per_slice = Counter(int((capture_time(r["EnqueuedTimeUtc"]) - t0).total_seconds() // 86400) for r in recs)
    seen = Counter()
    for r in rows:
        assert 0 <= r.eh_partition < 12
        if r.error_class is None:
            seen[r.slice_idx] += r.n_events
            assert r.n_batches >= math.ceil(r.size_bytes / 262144) and r.n_events >= r.n_batches
    failed_slices = {r.slice_idx for r in rows if r.error_class is not None}
    for k, n in per_slice.items():
        if k not in failed_slices:
            assert seen[k] == n
    timed = replay.slice_ordered_publish(spark, tables).collect()
    by_slice = defaultdict(list)
    for r in timed:
        assert r.started_at <= r.finished_at
        by_slice[r.slice_idx].append(r)
    ks = sorted(by_slice)
    for a, b in zip(ks, ks[1:]):
        assert max(r.finished_at for r in by_slice[a]) <= min(r.started_at for r in by_slice[b])
