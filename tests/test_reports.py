"""Reports checked against exact, plain-Python computations on the same tables."""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from rewind.operators.batching import next_fit
from rewind.plans import delivery, routing_reports, sketches
from tests.brute import capture_time
from tests.conftest import data_dir


def _keys(tables, timed_only):
    rows = pq.read_table(f"{tables}/capture_records.parquet").to_pylist()
    out = []
    for r in rows:
        if timed_only and capture_time(r["EnqueuedTimeUtc"]) is None:
            continue
        out.append(dict(r["SystemProperties"] or []).get("x-opt-partition-key"))
    return out


def test_balanced_key_assignment_is_greedy_lpt(spark):
    tables = data_dir("sf0.01")
    weights = Counter(k if k is not None else "" for k in _keys(tables, True))
    order = sorted(weights.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    heap = [(0, d) for d in range(12)]
    expected = {}
    for key, w in order:
        load, d = heapq.heappop(heap)
        heapq.heappush(heap, (load + w, d))
        expected[key] = (w, d, load + w)
    got = {r.key: (r.weight, r.eh_partition, r.load_after) for r in routing_reports.balanced_key_assignment(spark, tables).collect()}
    assert got == expected


def test_approx_hot_keys_bounds(spark):
    tables = data_dir("sf0.01")
    keys = _keys(tables, False)
    n = len(keys)
    true = Counter(k for k in keys if k is not None)
    got = {r.key: r.est_events for r in sketches.approx_hot_keys(spark, tables).collect()}
    for k, c in true.items():
        if c >= 0.02 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.005 * n


def test_publish_time_model_matches_numpy(spark):
    tables = data_dir("sf0.1")
    rows = [r for r in delivery.delivery_log(spark, tables).collect() if r.stats is not None]
    x = np.array([[1.0, r.stats.numberOfBatches, r.stats.sizeInBytes / 1e6, r.stats.numberOfEvents] for r in rows])
    y = np.array([r.stats.processingTimeInNanos / 1e9 for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r.coef for r in delivery.publish_time_model(spark, tables).collect()}
    for term, b in zip(("intercept", "batches", "megabytes", "events"), beta):
        assert abs(got[term] - b) <= 1e-6 * max(1.0, abs(b))
    assert abs(got["r2"] - r2) < 1e-6


def test_hot_group_is_planned_by_several_tasks(spark):
    # Made-up skew: one group holds 90% of the rows.
    rows = [(0, i, 10) for i in range(9000)] + [(g, i, 10) for g in range(1, 11) for i in range(100)]
    df = spark.createDataFrame(rows, "g int, i int, size long").repartition(8)
    # Tiny test data would otherwise be coalesced into one task by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        res = next_fit(df, ["g"], ["i"], "size", 100, per_event=False, chunk_rows=500)
        tasks = res.sorted_events.where("g = 0").select("_nf_pid").distinct().count()
        got = {r.g: r.n_batches for r in res.groups.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
    assert got[0] == 900 and all(got[g] == 10 for g in range(1, 11))
