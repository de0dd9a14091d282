"""The keyed replay plan against a plain-Python walk over the same capture records."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rewind.plans import keyed
from tests.brute import capture_time, java_partition, next_fit
from tests.conftest import data_dir

LIMIT = 262_144
DAY_MS = 86_400_000


def _brute(tables_dir, n=12):
    rows = pq.read_table(f"{tables_dir}/capture_records.parquet").to_pylist()
    events = []
    for r in rows:
        ts = capture_time(r["EnqueuedTimeUtc"])
        if ts is None:
            continue
        props = dict(r["SystemProperties"] or [])
        key = props.get("x-opt-partition-key") or ""
        ms = int(ts.timestamp() * 1000)
        events.append((ms, r["namespace"], r["eventhub"], r["partition_id"], r["SequenceNumber"], key, r["Body"]))
    t0 = min(e[0] for e in events)
    groups = defaultdict(list)
    for e in events:
        groups[((e[0] - t0) // DAY_MS, java_partition(e[5], n))].append(e)
    stats = {}
    for g, evs in groups.items():
        evs.sort(key=lambda e: e[:5])
        bodies = [e[6] for e in evs]
        failed = any(b is None or len(b) > LIMIT for b in bodies)
        batches = None if failed else next_fit([len(b) for b in bodies], LIMIT)
        stats[g] = (len(evs), sum(len(b) for b in bodies if b is not None), None if failed else batches[-1] + 1, failed, evs, batches)
    return stats


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_slice_stats_and_batches(spark, sf):
    tables = data_dir(sf)
    expected = _brute(tables)
    got = {(r.slice_idx, r.eh_partition): r for r in keyed.slice_stats(spark, tables).collect()}
    assert set(got) == set(expected)
    for g, (n, size, nb, failed, _evs, _b) in expected.items():
        r = got[g]
        assert (r.n_events, r.size_bytes, r.n_batches) == (n, size, nb), g

    packed = keyed.pack_batches(spark, tables).collect()
    by_group = defaultdict(list)
    for r in packed:
        by_group[(r.slice_idx, r.eh_partition)].append(r)
    for g, (_n, _s, _nb, failed, evs, batches) in expected.items():
        rows = sorted(by_group[g], key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(len(evs)))
        assert [(r.namespace, r.eventhub, r.partition_id, r.SequenceNumber) for r in rows] == [e[1:5] for e in evs]
        if failed:
            assert all(r.batch_idx is None and r.group_failed for r in rows)
        else:
            assert [r.batch_idx for r in rows] == batches


def test_partition_summary_totals(spark):
    tables = data_dir("sf0.01")
    expected = _brute(tables)
    per = defaultdict(lambda: [0, 0, 0, 0])
    for (s, p), (n, size, nb, failed, _e, _b) in expected.items():
        if failed:
            per[p][3] += 1
        else:
            per[p][0] += n
            per[p][1] += nb
            per[p][2] += size
    got = {r.eh_partition: r for r in keyed.partition_summary(spark, tables).collect()}
    assert set(got) == set(per)
    for p, (n, nb, size, nf) in per.items():
        r = got[p]
        assert (r.n_events, r.n_batches, r.size_bytes, r.n_failed_groups) == (n, nb, size, nf)
    assert sorted(r.ord for r in got.values()) == list(range(1, len(per) + 1))
