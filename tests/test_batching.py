"""Next-fit batching: the parallel plan must equal the plain sequential walk."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rewind.operators.batching import (
    label_chunk,
    leave_chunk,
    next_fit,
    next_fit_sequential,
    summarize_chunk,
)


@pytest.mark.parametrize(
    "sizes, expected",
    [([5, 5, 1], [0, 0, 1]), ([6, 6, 6], [0, 1, 2]), ([6, 6, 4], [0, 1, 1]), ([0, 0, 10, 0], [0, 0, 0, 0])],
)
def test_sequential_cases(sizes, expected):
    assert next_fit_sequential(sizes, 10) == expected


def _chunked(sizes, limit, cuts):
    """Label sizes chunk by chunk through the summaries, as the Spark plan does."""
    bounds = [0] + sorted(set(cuts)) + [len(sizes)]
    pieces = [np.array(sizes[a:b], dtype=np.int64) for a, b in zip(bounds, bounds[1:]) if b > a]
    used, nb, out = None, 0, []
    for piece in pieces:
        out.extend(label_chunk(piece, limit, -1 if used is None else used, nb).tolist())
        s = summarize_chunk(piece, limit)
        opened, used = leave_chunk(s["total"], s["op"], s["on"], s["ou"], used, limit)
        nb += opened
    return out, nb


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=10), min_size=1, max_size=60),
    st.lists(st.integers(min_value=1, max_value=59), max_size=8),
)
def test_chunked_equals_sequential(sizes, cuts):
    expected = next_fit_sequential(sizes, 10)
    got, nb = _chunked(sizes, 10, [c for c in cuts if c < len(sizes)])
    assert got == expected
    assert nb == expected[-1] + 1


def test_summary_shrinks_as_a_chunk_grows():
    sizes = np.random.default_rng(3).integers(1, 40, 200_000)
    lengths = [len(summarize_chunk(sizes[:n], 20_000)["op"]) for n in (2_000, 20_000, 200_000)]
    assert lengths[0] > 2 * lengths[1] > 4 * lengths[2]


@pytest.mark.parametrize("broadcast_chunks", [500_000, 0])
def test_spark_next_fit_matches_sequential_walk(spark, broadcast_chunks):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = rng.choice([1, 3, 40, 300])
        for i in range(n):
            size = rng.choice([0, 1, 2, 3, 5, 8, 13, 30, 64])
            rows.append((g // 2, g % 2, i, rng.random(), size))
    # One failing group: a message larger than the limit, and one with a null size.
    rows.append((9, 0, 0, 0.5, 65))
    rows.append((9, 0, 1, 0.6, 3))
    rows.append((9, 1, 0, 0.5, None))
    df = spark.createDataFrame(rows, "g1 int, g2 int, i int, r double, size long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        res = next_fit(df, ["g1", "g2"], ["i"], "size", 64, carry_cols=["r"], chunk_rows=7,
                       max_broadcast_chunks=broadcast_chunks)
        got = res.events.orderBy("g1", "g2", "pos").collect()
        groups = {(r.g1, r.g2): r for r in res.groups.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_group = {}
    for r in rows:
        by_group.setdefault((r[0], r[1]), []).append(r)
    for key, members in by_group.items():
        members.sort(key=lambda r: r[2])
        sizes = [m[4] for m in members]
        out = [r for r in got if (r.g1, r.g2) == key]
        assert [r.pos for r in out] == list(range(len(members)))
        assert [r.i for r in out] == [m[2] for m in members]
        if any(s is None or s > 64 for s in sizes):
            assert groups[key].failed and groups[key].n_batches is None
            assert all(r.batch_idx is None and r.group_failed for r in out)
        else:
            expected = next_fit_sequential(sizes, 64)
            assert [r.batch_idx for r in out] == expected
            assert groups[key].n_batches == expected[-1] + 1
            assert not groups[key].failed


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40),
    st.lists(st.integers(min_value=1, max_value=39), max_size=6),
)
def test_runs_are_rebuilt_across_batch_edges(keys, cuts):
    import pandas as pd

    from rewind.operators.batching import _iter_chunks

    keys = sorted(keys)
    frame = pd.DataFrame({"k": keys, "i": range(len(keys))})
    bounds = [0] + sorted({c for c in cuts if c < len(keys)}) + [len(keys)]
    batches = [frame.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    runs = list(_iter_chunks(iter(batches), ["k"]))
    assert [r["k"].iloc[0] for r in runs] == sorted(set(keys))
    assert [list(r["i"]) for r in runs] == [list(frame.index[frame.k == k]) for k in sorted(set(keys))]
