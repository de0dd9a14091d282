"""The parallel greedy assignment equals the sequential walk."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rewind.operators.assignment import block_outcome, greedy_assign, greedy_sequential, pair_at


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=7),
    st.integers(min_value=1, max_value=9),
    st.integers(min_value=1, max_value=40),
)
def test_block_closed_form(loads, w, m):
    loads = np.array(loads, dtype=np.int64)
    sim = loads.copy()
    dests = []
    for _ in range(m):
        d = int(np.lexsort((np.arange(len(sim)), sim))[0])
        dests.append((d, int(sim[d]) + w))
        sim[d] += w
    d, v = pair_at(loads, w, np.arange(m))
    assert list(zip(d.tolist(), (v + w).tolist())) == dests
    assert block_outcome(loads, w, m).tolist() == sim.tolist()


def test_spark_assignment_matches_walk(spark):
    # Made-up weights: a heavy key, many ties, and keys whose order decides ties.
    weights = [("hot", 500), ("a", 7), ("b", 7), ("c", 7)] + [(f"k{i:03d}", 1 + i % 4) for i in range(300)]
    df = spark.createDataFrame(weights, "key string, weight long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.key: (r.eh_partition, r.load_after) for r in greedy_assign(df, 12).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == greedy_sequential(weights, 12)
