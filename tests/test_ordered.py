"""Sweeps in time order against plain loops, with frequent keys that span several tasks."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from rewind.operators.ordered import in_order, last_before, total_before


@pytest.fixture()
def many_parts(spark):
    """Keep small tables in as many parts as there are shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield spark
    spark.conf.unset(name)


def test_last_value_is_carried_over_task_borders(many_parts):
    r = random.Random(4)
    keys = ["hot"] * 60 + ["a", "b", "late", None]
    values = [(k, r.choice(keys), r.randrange(3000), r.randrange(3)) for k in range(900)] + [(901, "hot", None, 1), (902, "quiet", 5, 0)]
    values = [v for v in values if v[1] != "late" or v[2] > 2500]
    targets = [(k, r.choice(keys), r.randrange(4000)) for k in range(1500)]
    targets += [(2000 + k, "quiet", 10 + k) for k in range(2500)]  # one value serves whole tasks that hold no value
    targets += [(9000, "none", 1), (9001, "hot", None), (9001, "hot", 7), (9001, "hot", 7)]
    value_table = many_parts.createDataFrame(values, "v long, device string, ts long, tie int").repartition(7)
    target_table = many_parts.createDataFrame(targets, "t long, device string, ts long").repartition(5)
    by_key = {}
    for v, key, ts, tie in values:
        if key is not None and ts is not None:
            by_key.setdefault(key, []).append((ts, tie, v))
    expected = []
    for t, key, ts in targets:
        own = sorted(by_key.get(key, []))
        at = bisect_right(own, (ts, 9)) if ts is not None else 0
        expected.append((t, key, ts, own[at - 1][2] if at else None))
    found = last_before(target_table, value_table, "device", "ts", ("tie", "v"))
    assert found.columns == ["t", "device", "ts", "found"]
    got = [(x.t, x.device, x.ts, x.found and x.found.v) for x in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    spread = in_order(target_table.where("device = 'quiet'"), "device", "ts").select("part").distinct().count()
    assert spread > 3
    assert last_before(target_table, value_table.limit(0), "device", "ts").where("found is not null").count() == 0
    assert last_before(target_table.limit(0), value_table, "device", "ts").collect() == []


def test_totals_before_each_time(many_parts):
    sizes = {k * 3: k % 11 for k in range(500)}
    got = total_before(many_parts.createDataFrame(list(sizes.items()), "ts long, size long").repartition(4), "ts", "size")
    assert {r.ts: r.before for r in got.collect()} == {t: sum(s for u, s in sizes.items() if u < t) for t in sizes}
    assert total_before(got.select("ts", "size").where(F.lit(False)), "ts", "size").collect() == []
