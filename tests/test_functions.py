"""Column functions on fixed vectors: key hash, routing, capture and ISO times."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rewind.functions import capture_time, iso_utc_time, java_string_hash, key_partition, random_partition, utc_date
from rewind.functions.routing import is_json_object, json_text, stable_partition
from rewind.functions.sql import register_functions

HASHES = [
    ("test", 3556498, 0, 10),
    ("random", -938285885, 1, 5),
    ("arandomid1", 1585492882, 0, 10),
    ("arandomid2", 1585492883, 1, 11),
    ("", 0, 0, 0),
    ("polygenelubricants", -2147483648, 0, 8),
    ("é", 233, 1, 5),
    ("\U0001F600", 1772899, 1, 7),
]


def test_java_hash_vectors(spark):
    df = spark.createDataFrame([(k,) for k, *_ in HASHES] + [(None,)], "k string")
    got = {
        r.k: (r.h, r.p2, r.p12)
        for r in df.select("k", java_string_hash("k").alias("h"), key_partition("k", 2).alias("p2"),
                           key_partition("k", 12).alias("p12")).collect()
    }
    for k, h, p2, p12 in HASHES:
        assert got[k] == (h, p2, p12)
    assert got[None] == (None, None, None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_capture_time_vectors(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = [
            ("1/12/2018 8:05:52 AM", 1515744352000),
            ("01/02/2018 08:05:52 PM", 1514923552000),
            ("1/12/2018 12:00:00 AM", 1515715200000),
            ("1/12/2018 12:00:00 PM", 1515758400000),
            ("3/11/2018 2:30:00 AM", 1520735400000),
            ("2/30/2018 8:05:52 AM", None),
            (" 3/7/2026 8:26:33 AM ", None),
            ("3/7/2026 1:26:33 pm", None),
            ("2026-03-04T14:00:10Z", None),
            ("3/7/2026 0:26:33 AM", None),
            ("3/7/2026 13:26:33 PM", None),
            (None, None),
        ]
        df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
        got = [r.ms for r in df.select(F.unix_millis(capture_time("v")).alias("ms")).collect()]
        assert got == [ms for _, ms in cases]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso_time_and_utc_date(spark):
    cases = [
        ("2026-03-04T14:05:09.123Z", 1772633109123),
        ("2026-03-04 14:05:09", 1772633109000),
        ("2026-03-04T14:05:09+00:00", 1772633109000),
        ("2026-02-30T14:05:09Z", None),
        ("junk", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r.ms for r in df.select(F.unix_millis(iso_utc_time("v")).alias("ms")).collect()]
    assert got == [ms for _, ms in cases]
    d = df.select(utc_date(iso_utc_time("v")).alias("d")).first().d
    assert d == dt.date(2026, 3, 4)


def test_random_partition_range_and_balance(spark):
    n = 24_000
    rows = spark.range(n).select(random_partition(12, seed=3).alias("p")).groupBy("p").count().collect()
    counts = {r.p: r["count"] for r in rows}
    assert set(counts) == set(range(12))
    for c in counts.values():
        assert abs(c - n / 12) <= 5 * (n / 12) ** 0.5 + 2


def test_sql_functions_in_select_where_group_by(spark):
    register_functions(spark, 12)
    spark.createDataFrame([("random", "1/12/2018 8:05:52 AM"), ("test", "bad")], "k string, t string").createOrReplaceTempView("kv")
    rows = spark.sql(
        "SELECT column_to_partition(k) AS p, ehcapture_timestamp(t) AS ts, random_partition() AS r FROM kv "
        "WHERE column_to_partition(k) >= 0"
    ).collect()
    assert sorted(r.p for r in rows) == [5, 10]
    assert all(0 <= r.r < 12 for r in rows)
    grouped = spark.sql("SELECT column_to_partition(k) AS p, count(*) AS c FROM kv GROUP BY column_to_partition(k)")
    assert grouped.count() == 2


def test_stable_routing_moves_keys_to_the_new_destination_only(spark):
    keys = spark.range(20_000).selectExpr("concat('dev-', id) key").union(spark.createDataFrame([("",), (None,)], "key string"))
    rows = keys.select("key", *[stable_partition("key", n).alias(f"p{n}") for n in (1, 12, 13, 14)]).collect()
    m = len(rows) - 1
    for n in (12, 13, 14):
        counts = Counter(r[f"p{n}"] for r in rows if r.key is not None)
        assert set(counts) == set(range(n)) and all(abs(c - m / n) <= 5 * (m / n) ** 0.5 + 3 for c in counts.values())
    assert all(r.p13 in (r.p12, 12) and r.p14 in (r.p13, 13) and r.p1 == 0 for r in rows if r.key is not None)
    assert [r for r in rows if r.key is None][0].p12 is None


def test_json_fields_keep_their_text_and_only_whole_objects_count(spark):
    cases = [
        ('{"id": 1.50}', "1.50", True), ('{"id":1e2,"x":{"id":7}}', "1e2", True), ('{"x":{"id":7.0},"id":-0.10}', "-0.10", True),
        ('{"id":"1.50 \\u00e9"}', "1.50 é", True), ('{"id":123456789012345678901}', "123456789012345678901", True),
        ('{"id":null}', None, True), ('{"a":1}', None, True), ("{}", None, True), ('{"id":1,"id":2}', "1", True),
        ('{"id":1} x', "1", False), ('{"id":1}]', "1", False), ('{"id":1},{"id":2}', "1", False), ('{"id":1', None, False),
        ("[1]", None, False), ("7", None, False), ("", None, False), (None, None, False),
    ]
    table = spark.createDataFrame([(k, text) for k, (text, *_) in enumerate(cases)], "k int, doc string")
    got = {r.k: r for r in table.select("k", json_text("doc", "$.id").alias("id"), is_json_object("doc").alias("whole")).collect()}
    assert [got[k].whole for k in range(len(cases))] == [whole for *_, whole in cases]
    assert [(c[0], got[k].id) for k, c in enumerate(cases) if c[2]] == [(c[0], c[1]) for c in cases if c[2]]
