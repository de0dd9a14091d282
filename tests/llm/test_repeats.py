"""Repeated passages against a brute-force version that counts every passage."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import Counter

import pyarrow as pa

from rewind.llm import repeats as module
from rewind.llm.repeats import repeats, without_repeats
from tests.llm.texts import edited, words

LENGTH = 200


def expected(rows):
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[k : k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1))
    out = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = [False] * len(t)
        for k in range(len(t) - LENGTH + 1):
            if starts[t[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_same_bytes_as_brute_force(spark):
    passage, line = " ".join(words(1, 90)), "aé|" * 90
    rows = [(k, " ".join(words(50 + k, 30 + 17 * k)) + passage[k * 7 : 420 - k * 11] + line[: 40 * k]) for k in range(14)]
    base = words(2, 300)
    rows += [(100 + k, " ".join(edited(base, k, 3 * k))) for k in range(6)]
    rows += [(200, "x" * 450), (201, "y" * 200), (202, "y" * 199), (203, None), (204, ""), (205, passage), (205, passage), (None, "ab" * 150)]
    rows += [(300 + k, passage[:199] + str(k)) for k in range(3)] + [(310, passage[100:300] + "\n" + passage[100:300])]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, doc int")
    got = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in repeats(df).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_cut_texts_keep_rows_and_columns(spark):
    text = " ".join(words(3, 80))
    df = spark.createDataFrame([(1, "head " + text, "a"), (2, text + " tail", None), (3, None, "c"), (4, "short", "found")], "doc_id long, text string, found string")
    got = without_repeats(df)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == [(1, "head ", "a"), (2, " tail", None), (3, None, "c"), (4, "short", "found")]


def test_many_equal_rows_and_columns_that_cannot_be_hashed(spark):
    text = " ".join(words(4, 1500))
    rows = spark.range(5000).selectExpr("1L doc_id", f"'{text}' text", "map('a', 1) extra")
    other = spark.createDataFrame([(2, text[50:400] + "!", {"b": 2})], "doc_id long, text string, extra map<string, int>")
    got = without_repeats(rows.union(other)).groupBy("doc_id", "text").count().collect()
    assert sorted(map(tuple, got)) == [(1, "", 5000), (2, "!", 1)]


def test_empty_table(spark):
    assert repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_large_batch_of_texts_is_sampled_in_little_memory():
    texts = pa.array([" ".join(words(k, 60, 999)) * 20 for k in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), texts], ["doc", "text"])
    tracemalloc.start()
    for _ in module._sampled(200)([batch]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20
