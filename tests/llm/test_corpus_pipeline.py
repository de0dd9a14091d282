"""Stages of the corpus pipeline one after the other."""

from __future__ import annotations

from corpus_pipeline import near_duplicate_documents, repeated_passages
from tests.llm.texts import edited, words


def test_one_row_of_each_group_keeps_its_whole_text(spark):
    a, b, c, d, e = (" ".join(words(k, 120)) for k in range(5))
    near_a, near_d = (" ".join(edited(words(k, 120), 1, 2)) for k in (0, 3))
    rows = [(1, a), (1, a), (2, near_a), (3, b), (None, b), (None, b), (None, c), (None, c), (4, d), (5, near_d), (5, e), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "s", {"k": 1}) for i, t in rows], "doc_id long, text string, row_key string, c0 map<string, int>")
    kept = repeated_passages(spark, near_duplicate_documents(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert kept.where("row_key = 's' and c0['k'] = 1").count() == kept.count()
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(1, a), (3, b), (None, c), (4, d), (5, e), (6, None), (7, "")], key=str)
