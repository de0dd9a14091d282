"""Near-duplicate groups against a brute-force version over all pairs."""

from __future__ import annotations

import re

from rewind.llm.near_duplicates import near_duplicates
from tests.llm.texts import edited, words

SCHEMA = "doc_id long, text string, set_id string, band int, root double"


def shingles(text, size=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for g, (i, _) in zip(group, rows, strict=True):
        first[g] = min(first.get(g, i), i)
    return sorted((i, len(s), first[g], i == first[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def run(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in rows], SCHEMA)
    return sorted(tuple(r) for r in near_duplicates(df).collect())


def test_same_groups_as_all_pairs(spark):
    rows, i = [], 100
    for group in range(12):
        base = words(group, 60 + 20 * group)
        for copy in range(group + 1):
            rows.append((i := i - 1, " ".join(edited(base, copy, copy % 4))))
    passage = words(77, 80)
    rows += [(200 + k, " ".join(words(300 + k, 60) + passage)) for k in range(20)]
    assert run(spark, rows) == expected(rows)


def test_copies_of_one_text_connect_through_it(spark):
    base = words(5, 120)
    rows = [(k, " ".join(edited(base, k, 3 if k != 30 else 0))) for k in range(60)]
    assert run(spark, rows) == expected(rows)


def test_copies_around_the_threshold_in_large_buckets(spark):
    base = words(9, 150)
    rows = [(k, " ".join(edited(base, k, 2 + k % 9))) for k in range(90)]
    wanted = expected(rows)
    assert 1 < sum(kept for *_, kept in wanted) < 90
    assert run(spark, rows) == wanted


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one  TWO\n"), (6, "one"), (7, "a b c d e f"),
        (8, "É b c d e"), (9, "é b c d e"), (10, "a b c d e f " * 3000), (11, "a b c d e f " * 3001),
        (12, "x y"), (13, "x y"), (14, "x\x1cy"),
    ]
    assert run(spark, rows) == expected(rows)


def test_empty_table_and_null_or_repeated_ids(spark):
    assert run(spark, []) == []
    df = spark.createDataFrame([(None, "p q r"), (3, "p q r"), (3, "p q r"), (3, "s t"), (None, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True), (3, 1, 3, True), (None, 1, None, True)], key=str)
