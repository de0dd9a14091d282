"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rewind.llm import collocations as module
from rewind.llm.collocations import collocations
from tests.llm.texts import words


def expected(rows, least, keep):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            own = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(own)
            counts[lang].update(" ".join(own[i : i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    out = []
    for lang, n in totals.items():
        f = {p: a for p, a in counts[lang].items() if a >= least}
        scored = []
        for p, a in f.items():
            own = p.split(" ")
            inside = any(f" {p} " in f" {q} " and q != p and b >= a for q, b in f.items())
            if len(own) > 1 and not inside:
                cuts = [(f[" ".join(own[:k])], f[" ".join(own[k:])], k) for k in range(1, len(own))]
                score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
                scored.append((-score, -a, p.encode(), left, right))
        out += [(lang, rank + 1, p.decode(), -a, x, y, n, -s) for rank, (s, a, p, x, y) in enumerate(sorted(scored)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("sample", [1 / 4, 0.0])
def test_same_phrases_as_a_plain_count(spark, monkeypatch, sample):
    monkeypatch.setattr(module, "SAMPLE", sample)  # without a sample, every longer phrase is found by further passes
    rows = [(["en", "fr", None][k % 3], " ".join(words(k, 120, 9)).replace("w3", "W3,").replace("w5", "é\t") + ["", ".", "\n"][k % 3]) for k in range(60)]
    rows += [("en", "Same line again and again! ")] * 12 + [("de", "zu kurz"), ("fr", None), (None, ""), ("", "x x x x x x x x x"), ("en", "a " * 400)]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(5)
    for least, keep in ((6, 40), (2, 9999)):
        got = sorted(map(tuple, collocations(table, least=least, keep=keep).collect()))
        assert got == expected(rows, least, keep)


def test_phrases_marked_by_chance_are_counted():
    block = module._Block("en", [b"a b c d"] * 3)
    hashes = {text: h for k, first, found, _ in module._phrases(block, 4, module._everything) for text, h in zip(block.texts(first, k).to_pylist(), found)}

    def among(phrases):
        return lambda length, found: np.isin(found, [hashes[p] for p in phrases])

    def count(*sets):
        return {p: n for k, first, _, counts in module._phrases(block, 4, *map(among, sets)) for p, n in zip(block.texts(first, k).to_pylist(), counts)}

    marked = ["b", "c", "d", "b c", "c d", "b c d", "a b"]  # "a b" shares its bit with another phrase
    first_pass = count(marked)
    assert "a b" not in first_pass
    assert count(first_pass, marked) == dict.fromkeys(hashes, 3)


def test_scores_past_64_bits_and_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    big = 3 * 10**12
    got = spark.createDataFrame([(big, big * 7, big, big + 1)], "a long, total long, l long, r long").select(module.score().alias("s")).first()
    assert got.s == 1000 * big * big * 7 // (big * (big + 1))
