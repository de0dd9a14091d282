"""Order-sensitive fingerprints against a plain-Python version, and how they react to edits."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

from rewind.llm.fingerprints import ENTRIES, K, PLACE_BITS, TUPLE, fingerprint, likeness, with_signature
from tests.llm.texts import edited, words

TEXTS = [None, "", " ", "one", "one two", "a b a b a b a b c", "同じ文字を書く text", *(" ".join(words(k, 40 * k * k, 60 * k)) for k in range(1, 6)), "\n".join(words(9, 700, 12)), "x " * 3000]


def hashed(*values: bytes | int, seed: int = 42) -> int:
    """Spark's xxhash64 of texts (as bytes) and 64-bit numbers."""
    for v in values:
        seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else (v & (1 << 64) - 1).to_bytes(8, "little"), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def expected(text):
    spaced = "".join(f" {c} " if "\u0e00" <= c <= "\u9fff" else c for c in text or "")
    found = [hashed(w.encode()) for w in re.split(r"\s+", spaced, flags=re.ASCII)]
    seen, marks = Counter(), []
    for place in range(len(found)):
        kmer = hashed(*found[place : place + K]) >> PLACE_BITS
        number = seen[kmer]
        seen[kmer] += 1
        marks.append((hashed(kmer, number.to_bytes(4, "little")) >> PLACE_BITS if number else kmer, place))
    marks.sort()
    out = []
    for start in range(-ENTRIES // 2, ENTRIES // 2):
        at = next((k for k, (h, _) in enumerate(marks) if h * ENTRIES >> 64 - PLACE_BITS >= start), 0)
        taken = sorted((place, h) for h, place in ((marks[at:] + marks[:at]) * TUPLE)[:TUPLE])
        out.append(hashed(*[h % (1 << 64 - PLACE_BITS) for _, h in taken]) & 65535)
    return out


def test_signatures_match_the_definition(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)]
    got = with_signature(spark.createDataFrame(rows, "doc_id long, text string, place string"))
    assert got.columns == ["doc_id", "text", "place", "signature"]
    assert {r.doc_id: r.signature for r in got.collect()} == {k: expected(t) for k, t in enumerate(TEXTS)}
    assert with_signature(spark.createDataFrame([], "text string")).collect() == []


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    base = words(3, 600)
    versions = [base, base, edited(base, 1, 6), edited(base, 2, 60), base[300:] + base[:300], words(4, 600)]
    table = with_signature(spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(versions)], "k int, text string"))
    first = table.where("k = 0").selectExpr("signature original")
    near = {r.k: r for r in table.join(first).select("k", likeness(table.signature, first.original).alias("near"), fingerprint(table.signature).alias("mark")).collect()}
    assert near[1].near == 1 and near[1].mark == near[0].mark and len(near[0].mark) == 4 * ENTRIES
    assert 1 > near[2].near > near[3].near > near[5].near == 0
    assert near[4].near < near[2].near  # all its words are there, but half of them moved
