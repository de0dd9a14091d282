"""Contamination, quality, language, tokens and page text on small made-up tables."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from rewind.llm.additive_model import fit
from rewind.llm.contamination import contained_items, without_items
from rewind.llm.html_text import extract_text, visible_text
from rewind.llm.language import identify, learn, stretch_likelihoods, words_of
from rewind.llm.pieces import SPACE, by_length, loaded, read_model
from rewind.llm.quality import keep_good, measure, score_measured, train
from rewind.llm.tokenization import decode, encode
from tests.llm.test_near_duplicates import shingles
from tests.llm.texts import edited, words

ODD = [None, "", " \n\t", "a", "é ü 日本 🎉", "x" * 5000, "word " * 30_000, "  two  spaces ", "tab\tand\r\nline"]


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "s", 0.5) for k, t in enumerate(texts)], "doc_id long, text string, source string, score double")


def test_contained_items_match_brute_force(spark):
    items = [" ".join(words(k, 8 + 9 * k)) for k in range(6)] + ["short item", "Word", "", None]
    texts = [" ".join(words(90 + k, 300) + edited(words(k % 6, 8 + 9 * (k % 6)), k, k // 6) + words(70 + k, 300)) for k in range(24)]
    texts += [*ODD, "short item", "a short item"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    want = {
        (d, i, len(b), len(a & b))
        for i, item in enumerate(items) for size in [min(5, len((item or "").split()))] for b in [shingles(item, size)]
        for d, a in enumerate(shingles(t, size) for t in texts) if b and 100 * len(a & b) >= 75 * len(b)
    }
    got = contained_items(docs(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id, r.n_item_shingles, r.n_shared) for r in got} == want
    kept = without_items(docs(spark, texts), table)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, *_ in want}
    assert kept.columns == docs(spark, []).columns
    assert contained_items(docs(spark, texts), table.limit(0)).count() == contained_items(docs(spark, []), table).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_quality_scores_separate_unseen_texts(spark):
    good = [". ".join(" ".join(words(10 * k + s, 9)) for s in range(8)) + "." for k in range(80)]
    bad = [" ".join(f"{w}$$$" for w in words(900 + k, 60)) for k in range(80)]
    table = docs(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(160) if k % 4] + [(None, 1), (5, None)], "doc_id long, label int")
    model = train(measure(table), labels)
    scores = {r.doc_id: r.score for r in score_measured(measure(table), model).collect()}
    assert len(scores) == 160 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.5) == (k < 80) for k in range(0, 160, 4))
    assert {r.doc_id for r in keep_good(table, model, 0.5).collect()} == {k for k, s in scores.items() if s >= 0.5}
    assert score_measured(measure(table.limit(0)), train(measure(table.limit(0)), labels)).count() == 0


def test_language_of_unseen_texts(spark):
    parts = {"en": ["the", "ing", "wh", "ou"], "fr": ["eau", "que", "ment", "é"], "de": ["sch", "ung", "keit", "ü"]}
    rng = np.random.default_rng(1)
    text = {lang: [" ".join("".join(rng.choice(p, 3)) for _ in range(40)) for _ in range(30)] for lang, p in parts.items()}
    known = [(k, t, lang) for lang, ts in text.items() for k, t in enumerate(ts[:20])] + [(1, None, "en"), (2, "x", None), (3, "", "fr")]
    model = learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(lang, t) for lang, ts in text.items() for t in ts[20:]]
    odd = [*ODD, "123 !?", "½", "²³ 12", "_", "▁▁"]
    got = {r.doc_id: r for r in identify(docs(spark, [t for _, t in new] + odd), model).collect()}
    assert [got[k].lang_pred for k in range(len(new))] == [lang for lang, _ in new]
    for k, t in enumerate(odd, len(new)):
        lettered = bool(t and any(c.isalpha() for c in t))
        assert (got[k].lang_pred != "und") == lettered and 0 <= got[k].score <= 1
    nothing = learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify(docs(spark, ODD), nothing).collect()} == {"und"}


def test_words_without_spaces_score_as_if_uncut():
    pieces = loaded(read_model(None))
    p = np.random.default_rng(2).dirichlet(np.ones(len(pieces.text)), 1).T
    chance = {pieces.text[k]: Fraction(p[k, 0]) for k in pieces.ids}
    for word in ("donaudampfschifffahrtsgesellschaftskapitänskajütenschlüssel", "我们今天在北京大学学习语言和文学历史" * 3):
        parts = words_of(word)
        assert len(parts) > 1 and [w.startswith(SPACE) for w in parts] == [True] + [False] * (len(parts) - 1)
        got = sum(stretch_likelihoods(pieces, codes, p).sum() for _, codes in by_length(parts))
        marked, ways = SPACE + word, [Fraction(1)]
        for end in range(1, len(marked) + 1):
            known = sum(ways[start] * chance.get(marked[start:end], 0) for start in range(max(0, end - pieces.longest), end))
            ways.append(ways[-1] / 10_000_000 + known)
        exact = math.log(ways[-1].numerator) - math.log(ways[-1].denominator)
        assert abs(got - exact) < 0.01 * abs(exact)


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    texts = [*ODD, "The tokenizer's own library, exactly: 12.5%!", "\n\n  indented\n", "b" * 60 + " c", "\n" + "ab" * 40]
    library = loaded(read_model(None)).processor
    rows = decode(encode(docs(spark, texts))).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [None if t is None else library.encode(t) for t in texts]
    assert [r.decoded for r in rows] == texts
    assert encode(docs(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, None), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>One<p>Two<br>three", "One\n\nTwo\nthree"),
        ("<ol><li>a<li>b<ul><li>c</ul></ol>d", "1. a\n2. b\n  - c\n\nd"),
        ("<table><tr><th>Name<th>N<tr><td>long cell<td>1</table>", "Name       N\nlong cell  1"),
        ("<title>t</title><script>if (a<b) x</script><div hidden>h</div><p style='display: none'>n</p>seen", "seen"),
        ("<pre>a\n  b</pre>", "a\n  b"), ("</p></td><td>cell", "cell"), ("<b>x</b>y <i> z</i>", "xy z"), ("<div>" * 100_000 + "deep", "deep"),
        ("z<pre>\n\n  a</pre>b<pre>\r\nc", "z\n\n\n  a\n\nb\n\nc"), ("<p><i>x</i><pre><b>\n</b>y", "x\n\n\ny"),
        ("Size<select><option>S<option selected>M<option>L</select>now", "Size M now"), ("<select><optgroup label=g><option>S<option>M</select>", "S"),
        ("<select multiple><option>S<option>M</select>", "S M"), ("<option>alone", "alone"), ("<select hidden><option>S</select>x", "x"),
        ("a<svg><title>t</title><defs><text>d</text></defs><path d='M0'/><text>one</text><text>two</text></svg>b", "a one two b"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
    ],
)
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_extracted_pages_keep_all_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "a"), (1, "a"), (None, None)]
