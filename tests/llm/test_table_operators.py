"""Near vectors, url rules and licences against brute force on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rewind.llm.licenses import license_scan, license_texts
from rewind.llm import near_vectors as near_vectors_module
from rewind.llm.near_vectors import near_vectors, recall, unit
from rewind.llm.url_rules import judge_urls


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [(k, (base[k % 40] + rng.normal(size=16) * 0.12).tolist(), k % 3) for k in range(400)]
    rows += [(400 + k, base[0].tolist(), 0) for k in range(20)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    odd = [(500 + k, v, 0) for k, v in enumerate(bad)] + [(510, base[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x, label = unit([r[1] for r in rows]), np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    found = near_vectors(table)
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(rows + odd)
    links = np.array([got[r[0]].n_links for r in rows])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.95 * (near.sum() - len(rows))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)
    assert recall(table.where("vec_id < 500"), found) >= 0.9
    assert near_vectors(table.limit(0)).collect() == []


def test_text_labels_vectors_of_mixed_length_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.1], "a"), (3, [1.0, 0.0, 0.0], "a"), (4, [3.0, 0.0, 0.1], "a"), (5, [1.0, 0.0], "b"), (6, [1.0], None)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<float>, label string, node int, shard string")
    found = near_vectors(table)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]
    assert recall(table.withColumn("vec_id", F.col("vec_id") * 100), found.withColumn("vec_id", F.col("vec_id") * 100)) == 1


def test_no_link_is_lost_in_a_group_with_many_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "SHARD_ROWS", 20)
    monkeypatch.setattr(near_vectors_module, "QUERIES", 300)
    rng = np.random.default_rng(5)
    x = unit(np.concatenate((unit(rng.normal(size=(1, 64))) + rng.normal(size=(1200, 64)) * 0.033, rng.normal(size=(200, 64)))))
    near = x @ x.T >= 0.93
    assert 0.2 < near[:1200, :1200].mean() < 0.99
    found = near_vectors(spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((near.sum(1) - 1).tolist()))
    assert {r.component_id for r in found if r.n_links} == {0}


def test_urls_match_a_scan_of_all_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/a", "block"), ("net", "/a/b", "allow"), ("net", "/a/b/c", "block")]
    hosts, paths = ["example.com", "www.example.com", "xexample.com", "a.net", "net", "org", "WWW.Example.COM"], ["", "/", "/en/", "/en/x?q=/a", "/a", "/a/b/", "/a/b/c/d#x", "/ab", "/é"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "x://", "http://a.net/a\n/b", "http://a.net/a"]

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, path = (rest.split("/", 1)[0].lower(), "/" + rest.split("/", 1)[1]) if "/" in rest else (rest.lower(), "")
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert {r[0]: tuple(r[1:]) for r in judge_urls(pages, table).collect()} == {k: judged(u) for k, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), table).collect() == []


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License.", "MIT", None),
        ("a/x.txt", "text without a notice", "MIT", "a"),
        ("a/b/c/y.txt", None, "MIT", "a"),
        ("a/b/z.txt", "first line\nLicensed under the Apache License, Version 2.0.\nlast", "Apache-2.0", None),
        ("d/COPYING.md", "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0", None),
        ("d/e/LICENSE", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
        ("d/e/f.txt", "", "CC-BY-NC-4.0", "d/e"),
        ("dd/f.txt", "the license of this is unknown", None, None),
        (None, "x", None, None),
    ]
    files = spark.createDataFrame([(p, t, 1) for p, t, *_ in rows], "path string, text string, folder int")
    got = {r.path: (r.license, r.found_in) for r in license_scan(files).collect()}
    assert got == {p: (name, found) for p, _, name, found in rows}
    assert license_scan(files.limit(0)).collect() == []


def test_common_words_beside_a_notice_do_not_hide_it(spark):
    rows = [("a.txt", "Released under the MIT License. was"), ("b.txt", "was for Licensed under the Apache License, Version 2.0. was for")]
    rows += [(f"{k}.txt", f"it was for the {k}th time") for k in range(400)]
    got = {r.path: r.license for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: name for p, name in got.items() if name} == {"a.txt": "MIT", "b.txt": "Apache-2.0"}


def test_wrapped_and_embedded_notices_and_full_texts(spark):
    texts = dict(license_texts())
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    rows = [
        ("a/gpl.py", gpl, "GPL-3.0"),
        ("a/gpl2.py", gpl.replace("version 3", "version 2"), "GPL-2.0"),
        ("a/bsd.c", bsd, "BSD-3-Clause"),
        ("a/mit.txt", " ".join(texts["MIT"].split("\n\n")[1].split()), "MIT"),
        ("a/line.txt", "Copyright 2021 Jane Roe and contributors. Released under the MIT License.", "MIT"),
        ("a/none.txt", "This program is free and was published by a foundation", None),
        *((f"{name}/LICENSE", text.split("END OF TERMS AND CONDITIONS")[0].split("Exhibit A - ")[0], name) for name, text in texts.items()),
    ]
    rows += [(f"b/{k}.txt", f"the plain text {k} of a file", None) for k in range(300)]
    got = {r.path: r.license for r in license_scan(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {p: name for p, _, name in rows}


def test_blocks_of_pivots_give_the_same_shards_as_all_pivots_at_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(k, k % 2, rng.normal(size=8).tolist()) for k in range(300)] + [(300, 9, [1.0] * 8)]
    nodes = spark.createDataFrame(rows, "node long, label long, embedding array<double>")
    monkeypatch.setattr(near_vectors_module, "SHARD_ROWS", 20)

    def shards():
        return sorted((r["node"], r["shard"]) for r in near_vectors_module.sharded(nodes).collect())

    whole = shards()
    assert len(whole) > 2 * len(rows)
    monkeypatch.setattr(near_vectors_module, "BLOCK_VALUES", 24)
    assert shards() == whole
