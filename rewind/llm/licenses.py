"""Licences of files by notice, or by the licence file of the nearest folder above.

Lines of a file, and stretches of words that may run over several lines or stand inside one,
are compared with licence notices as sparse TF-IDF vectors; licence files are also compared
as a whole with full licence texts. Only lines and stretches that hold a term rare enough to
reach the wanted similarity are compared at all.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewind.llm.staging import stored

#: Public licence notices as they stand in file headers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
MIN_COSINE = 0.8
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
_TERM = "[^a-z0-9]+"


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts by name."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _words(text: str) -> list[str]:
    return [t for t in re.split(_TERM, text.lower()) if t]


def _all_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _TERM), "")


def _term_set(words: Column) -> Column:
    return F.array_sort(F.array_distinct(words))


def term_weights(files: DataFrame) -> tuple[DataFrame, float]:
    """Inverse document frequencies (term, weight) of all terms of the files, and that of a term in none."""
    total = files.count()
    counts = files.select(F.explode(F.array_distinct(_all_words(F.col("text")))).alias("term")).groupBy("term").count()
    return stored(counts.selectExpr("term", f"1 + ln({total + 1} / (count + 1)) weight"), "term-weights"), 1 + math.log(total + 1)


def _rare_terms(weights: dict[str, float], min_cosine: float) -> set[str]:
    """Terms of a notice of which a similar line holds at least one: the others together weigh too little."""
    norm, common = sum(w * w for w in weights.values()), 0.0
    rare = dict(sorted(weights.items(), key=lambda item: item[1]))
    for term, w in list(rare.items()):
        common += w * w
        if common >= min_cosine**2 * norm:
            break
        del rare[term]
    return set(rare)


def _stretches(words: Column, notices: list[list[str]], rare: list[set[str]]) -> Column:
    """Term sets of the stretches of words that lie as a notice does around one of its rare terms."""
    places: dict[str, set[tuple[int, int]]] = {}
    for notice, terms in zip(notices, rare, strict=True):
        for k, word in enumerate(notice):
            if word in terms:
                places.setdefault(word, set()).add((k, len(notice)))
    around = F.create_map(*(c for word, at in places.items() for c in (F.lit(word), F.array(*(F.struct(F.lit(k).alias("before"), F.lit(n).alias("n")) for k, n in sorted(at))))))
    found = F.filter(F.transform(words, lambda w, k: F.struct(w.alias("word"), k.alias("at"))), lambda w: w["word"].isin(*places))

    def stretch(at: Column, place: Column) -> Column:
        return _term_set(F.slice(words, F.greatest(at - place["before"], F.lit(0)) + 1, place["n"]))

    return F.flatten(F.transform(found, lambda w: F.transform(around[w["word"]], lambda place: stretch(w["at"], place))))


def license_scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_cosine: float = MIN_COSINE, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Find the licence of every file: rows (path, license, similarity, found_in).

    A file's own notice is the one with the largest cosine, at least ``min_cosine``, to any
    of its lines or stretches of as many words (on ties the alphabetically last name). For a
    licence file, full licence texts count like notices, compared with the whole file. A file without one takes the licence
    of the nearest folder on its path, its own included, that has a licence file with a
    notice; ``found_in`` names that folder, and similarity is the licence file's. Otherwise
    license is null. All rows stay; null paths inherit nothing, null texts hold no notice.
    Terms weigh by their
    frequency over all files; only the weights of the notices' and licences' terms reach the driver.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    wordings = [(name, _words(text)) for name, text in [*notices, *license_texts()]]
    weights, unseen = term_weights(files)
    vocabulary = {t for _, words in wordings for t in words}
    known = {r["term"]: r["weight"] for r in weights.where(F.col("term").isin(*vocabulary)).collect()}
    of = [{t: known.get(t, unseen) for t in words} for _, words in wordings]
    rare = [_rare_terms(w, min_cosine) for w in of[: len(notices)]]

    text_key, licence_file = F.xxhash64("text").alias("text_key"), F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENSE_FILE)
    holds_rare = rf"(^|[^a-z0-9])({'|'.join(sorted(set().union(*rare)))})($|[^a-z0-9])"
    noticed = files.where(F.lower("text").rlike(holds_rare)).select(text_key, "text", _all_words(F.col("text")).alias("words"))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike(holds_rare)), lambda line: _term_set(_all_words(line)))
    parts = noticed.select("text_key", F.explode(F.array_union(lines, _stretches(F.col("words"), [w for _, w in wordings[: len(notices)]], rare))).alias("terms"))
    whole = files.where(licence_file).where("text is not null").select(text_key, _term_set(_all_words(F.col("text"))).alias("terms"))
    parts = stored(parts.union(whole).select("text_key", F.xxhash64("terms").alias("part"), "terms").distinct(), "license-parts")

    square = F.col("weight") * F.col("weight")
    shared = [F.sum(F.when(F.col("term").isin(*w), square).otherwise(0.0)).alias(f"shared{k}") for k, w in enumerate(of)]
    summed = parts.select("part", "terms").dropDuplicates(["part"]).select("part", F.explode("terms").alias("term")).join(weights, "term").groupBy("part").agg(F.sum(square).alias("norm"), *shared)
    scores = [
        F.struct((F.col(f"shared{k}") / F.sqrt("norm") / math.sqrt(sum(v * v for v in w.values()))).alias("similarity"), F.lit(name).alias("license"))
        for k, ((name, _), w) in enumerate(zip(wordings, of, strict=True))
    ]
    scored = summed.select("part", F.array_max(F.array(*scores)).alias("own")).where(F.col("own.similarity") >= min_cosine)
    own = parts.select("text_key", "part").join(scored, "part").groupBy("text_key").agg(F.max("own").alias("own"))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    scanned = stored(files.select("path", folder.alias("folder"), text_key).join(own, "text_key", "left").select("path", "folder", "own"), "scanned")

    licensed = scanned.where("own is not null").where(licence_file).groupBy("folder").agg(F.max("own").alias("given"))
    above = F.expr("transform(sequence(1, size(split(folder, '/'))), n -> array_join(slice(split(folder, '/'), 1, n), '/'))")
    folders = scanned.select("folder").where("folder is not null").distinct().select("folder", F.explode(F.array_union(above, F.array(F.lit("")))).alias("up"))
    given = folders.join(licensed.withColumnRenamed("folder", "up"), "up").groupBy("folder").agg(F.max_by(F.struct("up", "given"), F.length("up")).alias("inherited"))
    found = scanned.join(given, "folder", "left")
    return found.select(
        "path",
        F.coalesce("own.license", "inherited.given.license").alias("license"),
        F.coalesce("own.similarity", "inherited.given.similarity").alias("similarity"),
        F.when(F.col("own").isNull(), F.col("inherited.up")).alias("found_in"),
    )
