"""Allow and block rules for urls, joined by a sorted sweep.

A rule (host, path) covers its host and all subdomains, if the url's path starts with the
rule's. Written with the host reversed, every rule is an interval of keys: all keys that
start with its own. A url has one key for each domain that its host lies in. Rules and keys
are sorted together, and the innermost rule that is open at a key covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys of one domain that are swept together; a domain with more is split evenly.
PART_ROWS = 1000
_LAST = chr(0x10FFFF)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _domain(host: Column, labels: Column) -> Column:
    """The last ``labels`` labels of a host, reversed."""
    return F.concat_ws(".", F.slice(F.reverse(F.split(host, r"\.")), F.lit(1), labels))


def _events(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule of a domain changes: (domain, at, kind, open)."""
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    own = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    rules = rules.select(_domain(F.col("host"), F.size(F.split("host", r"\."))).alias("domain"), "path", own.alias("own"))
    outer = rules.selectExpr("domain", "path prefix", "own outer_rule")
    inside = rules.where("path != ''").select("domain", "path", F.explode(F.expr("transform(sequence(0, length(path) - 1), n -> substring(path, 1, n))")).alias("prefix"))
    around = inside.join(outer, ["domain", "prefix"]).groupBy("domain", "path").agg(F.max_by("outer_rule", F.length("prefix")).alias("outer_rule"))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    ends = rules.join(around, ["domain", "path"], "left").select("domain", F.concat("path", F.lit(_LAST)).alias("at"), F.lit(0).alias("kind"), F.coalesce("outer_rule", none).alias("open"))
    return rules.select("domain", F.col("path").alias("at"), F.lit(1).alias("kind"), F.col("own").alias("open")).union(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every url by the longest rule (host, path, verdict) that covers it.

    Returns one row per page row: page_id, host, path, rule (host and path together, null if
    none fits) and verdict (``default`` if none fits). Of rules with the same host and path
    the alphabetically last verdict holds; of equally long ones that fit, the one with the
    longer host. Null urls and urls without ``://`` have an empty host and path, which only
    a rule for that covers. Either table may be empty.

    Each distinct (host, path) is swept once, and domains with many keys are split with
    their rules, so a common url or host is no hot spot.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    events = _events(rules)
    levels = F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\."))))
    keys = pages.select("host", "path").distinct().select("host", "path", levels.alias("level"))
    keys = keys.select("host", "path", _domain(F.col("host"), F.col("level")).alias("domain"))
    parts = keys.join(events.select("domain").distinct(), "domain").groupBy("domain").agg((F.count("*") / PART_ROWS + 1).cast("int").alias("parts"))
    keys = keys.join(parts, "domain").select("domain", F.expr("pmod(xxhash64(host, path), parts)").alias("part"), F.col("path").alias("at"), F.lit(2).alias("kind"), "host", "path")
    events = events.join(parts, "domain").select("domain", F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"), "at", "kind", "open")
    sweep = Window.partitionBy("domain", "part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.unionByName(events, allowMissingColumns=True).withColumn("open", F.last("open", ignorenulls=True).over(sweep))
    best = (
        swept.where("kind = 2 and open.rule is not null")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("open.rule").alias("size"), F.length("domain").alias("host_size"), "open")).alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.open.rule").alias("rule"), F.coalesce("best.open.verdict", F.lit(default)).alias("verdict"))
