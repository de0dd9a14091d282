"""Routing functions: which destination partition an event goes to.

Key routing must agree with senders that route by the Java ``String.hashCode`` of
the key, so equal keys always meet in the same partition. The hash folds
``h = 31*h + u`` over the UTF-16 code units of the text (a character outside the
basic plane counts as two surrogate units), wrapping to a signed 32-bit integer.
The partition is ``abs(h rem N)`` with the remainder taking the sign of ``h``;
``pmod`` would give a different answer for negative hashes.

All of it runs as JVM-side SQL expressions; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO32 = "4294967296L"

# Fold over code points; supplementary code points contribute their high and low
# surrogate units (0xD800 + (cp - 0x10000) / 0x400, 0xDC00 + (cp - 0x10000) % 0x400).
_HASH_SQL = (
    "aggregate(transform(split({s}, ''), c -> ascii(c)), 0L, "
    "(h, cp) -> if(cp < 65536, pmod(h * 31 + cp, " + _TWO32 + "), "
    "pmod(pmod(h * 31 + (55296 + ((cp - 65536) div 1024)), " + _TWO32 + ") * 31 "
    "+ (56320 + pmod(cp - 65536, 1024)), " + _TWO32 + ")), "
    "h -> cast(if(h >= 2147483648L, h - " + _TWO32 + ", h) AS INT))"
)


def java_string_hash_sql(s: str) -> str:
    """SQL text of the Java string hash of the SQL expression ``s`` (INT, null for null)."""
    return f"if(({s}) IS NULL, CAST(NULL AS INT), {_HASH_SQL.format(s='(' + s + ')')})"


def java_string_hash(key) -> Column:
    """Java ``String.hashCode`` of a string column as INT; null stays null."""
    k = F.col(key) if isinstance(key, str) else key
    k = k.cast("string")
    units = F.transform(F.split(k, ""), lambda c: F.ascii(c).cast("long"))
    two32 = F.lit(4294967296)

    def step(h, cp):
        plain = F.pmod(h * 31 + cp, two32)
        hi = F.lit(55296) + F.floor((cp - 65536) / 1024).cast("long")
        lo = F.lit(56320) + F.pmod(cp - 65536, F.lit(1024))
        pair = F.pmod(F.pmod(h * 31 + hi, two32) * 31 + lo, two32)
        return F.when(cp < 65536, plain).otherwise(pair)

    folded = F.aggregate(units, F.lit(0).cast("long"), step)
    signed = F.when(folded >= 2147483648, folded - two32).otherwise(folded)
    return F.when(k.isNotNull(), signed.cast("int"))


def key_partition(key, n) -> Column:
    """Destination ``abs(hash(key) rem n)`` for a text key; null key gives null."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.abs(java_string_hash(key) % n_col).cast("int")


def random_partition(n, seed: int | None = None) -> Column:
    """A uniform draw in ``0..n-1`` per row, independent of the row's content."""
    r = F.rand(seed) if seed is not None else F.rand()
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(r * n_col).cast("int")


def is_json_object(doc) -> Column:
    """Whether a text is exactly one JSON object: false for other JSON, for cut-off objects and with text behind it."""
    text = (F.col(doc) if isinstance(doc, str) else doc).cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def json_text(doc, path: str) -> Column:
    """Text of a JSON field: strings as they are, numbers as they are written (``1.50``, ``1e2``).

    Null when the document is null, not valid JSON, or lacks the field.
    """
    text = (F.col(doc) if isinstance(doc, str) else doc).cast("string")
    value = F.get_json_object(text, path)  # rewrites numbers, so these are looked up in the text again
    written = F.regexp_extract_all(text, F.lit(rf'"{re.escape(path.split(".")[-1])}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.get(F.filter(written, lambda w: w.try_cast("double") == value.try_cast("double")), F.lit(0))
    return F.when(value.rlike("^-?[0-9]"), F.coalesce(same, value)).otherwise(value)


def json_key_partition(doc, path: str, n) -> Column:
    """Route by a field of a JSON payload: the key routing of :func:`json_text`."""
    return key_partition(json_text(doc, path), n)


def stable_partition(key: str | Column, n: int) -> Column:
    """Destination ``0..n-1`` of a text key by rendezvous hashing; null for a null key.

    Every destination draws a hash for the key and the highest wins, so a hub that grows by one
    destination only takes keys over: each key stays where it was or moves to the new one.
    """
    key = F.col(key) if isinstance(key, str) else key
    draws = F.transform(F.sequence(F.lit(0), F.lit(int(n) - 1)), lambda i: F.struct(F.xxhash64(key, i), i.alias("i")))
    return F.when(key.isNotNull(), F.array_max(draws)["i"])
