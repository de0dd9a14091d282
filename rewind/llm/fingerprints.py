"""Order-sensitive fingerprints of texts, by order min-hash in Spark expressions.

A text's k-mers are its runs of ``K`` words. Each is numbered by how often it occurred
before, so repeats count, and hashed together with that number. Every signature entry has its
own point on the ring of hash values, takes the ``TUPLE`` k-mers that follow it most closely
and hashes them in the order they have in the text. Two texts agree in an entry the likelier,
the fewer edits turn one into the other; moved passages count as edits, unlike for plain
min-hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Words in a k-mer, k-mers in a tuple, and entries in a signature (a power of two).
K, TUPLE, ENTRIES = 3, 2, 64
#: Characters from Thai to Han, most of them of scripts without spaces: each is a word.
UNSPACED = r"[\u0e00-\u9fff]"
#: Hashes carry the place of their k-mer in these low bits.
PLACE_BITS = 28
_BIN_SHIFT = 64 - (ENTRIES.bit_length() - 1)


def with_signature(texts: DataFrame, text_col: str = "text", name: str = "signature") -> DataFrame:
    """Add a text's signature: an array of ``ENTRIES`` numbers from 0 to 65535.

    A null text counts as empty, and an empty text as one empty word. A text with fewer than
    ``K`` words has k-mers cut off at its end, so any two equal texts, and only texts with
    like words in like order, have like signatures.
    """
    kept = [F.col(f"`{c}`") for c in texts.columns]
    text, place, content = f"coalesce(`{text_col}`, '')", f"{(1 << PLACE_BITS) - 1}L", f"{(1 << 64 - PLACE_BITS) - 1}L"
    spaced = f"if({text} rlike '{UNSPACED}', regexp_replace({text}, '({UNSPACED})', ' $1 '), {text})"
    kmer = "xxhash64(h, " + ", ".join(f"get(_words, i + {k})" for k in range(1, K)) + ")"
    steps = {
        "_words": rf"transform(split({spaced}, '\\s+'), w -> xxhash64(w))",
        # hashes of the k-mers, each with its place in the low bits, sorted: repeats stand together
        "_kmers": f"sort_array(transform(_words, (h, i) -> ({kmer} & ~{place}) | i))",
        "_first": f"filter(_kmers, (h, i) -> i = 0 or (get(_kmers, i - 1) >> {PLACE_BITS}) != (h >> {PLACE_BITS}))",
        "_repeats": "array_except(_kmers, _first)",
        # where the repeats of one k-mer start, and from that the number of each of them
        "_runs": f"filter(transform(_repeats, (h, i) -> if(i = 0 or (get(_repeats, i - 1) >> {PLACE_BITS}) != (h >> {PLACE_BITS}), i, -1)), i -> i >= 0)",
        "_numbers": "flatten(transform(_runs, (start, r) -> sequence(1, coalesce(get(_runs, r + 1), size(_repeats)) - start)))",
        "_hashes": f"sort_array(concat(_first, zip_with(_repeats, _numbers, (h, n) -> (xxhash64(h >> {PLACE_BITS}, n) & ~{place}) | (h & {place}))))",
        # no entry looks past the first few hashes of a bin
        "_low": f"filter(_hashes, (h, i) -> i < {TUPLE} or (get(_hashes, i - {TUPLE}) >> {_BIN_SHIFT}) < (h >> {_BIN_SHIFT}))",
        "_bins": f"transform(_low, h -> h >> {_BIN_SHIFT})",
        # the same with the place in the high bits; the ring closes with its first hashes
        "_ring": f"transform(concat(_low, slice(_low, 1, {TUPLE})), h -> ((h & {place}) << {64 - PLACE_BITS}) | shiftrightunsigned(h, {PLACE_BITS}))",
    }
    start = "coalesce(nullif(array_position(_bins, b), 0), size(filter(_bins, x -> x < b)) % size(_bins) + 1)"
    entry = f"cast(xxhash64(transform(sort_array(slice(_ring, {start}, {TUPLE})), h -> h & {content})) & 65535 as int)"
    steps[name] = f"transform(sequence({-ENTRIES // 2}L, {ENTRIES // 2 - 1}L), b -> {entry})"
    for column, expression in steps.items():
        texts = texts.withColumn(column, F.expr(expression))
    return texts.select(*kept, name)


def fingerprint(signature: Column) -> Column:
    """A signature as text: four hexadecimal digits for each entry."""
    return F.array_join(F.transform(signature, lambda entry: F.lpad(F.hex(entry), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the entries in which two signatures agree, from 0 to 1."""
    return F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda pair: pair["a"] == pair["b"])) / F.lit(float(ENTRIES))
