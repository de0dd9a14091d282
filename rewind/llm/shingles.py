"""Hashed word shingles of whole texts, vectorised over batches.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, compared with A-Z
lower-cased. A text's set holds its distinct runs of ``size`` words; a text with fewer
words has its whole word sequence as the only element, and one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text handled at once; a longer text is handled on its own.
BLOCK_BYTES = 1 << 18
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values() -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_FOLDED = byte_values()
_FOLDED[65:91] = _FOLDED[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS, _INVERSES = powers(_BASE, BLOCK_BYTES * 2), powers(_INVERSE, BLOCK_BYTES * 2)


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def blocks(texts: Iterable[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of at most ``size`` bytes together, or one longer text."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text) + 1
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    n = len(data)
    up, down = (_POWERS, _INVERSES) if n < len(_POWERS) else (powers(_BASE, n + 1), powers(_INVERSE, n + 1))
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_FOLDED[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sequences(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the hashes of its shingles in order, repeats included."""
    for block in blocks(map(encoded, texts)):
        words, counts = word_hashes(block)
        full = len(words) - size + 1
        joined = np.zeros(max(full, 0), np.uint64)
        for k in range(size if full > 0 else 0):
            joined = joined * _STEP + words[k : k + full]
        joined = mix(joined)
        at = 0
        for count in counts.tolist():
            if count >= size:
                yield joined[at : at + count - size + 1]
            elif count:
                short = np.array([count], np.uint64) * _BASE
                for k in range(at, at + count):
                    short = short * _STEP + words[k]
                yield mix(short)
            else:
                yield joined[:0]
            at += count


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles."""
    for hashes in shingle_sequences(texts, size):
        hashes = np.sort(hashes)
        yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements that two sorted sets have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
