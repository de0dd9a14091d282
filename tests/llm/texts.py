"""Made-up texts for the tests of this folder."""

from __future__ import annotations

import random


def words(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def edited(base: list[str], seed: int, changes: int) -> list[str]:
    r = random.Random(seed)
    out = list(base)
    for k in range(changes):
        out[r.randrange(len(out))] = f"new{seed}x{k}"
    return out
