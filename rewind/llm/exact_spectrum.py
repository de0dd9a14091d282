"""Largest eigenvalues and eigenvectors of an integer matrix, by its exact characteristic polynomial.

The polynomial is found modulo many primes, each by reducing the matrix to Hessenberg form,
and put together with the Chinese remainder theorem. All its roots are real, so Descartes'
rule of signs counts those above any point exactly, and halving intervals isolates them to
any precision. Eigenvectors come from inverse iteration in as many digits as that takes.
"""

from __future__ import annotations

from decimal import Context, Decimal, localcontext
from math import isqrt, prod

import numpy as np

#: Bits after the point to which roots are isolated.
FRACTION_BITS = 64


def _is_prime(n: int) -> bool:
    """Miller-Rabin test, exact below 3 * 10**9 with these bases."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(trace: int, size: int) -> list[int]:
    """Primes under 2**31 whose product exceeds twice any coefficient of the polynomial.

    For a matrix without negative eigenvalues, the sizes of all coefficients add up to at
    most (1 + trace / size) ** size.
    """
    left, found, n = 2 * (2 + trace // size) ** size, [], 1 << 31
    while left:
        n -= 1
        if n % 2 and _is_prime(n):
            found.append(n)
            left //= n
    return found


def _inverse(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """x ** (p - 2) modulo p, element by element; 0 stays 0."""
    out, power = np.ones_like(x), p - 2
    while power.any():
        out = np.where(power & 1, out * x % p, out)
        x, power = x * x % p, power >> 1
    return out


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomials of ``matrix`` modulo each prime, lowest coefficient first."""
    size, each = len(matrix), np.arange(len(primes))
    p = np.array(primes, np.int64)
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    for k in range(size - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(1)
        top, rows = a[:, k + 1].copy(), a[each, pivot]
        a[each, pivot], a[:, k + 1] = top, rows
        left, columns = a[:, :, k + 1].copy(), a[each, :, pivot]
        a[each, :, pivot], a[:, :, k + 1] = left, columns
        factors = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], p)[:, None] % p[:, None]
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        moved = (a[:, :, k + 2 :] * factors[:, None, :] % p[:, None, None]).sum(2)
        a[:, :, k + 1] = (a[:, :, k + 1] + moved) % p[:, None]
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        chain = np.ones(len(primes), np.int64)
        for i in range(k, -1, -1):
            factor = a[:, i, k] * chain % p
            found[k + 1] = (found[k + 1] - factor[:, None] * found[i] % p[:, None]) % p[:, None]
            chain = chain * a[:, i, i - 1] % p
    return found[size]


def joined(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least size with these residues (one row for each prime)."""
    whole = prod(primes)
    shares = [whole // q * pow(whole // q, -1, q) for q in primes]
    sums = [sum(int(r) * s for r, s in zip(column, shares, strict=True)) % whole for column in residues.T]
    return [x - whole if 2 * x > whole else x for x in sums]


def roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots greater than ``point``, if all are real."""
    c = list(polynomial)
    for k in range(len(c) - 1):
        for j in range(len(c) - 2, k - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[tuple[int, int]]:
    """Up to ``count`` largest positive roots as (root, times it occurs), in units of 2**-FRACTION_BITS.

    A root r is given as the largest whole number of units below it. No root exceeds ``bound``.
    """
    size = len(polynomial) - 1
    fine = [c << (FRACTION_BITS * (size - k)) for k, c in enumerate(polynomial)]
    found: list[tuple[int, int]] = []
    open_cells = [(0, (bound + 1) << FRACTION_BITS, roots_above(fine, 0), 0)]
    while open_cells and sum(times for _, times in found) < count:
        low, high, above_low, above_high = open_cells.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((low, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(fine, middle)
        open_cells += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenvectors(matrix: np.ndarray, root: int, times: int) -> list[np.ndarray]:
    """``times`` orthogonal unit vectors that belong to a root from ``largest_roots``."""
    size = len(matrix)
    digits = 2 * len(str(int(np.abs(matrix).max()) * size)) + FRACTION_BITS
    with localcontext(Context(prec=digits)):
        exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])
        shift = Decimal(2 * root + 1) / Decimal(2 << FRACTION_BITS)
        a = exact(matrix) - exact(np.eye(size, dtype=int)) * shift
        y = exact(np.random.default_rng(1).integers(-1000, 1000, (size, times)))
        order, tiny = np.arange(size), Decimal(10) ** -digits
        for k in range(size):  # factors below the diagonal, the triangle above it
            pivot = k + int(np.abs(a[k:, k]).argmax())
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        for _ in range(3):
            y = y[order]
            for k in range(size):
                y[k + 1 :] -= np.outer(a[k + 1 :, k], y[k])
            for k in range(size - 1, -1, -1):
                y[k] /= a[k, k]
                y[:k] -= np.outer(a[:k, k], y[k])
            for k in range(times):
                for j in range(k):
                    y[:, k] -= y[:, j] * (y[:, j] * y[:, k]).sum()
                y[:, k] /= (y[:, k] * y[:, k]).sum().sqrt()
        return [v.astype(float) for v in y.T]


def root_value(root: int) -> float:
    """A root from ``largest_roots`` as a number."""
    return (2 * root + 1) / (2 << FRACTION_BITS)


def square_root(root: int) -> float:
    """Its square root, without rounding the root first."""
    return isqrt(root << FRACTION_BITS) / (1 << FRACTION_BITS)
