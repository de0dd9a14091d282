"""Whitening against numpy's eigenvectors, and exact parts against plain integers."""

from __future__ import annotations

import numpy as np
import pytest

from rewind.llm.exact_spectrum import eigenvectors, joined, largest_roots, polynomials_modulo, primes_for, root_value
from rewind.llm.jobs import whitened_embeddings
from rewind.llm.whitening import whitened_vectors

ODD = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.5, 0.5]]


def integers(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100000


def test_components_match_numpy(spark, scratch_dir):
    rng = np.random.default_rng(7)
    base = (rng.normal(size=(300, 6)) * [0.5, 0.3, 0.2, 0.1, 0.05, 0.01]).astype(np.float32)
    base[:, 5] = 0.25  # no variance
    rows = [(k, v.tolist(), 1) for k, v in enumerate(base)] + [(7, base[7].tolist(), 1)] * 3
    table = spark.createDataFrame(rows + [(900 + k, v, 1) for k, v in enumerate(ODD)], "vec_id long, embedding array<float>, component int")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch_dir)
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    got = found.collect()
    x = integers([r[1] for r in rows])
    n, sums = len(x), x.sum(0)
    assert len(got) == 5 * n and {r.n for r in got} == {n}
    deviation = {r[0]: int(((n * v - sums) ** 2).sum()) for r, v in zip(rows, x, strict=True)}
    assert {r.vec_id: r.deviation for r in got} == deviation
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 6):
        own = [r for r in got if r.component == c]
        assert own[0].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        expected = dict(zip([r[0] for r in rows], centred @ axes[:, -c] / np.sqrt(values[-c]), strict=True))
        sign = np.sign(expected[own[0].vec_id] * own[0].whitened)
        assert all(r.whitened * sign == pytest.approx(expected[r.vec_id], abs=1e-8) for r in own)
        assert own[0].identity_error < 1e-9


def test_tables_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert whitened_vectors(table).collect() == []
    assert whitened_vectors(table.limit(0)).collect() == []


def largest(matrix, count):
    matrix = np.array(matrix, object)
    primes, trace = primes_for(int(np.trace(matrix)), len(matrix)), int(np.trace(matrix))
    roots = largest_roots(joined(polynomials_modulo(matrix, primes), primes), count, trace)
    return roots, [eigenvectors(matrix, root, times) for root, times in roots]


def test_equal_and_nearly_equal_eigenvalues():
    roots, _ = largest([[5, 0, 0], [0, 5, 0], [0, 0, 2]], 3)
    assert [(round(root_value(r), 9), times) for r, times in roots] == [(5, 2), (2, 1)]
    # eigenvalues 10**15 + 1 and 10**15 - 1 on the diagonals of a square: too close for doubles to part by much
    big = 10**15
    roots, vectors = largest([[big, 1], [1, big]], 2)
    assert [root_value(r) for r, _ in roots] == [big + 1, big - 1]
    assert np.abs(vectors[0][0]) == pytest.approx([0.5**0.5] * 2, abs=1e-15)
    assert vectors[1][0][0] == pytest.approx(-vectors[1][0][1], abs=1e-15)
