"""Whitening of embeddings along exact principal components.

Entries become integers, so their sums and scatter are exact at any number of rows and in any
order. The components follow from the exact characteristic polynomial of the scatter
(``exact_spectrum``); each task works modulo primes of its own. What reaches the driver is
bounded by the length of a vector, not by the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.llm.exact_spectrum import eigenvectors, joined, largest_roots, polynomials_modulo, primes_for, root_value, square_root
from rewind.llm.staging import stored
from rewind.session import ship_package

#: An entry c counts as the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Primes whose polynomials one task works out.
PRIMES_PER_TASK = 16
_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Components of a table's vectors: ``axes`` has a unit vector in each row, by falling variance.

    ``n`` rows have the column sums ``sums``; ``spreads`` holds n times the standard deviation
    along each axis and ``explained`` its share of the total variance.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries.

    All have one length: that of most such rows, or the greater one if two lengths tie.
    """
    finite = F.expr(f"size(`{vector_col}`) > 0 and forall(`{vector_col}`, v -> v is not null and abs(v) < double('infinity'))")
    vectors = vectors.where(finite)
    common = vectors.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size(vector_col) == (common["length"] if common else 0))


def _integers(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(column), -1) + OFFSET


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's vectors, each with a leading 1: rows (i, j, total) for i <= j."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = _integers(batch.column(0))
            x = np.hstack((np.ones((len(x), 1), np.int64), x))
            small = int(np.abs(x).max()) ** 2 * len(x) < 1 << 63
            total = total + (x.T @ x if small else x.astype(object).T @ x.astype(object)).astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(int(v)) for v in total[i, j]], _EXACT)], ["i", "j", "total"])


def fit_whitening(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """Components of the rows of ``usable_vectors``: at most ``components``, and none without variance.

    Returns None for an empty table. Where components have equal variance, any orthogonal
    set of their plane may come out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    moments = vectors.select(vector_col).mapInArrow(_moments, "i long, j long, total decimal(38,0)")
    rows = moments.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    size = max(r["j"] for r in rows) + 1
    total = np.zeros((size, size), object)
    for i, j, value in rows:
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    trace = sum(scatter.diagonal())
    if not trace:
        return Whitening(n, sums, np.zeros((0, size - 1)), np.zeros(0), np.zeros(0))

    def polynomials(batches):
        for batch in batches:
            primes = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(polynomials_modulo(scatter, primes)))], ["prime", "polynomial"])

    primes = primes_for(trace, size - 1)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // PRIMES_PER_TASK))
    residues = {r["prime"]: r["polynomial"] for r in table.mapInArrow(polynomials, "prime long, polynomial array<long>").collect()}
    polynomial = joined(np.array([residues[p] for p in primes]), primes)
    roots = largest_roots(polynomial, components, trace)
    axes = np.array([v for root, times in roots for v in eigenvectors(scatter, root, times)])
    each = [root for root, times in roots for _ in range(times)][:components]
    return Whitening(n, sums, axes[:components], np.array([square_root(r) for r in each]), np.array([root_value(r) / trace for r in each]))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of vectors along the fitted components, with mean 0 and variance 1 over the fit's rows.

    Returns vec_id, whitened (array<double>, one entry for each component) and deviation
    (decimal: the squared length of n times the distance from the mean, exact) for each row;
    all vectors must have the fit's length.
    """
    ship_package(vectors.sparkSession)
    center = fitted.sums // fitted.n
    rest = (fitted.sums - center * fitted.n).astype(float) / fitted.n

    def project(batches):
        for batch in batches:
            x = _integers(batch.column(1))
            far = fitted.n * x.astype(object) - fitted.sums
            deviation = pa.array([Decimal(int(v)) for v in (far * far).sum(1)], _EXACT)
            along = ((x - center.astype(np.int64)) - rest) @ fitted.axes.T * (fitted.n / fitted.spreads)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(along), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    ids = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("vec_id"), vector_col).mapInArrow(project, f"vec_id {ids}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, by size, of the covariance of ``whitened`` minus the identity; 0 without components."""
    entry = F.col("whitened").getItem
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first() if pairs else []
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True) if v is not None), default=0.0)


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten a table of vectors along its own components.

    Returns a row for each usable row and component: vec_id, component (from 1, by falling
    variance), n (rows in the fit), deviation (as in ``whiten``), whitened, explained (share of
    the total variance) and identity_error (see there). ``usable_vectors`` tells which rows are
    left out. Repeated rows count as often as they occur. An empty table, and one whose
    vectors are all equal, gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = usable_vectors(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding")))
    fitted = fit_whitening(vectors, components)
    ids = vectors.schema["vec_id"].dataType.simpleString()
    if fitted is None or not len(fitted.axes):
        return spark.createDataFrame([], f"vec_id {ids}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    found = stored(whiten(vectors, fitted), "whitened")
    error = identity_error(found, len(fitted.axes))
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
