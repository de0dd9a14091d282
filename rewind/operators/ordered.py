"""Tables in one global order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewind.session import staging_path


def in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Cut ``rows`` into parts of consecutive rows by ``order``; adds their number ``part``.

    Every row of a part comes before all rows of later parts. Spark samples the keys to find
    the borders, so with an order that tells rows apart a frequent key is cut too. The parts
    are written to the shared checkpoint folder: a lost executor does not move their borders.
    Carry narrow rows through this, and join wide columns afterwards.
    """
    path = staging_path(rows.sparkSession, "in-order")
    parts = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    parts.write.parquet(path)
    return rows.sparkSession.read.schema(parts.schema).parquet(path)


def last_before(targets: DataFrame, values: DataFrame, key: str, at: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Join each target with the last of its key's values up to its time (equal times count).

    Both tables have the columns ``key`` and ``at``; of values with one time, the last by
    ``ties`` counts. Adds the struct ``found`` with the value's columns, null if there is none
    or the key is null. No target is lost or repeated.

    Targets and values are sorted together and swept once per task. What a task ends with is
    carried over to the next one, so the rows of a frequent key can be spread over many tasks.
    """
    order = [key, at, "_kind", *[f"_tie{k}" for k in range(len(ties))], "_spread"]
    rows = values.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, at, F.lit(0).alias("_kind"), *[F.col(t).alias(f"_tie{k}") for k, t in enumerate(ties)],
        F.lit(0).cast("long").alias("_spread"), F.struct(*values.columns).alias("found"),
    )
    wanted = targets.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, at, F.lit(1).alias("_kind"), F.xxhash64(*targets.columns).alias("_spread"), F.struct(*targets.columns).alias("_target")
    )
    parts = in_order(rows.unionByName(wanted, allowMissingColumns=True), *order)

    so_far = Window.partitionBy("part", key).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = parts.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("_kind = 1")

    # one row for each part: the key it ends with and that key's last value, from here or from before
    ends = parts.groupBy("part").agg(
        F.max(F.col(key)).alias("_key"),
        F.max_by(F.struct(F.col(key).alias("key"), "found"), F.when(F.col("_kind") == 0, F.struct(*order))).alias("_value"),
    )
    own = F.when(F.col("_value.key") == F.col("_key"), F.col("_value.found"))
    ends = ends.select("part", "_key", F.last(own, ignorenulls=True).over(Window.partitionBy("_key").orderBy("part")).alias("_carried"))
    before = Window.orderBy("part")
    starts = ends.select("part", F.lag("_key").over(before).alias(key), F.lag("_carried").over(before).alias("_carried"))
    swept = inside.join(F.broadcast(starts), ["part", key], "left").select("_target.*", F.coalesce("found", "_carried").alias("found"))
    return swept.unionByName(targets.where(F.col(key).isNull() | F.col(at).isNull()), allowMissingColumns=True)


def total_before(rows: DataFrame, at: str, size: str) -> DataFrame:
    """Add ``before``: the sum of ``size`` over all rows with a smaller ``at``. No ``at`` occurs twice."""
    parts = in_order(rows, at)
    inside = parts.withColumn("before", F.sum(size).over(Window.partitionBy("part").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)))
    totals = parts.groupBy("part").agg(F.sum(size).alias("_total"))  # a row for each part
    offsets = totals.select("part", F.sum("_total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    found = F.coalesce("before", F.lit(0)) + F.coalesce("_offset", F.lit(0))
    return inside.join(F.broadcast(offsets), "part").withColumn("before", found.cast("long")).drop("part", "_offset")
