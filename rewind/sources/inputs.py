"""Declared inputs, capture-archive scans and catalog tables.

An input is an alias, a path, a Spark format and reader options. In query mode each
input becomes a temporary view, so user SQL reads it by alias; catalog tables are
reachable by name without being declared. In capture mode all inputs in the archive
format (Avro) are read as one table and other formats are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro file format, addressed by class so that no separate
# connector package name is needed. Both user spellings of the format map to it.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
ARCHIVE_FORMAT_NAMES = ("avro", "com.databricks.spark.avro", AVRO.lower())

# Columns of a capture record as the archive stores them, plus the directory values.
CAPTURE_RECORD_COLUMNS = (
    "SequenceNumber",
    "Offset",
    "EnqueuedTimeUtc",
    "SystemProperties",
    "Properties",
    "Body",
    "namespace",
    "eventhub",
    "partition_id",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "capture_file",
)
DIRECTORY_COLUMNS = ("year", "month", "day", "hour", "minute")


@dataclass(frozen=True)
class Input:
    """A declared input: what to read and the alias user SQL knows it by."""

    alias: str
    path: str
    format: str
    options: dict = field(default_factory=dict)


def is_archive_format(fmt: str) -> bool:
    return fmt.strip().lower() in ARCHIVE_FORMAT_NAMES


def reader_format(fmt: str) -> str:
    return AVRO if is_archive_format(fmt) else fmt


def read_input(spark: SparkSession, inp: Input) -> DataFrame:
    """Load one input with its own format and reader options."""
    return spark.read.format(reader_format(inp.format)).options(**dict(inp.options)).load(inp.path)


def register_inputs(spark: SparkSession, inputs: Iterable[Input]) -> list[str]:
    """Make every input queryable by its alias (a temporary view); returns the aliases."""
    aliases = []
    for inp in inputs:
        read_input(spark, inp).createOrReplaceTempView(inp.alias)
        aliases.append(inp.alias)
    return aliases


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view already known to the catalog, read by name."""
    return spark.table(name)


def capture_scan(spark: SparkSession, inputs: Iterable[Input]) -> DataFrame:
    """Read every archive-format input as one table, keeping duplicate records.

    Each root is loaded on its own (roots may have different directory levels, which
    one multi-path load refuses) and the results are stacked by column name.
    Directory values come back as integers; inputs in other formats are skipped.
    """
    roots = [i for i in inputs if is_archive_format(i.format)]
    if not roots:
        raise ValueError("no input in the capture archive format was declared")
    frames = [read_input(spark, r) for r in roots]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for c in CAPTURE_RECORD_COLUMNS:
        if c in stacked.columns:
            cols.append(F.col(c).cast("int").alias(c) if c in DIRECTORY_COLUMNS or c == "partition_id" else F.col(c))
    return stacked.select(*cols)


def capture_day(records: DataFrame, year, month, day) -> DataFrame:
    """Records filed under one day's directories (``month='03'`` selects month 3).

    The filter is on directory columns only, so Spark prunes the other days' files.
    """
    return records.where(
        (F.col("year") == int(year)) & (F.col("month") == int(month)) & (F.col("day") == int(day))
    )


def filed_between(records: DataFrame, lo_ms: int, hi_ms: int, filed_late_by_ms: int, filed_early_by_ms: int = 0) -> DataFrame:
    """Records whose capture directory can hold events enqueued in ``[lo, hi)``.

    A record is filed in the 5-minute directory of its enqueue time or, when late, in
    a later one at most ``filed_late_by_ms`` after it. The test is on directory
    values only, so Spark prunes every other directory of the archive unread. Use it
    only with a lateness bound the archive guarantees; rows are not re-checked here.
    """
    from rewind.functions.timeparse import utc_timestamp

    dir_ms = F.unix_millis(utc_timestamp("year", "month", "day", "hour", "minute"))
    first = lo_ms - 300_000 - int(filed_early_by_ms)
    last = hi_ms + int(filed_late_by_ms)
    day_ms = F.unix_date(F.make_date("year", "month", "day")).cast("long") * F.lit(86_400_000)
    days = (day_ms > F.lit(first - 86_400_000)) & (day_ms < F.lit(last))  # prunes archives without folders for the hours, too
    return records.where(days & (dir_ms > F.lit(first)) & (dir_ms < F.lit(last)))
