"""SQL functions for user queries, with the destination count bound.

After :func:`register_functions`, user SQL may call

* ``ehcapture_timestamp(text)``: capture enqueue-time text to a UTC timestamp
  (null unless strictly ``M/d/yyyy h:mm:ss a``),
* ``random_partition()``: a uniform destination in ``0..N-1``,
* ``column_to_partition(text)``: the key routing ``abs(javaHash(text) rem N)``.

They are SQL functions, so Spark inlines their bodies into the plan: no Python
runs per row. Sort on an alias of a call rather than on the call itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rewind.functions.routing import java_string_hash_sql
from rewind.functions.timeparse import CAPTURE_TIME_LAYOUT, CAPTURE_TIME_PATTERN

FUNCTION_NAMES = ("ehcapture_timestamp", "random_partition", "column_to_partition")


def register_functions(spark: SparkSession, n: int) -> None:
    """Create (or replace) the three temporary SQL functions for ``n`` destinations."""
    n = int(n)
    if n <= 0:
        raise ValueError("the destination count must be positive")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ehcapture_timestamp(text STRING) RETURNS TIMESTAMP "
        f"RETURN CASE WHEN text RLIKE '{CAPTURE_TIME_LAYOUT}' "
        f"THEN try_to_timestamp(concat(text, ' Z'), '{CAPTURE_TIME_PATTERN}') END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION random_partition() RETURNS INT "
        f"RETURN CAST(floor(rand() * {n}) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION column_to_partition(key STRING) RETURNS INT "
        f"RETURN CAST(abs(({java_string_hash_sql('key')}) % {n}) AS INT)"
    )
