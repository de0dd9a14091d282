"""The event set: ``ts TIMESTAMP, body BINARY, eh_partition INT`` plus identity columns.

Events come from capture records (capture mode) or from the result of any user SQL
(query mode), which is bound to the event schema by column name.
"""

from __future__ import annotations

import contextlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewind.functions.routing import key_partition, random_partition
from rewind.functions.timeparse import capture_time, iso_utc_time

EVENT_COLUMNS = ("ts", "body", "eh_partition")
CAPTURE_ID = ("namespace", "eventhub", "partition_id", "SequenceNumber")
PARTITION_KEY = "x-opt-partition-key"


class EventSchemaError(ValueError):
    """A query result cannot be bound to the event schema."""


def partition_key() -> Column:
    """The sender's partition key of a capture record (null when absent)."""
    return F.col("SystemProperties").getItem(PARTITION_KEY)


def capture_to_events(records: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Capture records to events with a random destination in ``0..n-1``; no sort.

    Rows whose time does not parse keep a null ``ts``.
    """
    return records.select(
        *CAPTURE_ID,
        capture_time("EnqueuedTimeUtc").alias("ts"),
        F.col("Body").alias("body"),
        random_partition(n, seed).alias("eh_partition"),
    )


def keyed_capture_events(records: DataFrame, n, key=None) -> DataFrame:
    """Capture records with a parsed time, routed by key (default: the partition key).

    Rows whose capture time does not parse are left out; duplicates are kept. An absent
    key routes as the empty text. ``n`` may be an int or a column (one count per hub).
    """
    k = F.coalesce(partition_key() if key is None else key, F.lit(""))
    return (
        records.select(
            *CAPTURE_ID,
            capture_time("EnqueuedTimeUtc").alias("ts"),
            F.col("Body").alias("body"),
            k.alias("key"),
            *([c for c in records.columns if c == "Properties"]),
        )
        .where(F.col("ts").isNotNull())
        .withColumn("eh_partition", key_partition("key", n))
    )


def conform_events(result: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind a query result to the event schema by column name.

    Text ``ts`` is read as ISO 8601 UTC (null when it is not), text ``body`` becomes its
    UTF-8 bytes and ``eh_partition`` becomes INT. Column order does not matter; a
    missing column or a body that is neither text nor bytes is an error.
    """
    missing = [c for c in EVENT_COLUMNS if c not in result.columns]
    if missing:
        raise EventSchemaError(
            f"query result lacks event column(s) {', '.join(missing)}; "
            f"it must provide {', '.join(EVENT_COLUMNS)} (found {', '.join(result.columns)})"
        )
    types = {f.name: f.dataType for f in result.schema.fields}
    ts_t, body_t = types["ts"], types["body"]
    if isinstance(ts_t, T.StringType):
        ts = iso_utc_time("ts")
    elif isinstance(ts_t, T.TimestampType):
        ts = F.col("ts")
    elif isinstance(ts_t, T.TimestampNTZType):
        ts = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts")).cast("timestamp")
    else:
        raise EventSchemaError(f"ts must be text or a timestamp, not {ts_t.simpleString()}")
    if isinstance(body_t, T.StringType):
        body = F.encode(F.col("body"), "UTF-8")
    elif isinstance(body_t, T.BinaryType):
        body = F.col("body")
    else:
        raise EventSchemaError(f"body must be text or bytes, not {body_t.simpleString()}")
    if not isinstance(types["eh_partition"], T.IntegralType):
        raise EventSchemaError("eh_partition must be an integer")
    return result.select(
        *[F.col(c) for c in keep],
        ts.alias("ts"),
        body.alias("body"),
        F.col("eh_partition").cast("int").alias("eh_partition"),
    )


def query_to_events(spark: SparkSession, query: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Run the user's SQL (joins and all) and bind its result to the event schema."""
    return conform_events(spark.sql(query), keep)


def materialize(events: DataFrame, enabled: bool = True) -> DataFrame:
    """Store the event set so every later pass sees the same rows and random draws.

    Stored on executors' memory and disk, filled by the first pass that reads it (the
    time bounds), so storing costs no extra pass; off when ``enabled`` is false.
    """
    if not enabled:
        return events
    return events.persist(StorageLevel.MEMORY_AND_DISK)


@contextlib.contextmanager
def stored_events(events: DataFrame, enabled: bool = True):
    """Context manager: the stored event set, released when the replay ends."""
    stored = materialize(events, enabled)
    try:
        yield stored
    finally:
        if enabled:
            stored.unpersist()
