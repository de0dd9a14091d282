"""An index of what each file of a capture archive may hold, and a replay that uses it.

Capture files are named by when they were written, not by who sent their events, so without
an index the replay of a few devices reads the whole archive. The index has one row per file:
the time range of each slot of hashed device keys. Files whose slots and times cannot match
are never opened. Two keys may share a slot, so a file can be read in vain, but none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.functions.timeparse import capture_time
from rewind.operators.events import CAPTURE_ID, keyed_capture_events, partition_key
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES
from rewind.plans.archive import distinct_records
from rewind.plans.duck_sql import capture_ts as _cts, java_partition as _jp
from rewind.plans.keyed import CAPTURE_ORDER, DEFAULT_PARTITIONS
from rewind.plans.replay import replay
from rewind.plans.tables import capture_records, read_table, table_if_written
from rewind.session import staging_path

#: Slots of hashed keys. They bound the index row of a file and the table of wanted slots
#: that every task gets (24 bytes a slot).
SLOTS = 1 << 18
_FILE = "_metadata.file_path"


def _slot(key) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def in_files(records: DataFrame, files: list[str]) -> DataFrame:
    """The records of some files only; Spark leaves all others out of the scan."""
    return records.where(F.col(_FILE).isin(files))


def update_index(records: DataFrame, index_path: str) -> DataFrame:
    """Add the files that the index at ``index_path`` lacks, and return the whole index.

    ``records`` are capture records as loaded from one archive root. Capture files never
    change once written, so each is indexed once, from its times and keys without the bodies.
    A file has a single index row: an update that stops midway leaves files out, never parts
    of one. Names of files pass through the driver, as in Spark's own listing.
    """
    spark = records.sparkSession
    known = table_if_written(spark, index_path)
    if known is not None:
        records = records.where(~F.col(_FILE).isin([row.file for row in known.select("file").toLocalIterator()]))
    times = records.select(F.col(_FILE).alias("file"), _slot(partition_key()).alias("slot"), capture_time("EnqueuedTimeUtc").alias("ts"))
    slots = times.groupBy("file", "slot").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    rows = slots.groupBy("file").agg(F.collect_list(F.struct("slot", "first_ts", "last_ts")).alias("held"))
    rows.write.mode("append").parquet(index_path)
    return spark.read.schema(rows.schema).parquet(index_path)


def files_with(index: DataFrame, wanted: DataFrame) -> list[str]:
    """Files that may hold an event of a wanted key between its times.

    ``wanted`` has the columns key, from_ts and until_ts (both included; null leaves that
    side open). Events whose time cannot be read are not looked for.
    """
    always = F.lit("0001-01-01").cast("timestamp"), F.lit("9999-12-31").cast("timestamp")
    spans = wanted.groupBy(_slot("key").alias("slot")).agg(
        F.min(F.coalesce("from_ts", always[0])).alias("from_ts"), F.max(F.coalesce("until_ts", always[1])).alias("until_ts")
    )
    held = index.select("file", F.inline("held"))
    found = held.join(F.broadcast(spans), "slot").where("first_ts <= until_ts and last_ts >= from_ts")
    return [row.file for row in found.select("file").distinct().toLocalIterator()]


def events_before_registration(records: DataFrame, devices: DataFrame, index_path: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Events that devices sent before they were registered, each once, from the files that may hold them.

    A device is known by its exact key. If the registry lists one twice, its first
    registration counts. Events without a readable time or key, without a body or with one
    that no batch can take are left out.
    """
    registry = devices.groupBy("device_id").agg(F.min("registered_at").alias("registered_at"))
    wanted = registry.selectExpr("device_id key", "cast(null as timestamp) from_ts", "registered_at until_ts")
    records = in_files(records, files_with(update_index(records, index_path), wanted))
    events = keyed_capture_events(records.where(partition_key().isNotNull()), partitions)
    early = (
        events.where(F.octet_length("body") <= DEFAULT_MAX_BATCH_BYTES)
        .withColumnRenamed("key", "device_id")
        .join(registry, "device_id")
        .where("ts < registered_at")
    )
    return distinct_records(early).select(*CAPTURE_ID, "device_id", "registered_at", "ts", "body", "eh_partition")


def registration_backfill(spark: SparkSession, tables_dir: str, index_path: str | None = None, sink_path: str | None = None) -> DataFrame:
    """Send what consumers dropped because its device was not registered yet; returns the events sent.

    With an ``index_path`` that is kept between runs, only new capture files are indexed.
    """
    index_path = index_path or staging_path(spark, "archive-index")
    events = events_before_registration(capture_records(spark, tables_dir), read_table(spark, tables_dir, "devices"), index_path)
    path = staging_path(spark, "backfill")
    events.write.parquet(path)
    sent = spark.read.schema(events.schema).parquet(path)
    replay(spark, sent, sink_path, order=CAPTURE_ORDER, cache=False, slice_barrier=False)
    return sent


REGISTRATION_BACKFILL_SQL = f"""
WITH events AS (
  SELECT DISTINCT ON (namespace, eventhub, partition_id, "SequenceNumber")
         namespace, eventhub, partition_id, "SequenceNumber", "SystemProperties"['x-opt-partition-key'] AS device_id,
         {_cts('"EnqueuedTimeUtc"')} AS ts, "Body" AS body
  FROM capture_records),
registry AS (SELECT device_id, min(registered_at) AS registered_at FROM devices GROUP BY device_id)
SELECT e.namespace, e.eventhub, e.partition_id, e."SequenceNumber", e.device_id, r.registered_at, e.ts, e.body,
       {_jp("e.device_id", DEFAULT_PARTITIONS)} AS eh_partition
FROM events e JOIN registry r ON e.device_id = r.device_id
WHERE e.ts < r.registered_at AT TIME ZONE 'UTC' AND octet_length(e.body) <= 262144
"""
