"""Jobs that walk the archive's timeline in order: alerts with their context, slices of equal load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.functions.timeparse import capture_time
from rewind.operators.events import CAPTURE_ID, partition_key
from rewind.operators.ordered import last_before, total_before
from rewind.plans.archive import distinct_events, distinct_records
from rewind.plans.duck_sql import capture_ts as _cts
from rewind.plans.tables import capture_records

HUB_ID = ("namespace", "partition_id", "SequenceNumber")


def alerts_in_context(records: DataFrame, alerts: str = "alerts", readings: str = "telemetry") -> DataFrame:
    """Each event of the hub ``alerts`` with the same device's last event of the hub ``readings`` up to its time.

    Copies of a record count once, and records without a readable time not at all. Readings of
    one time follow each other by namespace, source partition and sequence number. The match
    moves identities and times only; bodies are joined to its result.
    """
    records = records.where(F.col("eventhub").isin(alerts, readings))
    events = distinct_events(records, capture_time("EnqueuedTimeUtc").alias("ts"), partition_key().alias("device")).where("ts is not null")

    def of(hub: str) -> DataFrame:
        return events.where(F.col("eventhub") == hub).select(*HUB_ID, "ts", "device")

    def bodies(hub: str, wanted: DataFrame) -> DataFrame:
        """Bodies of the wanted events of a hub, one for each."""
        own = records.where(F.col("eventhub") == hub).select(*CAPTURE_ID, F.col("Body").alias("body"))
        return distinct_records(own.join(wanted, list(HUB_ID), "left_semi")).drop("eventhub")

    found = last_before(of(alerts), of(readings), "device", "ts", HUB_ID)
    found = found.select(
        *HUB_ID, "ts", "device", F.col("found.ts").alias("reading_ts"), F.col("found.namespace").alias("reading_namespace"),
        F.col("found.partition_id").alias("reading_partition_id"), F.col("found.SequenceNumber").alias("reading_sequence"),
    )
    names = dict(zip(HUB_ID, ("reading_namespace", "reading_partition_id", "reading_sequence"), strict=True))
    used = found.select(*[F.col(name).alias(c) for c, name in names.items()])
    context = bodies(readings, used).withColumnsRenamed({**names, "body": "reading_body"})
    return found.join(bodies(alerts, found), list(HUB_ID)).join(context, list(names.values()), "left").select(
        *HUB_ID, "ts", "device", "body", "reading_ts", *names.values(), "reading_body"
    )


def alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived alert with the device's last telemetry event up to that time."""
    return alerts_in_context(capture_records(spark, tables_dir))


def slices_of_equal_load(events: DataFrame, n: int) -> DataFrame:
    """Cut the timeline of ``events`` (ts, size) into ``n`` slices of about equal size.

    A slice starts with the first event that has at least its share of all bytes before it, so
    without the events of its last time no slice holds more than 1/n of them. Events of one time
    stay together, and a heavy one may leave the next slices empty; empty slices have no row.
    """
    times = events.where("ts is not null").groupBy("ts").agg(F.count("*").alias("n_events"), F.sum("size").alias("size_bytes"))
    timed = total_before(times, "ts", "size_bytes")
    whole = timed.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    place = F.least(F.lit(n - 1), F.expr(f"before * {n} div {max(whole, 1)}"))
    return timed.groupBy(place.cast("long").alias("slice_idx")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n_events").alias("n_events"), F.sum("size_bytes").alias("size_bytes")
    )


def equal_load_slices(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """The archive's timeline in slices of about equal body bytes, so that none takes far longer to replay."""
    size = F.coalesce(F.octet_length("Body"), F.lit(0)).cast("long")
    return slices_of_equal_load(capture_records(spark, tables_dir).select(capture_time("EnqueuedTimeUtc").alias("ts"), size.alias("size")), n)


_EVENTS = f"""
  SELECT DISTINCT ON (namespace, eventhub, partition_id, "SequenceNumber")
         namespace, eventhub, partition_id, "SequenceNumber" AS seq, {_cts('"EnqueuedTimeUtc"')} AS ts,
         "SystemProperties"['x-opt-partition-key'] AS device, "Body" AS body
  FROM capture_records"""

ALERT_CONTEXT_SQL = f"""
WITH events AS ({_EVENTS}),
readings AS (
  SELECT DISTINCT ON (device, ts) * FROM events WHERE eventhub = 'telemetry' AND ts IS NOT NULL AND device IS NOT NULL
  ORDER BY device, ts, namespace DESC, partition_id DESC, seq DESC)
SELECT a.namespace, a.partition_id, a.seq AS "SequenceNumber", a.ts, a.device, a.body, r.ts AS reading_ts,
       r.namespace AS reading_namespace, r.partition_id AS reading_partition_id, r.seq AS reading_sequence, r.body AS reading_body
FROM (SELECT * FROM events WHERE eventhub = 'alerts' AND ts IS NOT NULL) a
ASOF LEFT JOIN readings r ON a.device = r.device AND a.ts >= r.ts
"""

EQUAL_LOAD_SLICES_SQL = f"""
WITH times AS (
  SELECT {_cts('"EnqueuedTimeUtc"')} AS ts, count(*) AS n, sum(coalesce(octet_length("Body"), 0)) AS size
  FROM capture_records GROUP BY 1 HAVING ts IS NOT NULL),
placed AS (SELECT *, sum(size) OVER () AS whole, coalesce(sum(size) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM times)
SELECT CAST(CASE WHEN whole = 0 THEN 0 ELSE least(13, before * 14 // whole) END AS BIGINT) AS slice_idx,
       min(ts) AS start_ts, max(ts) AS end_ts, CAST(sum(n) AS BIGINT) AS n_events, CAST(sum(size) AS BIGINT) AS size_bytes
FROM placed GROUP BY 1
"""
