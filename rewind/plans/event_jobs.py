"""Jobs that expose single replay steps over the tables: parsing, routing, slicing,
binding query results, storing the event set and wrapping messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.functions.routing import random_partition as random_route
from rewind.functions.sql import register_functions
from rewind.functions.timeparse import capture_time
from rewind.operators import slicing
from rewind.operators.envelope import message_properties, partition_key_text
from rewind.operators.events import (
    CAPTURE_ID,
    capture_to_events as to_events,
    conform_events as conform,
    keyed_capture_events,
    stored_events,
)
from rewind.plans.keyed import DEFAULT_PARTITIONS
from rewind.plans.tables import capture_records, read_table, table_path
from rewind.session import checkpoint_root
from rewind.sources.inputs import Input, catalog_table, register_inputs
from rewind.plans.duck_sql import capture_ts as _cts, iso_ts as _iso, java_partition as _jp


def capture_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct capture-time text with its strict UTC reading (null if invalid)."""
    texts = capture_records(spark, tables_dir).select(F.col("EnqueuedTimeUtc").alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()
    return texts.withColumn("ts", capture_time("text"))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_records(spark, tables_dir).select(
        *CAPTURE_ID, capture_time("EnqueuedTimeUtc").alias("ts")
    )


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest capture time and the number of timed rows."""
    return slicing.time_bounds(_timed(spark, tables_dir))


def time_slices(spark: SparkSession, tables_dir: str, step_ms: int = slicing.HOUR_MS) -> DataFrame:
    """One-hour slices from the earliest event through the latest, empty ones included."""
    ev = _timed(spark, tables_dir).where(F.col("ts").isNotNull())
    b = ev.agg(F.min(F.unix_millis("ts")).alias("lo"), F.max(F.unix_millis("ts")).alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "slice_idx bigint, slice_start timestamp, slice_end timestamp, n_events bigint")
    lo, hi = int(b["lo"]), int(b["hi"])
    grid = slicing.slice_grid(spark, lo, hi, step_ms)
    counts = ev.select(slicing.slice_index("ts", lo, step_ms).alias("slice_idx")).groupBy("slice_idx").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    return grid.join(counts, on="slice_idx", how="left").select(
        "slice_idx", "slice_start", "slice_end", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")
    )


def assign_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed event's 24-hour slice on a grid anchored at the earliest event."""
    ev = _timed(spark, tables_dir).where(F.col("ts").isNotNull())
    t0 = slicing.anchor_millis(ev)
    if t0 is None:
        return ev.withColumn("slice_idx", F.lit(None).cast("long")).withColumn(
            "slice_start", F.lit(None).cast("timestamp")
        )
    return slicing.assign_slices(ev, t0, slicing.DAY_MS)


def date_range_events(
    spark: SparkSession, tables_dir: str, start="2026-03-10", end="2026-03-12", step_hours: int = 48
) -> DataFrame:
    """Events a date-bounded replay covers, with their slice on the start-date grid."""
    lo, hi, _n = slicing.date_range(start, end, step_hours * slicing.HOUR_MS)
    ev = slicing.within(_timed(spark, tables_dir).where(F.col("ts").isNotNull()), lo, hi)
    return ev.withColumn("slice_idx", slicing.slice_index("ts", lo, step_hours * slicing.HOUR_MS))


def capture_to_events(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Capture records as events: parsed time, raw body, random destination."""
    return to_events(capture_records(spark, tables_dir), n)


def random_partition(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS, seed: int | None = None) -> DataFrame:
    """A uniform random destination in 0..n-1 for every stored record."""
    return capture_records(spark, tables_dir).select(*CAPTURE_ID, random_route(n, seed).alias("eh_partition"))


def materialize_events(spark: SparkSession, tables_dir: str, enabled: bool = True) -> DataFrame:
    """The stored event set read twice; ``same_draw`` shows both reads agree. It is released when both are done."""
    ev = to_events(capture_records(spark, tables_dir), DEFAULT_PARTITIONS).withColumn(
        "_eid", F.monotonically_increasing_id()
    )
    checkpoint_root(spark)
    with stored_events(ev, enabled) as stored:
        first = stored.select("_eid", *CAPTURE_ID, "ts", "body", "eh_partition")
        second = stored.select("_eid", F.col("eh_partition").alias("_again"))
        out = first.join(second, on="_eid").select(
            *CAPTURE_ID, "ts", "body", "eh_partition", (F.col("eh_partition") == F.col("_again")).alias("same_draw")
        )
        return out.checkpoint(eager=True)


def sql_functions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The three SQL functions called by name from user SQL over the capture records."""
    capture_records(spark, tables_dir).createOrReplaceTempView("capture_records")
    register_functions(spark, n)
    return spark.sql(
        """
        SELECT namespace, eventhub, partition_id, SequenceNumber,
               ehcapture_timestamp(EnqueuedTimeUtc) AS ts,
               column_to_partition(SystemProperties['x-opt-partition-key']) AS kp,
               random_partition() AS rp
        FROM capture_records
        """
    )


def message_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed events wrapped as outgoing messages with ``original_ts`` in their properties."""
    ev = keyed_capture_events(capture_records(spark, tables_dir), DEFAULT_PARTITIONS)
    return ev.select(
        *CAPTURE_ID,
        partition_key_text("eh_partition").alias("partition_key"),
        "body",
        message_properties("Properties", "ts").alias("properties"),
    )


MESSAGES_KEYED_BY_ID = """
SELECT msg_id, ts, data AS body,
       column_to_partition(coalesce(get_json_object(data, '$.id'), '')) AS eh_partition
FROM messages
"""


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user query over the messages bound to the event schema by column name."""
    register_inputs(spark, [Input("messages", table_path(tables_dir, "app_messages"), "parquet")])
    register_functions(spark, 4)
    return conform(spark.sql(MESSAGES_KEYED_BY_ID), keep=("msg_id",))


MESSAGES_BY_TENANT = """
SELECT m.msg_id, m.ts, m.data AS body, column_to_partition(d.tenant) AS eh_partition
FROM messages m
JOIN devices d ON get_json_object(m.data, '$.id') = d.device_id
"""


def query_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events from a user query that joins messages to the device registry."""
    register_inputs(
        spark,
        [
            Input("messages", table_path(tables_dir, "app_messages"), "parquet"),
            Input("devices", table_path(tables_dir, "devices"), "parquet"),
        ],
    )
    register_functions(spark, DEFAULT_PARTITIONS)
    return conform(spark.sql(MESSAGES_BY_TENANT), keep=("msg_id",))


MESSAGES_WITH_TENANT = """
SELECT m.msg_id, m.channel, get_json_object(m.data, '$.id') AS device_key, d.tenant
FROM messages m
LEFT JOIN devices d ON get_json_object(m.data, '$.id') = d.device_id
"""


def named_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and devices registered under their aliases and queried together."""
    register_inputs(
        spark,
        [
            Input("messages", table_path(tables_dir, "app_messages"), "parquet", {"mergeSchema": "false"}),
            Input("devices", table_path(tables_dir, "devices"), "parquet", {"mergeSchema": "false"}),
        ],
    )
    return spark.sql(MESSAGES_WITH_TENANT)


DEVICES_PER_TENANT = """
SELECT tenant,
       count(*) AS n_devices,
       count_if(coalesce(retired, false)) AS n_retired,
       min(registered_at) AS first_registered
FROM devices
GROUP BY tenant
"""


def catalog_source(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """The device registry read by name from the catalog, with no input declared.

    Without ``table_name``, the registry of ``tables_dir`` is registered anew under a name
    that no declared input uses.
    """
    if table_name is None:
        table_name = "catalog_device_registry"
        read_table(spark, tables_dir, "devices").createOrReplaceTempView(table_name)
    catalog_table(spark, table_name)
    return spark.sql(DEVICES_PER_TENANT.replace("FROM devices", f"FROM {table_name}"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return
# ---------------------------------------------------------------------------


CAPTURE_TIMESTAMP_SQL = f"""
SELECT text, {_cts('text')} AS ts
FROM (SELECT DISTINCT EnqueuedTimeUtc AS text FROM capture_records WHERE EnqueuedTimeUtc IS NOT NULL)
"""

TIME_BOUNDS_SQL = f"""
SELECT min(ts) AS ts_min, max(ts) AS ts_max, count(ts) AS n_events
FROM (SELECT {_cts('EnqueuedTimeUtc')} AS ts FROM capture_records)
"""

TIME_SLICES_SQL = f"""
WITH e AS (SELECT epoch_ms({_cts('EnqueuedTimeUtc')}) AS ms FROM capture_records),
b AS (SELECT min(ms) AS lo, max(ms) AS hi FROM e),
g AS (SELECT unnest(range((hi - lo) // 3600000 + 1)) AS slice_idx, lo FROM b),
c AS (SELECT (ms - lo) // 3600000 AS slice_idx, count(*) AS n FROM e, b WHERE ms IS NOT NULL GROUP BY 1)
SELECT g.slice_idx, make_timestamp((g.lo + g.slice_idx * 3600000) * 1000) AS slice_start,
       make_timestamp((g.lo + (g.slice_idx + 1) * 3600000) * 1000) AS slice_end,
       coalesce(c.n, 0) AS n_events
FROM g LEFT JOIN c USING (slice_idx)
"""

ASSIGN_SLICES_SQL = f"""
WITH e AS (SELECT namespace, eventhub, partition_id, SequenceNumber, {_cts('EnqueuedTimeUtc')} AS ts
           FROM capture_records),
t AS (SELECT epoch_ms(min(ts)) AS t0 FROM e)
SELECT namespace, eventhub, partition_id, SequenceNumber, ts,
       (epoch_ms(ts) - t0) // 86400000 AS slice_idx,
       make_timestamp((t0 + ((epoch_ms(ts) - t0) // 86400000) * 86400000) * 1000) AS slice_start
FROM e, t WHERE ts IS NOT NULL
"""

DATE_RANGE_EVENTS_SQL = f"""
WITH e AS (SELECT namespace, eventhub, partition_id, SequenceNumber, {_cts('EnqueuedTimeUtc')} AS ts
           FROM capture_records)
SELECT *, (epoch_ms(ts) - epoch_ms(TIMESTAMP '2026-03-10')) // 172800000 AS slice_idx
FROM e WHERE ts >= TIMESTAMP '2026-03-10' AND ts < TIMESTAMP '2026-03-14'
"""

CATALOG_SOURCE_SQL = """
SELECT tenant, count(*) AS n_devices, count(*) FILTER (WHERE retired) AS n_retired,
       min(registered_at) AT TIME ZONE 'UTC' AS first_registered
FROM devices GROUP BY tenant
"""


_MSG_ID = "CASE WHEN json_valid(m.data) THEN json_extract_string(m.data, '$.id') END"

NAMED_INPUTS_SQL = f"""
SELECT m.msg_id, m.channel, {_MSG_ID} AS device_key, d.tenant
FROM app_messages m LEFT JOIN devices d ON d.device_id = {_MSG_ID}
"""

QUERY_TO_EVENTS_SQL = f"""
SELECT m.msg_id, {_iso('m.ts')} AS ts, encode(m.data) AS body, {_jp('d.tenant', 12)} AS eh_partition
FROM app_messages m JOIN devices d ON d.device_id = {_MSG_ID}
"""

CONFORM_EVENTS_SQL = f"""
SELECT m.msg_id, {_iso('m.ts')} AS ts, encode(m.data) AS body,
       {_jp(f"coalesce({_MSG_ID}, '')", 4)} AS eh_partition
FROM app_messages m
"""

MESSAGE_ENVELOPE_SQL = f"""
SELECT namespace, eventhub, partition_id, SequenceNumber,
       CAST({_jp("coalesce(SystemProperties['x-opt-partition-key'], '')", 12)} AS VARCHAR) AS partition_key,
       Body AS body,
       map_concat(
         map_from_entries(list_filter(map_entries(coalesce(Properties, MAP {{}}::MAP(VARCHAR, VARCHAR))),
                                      lambda e: e.key <> 'original_ts')),
         MAP {{'original_ts': CAST(epoch_ms({_cts('EnqueuedTimeUtc')}) AS VARCHAR)}}) AS properties
FROM capture_records WHERE {_cts('EnqueuedTimeUtc')} IS NOT NULL
"""
