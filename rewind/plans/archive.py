"""Jobs over the capture archive: deduplication, inventory, quality, ingest and upsert.

A source event is identified by (namespace, eventhub, partition_id, SequenceNumber);
re-captured files store the same event twice, identical in every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewind.functions.routing import is_json_object, json_text
from rewind.functions.timeparse import capture_time, utc_date, utc_timestamp
from rewind.operators.events import CAPTURE_ID, partition_key
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES
from rewind.plans.tables import capture_records, hub_settings, read_table, table_if_written
from rewind.session import staging_path
from rewind.plans.duck_sql import body_text as _txt, capture_ts as _cts, json_id_text as _jid, json_object_text as _jobj

SOURCE_PARTITION = ("namespace", "eventhub", "partition_id")


def distinct_records(records: DataFrame) -> DataFrame:
    """One stored row per source event (copies are identical, so any one will do)."""
    return records.dropDuplicates(list(CAPTURE_ID))


def distinct_events(records: DataFrame, *cols) -> DataFrame:
    """Derived columns of every source event, copies counted once.

    The columns are computed before the deduplication, so only the identity and the
    (small) derived values are shuffled, never the raw bodies.
    """
    return records.select(*CAPTURE_ID, *cols).dropDuplicates(list(CAPTURE_ID))


def dedup_capture_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the archive with re-captured copies removed; returns the written table."""
    out_path = out_path or staging_path(spark, "capture-dedup")
    distinct_records(capture_records(spark, tables_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(
        *CAPTURE_ID, "Offset", "EnqueuedTimeUtc", "SystemProperties", "Properties", "Body",
        "year", "month", "day", "hour", "minute", "capture_file",
    )


def duplicate_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source events stored more than once, with their number of copies."""
    rec = capture_records(spark, tables_dir).select(
        *CAPTURE_ID, F.octet_length("Body").cast("long").alias("body_bytes"), "capture_file"
    )
    return (
        rec.groupBy(*CAPTURE_ID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("body_bytes").alias("body_bytes"),
            F.first("capture_file").alias("capture_file"),
        )
        .where(F.col("copies") > 1)
    )


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed under a capture directory that opens after their enqueue time."""
    ts = capture_time("EnqueuedTimeUtc")
    dir_start = utc_timestamp("year", "month", "day", "hour", "minute")
    rec = distinct_events(capture_records(spark, tables_dir), ts.alias("ts"), dir_start.alias("dir_start"))
    return (
        rec
        .where(F.col("ts").isNotNull() & (F.col("dir_start") > F.col("ts")))
        .withColumn(
            "lateness_minutes",
            F.floor((F.unix_seconds("dir_start") - F.unix_seconds("ts")) / 60).cast("long"),
        )
    )


def sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in the archived sequence numbers of every source partition.

    A hole starts after a present number whose successor is absent and ends before
    the next present number whose predecessor is absent. Both boundary sets come
    from anti-joins of the distinct numbers with themselves shifted by one, which
    Spark hash-partitions on (source partition, number), so a large source partition
    is spread over many tasks. Only the boundaries -- two rows per hole -- are ranked
    per source partition to pair them up.
    """
    src = list(SOURCE_PARTITION)
    seqs = capture_records(spark, tables_dir).select(*src, F.col("SequenceNumber").alias("s")).distinct()
    bounds = seqs.groupBy(*src).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    nxt = seqs.select(*src, (F.col("s") - 1).alias("s"))
    prv = seqs.select(*src, (F.col("s") + 1).alias("s"))
    # One row per source partition: a small table.
    starts = seqs.join(nxt, on=[*src, "s"], how="left_anti").join(bounds, on=src).where(
        F.col("s") < F.col("hi")
    )
    ends = seqs.join(prv, on=[*src, "s"], how="left_anti").join(bounds, on=src).where(
        F.col("s") > F.col("lo")
    )
    w = Window.partitionBy(*src).orderBy("s")
    a = starts.select(*src, F.col("s").alias("gap_after"), F.row_number().over(w).alias("k"))
    b = ends.select(*src, F.col("s").alias("gap_before"), F.row_number().over(w).alias("k"))
    return a.join(b, on=[*src, "k"]).select(
        *src, "gap_after", "gap_before", (F.col("gap_before") - F.col("gap_after") - 1).alias("missing")
    )


def capture_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: records, distinct events, body bytes, bad times, time range."""
    rec = capture_records(spark, tables_dir).select(
        "capture_file", "eventhub", "partition_id", "year", "month", "day", "hour", "minute",
        "namespace", "SequenceNumber",
        F.octet_length("Body").cast("long").alias("_bytes"),
        capture_time("EnqueuedTimeUtc").alias("_ts"),
    )
    return rec.groupBy("capture_file").agg(
        F.first("eventhub").alias("eventhub"),
        F.first("partition_id").alias("partition_id"),
        *[F.first(c).alias(c) for c in ("year", "month", "day", "hour", "minute")],
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("namespace", "eventhub", "partition_id", "SequenceNumber").alias("n_events"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("body_bytes"),
        F.sum(F.when(F.col("_ts").isNull(), 1).otherwise(0)).cast("long").alias("n_bad_time"),
        F.min("_ts").alias("min_ts"),
        F.max("_ts").alias("max_ts"),
    )


def validation_reason(limit: int = DEFAULT_MAX_BATCH_BYTES):
    """Why a capture record cannot be sent (first reason that applies), else null."""
    text = F.col("EnqueuedTimeUtc")
    return (
        F.when(text.isNull(), F.lit("null_time"))
        .when(capture_time(text).isNull(), F.lit("bad_time"))
        .when(F.col("Body").isNull(), F.lit("null_body"))
        .when(F.octet_length("Body") > F.lit(int(limit)), F.lit("oversized"))
    )


def validate_capture(
    spark: SparkSession,
    tables_dir: str,
    clean_path: str | None = None,
    quarantine_path: str | None = None,
    limit: int = DEFAULT_MAX_BATCH_BYTES,
) -> DataFrame:
    """Split the archive into a clean event table and a quarantine with reasons."""
    clean_path = clean_path or staging_path(spark, "capture-clean")
    quarantine_path = quarantine_path or staging_path(spark, "capture-quarantine")
    checked = capture_records(spark, tables_dir).withColumn("reason", validation_reason(limit))
    checked = checked.checkpoint(eager=True)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).select(
        *CAPTURE_ID, "capture_file", "reason", "EnqueuedTimeUtc"
    ).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


class UnsendableRecords(ValueError):
    """Validation found records that cannot be sent and no quarantine was requested."""


def require_sendable(records: DataFrame, quarantine: bool, limit: int = DEFAULT_MAX_BATCH_BYTES) -> None:
    """Refuse a replay over records that would fail, unless they are quarantined."""
    if quarantine:
        return
    bad = records.where(validation_reason(limit).isNotNull()).limit(1).count()
    if bad:
        raise UnsendableRecords("capture records failed validation; quarantine them first")


def oversized_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records too large for a hub's batches, one row per (record, hub)."""
    hubs = hub_settings(spark, tables_dir)
    hub_array = F.array(
        *[
            F.struct(
                F.lit(int(h["hub_id"])).cast("long").alias("hub_id"),
                F.lit(int(h["max_batch_bytes"])).cast("long").alias("max_batch_bytes"),
            )
            for h in hubs
        ]
    )
    smallest = min(int(h["max_batch_bytes"]) for h in hubs)
    rec = distinct_events(
        capture_records(spark, tables_dir).where(F.octet_length("Body") > F.lit(smallest)),
        F.octet_length("Body").cast("long").alias("body_bytes"),
        partition_key().alias("partition_key"),
    )
    too_small = F.filter(hub_array, lambda h: F.col("body_bytes") > h["max_batch_bytes"])
    return rec.withColumn("_hub", F.explode(too_small)).select(
        *CAPTURE_ID,
        F.col("_hub.hub_id").alias("hub_id"),
        "body_bytes",
        F.col("_hub.max_batch_bytes").alias("max_batch_bytes"),
        "partition_key",
    )


def _json_body(body="Body"):
    text = F.col(body).cast("string")
    valid = F.is_valid_utf8(text)
    doc = F.try_parse_json(text)
    is_object = is_json_object(text)
    return valid, doc, is_object


def _typed(doc, path: str, kinds: tuple[str, ...], to: str):
    field = F.variant_get(doc, path, "variant")
    kind = F.schema_of_variant(field)
    ok = F.lit(False)
    for k in kinds:
        ok = ok | kind.startswith(k)
    return F.when(ok, F.variant_get(doc, path, to))


def json_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten JSON object bodies into typed columns; other records are not listed."""
    valid, doc, is_object = _json_body()
    parsed = capture_records(spark, tables_dir).where(valid & is_object).select(*CAPTURE_ID, "Body", doc.alias("doc"))
    d = F.col("doc")
    at_text = _typed(d, "$.at", ("STRING",), "string")
    at_layout = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
    return parsed.select(
        *CAPTURE_ID,
        F.when(F.schema_of_variant(F.variant_get(d, "$.id", "variant")).rlike("^(?!OBJECT|ARRAY|BOOLEAN)"), json_text("Body", "$.id")).alias("id"),
        _typed(d, "$.k", ("STRING",), "string").alias("k"),
        _typed(d, "$.v", ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"), "double").alias("v"),
        _typed(d, "$.seq", ("BIGINT", "INT", "SMALLINT", "TINYINT"), "bigint").alias("seq"),
        F.when(at_text.rlike(at_layout), at_text.try_cast("timestamp")).alias("at"),
        _typed(d, "$.note", ("STRING",), "string").alias("note"),
        F.when(
            F.schema_of_variant(F.variant_get(d, "$.tags", "variant")).startswith("ARRAY"),
            F.size(F.variant_get(d, "$.tags", "array<variant>")),
        ).cast("int").alias("n_tags"),
    ).dropDuplicates(list(CAPTURE_ID))


def body_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies per hub by kind (null, empty, json, text, binary) with sizes."""
    body = F.col("Body")
    text = body.cast("string")
    valid, doc, is_object = _json_body()
    size = F.octet_length(body).cast("long")
    kind = (
        F.when(body.isNull(), F.lit("null"))
        .when(size == 0, F.lit("empty"))
        .when(valid & F.ltrim(text).startswith("{") & is_object, F.lit("json"))
        .when(valid & ~F.contains(body, F.unhex(F.lit("00"))), F.lit("text"))
        .otherwise(F.lit("binary"))
    )
    has_id = F.variant_get(doc, "$.id", "variant").isNotNull()
    rec = capture_records(spark, tables_dir).select(
        "eventhub", kind.alias("kind"), F.coalesce(size, F.lit(0)).alias("_size"),
        F.when(kind == "json", has_id).alias("_has_id"),
    )
    return rec.groupBy("eventhub", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_size").cast("long").alias("total_bytes"),
        F.max("_size").cast("long").alias("max_bytes"),
        F.sum(F.when(F.col("_has_id"), 1).otherwise(0)).cast("long").alias("with_id"),
    )


def compacted_events(records: DataFrame) -> DataFrame:
    """Distinct records as an event table with parsed times and the partition key."""
    rec = distinct_records(records)
    ts = capture_time("EnqueuedTimeUtc")
    return rec.select(
        *CAPTURE_ID,
        ts.alias("ts"),
        utc_date(ts).alias("event_date"),
        F.col("Body").alias("body"),
        F.col("Properties").alias("properties"),
        partition_key().alias("partition_key"),
    )


def archive_compaction(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the archive as a deduplicated table partitioned by hub and event date.

    A rerun replaces only the partitions it writes (dynamic partition overwrite).
    """
    out_path = out_path or staging_path(spark, "capture-compacted")
    events = compacted_events(capture_records(spark, tables_dir))
    (
        # Rebalancing splits a large hub-day over several tasks and files.
        events.hint("rebalance", "eventhub", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("eventhub", "event_date")
        .parquet(out_path)
    )
    return spark.read.parquet(out_path).select(
        "namespace", "eventhub", "partition_id", "SequenceNumber", "ts", "event_date", "body",
        "properties", "partition_key",
    )


STORE_COLUMNS = (
    "namespace", "eventhub", "partition_id", "SequenceNumber", "ts", "body", "properties",
    "partition_key", "year", "month", "day", "hour", "minute",
)


def store_rows(records: DataFrame) -> DataFrame:
    return records.select(
        *CAPTURE_ID,
        capture_time("EnqueuedTimeUtc").alias("ts"),
        F.col("Body").alias("body"),
        F.col("Properties").alias("properties"),
        partition_key().alias("partition_key"),
        "year", "month", "day", "hour", "minute",
    )


def kept_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of the hubs in ``incoming`` that it does not replace."""
    # One row for each hub: broadcast, or a join by hub would bring all rows of a hub into one task.
    touched = F.broadcast(incoming.select("eventhub").distinct())
    return existing.join(touched, on="eventhub", how="left_semi").join(
        incoming.select(*CAPTURE_ID), on=list(CAPTURE_ID), how="left_anti"
    )


def merge_into(spark: SparkSession, incoming: DataFrame, store_path: str) -> None:
    """Upsert rows keyed by source event into a table partitioned by hub.

    New keys are inserted, existing keys take the incoming values. Only the hub
    partitions that receive rows are rewritten; the merged rows are checkpointed
    first, so the table is never read and overwritten in the same job.
    """
    incoming = incoming.dropDuplicates(list(CAPTURE_ID))
    existing = table_if_written(spark, store_path)
    if existing is not None:
        kept = kept_rows(existing, incoming)
        merged = kept.select(*STORE_COLUMNS).unionByName(incoming.select(*STORE_COLUMNS))
    else:
        merged = incoming.select(*STORE_COLUMNS)
    merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("eventhub")
        .parquet(store_path)
    )


def merge_into_event_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the whole archive into an empty keyed store, twice; returns the store."""
    store_path = store_path or staging_path(spark, "event-store")
    rows = store_rows(capture_records(spark, tables_dir))
    merge_into(spark, rows, store_path)
    merge_into(spark, rows, store_path)
    return spark.read.parquet(store_path).select(*STORE_COLUMNS)


def committed_progress(progress: DataFrame) -> DataFrame:
    """Per source partition, the sequence number of its latest commit (ties: highest)."""
    return progress.groupBy(*SOURCE_PARTITION).agg(
        F.max_by(
            F.struct(F.col("last_sequence_number").alias("seq"), F.col("committed_at").alias("at")),
            F.struct("committed_at", F.coalesce("last_sequence_number", F.lit(-(2**62)))),
        ).alias("_p")
    ).select(*SOURCE_PARTITION, F.col("_p.seq").alias("committed"), F.col("_p.at").alias("last_commit"))


def incremental_ingest(
    spark: SparkSession, records: DataFrame, progress: DataFrame, table_path: str, progress_path: str
) -> DataFrame:
    """Append records past the committed progress to the event table, then commit.

    Returns the rows this run appended. Rows already in the table (a stop between
    append and commit) are not appended twice; a rerun after the commit adds nothing.
    """
    own = table_if_written(spark, progress_path)
    if own is not None:
        progress = progress.select(*SOURCE_PARTITION, "last_sequence_number", "committed_at").unionByName(own)
    marks = committed_progress(progress)
    cand = (
        records.join(marks, on=list(SOURCE_PARTITION), how="left")
        .where(F.col("committed").isNull() | (F.col("SequenceNumber") > F.col("committed")))
        .dropDuplicates(list(CAPTURE_ID))
        .select(
            *CAPTURE_ID,
            capture_time("EnqueuedTimeUtc").alias("ts"),
            F.col("Body").alias("body"),
            "capture_file",
        )
    )
    # What the commit covers includes rows that a stopped run appended but never committed.
    reached = cand.groupBy(*SOURCE_PARTITION).agg(F.max("SequenceNumber").alias("last_sequence_number")).checkpoint(eager=True)
    table = table_if_written(spark, table_path)
    if table is not None:
        cand = cand.join(table.select(*CAPTURE_ID), on=list(CAPTURE_ID), how="left_anti")
    new_rows = cand.checkpoint(eager=True)
    new_rows.write.mode("append").parquet(table_path)
    now = dt.datetime.now(dt.timezone.utc)
    commit = reached.withColumn("committed_at", F.lit(now).cast("timestamp"))
    commit.write.mode("append").parquet(progress_path)
    return new_rows


def incremental_capture_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the records past the committed progress into a clean event table."""
    table_path = staging_path(spark, "ingest-events")
    progress_path = staging_path(spark, "ingest-progress")
    return incremental_ingest(
        spark,
        capture_records(spark, tables_dir),
        read_table(spark, tables_dir, "ingest_progress"),
        table_path,
        progress_path,
    )


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far committed ingest progress trails the archive, per source partition."""
    marks = committed_progress(read_table(spark, tables_dir, "ingest_progress"))
    seqs = capture_records(spark, tables_dir).select(*SOURCE_PARTITION, "SequenceNumber")
    joined = seqs.join(marks, on=list(SOURCE_PARTITION), how="left")
    pending = F.when(
        F.col("committed").isNull() | (F.col("SequenceNumber") > F.col("committed")),
        F.col("SequenceNumber"),
    )
    return joined.groupBy(*SOURCE_PARTITION).agg(
        F.first("committed").alias("committed"),
        F.max("SequenceNumber").alias("max_seq"),
        F.countDistinct(pending).alias("pending"),
        F.first("last_commit").alias("last_commit"),
    )


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition keys of archived events that match no registered device id.

    Events are reduced to one row per key before the registry is consulted, so a
    hot key never reaches the join as a skewed key.
    """
    rec = distinct_events(
        capture_records(spark, tables_dir).where(partition_key().isNotNull()),
        partition_key().alias("key"),
        capture_time("EnqueuedTimeUtc").alias("ts"),
    )
    per_key = rec.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    devices = read_table(spark, tables_dir, "devices").select(F.col("device_id").alias("key"))
    return per_key.join(devices, on="key", how="left_anti")


def device_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending device and UTC day: events, bytes, first/last event, partitions used."""
    rec = distinct_events(
        capture_records(spark, tables_dir),
        partition_key().alias("key"),
        capture_time("EnqueuedTimeUtc").alias("ts"),
        F.octet_length("Body").cast("long").alias("_bytes"),
    ).where(F.col("key").isNotNull() & F.col("ts").isNotNull())
    return rec.groupBy("key", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("body_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct("eventhub").alias("n_hubs"),
        F.countDistinct("eventhub", "partition_id").alias("n_source_partitions"),
    )


def tenant_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and bytes per device tenant and UTC day; JSON body ids matched loosely.

    Events are first reduced to one row per (device, day), so the join with the
    registry sees each device once per day however many events it sent.
    """
    valid, doc, is_object = _json_body()
    device = F.when(valid & is_object, json_text("Body", "$.id"))
    rec = distinct_events(
        capture_records(spark, tables_dir),
        F.lower(F.trim(device)).alias("device_id"),
        capture_time("EnqueuedTimeUtc").alias("ts"),
        F.octet_length("Body").cast("long").alias("_bytes"),
    ).where(F.col("ts").isNotNull())
    per_device = rec.groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_bytes"), F.lit(0)).alias("_b")
    )
    devices = read_table(spark, tables_dir, "devices").select("device_id", "tenant")
    joined = per_device.join(devices, on="device_id", how="left")
    return joined.groupBy("tenant", "day").agg(
        F.sum("_n").cast("long").alias("n_events"),
        F.sum("_b").cast("long").alias("body_bytes"),
        F.countDistinct(F.when(F.col("tenant").isNotNull(), F.col("device_id"))).alias("n_devices"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return
# ---------------------------------------------------------------------------


_DISTINCT = (
    "(SELECT DISTINCT ON (namespace, eventhub, partition_id, SequenceNumber) * FROM capture_records)"
)

DUPLICATE_CAPTURE_REPORT_SQL = """
SELECT namespace, eventhub, partition_id, SequenceNumber, count(*) AS copies,
       CAST(any_value(octet_length(Body)) AS BIGINT) AS body_bytes, any_value(capture_file) AS capture_file
FROM capture_records GROUP BY ALL HAVING count(*) > 1
"""

LATE_RECORDS_SQL = f"""
WITH r AS (
  SELECT namespace, eventhub, partition_id, SequenceNumber, {_cts('EnqueuedTimeUtc')} AS ts,
         make_timestamp(year, month, day, hour, minute, 0) AS dir_start
  FROM {_DISTINCT})
SELECT *, CAST(floor(epoch(dir_start - ts) / 60) AS BIGINT) AS lateness_minutes
FROM r WHERE ts IS NOT NULL AND dir_start > ts
"""

SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT namespace, eventhub, partition_id, SequenceNumber FROM capture_records),
p AS (SELECT *, lead(SequenceNumber) OVER (PARTITION BY namespace, eventhub, partition_id
                                          ORDER BY SequenceNumber) AS nxt FROM s)
SELECT namespace, eventhub, partition_id, SequenceNumber AS gap_after, nxt AS gap_before,
       nxt - SequenceNumber - 1 AS missing
FROM p WHERE nxt - SequenceNumber > 1
"""

CAPTURE_INVENTORY_SQL = f"""
SELECT capture_file, any_value(eventhub) AS eventhub, any_value(partition_id) AS partition_id,
       any_value(year) AS year, any_value(month) AS month, any_value(day) AS day,
       any_value(hour) AS hour, any_value(minute) AS minute, count(*) AS n_rows,
       count(DISTINCT (namespace, eventhub, partition_id, SequenceNumber)) AS n_events,
       CAST(coalesce(sum(octet_length(Body)), 0) AS BIGINT) AS body_bytes,
       count(*) FILTER (WHERE {_cts('EnqueuedTimeUtc')} IS NULL) AS n_bad_time,
       min({_cts('EnqueuedTimeUtc')}) AS min_ts, max({_cts('EnqueuedTimeUtc')}) AS max_ts
FROM capture_records GROUP BY capture_file
"""

VALIDATE_CAPTURE_SQL = f"""
SELECT namespace, eventhub, partition_id, SequenceNumber, capture_file,
       CASE WHEN EnqueuedTimeUtc IS NULL THEN 'null_time'
            WHEN {_cts('EnqueuedTimeUtc')} IS NULL THEN 'bad_time'
            WHEN Body IS NULL THEN 'null_body'
            WHEN octet_length(Body) > 262144 THEN 'oversized' END AS reason,
       EnqueuedTimeUtc
FROM capture_records
WHERE EnqueuedTimeUtc IS NULL OR {_cts('EnqueuedTimeUtc')} IS NULL OR Body IS NULL OR octet_length(Body) > 262144
"""

OVERSIZED_EVENTS_SQL = f"""
SELECT r.namespace, r.eventhub, r.partition_id, r.SequenceNumber, h.hub_id,
       CAST(octet_length(r.Body) AS BIGINT) AS body_bytes, h.max_batch_bytes,
       r.SystemProperties['x-opt-partition-key'] AS partition_key
FROM {_DISTINCT} r JOIN target_hubs h ON octet_length(r.Body) > h.max_batch_bytes
"""

UNREGISTERED_DEVICES_SQL = f"""
SELECT SystemProperties['x-opt-partition-key'] AS key, count(*) AS n_events,
       min({_cts('EnqueuedTimeUtc')}) AS first_seen, max({_cts('EnqueuedTimeUtc')}) AS last_seen
FROM {_DISTINCT}
WHERE SystemProperties['x-opt-partition-key'] IS NOT NULL
  AND SystemProperties['x-opt-partition-key'] NOT IN (SELECT device_id FROM devices)
GROUP BY 1
"""

DEVICE_ACTIVITY_DAILY_SQL = f"""
WITH r AS (SELECT SystemProperties['x-opt-partition-key'] AS key, {_cts('EnqueuedTimeUtc')} AS ts,
                  octet_length(Body) AS b, eventhub, partition_id FROM {_DISTINCT})
SELECT key, CAST(ts AS DATE) AS day, count(*) AS n_events, CAST(coalesce(sum(b), 0) AS BIGINT) AS body_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT eventhub) AS n_hubs,
       count(DISTINCT (eventhub, partition_id)) AS n_source_partitions
FROM r WHERE key IS NOT NULL AND ts IS NOT NULL GROUP BY key, CAST(ts AS DATE)
"""

INGEST_LAG_SQL = """
WITH p AS (
  SELECT namespace, eventhub, partition_id,
         arg_max_null(last_sequence_number, (committed_at, coalesce(last_sequence_number, -4611686018427387904))) AS committed,
         max(committed_at) AS last_commit
  FROM ingest_progress GROUP BY ALL)
SELECT c.namespace, c.eventhub, c.partition_id, any_value(p.committed) AS committed,
       max(c.SequenceNumber) AS max_seq,
       count(DISTINCT c.SequenceNumber) FILTER (WHERE p.committed IS NULL OR c.SequenceNumber > p.committed) AS pending,
       any_value(p.last_commit) AT TIME ZONE 'UTC' AS last_commit
FROM capture_records c LEFT JOIN p USING (namespace, eventhub, partition_id)
GROUP BY c.namespace, c.eventhub, c.partition_id
"""

TENANT_EVENT_COUNTS_SQL = f"""
WITH r AS (
  SELECT lower(trim(CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                         THEN json_extract_string(txt, '$.id') END)) AS device_id, ts, b
  FROM (SELECT try(decode(Body)) AS txt, {_cts('EnqueuedTimeUtc')} AS ts, octet_length(Body) AS b
        FROM {_DISTINCT}))
SELECT d.tenant, CAST(r.ts AS DATE) AS day, count(*) AS n_events, CAST(coalesce(sum(r.b), 0) AS BIGINT) AS body_bytes,
       count(DISTINCT CASE WHEN d.tenant IS NOT NULL THEN r.device_id END) AS n_devices
FROM r LEFT JOIN devices d USING (device_id)
WHERE r.ts IS NOT NULL GROUP BY d.tenant, CAST(r.ts AS DATE)
"""


DEDUP_CAPTURE_RECORDS_SQL = f"""
SELECT namespace, eventhub, partition_id, SequenceNumber, "Offset", EnqueuedTimeUtc, SystemProperties, Properties,
       Body, year, month, day, hour, minute, capture_file
FROM {_DISTINCT}
"""

ARCHIVE_COMPACTION_SQL = f"""
SELECT namespace, eventhub, partition_id, SequenceNumber, {_cts('EnqueuedTimeUtc')} AS ts,
       CAST({_cts('EnqueuedTimeUtc')} AS DATE) AS event_date, Body AS body, Properties AS properties,
       SystemProperties['x-opt-partition-key'] AS partition_key
FROM {_DISTINCT}
"""

MERGE_INTO_EVENT_STORE_SQL = f"""
SELECT namespace, eventhub, partition_id, SequenceNumber, {_cts('EnqueuedTimeUtc')} AS ts, Body AS body,
       Properties AS properties, SystemProperties['x-opt-partition-key'] AS partition_key,
       year, month, day, hour, minute
FROM {_DISTINCT}
"""

INCREMENTAL_CAPTURE_INGEST_SQL = f"""
WITH p AS (
  SELECT namespace, eventhub, partition_id,
         arg_max_null(last_sequence_number, (committed_at, coalesce(last_sequence_number, -4611686018427387904))) AS committed
  FROM ingest_progress GROUP BY ALL)
SELECT r.namespace, r.eventhub, r.partition_id, r.SequenceNumber, {_cts('r.EnqueuedTimeUtc')} AS ts, r.Body AS body,
       r.capture_file
FROM {_DISTINCT} r LEFT JOIN p USING (namespace, eventhub, partition_id)
WHERE p.committed IS NULL OR r.SequenceNumber > p.committed
"""

JSON_FIELD_EXTRACT_SQL = f"""
WITH d AS (SELECT namespace, eventhub, partition_id, SequenceNumber, {_jobj(_txt())} AS js FROM {_DISTINCT}),
j AS (SELECT * FROM d WHERE js IS NOT NULL)
SELECT namespace, eventhub, partition_id, SequenceNumber,
       {_jid('js')} AS id,
       CASE WHEN json_type(js, '$.k') = 'VARCHAR' THEN json_extract_string(js, '$.k') END AS k,
       CASE WHEN json_type(js, '$.v') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.v') AS DOUBLE) END AS v,
       CASE WHEN json_type(js, '$.seq') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.seq') AS BIGINT) END AS seq,
       CASE WHEN json_type(js, '$.at') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(js, '$.at'),
                       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
            THEN try_cast(replace(json_extract_string(js, '$.at'), 'Z', '') AS TIMESTAMP) END AS at,
       CASE WHEN json_type(js, '$.note') = 'VARCHAR' THEN json_extract_string(js, '$.note') END AS note,
       CASE WHEN json_type(js, '$.tags') = 'ARRAY' THEN CAST(json_array_length(js, '$.tags') AS INTEGER) END AS n_tags
FROM j
"""

BODY_FORMAT_PROFILE_SQL = f"""
WITH c AS (SELECT eventhub, Body, octet_length(Body) AS sz, {_txt()} AS txt FROM capture_records),
k AS (SELECT eventhub, sz, txt,
             CASE WHEN Body IS NULL THEN 'null' WHEN sz = 0 THEN 'empty'
                  WHEN txt IS NOT NULL AND ltrim(txt) LIKE '{{%' AND {_jobj('txt')} IS NOT NULL THEN 'json'
                  WHEN txt IS NOT NULL AND position(chr(0) IN txt) = 0 THEN 'text'
                  ELSE 'binary' END AS kind
      FROM c)
SELECT eventhub, kind, count(*) AS n_rows, CAST(coalesce(sum(sz), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(max(sz), 0) AS BIGINT) AS max_bytes,
       count(*) FILTER (WHERE kind = 'json' AND json_extract({_jobj('txt')}, '$.id') IS NOT NULL) AS with_id
FROM k GROUP BY eventhub, kind
"""
