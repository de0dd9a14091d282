"""Streaming variants of replay and ingest: capture files are read as they arrive.

Every job keeps a checkpoint of the files it consumed, so a restart continues
where the last committed micro-batch ended. Outputs written per micro-batch are
keyed by the batch id and overwritten as a unit, so a micro-batch that is run
again after a failure does not add rows twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rewind.functions.routing import key_partition
from rewind.functions.timeparse import capture_time
from rewind.operators.events import CAPTURE_ID, partition_key
from rewind.sources.inputs import reader_format


def capture_stream(
    spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """Capture records read as a stream of files (oldest first), a few files per batch."""
    return (
        spark.readStream.format(reader_format(fmt))
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(source_dir)
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_replay(
    spark: SparkSession,
    stream: DataFrame,
    sink_dir: str,
    outcome_dir: str,
    checkpoint_dir: str,
    anchor_ms: int,
    step_ms: int,
    n: int = 12,
) -> None:
    """Keyed replay of a capture stream on a fixed grid, one micro-batch at a time.

    Each micro-batch's events are sent to the table sink in time order per
    destination, and one outcome row per (slice, destination) of the batch is
    recorded under the batch id.
    """
    ts = capture_time("EnqueuedTimeUtc")
    events = (
        stream.select(
            *CAPTURE_ID,
            ts.alias("ts"),
            F.col("Body").alias("body"),
            key_partition(F.coalesce(partition_key(), F.lit("")), n).alias("eh_partition"),
        )
        .where(F.col("ts").isNotNull() & (F.unix_millis("ts") >= F.lit(anchor_ms)))
        .withColumn("slice_idx", F.floor((F.unix_millis("ts") - F.lit(anchor_ms)) / F.lit(step_ms)).cast("long"))
    )

    def send(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            tagged.select("batch_id", "eh_partition", "slice_idx", "ts", "body", *CAPTURE_ID)
            .repartition("eh_partition")
            .sortWithinPartitions("eh_partition", "ts", *CAPTURE_ID)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "eh_partition")
            .parquet(sink_dir)
        )
        (
            tagged.groupBy("batch_id", "slice_idx", "eh_partition")
            .agg(
                F.count(F.lit(1)).alias("n_events"),
                F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("size_bytes"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(outcome_dir)
        )

    q = (
        events.writeStream.foreachBatch(send)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def replay_totals(spark: SparkSession, outcome_dir: str) -> DataFrame:
    """Per (slice, destination): events and bytes summed over all micro-batches."""
    return spark.read.parquet(outcome_dir).groupBy("slice_idx", "eh_partition").agg(
        F.sum("n_events").cast("long").alias("n_events"), F.sum("size_bytes").cast("long").alias("size_bytes")
    )


def stream_window_counts(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    window: str = "5 minutes",
    delay: str = "24 hours",
) -> None:
    """Events and bytes per hub and event-time window, tolerating late records.

    Window state lives until the watermark passes it; every micro-batch writes the
    windows it updated, keyed by batch id.
    """
    ts = capture_time("EnqueuedTimeUtc")
    counted = (
        stream.select("eventhub", ts.alias("ts"), F.octet_length("Body").cast("long").alias("_bytes"))
        .where(F.col("ts").isNotNull())
        .withWatermark("ts", delay)
        .groupBy("eventhub", F.window("ts", window))
        .agg(F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("size_bytes"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                "eventhub",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "n_events",
                "size_bytes",
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    q = (
        counted.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest (complete) value of every window written by the counting stream."""
    rows = spark.read.parquet(out_dir)
    return rows.groupBy("eventhub", "window_start").agg(
        F.max_by(F.struct("window_end", "n_events", "size_bytes"), "batch_id").alias("_v")
    ).select("eventhub", "window_start", "_v.window_end", "_v.n_events", "_v.size_bytes")


def stream_dedup(
    spark: SparkSession,
    stream: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    delay: str = "24 hours",
) -> None:
    """Clean event table without re-captured copies, plus a quarantine of bad times.

    Copies are dropped across micro-batches and restarts by the state kept within
    the watermark delay; both outputs are exactly-once file sinks.
    """
    ts = capture_time("EnqueuedTimeUtc")
    parsed = stream.withColumn("ts", ts)
    clean = (
        parsed.where(F.col("ts").isNotNull())
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(list(CAPTURE_ID))
        .select(*CAPTURE_ID, "ts", F.col("Body").alias("body"), partition_key().alias("partition_key"))
    )
    bad = parsed.where(F.col("ts").isNull()).drop("ts")
    q1 = (
        clean.writeStream.format("parquet")
        .option("path", clean_dir)
        .option("checkpointLocation", checkpoint_dir + "/clean")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir + "/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)
    _run(q2)
