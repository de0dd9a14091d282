"""Continuous forwarding of arriving capture files in full batches.

A destination's open batch outlives the micro-batch: its messages are stored under the
stream's own progress folder and go in front of the next micro-batch's. There the usual
next-fit operator packs them again from the batch's first message on, so the split of the
stream into micro-batches never shows in the batches, and a frequent destination is packed by
many tasks. All that is kept between micro-batches is one open batch for each destination.

Every micro-batch writes its messages, open batches and quarantined records under its own
number and replaces them as a whole, so running one again after a failure repeats nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.functions.routing import key_partition
from rewind.functions.timeparse import capture_time, utc_timestamp
from rewind.operators.batching import next_fit
from rewind.operators.events import CAPTURE_ID, partition_key
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES

#: Number of the folder that takes the last batches when the stream has ended.
END = -1
_ORDER = ("carried", "filed_at", "ts", *CAPTURE_ID)
_OPEN = (
    "eh_partition int, batch_idx long, filed_at timestamp, ts timestamp, namespace string, eventhub string, "
    "partition_id int, SequenceNumber long, body binary"
)


def forward(stream: DataFrame, sink_dir: str, quarantine_dir: str, progress_dir: str, n: int = 12, limit: int = DEFAULT_MAX_BATCH_BYTES) -> None:
    """Send the capture records that have arrived, in full batches, to the table sink ``sink_dir``.

    A destination takes its messages by directory time, then event time and identity. Files of
    one directory time must arrive together, and later ones afterwards. Records without a
    readable time or a body, or with a body over ``limit``, go to ``quarantine_dir`` with a
    reason. Call it again to go on where it stopped, and ``finish`` once no more files will come.
    """
    records = stream.select(
        *CAPTURE_ID, "EnqueuedTimeUtc", F.col("Body").alias("body"), capture_time("EnqueuedTimeUtc").alias("ts"),
        utc_timestamp("year", "month", "day", "hour", "minute").alias("filed_at"),
        key_partition(F.coalesce(partition_key(), F.lit("")), n).alias("eh_partition"),
    )
    reason = F.when(F.col("ts").isNull(), "no readable time").when(F.col("body").isNull(), "no body")
    records = records.withColumn("reason", reason.when(F.octet_length("body") > limit, "body over the batch limit"))

    def send(batch: DataFrame, number: int) -> None:
        # quarantine, the sample of the sort keys and the sort each take all records: read the arrived files once
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            send_stored(batch, number)
        finally:
            batch.unpersist()

    def send_stored(batch: DataFrame, number: int) -> None:
        rejected = batch.where("reason is not null").select(*CAPTURE_ID, "filed_at", "EnqueuedTimeUtc", "body", "reason")
        rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/micro_batch={number}")
        waiting = _open_batches(batch.sparkSession, progress_dir, number - 1)
        arrived = batch.where("reason is null").select(*[c.split()[0] for c in _OPEN.split(", ") if not c.startswith("batch_idx")])
        both = waiting.drop("batch_idx").withColumn("carried", F.lit(0)).unionByName(arrived.withColumn("carried", F.lit(1)))
        packed = next_fit(both.withColumn("size", F.octet_length("body")), ["eh_partition"], _ORDER, "size", limit, ["body"])

        # one row for each destination: its open batch's number before, and the last one packed now
        before = waiting.groupBy("eh_partition").agg(F.max("batch_idx").alias("first"))
        spans = packed.groups.select("eh_partition", "n_batches").join(before, "eh_partition", "left")
        messages = packed.events.withColumnRenamed("batch_idx", "place").join(F.broadcast(spans), "eh_partition")
        messages = messages.withColumn("batch_idx", F.coalesce("first", F.lit(0)) + F.col("place"))
        is_open = F.col("place") == F.col("n_batches") - 1
        _deliver(messages.where(~is_open), sink_dir, number)
        messages.where(is_open).select(*[c.split()[0] for c in _OPEN.split(", ")]).write.mode("overwrite").parquet(f"{progress_dir}/open/{number}")
        packed.release()

    query = records.writeStream.foreachBatch(send).option("checkpointLocation", f"{progress_dir}/files").trigger(availableNow=True).start()
    query.awaitTermination()


def _open_batches(spark: SparkSession, progress_dir: str, number: int) -> DataFrame:
    if number < 0:
        return spark.createDataFrame([], _OPEN)
    return spark.read.schema(_OPEN).parquet(f"{progress_dir}/open/{number}")


def _deliver(messages: DataFrame, sink_dir: str, number: int) -> None:
    """Write messages whose tasks already hold consecutive runs of each destination, as next-fit batching leaves them."""
    columns = ["eh_partition", "batch_idx", "ts", "body", *CAPTURE_ID]
    ordered = messages.select(*columns, "filed_at").sortWithinPartitions("eh_partition", "batch_idx", "filed_at", "ts", *CAPTURE_ID)
    ordered.select(*columns).write.mode("overwrite").partitionBy("eh_partition").parquet(f"{sink_dir}/micro_batch={number}")


def finish(spark: SparkSession, sink_dir: str, progress_dir: str) -> None:
    """Send every destination's last batch, after the stream has ended; a repeated call changes nothing."""
    commits = spark.read.format("binaryFile").load(f"{progress_dir}/files/commits").select(F.max(F.regexp_extract("path", r"/(\d+)$", 1).cast("int")))
    last = _open_batches(spark, progress_dir, commits.first()[0])
    _deliver(last.repartitionByRange("eh_partition", "batch_idx"), sink_dir, END)


def sent_batches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per batch in the sink: its number per destination, messages, bytes and first and last event time."""
    return spark.read.parquet(sink_dir).groupBy("eh_partition", "batch_idx").agg(
        F.count("*").alias("n_messages"), F.sum(F.octet_length("body")).alias("size_bytes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
