"""Forwarding in full batches: neither micro-batches nor restarts show in what is sent."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from rewind.streaming import forwarding
from rewind.streaming.capture_stream import capture_stream
from tests.brute import java_partition, next_fit

SCHEMA = (
    "SequenceNumber bigint, EnqueuedTimeUtc string, SystemProperties map<string,string>, Body binary, namespace string, "
    "eventhub string, partition_id int, year int, month int, day int, hour int, minute int"
)
LIMIT = 64


def test_batches_stay_open_across_micro_batches_and_restarts(spark, scratch_dir):
    # Made-up records of four arrivals; a few have no time, no body or a body that is too large.
    def record(k):
        text = f"3/4/2026 2:{k % 60:02}:09 PM" if k % 31 else "not a time"
        body = None if k % 37 == 5 else bytes(70 if k % 41 == 7 else k * 7 % 30)
        return (k, text, {"x-opt-partition-key": "hot" if k % 3 else f"dev-{k % 7}"}, body, "ns", "hub", 0, 2026, 3, 4, 14, k // 50)

    records = [record(k) for k in range(200)]
    sink, bad, progress, source = (f"{scratch_dir}/{name}" for name in ("sink", "bad", "progress", "source"))
    for arrival in range(4):
        spark.createDataFrame(records[arrival * 50 : arrival * 50 + 50], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if arrival != 1:  # two arrivals meet the same run as two micro-batches
            forwarding.forward(capture_stream(spark, source, spark.createDataFrame([], SCHEMA).schema), sink, bad, progress, n=3, limit=LIMIT)
    before_end = forwarding.sent_batches(spark, sink).count()
    for _ in range(2):
        forwarding.finish(spark, sink, progress)

    good, expected = defaultdict(list), {}
    for r in records:
        if r[1] != "not a time" and r[3] is not None and len(r[3]) <= LIMIT:
            good[java_partition(r[2]["x-opt-partition-key"], 3)].append((r[11], r[1], r[0], len(r[3])))
    for destination, messages in good.items():
        messages.sort()
        for batch, m in zip(next_fit([m[3] for m in messages], LIMIT), messages, strict=True):
            n, size = expected.get((destination, batch), (0, 0))
            expected[destination, batch] = (n + 1, size + m[3])
    got = {(r.eh_partition, r.batch_idx): (r.n_messages, r.size_bytes) for r in forwarding.sent_batches(spark, sink).collect()}
    assert got == expected and before_end == len(expected) - len(good)
    assert spark.read.parquet(bad).count() == len(records) - sum(map(len, good.values()))


def test_arrived_records_are_read_once_and_sent_in_order(spark, scratch_dir):
    # Made-up records: repeated ones, and some without a time or a body.
    rows = [(k % 190, f"3/4/2026 2:{k % 60:02}:09 PM" if k % 31 else None, {"x-opt-partition-key": f"dev-{k % 5}"}, bytes(k % 30) if k % 37 else None, "ns", "hub", 0, 2026, 3, 4, 14, 0) for k in range(200)]
    sink, bad, progress, source = (f"{scratch_dir}/{name}" for name in ("sink", "bad", "progress", "source"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(source)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    stream = capture_stream(spark, source, spark.createDataFrame([], SCHEMA).schema, files_per_batch=3)
    forwarding.forward(stream.withColumn("EnqueuedTimeUtc", counted.asNondeterministic()("EnqueuedTimeUtc")), sink, bad, progress, n=3, limit=LIMIT)
    assert reads.value == len(rows)

    for destination in Path(sink).glob("micro_batch=*/eh_partition=*"):
        order = []
        for file in sorted(destination.glob("*.parquet")):
            order += [(r.batch_idx, r.ts, r.SequenceNumber) for r in spark.read.parquet(str(file)).collect()]
        assert order == sorted(order)
    forwarding.finish(spark, sink, progress)
    assert spark.read.parquet(sink).count() + spark.read.parquet(bad).count() == len(rows)
