"""Publishing a replay plan: to a table sink, or through a pluggable sender.

Both paths send each (slice, destination) group in plan order and keep a barrier
between slices: slice k is finished before slice k+1 starts. The plan's per-event
rows are staged once, partitioned by slice, so every slice job reads only its own
files. Each publish call runs its sends exactly once and returns outcome rows that
are already computed, so later actions on the result do not send again.

Table sink: the messages of a slice are appended to a Parquet table partitioned by
destination, in send order (``seq`` counts a destination's messages over the run).

Sender: one task per destination (rows placed by destination number, no hash
collisions) streams its rows through a :class:`Publisher`. After every full batch
it pauses ``wait_ms`` (not after the group's last batch); on a busy reply it waits
five seconds and resends the batch once. A failed group reports its error and the
replay goes on with the other groups. A ledger of accepted batches keeps retried tasks
and new runs from sending a batch twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewind.operators.ledger import Accepted, SendLedger
from rewind.operators.replay_plan import ReplayPlan, outcomes
from rewind.operators.reports import group_offsets
from rewind.session import ship_package, staging_path

BUSY_RETRY_SECONDS = 5.0

SINK_SCHEMA = "eh_partition int, seq long, slice_idx long, batch_idx long, body binary, original_ts long"
SINK_COLUMNS = tuple(column.split()[0] for column in SINK_SCHEMA.split(", "))


class ServerBusyError(RuntimeError):
    """The destination asked the sender to slow down; the batch may be resent."""


class Publisher(Protocol):
    """A destination that receives batches of messages for one partition at a time.

    Instances are pickled to the executors; ``open`` and ``close`` run there.
    """

    def partition_count(self) -> int: ...

    def open(self) -> None: ...

    def send_batch(self, partition: int, partition_key: str, messages: list[dict]) -> None: ...

    def close(self) -> None: ...


#: Consecutive messages of a destination that stay together when bodies are attached.
MESSAGES_TOGETHER = 20_000


def attach_bodies(messages: DataFrame, bodies: DataFrame, keys) -> DataFrame:
    """Add ``body`` by ``event_id`` and deal the messages out in runs of each destination.

    A destination's messages then lie in few files, and a hot destination in many tasks.
    """
    run = F.floor(F.col("seq") / MESSAGES_TOGETHER)
    return messages.join(bodies.select("event_id", "body"), "event_id").drop("event_id").repartition(*keys, run)


def sendable_messages(plan: ReplayPlan) -> DataFrame:
    """Per-event messages of the successful groups, with their send position ``seq``."""
    if plan.events is None:
        raise ValueError("the plan was made without per-event batches")
    offsets = group_offsets(plan)
    ev = plan.events.where(~F.col("group_failed"))
    return ev.join(offsets, on=plan.group_keys, how="inner").select(
        *[k for k in plan.group_keys if k not in ("slice_idx", "eh_partition")],
        "eh_partition",
        (F.col("seq_offset") + F.col("pos")).alias("seq"),
        "slice_idx",
        "batch_idx",
        *[c for c in ("body", "event_id") if c in plan.events.columns],
        F.unix_millis("ts").alias("original_ts"),
        *[c for c in ("Properties",) if c in plan.events.columns],
    )


def _with_bodies(plan: ReplayPlan, bodies: DataFrame | None) -> DataFrame:
    """The plan's sendable messages, with their bodies from ``bodies`` if the plan has none."""
    messages = sendable_messages(plan)
    return messages if bodies is None else attach_bodies(messages, bodies, plan.group_keys)


@dataclass(frozen=True)
class Staged:
    """Messages written once, partitioned by slice, and the schema of one slice."""

    path: str
    schema: T.StructType


def _stage(spark: SparkSession, messages: DataFrame, extra_keys=()) -> Staged:
    """Write the messages once, partitioned by slice.

    The plan's events are already range-partitioned and sorted by (slice, group,
    send order), so a hot group is written by many tasks and no shuffle is needed.
    """
    path = staging_path(spark, "replay-stage")
    messages.write.mode("errorifexists").partitionBy("slice_idx").parquet(path)
    schema = T.StructType([f for f in messages.schema.fields if f.name != "slice_idx"])
    return Staged(path, schema)


def publish_to_table(
    spark: SparkSession, plan: ReplayPlan, sink_path: str, slice_barrier: bool = True, bodies: DataFrame | None = None
) -> DataFrame:
    """Append every successful group's messages to ``sink_path``, partitioned by destination.

    Returns the outcome rows with wall-clock ``started_at``/``finished_at`` of the slice
    job that wrote each group; failed groups write nothing and keep their error. A plan of
    events without bodies gets them from ``bodies`` (``event_id``, ``body``), for what is sent.
    """
    messages = _with_bodies(plan, bodies)
    extra = [k for k in plan.group_keys if k not in ("slice_idx", "eh_partition")]
    times = []
    if slice_barrier:
        staged = _stage(spark, messages, extra)
        with_messages = set(plan.slices(successful_only=True))
        for k in plan.slices():
            started = dt.datetime.now(dt.timezone.utc)
            if k in with_messages:
                _write_sink(_staged_slice(spark, staged, k), sink_path, extra)
            times.append((k, started, dt.datetime.now(dt.timezone.utc)))
    else:
        started = dt.datetime.now(dt.timezone.utc)
        _write_sink(messages, sink_path, extra)
        finished = dt.datetime.now(dt.timezone.utc)
        times = [(k, started, finished) for k in plan.slices()]
    return _with_times(spark, plan, times)


def _staged_slice(spark: SparkSession, staged: Staged, k: int) -> DataFrame:
    """One slice of the staged messages: only that slice's folder is listed and read,
    with the known schema (no footers are read to infer it)."""
    part = spark.read.schema(staged.schema).parquet(f"{staged.path}/slice_idx={int(k)}")
    return part.withColumn("slice_idx", F.lit(int(k)).cast("long"))


def open_sink(spark: SparkSession, sink_path: str) -> None:
    """Make sure that the sink can be read, also if no message is ever sent to it."""
    spark.createDataFrame([], SINK_SCHEMA).write.mode("append").partitionBy("eh_partition").parquet(sink_path)


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The messages of a one-hub table sink; none if every group of the replay failed."""
    return spark.read.schema(SINK_SCHEMA).parquet(sink_path).select(*SINK_COLUMNS)


def _write_sink(messages: DataFrame, sink_path: str, extra_keys=()) -> None:
    """Append messages partitioned by destination; with extra keys (such as a hub id)
    every key value gets its own table folder under the sink."""
    keys = [k for k in extra_keys if k in messages.columns]
    cols = keys + [c for c in SINK_COLUMNS if c in messages.columns]
    (
        messages.select(*cols)
        .sortWithinPartitions(*keys, "eh_partition", "seq")
        .write.mode("append")
        .partitionBy(*keys, "eh_partition")
        .parquet(sink_path)
    )


def _with_times(spark: SparkSession, plan: ReplayPlan, times) -> DataFrame:
    schema = "slice_idx bigint, started_at timestamp, finished_at timestamp"
    tdf = spark.createDataFrame(times, schema)
    return _kept(outcomes(plan).join(tdf, on="slice_idx", how="left"))


def _kept(report: DataFrame) -> DataFrame:
    """The outcome rows as a stored table, so that reading them never sends again."""
    path = staging_path(report.sparkSession, "replay-outcomes")
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


# ---------------------------------------------------------------------------
# Pluggable sender
# ---------------------------------------------------------------------------

_OUTCOME_SCHEMA = (
    "slice_idx long, eh_partition int, n_events long, size_bytes long, n_batches long, n_sends long, pause_ms long, "
    "elapsed_ns long, started_at timestamp, finished_at timestamp, error_class string, error_message string"
)
_OUTCOME_COLUMNS = [column.split()[0] for column in _OUTCOME_SCHEMA.split(", ")]


class LedgerMismatch(RuntimeError):
    """The ledger's accepted batches are not those of this plan."""


@dataclass(frozen=True)
class _Sender:
    """How groups are sent; runs in the tasks."""

    publisher: Publisher
    wait_ms: int
    busy_wait_ms: int
    properties: dict
    pause: Callable[[float], None]
    ledger: SendLedger | None

    def __call__(self, tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send a task's messages, sorted by group and send order; yields one outcome row per group."""
        self.publisher.open()
        try:
            group = None
            for table in tables:
                done = []
                for row in table.itertuples(index=False):
                    key = (int(row.slice_idx), int(row.eh_partition))
                    if group is None or group.key != key:
                        if group is not None:
                            done.append(group.finished())
                        group = _Group(self, key)
                    group.add(row.batch_idx, row.body, row.original_ts)
                if done:
                    yield pd.DataFrame(done, columns=_OUTCOME_COLUMNS, dtype=object)
            if group is not None:
                yield pd.DataFrame([group.finished()], columns=_OUTCOME_COLUMNS, dtype=object)
        finally:
            self.publisher.close()


class _Group:
    """The (slice, destination) group being sent: its open batch and what was accepted.

    After an error the rest of the group is dropped; the other groups go on.
    """

    def __init__(self, sender: _Sender, key: tuple[int, int]):
        self.sender, self.key = sender, key
        self.started, self._clock = dt.datetime.now(dt.timezone.utc), time.perf_counter_ns()
        self.noted = sender.ledger.accepted(*key) if sender.ledger else Accepted()
        self.accepted, self.n_sends, self.pause_ms = Accepted(), 0, 0
        self.batch_idx, self.batch, self.error = None, [], None

    def add(self, batch_idx: int, body: bytes, original_ts: int) -> None:
        if self.error:
            return
        if self.batch and batch_idx != self.batch_idx:
            if self._close_batch() and not self.error:
                self._pause(self.sender.wait_ms)
        self.batch_idx = batch_idx
        self.batch.append({"body": bytes(body), "properties": {**self.sender.properties, "original_ts": str(original_ts)}})

    def _pause(self, ms: int) -> None:
        self.pause_ms += ms
        if ms > 0:
            self.sender.pause(ms / 1000)

    def _close_batch(self) -> bool:
        """Send the open batch unless the ledger has it; whether it was sent."""
        batch, self.batch = self.batch, []
        after = self.accepted.plus(len(batch), sum(len(m["body"]) for m in batch))
        try:
            if after.batches <= self.noted.batches:
                if after.batches == self.noted.batches and after != self.noted:
                    raise LedgerMismatch(f"the ledger notes {self.noted}, but this plan has {after}")
                self.accepted = after
                return False
            self._send(batch)
            self.accepted = after
            if self.sender.ledger:
                self.sender.ledger.note(*self.key, after)
        except Exception as error:
            self.error = error
        return True

    def _send(self, batch: list[dict]) -> None:
        partition = self.key[1]
        self.n_sends += 1
        try:
            self.sender.publisher.send_batch(partition, str(partition), batch)
        except ServerBusyError:
            self._pause(self.sender.busy_wait_ms)
            self.n_sends += 1
            self.sender.publisher.send_batch(partition, str(partition), batch)

    def finished(self) -> tuple:
        if self.batch and not self.error:
            self._close_batch()
        counts = (self.accepted.messages, self.accepted.size_bytes, self.accepted.batches, self.n_sends, self.pause_ms)
        error = (type(self.error).__name__, str(self.error)) if self.error else (None, None)
        ended = dt.datetime.now(dt.timezone.utc)
        return (*self.key, *((None,) * 5 if self.error else counts), time.perf_counter_ns() - self._clock, self.started, ended, *error)


def publish_with(
    spark: SparkSession,
    plan: ReplayPlan,
    publisher: Publisher,
    wait_ms: int = 260,
    busy_wait_s: float = BUSY_RETRY_SECONDS,
    properties: dict | None = None,
    ledger: SendLedger | None = None,
    pause: Callable[[float], None] = time.sleep,
    bodies: DataFrame | None = None,
) -> DataFrame:
    """Send the plan through ``publisher``, slice by slice; returns one outcome row per group.

    Every message carries ``properties`` plus ``original_ts`` (which wins a clash). With a
    ``ledger``, batches that it notes as accepted are not sent again; a group's outcome counts
    them with the others, but not in ``n_sends``. ``pause`` takes the seconds to wait. ``bodies``
    is as in :func:`publish_to_table`.

    Groups the plan already marks as failed are reported without sending.
    """
    if len(plan.group_keys) > 2:
        raise ValueError("a publisher sends to one hub; plan each hub on its own")
    ship_package(spark)
    n = publisher.partition_count()
    staged = _stage(spark, _with_bodies(plan, bodies))
    sent_path = staging_path(spark, "replay-sent")
    sender = _Sender(publisher, wait_ms, int(busy_wait_s * 1000), dict(properties or {}), pause, ledger)
    spark.createDataFrame([], _OUTCOME_SCHEMA).write.parquet(sent_path)
    for k in plan.slices(successful_only=True):
        part = _staged_slice(spark, staged, k)
        sent = (
            part.repartitionById(n, F.col("eh_partition"))
            .sortWithinPartitions("eh_partition", "seq")
            .mapInPandas(sender, _OUTCOME_SCHEMA)
        )
        sent.write.mode("append").parquet(sent_path)  # the barrier: the slice is sent when this ends
    sent = spark.read.schema(_OUTCOME_SCHEMA).parquet(sent_path)
    sent = sent.withColumnsRenamed({"error_class": "send_class", "error_message": "send_message"})
    planned = outcomes(plan).drop("n_events", "size_bytes", "n_batches")
    delivered = F.col("send_class").isNull()
    return _kept(
        planned.join(sent, on=["slice_idx", "eh_partition"], how="left").select(
            "slice_idx", "slice_start", "eh_partition", "n_events", "size_bytes", "n_batches", "n_sends", "pause_ms",
            F.when(delivered, F.col("start_ts")).alias("start_ts"),
            F.when(delivered, F.col("end_ts")).alias("end_ts"),
            F.coalesce("error_class", "send_class").alias("error_class"),
            F.coalesce("error_message", "send_message").alias("error_message"),
            "elapsed_ns", "started_at", "finished_at",
        )
    )
