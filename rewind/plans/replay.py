"""Replay jobs: plan the event set, publish every group, report the outcomes.

``replay`` is the whole job: route, slice, order, batch, publish slice by slice and
report one outcome row per (slice, destination) group. A group with a null body or
a body over the batch limit fails; the other groups and later slices go on, and
the run is marked failed at the end. Per-destination totals are reported only when
no group failed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.functions.routing import java_string_hash
from rewind.functions.sql import register_functions
from rewind.operators import reports
from rewind.operators.events import (
    CAPTURE_ID,
    capture_to_events,
    conform_events,
    keyed_capture_events,
    stored_events,
)
from rewind.operators.ledger import SendLedger
from rewind.operators.publish import Publisher, open_sink, publish_to_table, publish_with, read_sink, sendable_messages
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES, ReplayPlan, plan_replay
from rewind.operators.slicing import DAY_MS, HOUR_MS, assign_slices
from rewind.plans.archive import require_sendable, validation_reason
from rewind.plans.keyed import CAPTURE_ORDER, DEFAULT_PARTITIONS
from rewind.plans.tables import capture_records, hub_settings, read_table
from rewind.session import staging_path
from rewind.sources.inputs import Input, capture_day, filed_between, register_inputs
from rewind.plans.duck_sql import (
    ALL_HUBS as _ALL,
    ERROR_COLUMNS as _ERR,
    OUTCOME_SELECT as _OUT,
    iso_ts as _iso,
    java_hash as _jh,
    keyed_walk as _walk,
    single_hub as _one,
    walk as _walk_events,
)

OUTCOME_COLUMNS = (
    "slice_idx", "slice_start", "eh_partition", "n_events", "size_bytes", "n_batches",
    "start_ts", "end_ts", "error_class", "error_message",
)


class ReplayFailed(RuntimeError):
    """At least one group failed; raised after every group was attempted.

    ``result`` holds the outcome rows of all groups.
    """

    def __init__(self, message: str, result: ReplayResult | None = None):
        super().__init__(message)
        self.result = result


@dataclass
class ReplayResult:
    """Outcome rows of a replay (already computed) and where the messages went."""

    outcomes: DataFrame
    plan: ReplayPlan
    sink_path: str | None
    failed: bool

    def totals(self) -> DataFrame | None:
        """Per-destination totals, or None when a group failed (the run then fails)."""
        return None if self.failed else reports.partition_summary(self.plan)

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ReplayFailed("at least one group failed; see the outcome rows", self)


def replay(
    spark: SparkSession,
    events: DataFrame,
    sink_path: str | None = None,
    step=DAY_MS,
    max_batch_bytes=DEFAULT_MAX_BATCH_BYTES,
    order: Sequence[str] = ("ts",),
    start=None,
    end=None,
    t0_ms: int | None = None,
    cache: bool = True,
    slice_barrier: bool = True,
    extra_keys: Sequence[str] = (),
    partitions: int | None = None,
    publisher: Publisher | None = None,
    wait_ms: int = 260,
    properties: dict | None = None,
    ledger: SendLedger | None = None,
    pause: Callable[[float], None] = time.sleep,
    bodies: DataFrame | None = None,
) -> ReplayResult:
    """Replay ``events`` (``ts``, ``body``, ``eh_partition`` + order columns) to a table sink.

    With ``publisher``, groups are sent through it instead: it names the number of
    destinations, every message carries ``properties``, and each full batch is followed by
    a pause of ``wait_ms`` (``pause`` takes its seconds). A table sink needs neither. With a
    ``ledger``, a run that stopped midway is finished by a new one without sending a batch twice.

    The event set is stored for the passes (bounds, planning, publishing) unless
    ``cache`` is false. With ``partitions`` (N), destinations outside 0..N-1 stop the replay
    before anything is sent. Events can leave their bodies in the table ``bodies``: they then
    have ``event_id`` and ``body_bytes``. A stored event set does so by itself, unless ``order``
    names one of these: planning sorts and copies narrow rows only, and bodies are read for what is sent.
    """
    if publisher is None:
        sink_path = sink_path or staging_path(spark, "replay-sink")
    elif sink_path is not None:
        raise ValueError("give either a sink path or a publisher")
    else:
        partitions = publisher.partition_count()
    own_bodies = cache and bodies is None and not {"body", "body_bytes", "event_id"} & {*order, *extra_keys}
    if own_bodies:
        limit = [max_batch_bytes] if isinstance(max_batch_bytes, str) else []
        bodies = _numbered_events(events.select(*dict.fromkeys([*extra_keys, "ts", *order, "eh_partition", *limit, "body"])))
        events, cache = bodies.drop("body"), False
    with stored_events(events, cache) as ev:
        plan = plan_replay(
            ev,
            step=step,
            limit=max_batch_bytes,
            order=order,
            start=start,
            end=end,
            t0_ms=t0_ms,
            extra_keys=extra_keys,
            carry=[c for c in order if c != "ts"] + ["body" if bodies is None else "event_id"],
            per_event=True,
            partitions=partitions,
        )
        if publisher is None:
            open_sink(spark, sink_path)
        if own_bodies and plan.events is not None:  # leave out the bodies of groups that cannot be sent
            sendable = plan.groups.where(F.col("error_class").isNull()).select(*plan.group_keys)
            bodies = assign_slices(bodies, plan.t0_ms, plan.step_ms).join(F.broadcast(sendable), plan.group_keys, "left_semi")
        if plan.events is None:
            empty = spark.createDataFrame([], _outcome_schema(extra_keys, events))
            return ReplayResult(empty, plan, sink_path, False)
        if publisher is None:
            out = publish_to_table(spark, plan, sink_path, slice_barrier=slice_barrier, bodies=bodies)
        else:
            out = publish_with(spark, plan, publisher, wait_ms=wait_ms, properties=properties, ledger=ledger, pause=pause, bodies=bodies)
        plan.release()
    failed = out.where(F.col("error_class").isNotNull()).limit(1).count() > 0
    return ReplayResult(out, plan, sink_path, failed)


def _outcome_schema(extra_keys, events: DataFrame) -> str:
    extra = "".join(f"`{k}` {events.schema[k].dataType.simpleString()}, " for k in extra_keys)
    return (
        extra + "slice_idx bigint, slice_start timestamp, eh_partition int, n_events bigint, "
        "size_bytes bigint, n_batches bigint, start_ts timestamp, end_ts timestamp, "
        "error_class string, error_message string, started_at timestamp, finished_at timestamp"
    )


def _report(result: ReplayResult) -> DataFrame:
    return result.outcomes.select(*OUTCOME_COLUMNS)


# ---------------------------------------------------------------------------
# Capture-mode jobs
# ---------------------------------------------------------------------------


def keyed_replay_of(spark: SparkSession, records: DataFrame, n: int = DEFAULT_PARTITIONS, **kw) -> ReplayResult:
    """Replay capture records routed by the sender's partition key."""
    events = keyed_capture_events(records, n)
    return replay(spark, events, order=CAPTURE_ORDER, **kw)


def replay_through(spark: SparkSession, records: DataFrame, publisher: Publisher, **kw) -> ReplayResult:
    """Replay capture records by key through ``publisher``, which first says how many destinations it has.

    Takes the options of :func:`replay`, such as ``properties`` and ``ledger``. If a group
    failed, ``ReplayFailed`` is raised after all groups were tried; it holds the result.
    """
    result = keyed_replay_of(spark, records, publisher.partition_count(), publisher=publisher, **kw)
    result.raise_if_failed()
    return result


def keyed_capture_replay(spark: SparkSession, tables_dir: str, sink_path: str | None = None) -> DataFrame:
    """The whole archive to a 12-partition hub by device key; one outcome row per group."""
    return _report(keyed_replay_of(spark, capture_records(spark, tables_dir), sink_path=sink_path))


def validated_replay_of(
    spark: SparkSession,
    records: DataFrame,
    quarantine_path: str | None = None,
    n: int = DEFAULT_PARTITIONS,
    **kw,
) -> ReplayResult:
    """Keyed replay of records that pass validation.

    With ``quarantine_path``, records that cannot be sent (no or bad time, no body,
    a body over the batch limit) are written there with their reason and the rest is
    replayed. Without it, any such record stops the run before anything is sent.
    """
    limit = int(kw.get("max_batch_bytes", DEFAULT_MAX_BATCH_BYTES))
    checked = records.withColumn("_reason", validation_reason(limit))
    if quarantine_path is None:
        require_sendable(records, quarantine=False, limit=limit)
    else:
        checked = checked.checkpoint(eager=True)
        checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").select(
            *CAPTURE_ID, "capture_file", "reason", "EnqueuedTimeUtc"
        ).write.mode("append").parquet(quarantine_path)
    good = checked.where(F.col("_reason").isNull()).drop("_reason")
    return keyed_replay_of(spark, good, n=n, **kw)


def capture_replay_of(
    spark: SparkSession, records: DataFrame, n: int = DEFAULT_PARTITIONS, seed: int | None = None, **kw
) -> ReplayResult:
    """Default capture mode: every record to a random destination, 24-hour slices."""
    events = capture_to_events(records, n, seed).where(F.col("ts").isNotNull())
    return replay(spark, events, order=CAPTURE_ORDER, **kw)


def capture_day_replay_of(spark: SparkSession, records: DataFrame, year=2026, month=3, day=4, **kw) -> ReplayResult:
    """Replay only the records filed under one day's capture directories."""
    return keyed_replay_of(spark, capture_day(records, year, month, day), **kw)


def capture_day_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed on 2026-03-04, keyed to 12 partitions; one outcome row per group."""
    return _report(capture_day_replay_of(spark, capture_records(spark, tables_dir)))


def date_range_replay_of(
    spark: SparkSession,
    records: DataFrame,
    start,
    end,
    step,
    filed_late_by_ms: int | None = None,
    **kw,
) -> ReplayResult:
    """Keyed replay of events in a date range, anchored on the start date.

    With ``filed_late_by_ms`` (how late a record can be filed in the archive), only
    the capture directories that can hold the range are read.
    """
    if filed_late_by_ms is not None:
        from rewind.operators.slicing import date_range

        lo, hi, _n = date_range(start, end, step)
        records = filed_between(records, lo, hi, filed_late_by_ms)
    return keyed_replay_of(spark, records, start=start, end=end, step=step, **kw)


def date_range_replay(
    spark: SparkSession, tables_dir: str, start="2026-03-03", end="2026-03-05", step_hours: int = 6
) -> DataFrame:
    """Keyed events between two dates on a 6-hour grid anchored at the start date."""
    res = keyed_replay_of(
        spark, capture_records(spark, tables_dir), start=start, end=end, step=step_hours * HOUR_MS
    )
    return _report(res)


def publish_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish keyed events to a table sink and read the sink back."""
    res = keyed_replay_of(spark, capture_records(spark, tables_dir))
    return read_sink(spark, res.sink_path)


def slice_ordered_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: events and the wall-clock span of its slice's send job."""
    res = keyed_replay_of(spark, capture_records(spark, tables_dir))
    counts = res.plan.groups.select("slice_idx", "eh_partition", "n_events")
    times = res.outcomes.select("slice_idx", "eh_partition", "started_at", "finished_at")
    return counts.join(times, on=["slice_idx", "eh_partition"]).select(
        "slice_idx", "eh_partition", "n_events", "started_at", "finished_at"
    )


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare, per destination, what the plan meant to send with what the sink holds."""
    res = keyed_replay_of(spark, capture_records(spark, tables_dir))
    groups = res.plan.groups
    planned = groups.groupBy("eh_partition").agg(
        F.sum("n_events").cast("long").alias("planned"),
        F.sum(F.when(F.col("error_class").isNotNull(), 1).otherwise(0)).cast("long").alias("failed_groups"),
    )
    sink = read_sink(spark, res.sink_path)
    expected = sendable_messages(res.plan).select("eh_partition", "seq", "slice_idx", "batch_idx", "original_ts")
    keys = ["eh_partition", "seq", "slice_idx", "batch_idx", "original_ts"]
    sent = sink.groupBy("eh_partition").agg(F.count(F.lit(1)).alias("sent"))
    extra = sink.join(expected, on=keys, how="left_anti").groupBy("eh_partition").agg(
        F.count(F.lit(1)).alias("extra")
    )
    return (
        planned.join(sent, on="eh_partition", how="left")
        .join(extra, on="eh_partition", how="left")
        .select(
            "eh_partition",
            "planned",
            F.coalesce("sent", F.lit(0)).cast("long").alias("sent"),
            "failed_groups",
            (F.col("planned") - F.coalesce("sent", F.lit(0))).cast("long").alias("missing"),
            F.coalesce("extra", F.lit(0)).cast("long").alias("extra"),
        )
    )


def sampled_replay(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Replay a seeded Bernoulli sample (1%) of keyed events; returns the events sent.

    The draw is per stored row and repeatable with the seed; the sample is stored
    once so the rows sent and the rows returned are the same draw.
    """
    events = keyed_capture_events(capture_records(spark, tables_dir), DEFAULT_PARTITIONS)
    sample = events.sample(withReplacement=False, fraction=fraction, seed=seed)
    kept = sample.checkpoint(eager=True)
    replay(spark, kept, order=CAPTURE_ORDER, cache=False)
    return kept.select(*CAPTURE_ID, "ts", "eh_partition")


def multi_hub_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed events replayed once to every target hub, each with its own N and limit."""
    hubs = hub_settings(spark, tables_dir)
    records = capture_records(spark, tables_dir)
    events = keyed_capture_events(records, 1).drop("eh_partition", "Properties")
    stored = _numbered_events(events.withColumn("key_hash", java_string_hash("key")))
    # The event set is read and stored once; every hub's copy is derived from it, without the bodies.
    res = replay(
        spark,
        fan_out_to_hubs(stored.drop("body"), hubs),
        order=CAPTURE_ORDER,
        max_batch_bytes="max_batch_bytes",
        extra_keys=["hub_id"],
        cache=False,
        bodies=stored,
    )
    return res.outcomes.select("hub_id", *[c for c in OUTCOME_COLUMNS if c != "slice_start"])


def _numbered_events(events: DataFrame) -> DataFrame:
    """The events as a stored table, each with a number and the size of its body."""
    numbered = events.withColumns({"event_id": F.monotonically_increasing_id(), "body_bytes": F.octet_length("body")})
    path = staging_path(events.sparkSession, "numbered-events")
    numbered.write.parquet(path)
    return events.sparkSession.read.schema(numbered.schema).parquet(path)


def fan_out_to_hubs(events: DataFrame, hubs: list[dict], key: str = "key") -> DataFrame:
    """One copy of every event per target hub, routed with that hub's partition count.

    The hub list is a small registry (size-checked when read); each event is paired
    with it by an array literal, and the key is hashed once for all hubs, or before (``key_hash``).
    """
    hub_array = F.array(
        *[
            F.struct(
                F.lit(int(h["hub_id"])).cast("long").alias("hub_id"),
                F.lit(int(h["partition_count"])).alias("n"),
                F.lit(int(h["max_batch_bytes"])).cast("long").alias("max_batch_bytes"),
            )
            for h in hubs
        ]
    )
    hashed = events.withColumn("_h", F.col("key_hash") if "key_hash" in events.columns else java_string_hash(key))
    return (
        hashed.withColumn("_hub", F.explode(hub_array))
        .withColumn("hub_id", F.col("_hub.hub_id"))
        .withColumn("max_batch_bytes", F.col("_hub.max_batch_bytes"))
        .withColumn("eh_partition", F.abs(F.col("_h") % F.col("_hub.n")).cast("int"))
        .drop("_hub", "_h")
    )


# ---------------------------------------------------------------------------
# Query-mode jobs
# ---------------------------------------------------------------------------


def query_replay_of(
    spark: SparkSession,
    inputs: Sequence[Input],
    query: str,
    n: int,
    order: Sequence[str] = ("ts",),
    keep: Sequence[str] = (),
    **kw,
) -> ReplayResult:
    """Query mode: register the inputs, run the SQL, bind events by name, replay."""
    register_inputs(spark, inputs)
    register_functions(spark, n)
    events = conform_events(spark.sql(query), tuple(keep))
    return replay(spark, events, order=order, partitions=n, **kw)


MESSAGES_BY_ID_QUERY = """
SELECT msg_id,
       ts,
       data AS body,
       column_to_partition(coalesce(get_json_object(data, '$.id'), '')) AS eh_partition
FROM messages
"""

MESSAGES_BY_TENANT_QUERY = """
SELECT m.msg_id,
       m.ts,
       m.data AS body,
       column_to_partition(d.tenant) AS eh_partition
FROM messages m
JOIN devices d ON get_json_object(m.data, '$.id') = d.device_id
"""


def query_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App messages routed by their payload's id to a 4-partition hub."""
    inputs = [Input("messages", f"{tables_dir}/app_messages.parquet", "parquet")]
    res = query_replay_of(spark, inputs, MESSAGES_BY_ID_QUERY, 4, order=("ts", "msg_id"), keep=("msg_id",))
    return _report(res)


def joined_query_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App messages of registered devices routed by owning tenant to 12 partitions."""
    inputs = [
        Input("messages", f"{tables_dir}/app_messages.parquet", "parquet"),
        Input("devices", f"{tables_dir}/devices.parquet", "parquet"),
    ]
    res = query_replay_of(spark, inputs, MESSAGES_BY_TENANT_QUERY, 12, order=("ts", "msg_id"), keep=("msg_id",))
    return _report(res)


# ---------------------------------------------------------------------------
# Restart of a stopped run
# ---------------------------------------------------------------------------


def resume_replay(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Resend the groups of a stopped run that its delivery log does not show delivered.

    The run is the smallest run id with a failed attempt (else the smallest run id).
    Its grid (anchor, step, hub) is rebuilt from its log rows; delivered groups are
    never sent again, and this attempt's outcome rows are appended to the log.
    """
    log = read_table(spark, tables_dir, "delivery_log").dropDuplicates(["log_id"])
    pick = log.agg(
        F.min(F.when(F.col("stats").isNull(), F.col("run_id"))).alias("failed_run"),
        F.min("run_id").alias("first_run"),
    ).first()
    run_id = pick["failed_run"] if pick["failed_run"] is not None else pick["first_run"]
    run = log.where(F.col("run_id") == F.lit(run_id))
    meta = run.agg(
        F.first("hub_id").alias("hub_id"),
        F.min(F.unix_millis("slice_start")).alias("t0"),
        F.max(F.unix_millis("slice_end")).alias("stop"),
        F.min(F.unix_millis("slice_end") - F.unix_millis("slice_start")).alias("step"),
    ).first()
    hub = hub_settings(spark, tables_dir, meta["hub_id"])[0]
    t0, stop, step = int(meta["t0"]), int(meta["stop"]), int(meta["step"])
    delivered = (
        run.where(F.col("stats").isNotNull())
        .select(
            F.floor((F.unix_millis("slice_start") - F.lit(t0)) / F.lit(step)).cast("long").alias("slice_idx"),
            F.col("partition").alias("eh_partition"),
        )
        .distinct()
    )
    events = keyed_capture_events(capture_records(spark, tables_dir), int(hub["partition_count"]))
    events = events.where(
        (F.unix_millis("ts") >= F.lit(t0)) & (F.unix_millis("ts") < F.lit(stop))
    ).withColumn("slice_idx", F.floor((F.unix_millis("ts") - F.lit(t0)) / F.lit(step)).cast("long"))
    pending = events.join(delivered, on=["slice_idx", "eh_partition"], how="left_anti").drop(
        "slice_idx"
    )
    res = replay(
        spark, pending, order=CAPTURE_ORDER, step=step, t0_ms=t0, max_batch_bytes=int(hub["max_batch_bytes"])
    )
    append_to_log(res.outcomes, log, run_id, int(hub["hub_id"]), step, log_path or staging_path(spark, "delivery-log"))
    return _report(res)


def append_to_log(outcomes: DataFrame, log: DataFrame, run_id: int, hub_id: int, step_ms: int, log_path: str) -> None:
    """Append outcome rows to a delivery log table in its own schema.

    Each row gets an id above those of ``log`` and, for its group, the next attempt number.
    """
    ok = F.col("error_class").isNull()
    last_id = log.agg(F.max("log_id")).first()[0] or 0
    tries = (
        log.where(F.col("run_id") == F.lit(run_id))
        .groupBy("slice_start", F.col("partition").alias("eh_partition"))
        .agg(F.max("attempt").alias("_tried"))
    )
    rows = outcomes.join(tries, on=["slice_start", "eh_partition"], how="left").select(
        (F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("log_id"),
        (F.coalesce("_tried", F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(hub_id).cast("long").alias("hub_id"),
        "slice_start",
        F.timestamp_millis(F.unix_millis("slice_start") + F.lit(step_ms)).alias("slice_end"),
        F.col("eh_partition").alias("partition"),
        F.when(
            ok,
            F.struct(
                F.col("n_events").alias("numberOfEvents"),
                F.col("size_bytes").alias("sizeInBytes"),
                F.col("n_batches").cast("int").alias("numberOfBatches"),
                ((F.unix_micros("finished_at") - F.unix_micros("started_at")) * 1000).alias(
                    "processingTimeInNanos"
                ),
                F.col("start_ts").alias("startTs"),
                F.col("end_ts").alias("endTs"),
            ),
        ).alias("stats"),
        F.col("error_class").alias("exceptionClass"),
        F.col("error_message").alias("exceptionMessage"),
        F.current_timestamp().alias("logged_at"),
    )
    rows.write.mode("append").parquet(log_path)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the outcome rows of the replays above
# ---------------------------------------------------------------------------


KEYED_CAPTURE_REPLAY_SQL = f"WITH RECURSIVE {_walk(_one(12))} {_OUT}"

CAPTURE_DAY_REPLAY_SQL = f"WITH RECURSIVE {_walk(_one(12), where='year = 2026 AND month = 3 AND day = 4')} {_OUT}"

DATE_RANGE_REPLAY_SQL = (
    "WITH RECURSIVE "
    + _walk(
        _one(12),
        anchor="epoch_ms(TIMESTAMP '2026-03-03')",
        step_ms=6 * 3_600_000,
        stop="epoch_ms(TIMESTAMP '2026-03-05 06:00:00')",
    )
    + " "
    + _OUT
)

MULTI_HUB_REPLAY_SQL = f"""
WITH RECURSIVE {_walk(_ALL)}
SELECT hub_id, slice_idx, eh_partition,
       CASE WHEN failed THEN NULL ELSE n_events END AS n_events,
       CASE WHEN failed THEN NULL ELSE size_bytes END AS size_bytes,
       CASE WHEN failed THEN NULL ELSE n_batches END AS n_batches,
       CASE WHEN failed THEN NULL ELSE start_ts END AS start_ts,
       CASE WHEN failed THEN NULL ELSE end_ts END AS end_ts,
       {_ERR}
FROM grp
"""

PUBLISH_ROUNDTRIP_SQL = f"""
WITH RECURSIVE {_walk(_one(12))},
off AS (SELECT slice_idx, eh_partition,
               coalesce(sum(n_events) OVER (PARTITION BY eh_partition ORDER BY slice_idx
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seq_offset
        FROM grp WHERE NOT failed)
SELECT p.eh_partition, CAST(off.seq_offset + p.rn - 1 AS BIGINT) AS seq, p.slice_idx, p.b AS batch_idx,
       p.body, epoch_ms(p.ts) AS original_ts
FROM packed p JOIN off USING (slice_idx, eh_partition)
"""

PACING_TIME_ESTIMATE_SQL = f"""
WITH RECURSIVE {_walk(_ALL)},
gp AS (SELECT g.hub_id, g.slice_idx,
              CASE WHEN g.failed THEN 0 ELSE g.n_batches END AS nb,
              CASE WHEN g.failed THEN 0 ELSE (g.n_batches - 1) * t.wait_ms END AS pause
       FROM grp g JOIN target_hubs t USING (hub_id)),
ps AS (SELECT hub_id, slice_idx, sum(nb) AS nb, max(pause) AS pause FROM gp GROUP BY ALL)
SELECT hub_id, count(*) AS n_slices, CAST(sum(nb) AS BIGINT) AS total_batches, CAST(sum(pause) AS BIGINT) AS pause_ms
FROM ps GROUP BY hub_id
"""

_MSG_ID = "CASE WHEN json_valid(data) THEN json_extract_string(data, '$.id') END"

QUERY_REPLAY_SQL = (
    "WITH RECURSIVE "
    + _walk_events(
        _one(4),
        f"SELECT msg_id, {_iso('ts')} AS ts, encode(data) AS body, {_jh(f'coalesce({_MSG_ID}, {chr(39)}{chr(39)})')} AS h "
        f"FROM app_messages WHERE {_iso('ts')} IS NOT NULL",
        "ts, msg_id",
    )
    + " "
    + _OUT
)

JOINED_QUERY_REPLAY_SQL = (
    "WITH RECURSIVE "
    + _walk_events(
        _one(12),
        f"SELECT m.msg_id, {_iso('m.ts')} AS ts, encode(m.data) AS body, {_jh('d.tenant')} AS h "
        f"FROM app_messages m JOIN devices d ON {_MSG_ID.replace('data', 'm.data')} = d.device_id "
        f"WHERE {_iso('m.ts')} IS NOT NULL",
        "ts, msg_id",
    )
    + " "
    + _OUT
)

DELIVERY_RECONCILIATION_SQL = f"""
WITH RECURSIVE {_walk(_one(12))}
SELECT eh_partition, CAST(sum(n_events) AS BIGINT) AS planned,
       CAST(coalesce(sum(n_events) FILTER (WHERE NOT failed), 0) AS BIGINT) AS sent,
       count(*) FILTER (WHERE failed) AS failed_groups,
       CAST(coalesce(sum(n_events) FILTER (WHERE failed), 0) AS BIGINT) AS missing,
       0 AS extra
FROM grp GROUP BY eh_partition
"""

_RUN = """(SELECT coalesce(min(run_id) FILTER (WHERE stats IS NULL), min(run_id))
          FROM (SELECT DISTINCT ON (log_id) * FROM delivery_log))"""
_RUN_ROWS = f"(SELECT * FROM (SELECT DISTINCT ON (log_id) * FROM delivery_log) WHERE run_id = {_RUN})"
_RUN_STEP = f"(SELECT min(epoch_ms(slice_end) - epoch_ms(slice_start)) FROM {_RUN_ROWS})"

RESUME_REPLAY_SQL = (
    "WITH RECURSIVE "
    + _walk(
        f"SELECT hub_id, partition_count AS n, max_batch_bytes AS lim FROM target_hubs "
        f"WHERE hub_id = (SELECT any_value(hub_id) FROM {_RUN_ROWS})",
        anchor=f"(SELECT min(epoch_ms(slice_start)) FROM {_RUN_ROWS})",
        step_ms=_RUN_STEP,
        stop=f"(SELECT max(epoch_ms(slice_end)) FROM {_RUN_ROWS})",
        keep_group=(
            f"NOT EXISTS (SELECT 1 FROM {_RUN_ROWS} r WHERE r.stats IS NOT NULL AND r.partition = sl.eh_partition "
            f"AND epoch_ms(r.slice_start) = (SELECT t0 FROM lo) + sl.slice_idx * {_RUN_STEP})"
        ),
    )
    + " "
    + _OUT
)
