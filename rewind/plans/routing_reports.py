"""How routing spreads the archive over destinations, before a replay is run.

Counts are first reduced to one row per partition key (a partial aggregate that
absorbs hot keys); the per-hub and per-destination figures are computed from that
much smaller table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewind.functions.routing import is_json_object, java_string_hash, json_text, key_partition, stable_partition
from rewind.functions.timeparse import capture_time
from rewind.operators.assignment import greedy_assign
from rewind.operators.events import CAPTURE_ID, keyed_capture_events, partition_key
from rewind.operators.replay_plan import plan_replay
from rewind.plans.keyed import CAPTURE_ORDER, DEFAULT_PARTITIONS
from rewind.plans.replay import fan_out_to_hubs
from rewind.plans.tables import capture_records, hub_settings
from rewind.plans.duck_sql import ALL_HUBS as _ALL, keyed_walk as _walk
from rewind.plans.duck_sql import body_text as _txt, capture_ts as _cts, java_hash as _jh, java_partition as _jp, json_id_text as _jid, json_object_text as _jobj


def key_partition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct partition key (and the empty text) with its hash and routes."""
    keys = capture_records(spark, tables_dir).select(partition_key().alias("key")).where(
        F.col("key").isNotNull()
    )
    keys = keys.unionByName(spark.createDataFrame([("",)], "key string")).distinct()
    h = java_string_hash("key")
    return keys.select(
        "key",
        h.alias("h"),
        F.abs(h % 12).cast("int").alias("p12"),
        F.abs(h % 32).cast("int").alias("p32"),
    )


def stable_key_routing(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Every distinct partition key with its destination in a hub of n and of n + 1 partitions.

    Unlike with routing by remainder, a key that moves when the hub grows moves to the new partition.
    """
    keys = capture_records(spark, tables_dir).select(partition_key().alias("key")).where("key is not null").distinct()
    return keys.select("key", stable_partition("key", n).alias(f"p{n}"), stable_partition("key", n + 1).alias(f"p{n + 1}"))


def json_key_partition(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Every record routed by the ``$.id`` field of its JSON body."""
    rec = capture_records(spark, tables_dir)
    valid = F.is_valid_utf8(F.col("Body").cast("string"))
    id_text = F.when(valid & is_json_object("Body"), json_text("Body", "$.id"))
    return rec.select(*CAPTURE_ID, id_text.alias("id_text")).withColumn(
        "eh_partition", key_partition("id_text", n)
    )


def _key_counts(records: DataFrame) -> DataFrame:
    """Events and body bytes per routing key (absent key as empty text), timed rows only."""
    ev = records.select(
        F.coalesce(partition_key(), F.lit("")).alias("key"),
        F.octet_length("Body").cast("long").alias("_bytes"),
        capture_time("EnqueuedTimeUtc").alias("ts"),
    ).where(F.col("ts").isNotNull())
    return ev.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("size_bytes"),
    )


def partition_skew_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Per destination 0..n-1: load, share, load ratio and its heaviest key."""
    per_key = _key_counts(capture_records(spark, tables_dir)).withColumn(
        "eh_partition", key_partition("key", n)
    )
    per_dest = per_key.groupBy("eh_partition").agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.sum("size_bytes").cast("long").alias("size_bytes"),
        F.min_by(F.struct("key", "n_events"), F.struct(-F.col("n_events"), F.col("key"))).alias("_top"),
    )
    dests = spark.range(n).select(F.col("id").cast("int").alias("eh_partition"))
    total = F.sum("n_events").over(Window.partitionBy())
    out = dests.join(per_dest, on="eh_partition", how="left").select(
        "eh_partition",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
        F.col("_top.key").alias("top_key"),
        F.coalesce(F.col("_top.n_events"), F.lit(0)).cast("long").alias("top_key_events"),
    )
    # n rows only: the global total is a window over a tiny table.
    return out.select(
        "eh_partition",
        "n_events",
        "size_bytes",
        F.try_divide("n_events", total).alias("share"),
        F.try_divide("n_events", total / F.lit(n)).alias("load_ratio"),
        "top_key",
        "top_key_events",
    )


def top_partition_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The keys with rank <= k by stored events (ties share a rank), with their share.

    The k-th largest count comes from a bounded top-k; only keys at or above it are
    ranked, so no task ever holds all keys.
    """
    rec = capture_records(spark, tables_dir).select(partition_key().alias("key"))
    counts = rec.groupBy("key").agg(F.count(F.lit(1)).alias("n_events")).checkpoint(eager=True)
    total = counts.agg(F.sum("n_events")).first()[0] or 0
    keyed = counts.where(F.col("key").isNotNull())
    top = keyed.orderBy(F.desc("n_events")).limit(k).collect()
    if not top:
        return spark.createDataFrame([], "key string, n_events bigint, rnk bigint, share double")
    cutoff = min(r["n_events"] for r in top)
    w = Window.orderBy(F.desc("n_events"))
    return keyed.where(F.col("n_events") >= cutoff).select(
        "key",
        "n_events",
        F.rank().over(w).cast("long").alias("rnk"),
        (F.col("n_events") / F.lit(float(total))).alias("share"),
    )


def routing_balance_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target hub: busiest destination against the mean under keyed routing."""
    hubs = hub_settings(spark, tables_dir)
    per_key = _key_counts(capture_records(spark, tables_dir)).select("key", "n_events")
    fanned = fan_out_to_hubs(per_key, [dict(h, max_batch_bytes=0) for h in hubs])
    per_dest = fanned.groupBy("hub_id", "eh_partition").agg(F.sum("n_events").alias("n"))
    counts = spark.createDataFrame(
        [(int(h["hub_id"]), int(h["partition_count"])) for h in hubs], "hub_id bigint, partition_count int"
    )
    per_hub = per_dest.groupBy("hub_id").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.max("n").cast("long").alias("max_events"),
        F.count(F.lit(1)).alias("_used"),
    )
    return counts.join(per_hub, on="hub_id", how="left").select(
        "hub_id",
        "partition_count",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("max_events", F.lit(0)).cast("long").alias("max_events"),
        (F.col("partition_count") - F.coalesce("_used", F.lit(0))).cast("long").alias("empty_partitions"),
        (F.col("max_events") / (F.col("n_events") / F.col("partition_count"))).alias("imbalance"),
    )


def balanced_key_assignment(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Largest key first to the least loaded of n destinations (ties: lowest number).

    Keys are weighed by a partial aggregate and assigned by the parallel form of the
    greedy walk in :mod:`rewind.operators.assignment`.
    """
    weights = _key_counts(capture_records(spark, tables_dir)).select("key", F.col("n_events").alias("weight"))
    return greedy_assign(weights, n)


def _hub_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed replay groups planned once for every target hub, with the hub's settings."""
    hubs = hub_settings(spark, tables_dir)
    base = keyed_capture_events(capture_records(spark, tables_dir), 1).drop("eh_partition")
    plan = plan_replay(
        fan_out_to_hubs(base, hubs), limit="max_batch_bytes", order=CAPTURE_ORDER, extra_keys=["hub_id"],
        carry=list(CAPTURE_ID),
    )
    settings = spark.createDataFrame(
        [(int(h["hub_id"]), int(h["wait_ms"]), int(h["throughput_units"])) for h in hubs],
        "hub_id bigint, wait_ms int, throughput_units int",
    )
    ok = F.col("error_class").isNull()
    # The hub registry is a handful of rows.
    return plan.groups.join(settings, on="hub_id").select(
        "hub_id",
        "slice_idx",
        "throughput_units",
        F.when(ok, F.col("n_batches")).otherwise(0).alias("nb"),
        F.when(ok, F.col("size_bytes")).otherwise(0).alias("bytes"),
        F.when(ok, (F.col("n_batches") - 1) * F.col("wait_ms")).otherwise(0).alias("pause"),
    )


def pacing_time_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub, a lower bound of replay time from pauses: slowest destination per slice."""
    per_slice = _hub_groups(spark, tables_dir).groupBy("hub_id", "slice_idx").agg(
        F.sum("nb").alias("nb"), F.max("pause").alias("pause")
    )
    return per_slice.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.sum("nb").cast("long").alias("total_batches"),
        F.sum("pause").cast("long").alias("pause_ms"),
    )


def replay_time_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub, a lower bound of a keyed replay's wall time from pauses and the ingress quota.

    Slices run one after another. A slice lasts at least its slowest destination's
    pauses, and at least its sent bytes at the hub's quota (1 MB/s per throughput
    unit, shared by all its partitions); the floor is the larger of the two, summed
    over slices. Failed groups send nothing.
    """
    per_slice = _hub_groups(spark, tables_dir).groupBy("hub_id", "slice_idx").agg(
        F.sum("bytes").alias("bytes"),
        F.max("pause").alias("pause"),
        F.first("throughput_units").alias("tu"),
    )
    quota_ms = F.col("bytes") / (F.col("tu") * F.lit(1e6)) * F.lit(1000.0)
    floors = per_slice.select(
        "hub_id", "bytes", "pause", quota_ms.alias("quota_ms"),
        F.greatest(quota_ms, F.col("pause").cast("double")).alias("floor_ms"),
    )
    return floors.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.sum("bytes").cast("long").alias("size_bytes"),
        F.sum("quota_ms").alias("quota_ms"),
        F.sum("pause").cast("long").alias("pause_ms"),
        F.sum("floor_ms").alias("floor_ms"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the reports above return
# ---------------------------------------------------------------------------


KEY_PARTITION_SQL = f"""
WITH k AS (SELECT DISTINCT SystemProperties['x-opt-partition-key'] AS key FROM capture_records
           WHERE SystemProperties['x-opt-partition-key'] IS NOT NULL UNION SELECT '')
SELECT key, CAST({_jh('key')} AS INTEGER) AS h, {_jp('key', 12)} AS p12, {_jp('key', 32)} AS p32 FROM k
"""

_KEYED = f"""(SELECT coalesce(SystemProperties['x-opt-partition-key'], '') AS key, octet_length(Body) AS b
            FROM capture_records WHERE {_cts('EnqueuedTimeUtc')} IS NOT NULL)"""

PARTITION_SKEW_REPORT_SQL = f"""
WITH kc AS (SELECT key, count(*) AS n, coalesce(sum(b), 0) AS b FROM {_KEYED} GROUP BY key),
kp AS (SELECT *, {_jp('key', 12)} AS p FROM kc),
per AS (SELECT p, sum(n) AS n, sum(b) AS b, arg_min(key, (-n, key)) AS top_key, max(n) AS top_n FROM kp GROUP BY p),
d AS (SELECT CAST(range AS INTEGER) AS eh_partition FROM range(12)),
tot AS (SELECT sum(n) AS t FROM kc)
SELECT d.eh_partition, CAST(coalesce(per.n, 0) AS BIGINT) AS n_events, CAST(coalesce(per.b, 0) AS BIGINT) AS size_bytes,
       coalesce(per.n, 0) / tot.t AS share, coalesce(per.n, 0) / (tot.t / 12) AS load_ratio,
       per.top_key, CAST(coalesce(per.top_n, 0) AS BIGINT) AS top_key_events
FROM d CROSS JOIN tot LEFT JOIN per ON per.p = d.eh_partition
"""

TOP_PARTITION_KEYS_SQL = """
WITH c AS (SELECT SystemProperties['x-opt-partition-key'] AS key, count(*) AS n_events FROM capture_records GROUP BY 1),
t AS (SELECT sum(n_events) AS total FROM c),
r AS (SELECT key, n_events, rank() OVER (ORDER BY n_events DESC) AS rnk FROM c WHERE key IS NOT NULL)
SELECT key, n_events, rnk, n_events / total AS share FROM r, t WHERE rnk <= 10
"""

ROUTING_BALANCE_BY_HUB_SQL = f"""
WITH kc AS (SELECT key, count(*) AS n, {_jh('key')} AS h FROM {_KEYED} GROUP BY key),
per AS (SELECT hub_id, abs(h % partition_count) AS p, sum(n) AS n FROM kc CROSS JOIN target_hubs GROUP BY ALL)
SELECT t.hub_id, t.partition_count, CAST(sum(per.n) AS BIGINT) AS n_events, CAST(max(per.n) AS BIGINT) AS max_events,
       t.partition_count - count(per.p) AS empty_partitions,
       max(per.n) / (sum(per.n) / t.partition_count) AS imbalance
FROM target_hubs t LEFT JOIN per USING (hub_id) GROUP BY t.hub_id, t.partition_count
"""

CALENDAR_ORDER_SQL = f"""
WITH e AS (SELECT {_cts('EnqueuedTimeUtc')} AS ts,
                  {_jp("coalesce(SystemProperties['x-opt-partition-key'], '')", 12)} AS eh_partition
           FROM capture_records),
c AS (SELECT CAST(year(ts) AS INTEGER) AS year, CAST(dayofyear(ts) AS INTEGER) AS day_of_year,
             CAST(hour(ts) AS INTEGER) AS hour, eh_partition, count(*) AS n_events
      FROM e WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY year, day_of_year, hour, eh_partition) AS ord FROM c
"""


JSON_KEY_PARTITION_SQL = f"""
WITH r AS (SELECT namespace, eventhub, partition_id, SequenceNumber, {_jobj(_txt())} AS js FROM capture_records),
i AS (SELECT namespace, eventhub, partition_id, SequenceNumber, {_jid('js')} AS id_text FROM r)
SELECT *, CASE WHEN id_text IS NOT NULL THEN {_jp('id_text', 12)} END AS eh_partition FROM i
"""

BALANCED_KEY_ASSIGNMENT_SQL = f"""
WITH RECURSIVE w AS (
  SELECT coalesce(SystemProperties['x-opt-partition-key'], '') AS key, count(*) AS weight
  FROM capture_records WHERE {_cts('EnqueuedTimeUtc')} IS NOT NULL GROUP BY 1),
o AS (SELECT key, weight, row_number() OVER (ORDER BY weight DESC, key ASC) AS rn FROM w),
walk(rn, key, weight, dest, load_after, loads) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::INTEGER, NULL::BIGINT, list_transform(range(12), lambda i: 0::BIGINT)
  UNION ALL
  SELECT o.rn, o.key, o.weight,
         CAST(list_position(w.loads, list_min(w.loads)) - 1 AS INTEGER),
         list_min(w.loads) + o.weight,
         list_transform(range(12), lambda i: CASE WHEN i = list_position(w.loads, list_min(w.loads)) - 1
                                                  THEN w.loads[i + 1] + o.weight ELSE w.loads[i + 1] END)
  FROM walk w JOIN o ON o.rn = w.rn + 1)
SELECT key, weight, dest AS eh_partition, load_after FROM walk WHERE rn > 0
"""

REPLAY_TIME_FLOOR_SQL = f"""
WITH RECURSIVE {_walk(_ALL)},
gs AS (SELECT g.hub_id, g.slice_idx, t.throughput_units AS tu,
              CASE WHEN g.failed THEN 0 ELSE g.size_bytes END AS bytes,
              CASE WHEN g.failed THEN 0 ELSE (g.n_batches - 1) * t.wait_ms END AS pause
       FROM grp g JOIN target_hubs t USING (hub_id)),
ps AS (SELECT hub_id, slice_idx, sum(bytes) AS bytes, max(pause) AS pause,
              sum(bytes) / (any_value(tu) * 1e6) * 1000.0 AS quota_ms FROM gs GROUP BY ALL)
SELECT hub_id, count(*) AS n_slices, CAST(sum(bytes) AS BIGINT) AS size_bytes, sum(quota_ms) AS quota_ms,
       CAST(sum(pause) AS BIGINT) AS pause_ms, sum(greatest(quota_ms, pause)) AS floor_ms
FROM ps GROUP BY hub_id
"""
