"""DuckDB expressions shared by the DuckDB SQL that states what the jobs return.

That SQL runs in DuckDB over the same tables (views named after them) and
is used by the tests to check the Spark jobs; it is never on the jobs' own path.
"""

from __future__ import annotations


def capture_ts(text: str) -> str:
    """Strict UTC reading of capture enqueue-time text, as a DuckDB TIMESTAMP."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
        f"[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({text}, '%m/%d/%Y %I:%M:%S %p') END"
    )


def java_hash(s: str) -> str:
    """Java String.hashCode of a DuckDB string expression (UTF-16 units, signed 32-bit)."""
    folded = (
        f"list_reduce([0::BIGINT] || list_transform(string_split({s}, ''), lambda c: unicode(c)::BIGINT), "
        "lambda h, cp: CASE WHEN cp < 65536 THEN (h * 31 + cp) % 4294967296 "
        "ELSE (((h * 31 + (55296 + (cp - 65536) // 1024)) % 4294967296) * 31 "
        "+ (56320 + (cp - 65536) % 1024)) % 4294967296 END)"
    )
    unsigned = f"(CASE WHEN {s} = '' THEN 0 ELSE {folded} END)"
    return f"(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 ELSE {unsigned} END)"


def java_partition(s: str, n: int) -> str:
    """abs(hash rem n) with the remainder taking the hash's sign."""
    return f"CAST(abs(({java_hash(s)}) % {n}) AS INTEGER)"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ column as a plain UTC TIMESTAMP."""
    return f"({ts} AT TIME ZONE 'UTC')"


def iso_ts(text: str) -> str:
    """ISO 8601 UTC text (T or space, optional fraction, Z or +00:00) as a DuckDB TIMESTAMP."""
    core = f"replace(regexp_replace({text}, '(Z|\\+00:00)$', ''), ' ', 'T')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        f"(\\.[0-9]{{1,9}})?(Z|\\+00:00)?') THEN try_cast({core} AS TIMESTAMP) END"
    )


def walk(hubs: str, events: str, order: str, anchor: str | None = None, step_ms=86_400_000,
         stop: str | None = None, keep_group: str = "TRUE") -> str:
    """CTEs ending in ``packed`` and ``grp``: events with their group and next-fit batch.

    ``hubs`` is SQL yielding (hub_id, n, lim); ``events`` yields at least ts, body and
    h (the key hash); ``order`` lists the columns ordering a group. ``anchor`` is SQL
    for the grid start in ms (default: earliest event); ``stop`` (ms SQL) drops events
    at or after it. ``packed`` adds slice_idx, eh_partition, rn (1-based send
    position), sz, failed and b (batch index; null when failed). ``step_ms`` may be
    SQL; ``keep_group`` is a condition on (slice_idx, eh_partition) of kept groups.
    """
    anchor_sql = anchor or "(SELECT min(epoch_ms(ts)) FROM ev)"
    stop_cond = f"AND epoch_ms(ts) < {stop}" if stop else ""
    return f"""
ev AS ({events}),
lo AS (SELECT {anchor_sql} AS t0),
hv AS (SELECT * FROM ({hubs})),
sl AS (SELECT hv.hub_id, hv.lim, ev.*, (epoch_ms(ts) - lo.t0) // {step_ms} AS slice_idx,
              CAST(abs(h % hv.n) AS INTEGER) AS eh_partition, octet_length(body) AS sz
       FROM ev, lo, hv WHERE epoch_ms(ts) >= lo.t0 {stop_cond}),
sk AS (SELECT * FROM sl WHERE {keep_group}),
od AS (SELECT *, row_number() OVER (PARTITION BY hub_id, slice_idx, eh_partition ORDER BY {order}) AS rn,
              bool_or(body IS NULL OR sz > lim) OVER (PARTITION BY hub_id, slice_idx, eh_partition) AS failed
       FROM sk),
walk AS (
  SELECT hub_id, slice_idx, eh_partition, rn, coalesce(sz, 0) AS used, 0 AS b FROM od WHERE rn = 1
  UNION ALL
  SELECT o.hub_id, o.slice_idx, o.eh_partition, o.rn,
         CASE WHEN w.used + coalesce(o.sz, 0) <= o.lim THEN w.used + coalesce(o.sz, 0) ELSE coalesce(o.sz, 0) END,
         CASE WHEN w.used + coalesce(o.sz, 0) <= o.lim THEN w.b ELSE w.b + 1 END
  FROM walk w JOIN od o ON o.hub_id = w.hub_id AND o.slice_idx = w.slice_idx
       AND o.eh_partition = w.eh_partition AND o.rn = w.rn + 1),
packed AS (SELECT od.*, CASE WHEN od.failed THEN NULL ELSE walk.b END AS b
           FROM od JOIN walk USING (hub_id, slice_idx, eh_partition, rn)),
grp AS (SELECT hub_id, slice_idx, eh_partition, count(*) AS n_events,
               CAST(coalesce(sum(sz), 0) AS BIGINT) AS size_bytes, max(b) + 1 AS n_batches,
               min(ts) AS start_ts, max(ts) AS end_ts, bool_or(failed) AS failed,
               count(*) FILTER (WHERE body IS NULL) AS n_null, max(sz) AS max_sz, any_value(lim) AS lim,
               make_timestamp((any_value(lo.t0) + slice_idx * {step_ms}) * 1000) AS slice_start
        FROM packed, lo GROUP BY hub_id, slice_idx, eh_partition)"""


CAPTURE_ORDER = "ts, namespace, eventhub, partition_id, SequenceNumber"


def keyed_walk(hubs: str, where: str = "TRUE", anchor: str | None = None, step_ms=86_400_000,
               stop: str | None = None, keep_group: str = "TRUE") -> str:
    """:func:`walk` over capture records with a parsed time, keyed by the partition key."""
    ts = capture_ts("EnqueuedTimeUtc")
    key = "coalesce(SystemProperties['x-opt-partition-key'], '')"
    events = (
        f"SELECT namespace, eventhub, partition_id, SequenceNumber, {ts} AS ts, Body AS body, "
        f"Properties AS props, {java_hash(key)} AS h FROM capture_records WHERE ({where}) AND {ts} IS NOT NULL"
    )
    return walk(hubs, events, CAPTURE_ORDER, anchor, step_ms, stop, keep_group)


def single_hub(n: int, limit: int = 262_144) -> str:
    return f"SELECT 0 AS hub_id, {n} AS n, {limit} AS lim"


def hub_by_id(hub_id: int) -> str:
    return f"SELECT hub_id, partition_count AS n, max_batch_bytes AS lim FROM target_hubs WHERE hub_id = {hub_id}"


ALL_HUBS = "SELECT hub_id, partition_count AS n, max_batch_bytes AS lim FROM target_hubs"

OUTCOME_SELECT = """
SELECT slice_idx, slice_start, eh_partition,
       CASE WHEN failed THEN NULL ELSE n_events END AS n_events,
       CASE WHEN failed THEN NULL ELSE size_bytes END AS size_bytes,
       CASE WHEN failed THEN NULL ELSE n_batches END AS n_batches,
       CASE WHEN failed THEN NULL ELSE start_ts END AS start_ts,
       CASE WHEN failed THEN NULL ELSE end_ts END AS end_ts,
       ERROR_COLUMNS
FROM grp"""

ERROR_COLUMNS = """CASE WHEN n_null > 0 THEN 'NullBodyError' WHEN max_sz > lim THEN 'MessageSizeExceededError' END AS error_class,
       CASE WHEN n_null > 0 THEN printf('%d event(s) of the group have no body', n_null)
            WHEN max_sz > lim THEN printf('an event of %d bytes exceeds the batch limit of %d bytes', max_sz, lim)
       END AS error_message"""
OUTCOME_SELECT = OUTCOME_SELECT.replace("ERROR_COLUMNS", ERROR_COLUMNS)


def body_text(body: str = "Body") -> str:
    """A binary body as UTF-8 text, null when it is not valid UTF-8."""
    return f"try(decode({body}))"


def json_object_text(text: str) -> str:
    """The text when it parses as a JSON object, else null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_id_text(js: str) -> str:
    """``$.id`` of a JSON document as text: strings as they are, numbers as their JSON text."""
    return (
        f"CASE WHEN json_type({js}, '$.id') = 'VARCHAR' THEN json_extract_string({js}, '$.id') "
        f"WHEN json_extract({js}, '$.id') IS NOT NULL THEN CAST(json_extract({js}, '$.id') AS VARCHAR) END"
    )
