"""The program entry point: every job setting comes from the session configuration.

Keys (all under ``spark.rewind.``):

* ``inputs.<alias>.path``, ``inputs.<alias>.format``, ``inputs.<alias>.options.<k>``
* ``query``: SQL yielding ``ts``, ``body``, ``eh_partition``; unset or blank means
  capture mode (every archive-format input, random routing)
* ``cache``: ``false`` turns off storing the event set (default on)
* ``transform.hours_to_process_in_step`` (default 24), ``transform.startDate`` and
  ``transform.endDate`` (``yyyy-MM-dd``, both or neither), ``transform.order``: query
  columns that order events of equal time (default: the body)
* ``output.table.path``: the sink table; ``output.partitions``: its destination
  count N (both only without a publisher); ``output.max_batch_bytes`` (default 262144),
  ``output.wait_ms`` (260): a publisher's pause after each full batch

Credentials of a sink are never logged; settings are validated before anything is
sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rewind.functions.sql import register_functions
from rewind.operators.events import conform_events
from rewind.operators.publish import Publisher
from rewind.operators.replay_plan import DEFAULT_MAX_BATCH_BYTES
from rewind.operators.slicing import HOUR_MS, date_range, step_millis
from rewind.plans.replay import OUTCOME_COLUMNS, ReplayResult, capture_replay_of, replay
from rewind.sources.inputs import Input, capture_scan, register_inputs

PREFIX = "spark.rewind."


class SettingsError(ValueError):
    """A job setting is missing or inconsistent; nothing was sent."""


@dataclass(frozen=True)
class TableSink:
    """A table destination with a fixed number of destination partitions."""

    path: str
    partitions: int

    def partition_count(self) -> int:
        return self.partitions


@dataclass
class JobSettings:
    inputs: list[Input]
    query: str | None
    cache: bool
    step_ms: int
    start: str | None
    end: str | None
    sink: TableSink | None
    max_batch_bytes: int
    wait_ms: int
    order: tuple[str, ...]


def _conf(spark: SparkSession) -> dict[str, str]:
    conf = dict(spark.sparkContext.getConf().getAll())
    conf.update({r["key"]: r["value"] for r in spark.sql("SET").collect()})
    return {k[len(PREFIX):]: v for k, v in conf.items() if k.startswith(PREFIX)}


def read_settings(spark: SparkSession, table_sink: bool = True) -> JobSettings:
    """Parse and validate the job settings from the session configuration.

    Without ``table_sink`` the settings of the output table are neither needed nor read.
    """
    conf = _conf(spark)
    aliases: dict[str, dict] = {}
    for key, value in conf.items():
        if not key.startswith("inputs."):
            continue
        alias, _, rest = key[len("inputs."):].partition(".")
        entry = aliases.setdefault(alias, {"options": {}})
        if rest in ("path", "format"):
            entry[rest] = value
        elif rest.startswith("options."):
            entry["options"][rest[len("options."):]] = value
    inputs = []
    for alias, entry in sorted(aliases.items()):
        if "path" not in entry or "format" not in entry:
            raise SettingsError(f"input {alias} needs both a path and a format")
        inputs.append(Input(alias, entry["path"], entry["format"], entry["options"]))
    query = conf.get("query")
    query = query if query and query.strip() else None
    try:
        hours = int(conf.get("transform.hours_to_process_in_step", "24"))
        step_ms = step_millis(hours * HOUR_MS)
    except ValueError as exc:
        raise SettingsError(f"bad slice step: {exc}") from None
    start, end = conf.get("transform.startDate"), conf.get("transform.endDate")
    try:
        if start is not None or end is not None:
            date_range(start, end, step_ms)
    except ValueError as exc:
        raise SettingsError(str(exc)) from None
    for required in ("output.table.path", "output.partitions"):
        if table_sink and required not in conf:
            raise SettingsError(f"missing required setting {PREFIX}{required}")
    sink = TableSink(conf["output.table.path"], int(conf["output.partitions"])) if table_sink else None
    return JobSettings(
        inputs=inputs,
        query=query,
        cache=conf.get("cache", "true") != "false",
        step_ms=step_ms,
        start=start,
        end=end,
        sink=sink,
        max_batch_bytes=int(conf.get("output.max_batch_bytes", DEFAULT_MAX_BATCH_BYTES)),
        wait_ms=int(conf.get("output.wait_ms", "260")),
        order=tuple(c.strip() for c in conf.get("transform.order", "").split(",") if c.strip()),
    )


def run_from_settings(
    spark: SparkSession, publisher: Publisher | None = None, properties: dict | None = None
) -> ReplayResult:
    """Choose capture or query mode from the settings, replay, and return the result.

    The sink (the configured table, or ``publisher``) is asked for its destination count
    before any routing. If a group failed, ``ReplayFailed`` is raised after all groups were
    tried; it carries the result with the outcome rows. Otherwise ``totals()`` of the result
    gives the events and bytes of each destination.
    """
    s = read_settings(spark, table_sink=publisher is None)
    n = (publisher or s.sink).partition_count()
    register_functions(spark, n)
    kw = dict(
        sink_path=s.sink.path if s.sink else None, publisher=publisher, wait_ms=s.wait_ms,
        properties=properties, step=s.step_ms, start=s.start, end=s.end,
        max_batch_bytes=s.max_batch_bytes, cache=s.cache,
    )
    if s.query is None:
        result = capture_replay_of(spark, capture_scan(spark, s.inputs), n=n, **kw)
    else:
        register_inputs(spark, s.inputs)
        order = s.order or ("body",)
        events = conform_events(spark.sql(s.query), keep=tuple(c for c in order if c != "body"))
        result = replay(spark, events, order=("ts", *order), partitions=n, **kw)
    result.raise_if_failed()
    return result


def replay_from_settings(spark: SparkSession) -> DataFrame:
    """Outcome rows of the configured replay; a failed group fails the run once all were tried."""
    return run_from_settings(spark).outcomes.select(*OUTCOME_COLUMNS)
