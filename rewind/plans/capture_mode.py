"""Capture-mode jobs over archive roots declared as inputs."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from rewind.plans.replay import OUTCOME_COLUMNS, ReplayFailed, ReplayResult, capture_replay_of
from rewind.sources.inputs import Input, capture_day, capture_scan

SCAN_COLUMNS = (
    "SequenceNumber", "Offset", "EnqueuedTimeUtc", "Properties", "Body", "namespace", "eventhub",
    "partition_id", "year", "month", "day", "hour", "minute",
)


def scan_archive(spark: SparkSession, inputs: Sequence[Input]) -> DataFrame:
    """All archive roots as one table of capture records, duplicates kept."""
    return capture_scan(spark, inputs).select(*SCAN_COLUMNS)


def scan_day(spark: SparkSession, inputs: Sequence[Input], year=2026, month=3, day=4) -> DataFrame:
    """One day's records, selected by directory so other days' files are not read."""
    return capture_day(capture_scan(spark, inputs), year, month, day).select(
        "SequenceNumber", "namespace", "eventhub", "partition_id", "hour", "minute", "EnqueuedTimeUtc", "Body"
    )


def replay_archive(spark: SparkSession, inputs: Sequence[Input], n: int = 12, cache: bool = True, seed=None) -> ReplayResult:
    """The default capture-mode job: random routing, 24-hour slices.

    If a group failed, ``ReplayFailed`` is raised after all groups were tried; it holds the result.
    """
    result = capture_replay_of(spark, capture_scan(spark, inputs), n=n, cache=cache, seed=seed)
    result.raise_if_failed()
    return result


def replay_archive_report(spark: SparkSession, inputs: Sequence[Input], n: int = 12) -> DataFrame:
    """Outcome rows of the default job, also of a run that failed."""
    try:
        result = replay_archive(spark, inputs, n)
    except ReplayFailed as failure:
        result = failure.result
    return result.outcomes.select(*OUTCOME_COLUMNS)
