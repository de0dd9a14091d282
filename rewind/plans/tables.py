"""Reading the job tables from a folder of Parquet files named ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def capture_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_records")


def hub_settings(spark: SparkSession, tables_dir: str, hub_id: int | None = None) -> list[dict]:
    """Destination hubs as plain settings, ordered by id; with ``hub_id`` only that one."""
    hubs = read_table(spark, tables_dir, "target_hubs")
    if hub_id is not None:
        hubs = hubs.where(hubs.hub_id == int(hub_id))
    rows = hubs.orderBy("hub_id").collect()
    if hub_id is not None and not rows:
        raise ValueError(f"no target hub {hub_id}")
    return [r.asDict() for r in rows]


def table_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read it, such as a passing storage error, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
