"""Tables written between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rewind.session import staging_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage with files that survive a lost executor, and later steps read
    only the columns they need.
    """
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
