"""A table of events that is written in transactions: ``df.write.format("event_sink")``.

Tasks write Parquet files that no reader looks for. When all of them have ended well, one small
commit file names the files that belong to the table, so readers see all events of a write or
none. Files of failed, repeated or aborted tasks are in no commit file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rewind.operators.events import EVENT_COLUMNS, EventSchemaError
from rewind.session import ship_package
from rewind.sources.folders import folder_files, write_whole


@dataclass
class WrittenFile(WriterCommitMessage):
    """File of one task, relative to the table; null if the task had no events."""

    name: str | None


class EventSink(DataSource):
    """The data source ``event_sink``; takes a path and any columns beside the event columns."""

    @classmethod
    def name(cls) -> str:
        return "event_sink"

    def writer(self, schema: StructType, overwrite: bool) -> EventWriter:
        missing = [c for c in EVENT_COLUMNS if c not in schema.names]
        if missing:
            raise EventSchemaError(f"an event set needs the column(s) {', '.join(missing)}")
        if overwrite:
            raise ValueError("event_sink only appends; use mode('append')")
        return EventWriter(self.options["path"], schema)


class EventWriter(DataSourceArrowWriter):
    """One write to the table."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.transaction = path, schema, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, root = folder_files(self.path)
        name, out = f"data/{self.transaction}/{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if out is None and batch.num_rows:
                files.create_dir(f"{root}/data/{self.transaction}", recursive=True)
                out = pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=files)
            if batch.num_rows:
                out.write_batch(batch)
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, root = folder_files(self.path)
        names = [m.name for m in messages if m and m.name]
        if not names:  # a file without events tells readers the columns
            names = [f"data/{self.transaction}/none.parquet"]
            files.create_dir(f"{root}/data/{self.transaction}", recursive=True)
            pq.write_table(to_arrow_schema(self.schema).empty_table(), f"{root}/{names[0]}", filesystem=files)
        files.create_dir(f"{root}/commits", recursive=True)
        write_whole(files, f"{root}/commits/{self.transaction}.json", "".join(json.dumps({"file": n}) + "\n" for n in names).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Nothing to undo: what was written is in no commit file."""


def save_events(events: DataFrame, path: str) -> None:
    """Append an event set (ts, body, eh_partition and any other columns) to the table at ``path`` in one transaction."""
    ship_package(events.sparkSession)
    events.sparkSession.dataSource.register(EventSink)
    events.write.format("event_sink").mode("append").save(path)


def saved_events(spark: SparkSession, path: str) -> DataFrame | None:
    """All events of the ended writes to the table at ``path``, or None if no write has ended."""
    try:
        names = spark.read.schema("file string").option("pathGlobFilter", "*.json").json(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = [f"{path}/{r.file}" for r in names.collect()]
    return spark.read.parquet(*found) if found else None
