"""The archive index: only files that can match are opened, and no event is lost."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rewind.plans.archive_index import events_before_registration, files_with, in_files, update_index

UTC = dt.timezone.utc
SCHEMA = (
    "namespace string, eventhub string, partition_id int, SequenceNumber long, EnqueuedTimeUtc string, "
    "SystemProperties map<string, string>, Body binary"
)


def capture_file(spark, root, name, rows):
    """One file of made-up records (sequence number, day of March 2026, device)."""
    records = [("ns", "hub", 0, n, f"3/{day}/2026 1:00:00 AM", {"x-opt-partition-key": device} if device is not None else {}, b"%d" % n) for n, day, device in rows]
    spark.createDataFrame(records, SCHEMA).coalesce(1).write.parquet(os.path.join(root, f"part={name}"))


def wanted(spark, *rows):
    return spark.createDataFrame(rows, "key string, from_ts timestamp, until_ts timestamp")


def spoil(root, name):
    """Overwrite a data file with made-up bytes, so that any read of it fails."""
    folder = os.path.join(root, f"part={name}")
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            with open(os.path.join(folder, file), "r+b") as data:
                data.write(b"spoilt for this test")
                data.truncate(20)


@pytest.fixture()
def archive(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    capture_file(spark, root, "a 1", [(1, 1, "dev-1"), (2, 2, "dev-2"), (3, 2, None)])
    capture_file(spark, root, "b", [(4, 3, "dev-1"), (4, 3, "dev-1"), (5, 4, "")])
    capture_file(spark, root, "c", [(6, 5, "dev-3"), (7, 6, "dev-2")])
    return root


def test_only_matching_files_are_read(spark, archive, scratch_dir):
    records = spark.read.parquet(archive)
    index = update_index(records, os.path.join(scratch_dir, "index"))
    files = files_with(index, wanted(spark, ("dev-1", None, None)))
    assert sorted(f.split("/part=")[1].split("/")[0] for f in files) == ["a%201", "b"]
    spoil(archive, "c")
    read = in_files(records, files).where(F.col("SystemProperties")["x-opt-partition-key"] == "dev-1")
    assert sorted(r.SequenceNumber for r in read.collect()) == [1, 4, 4]


def test_times_rule_files_out(spark, archive, scratch_dir):
    index = update_index(spark.read.parquet(archive), os.path.join(scratch_dir, "index"))
    day = [dt.datetime(2026, 3, d, 1, tzinfo=UTC) for d in range(1, 8)]

    def names(*rows):
        return sorted(f.split("/part=")[1][0] for f in files_with(index, wanted(spark, *rows)))

    assert names(("dev-2", None, day[1])) == ["a"]
    assert names(("dev-2", day[2], None)) == ["c"]
    assert names(("dev-2", day[2], day[4])) == []
    assert names(("dev-2", day[1], day[5]), ("dev-1", day[2], day[2])) == ["a", "b", "c"]


def test_new_files_are_added_and_old_ones_not_read_again(spark, archive, scratch_dir):
    path = os.path.join(scratch_dir, "index")
    update_index(spark.read.parquet(archive), path)
    capture_file(spark, archive, "d", [(8, 7, "dev-1")])
    records = spark.read.schema(SCHEMA).parquet(archive)
    spoil(archive, "a 1")
    assert update_index(records, path).count() == 4
    assert update_index(records, path).count() == 4


def test_events_before_registration(spark, archive, scratch_dir):
    noon = dt.datetime(2026, 3, 3, 1, tzinfo=UTC)
    devices = [("dev-1", noon), ("dev-2", noon), ("dev-2", noon + dt.timedelta(days=9)), ("", noon + dt.timedelta(days=9)), ("dev-9", noon)]
    devices = spark.createDataFrame(devices, "device_id string, registered_at timestamp")
    got = events_before_registration(spark.read.parquet(archive), devices, os.path.join(scratch_dir, "index"))
    assert sorted((r.SequenceNumber, r.device_id, bytes(r.body)) for r in got.collect()) == [(1, "dev-1", b"1"), (2, "dev-2", b"2"), (5, "", b"5")]
    empty = events_before_registration(spark.read.parquet(archive), devices.limit(0), os.path.join(scratch_dir, "index"))
    assert empty.count() == 0
