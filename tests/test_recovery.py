"""Runs that are repeated, stopped half-way or given odd input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rewind.plans import archive, event_jobs, replay, routing_reports
from tests.conftest import data_dir

SMALL = "sf0.001"


def _linked_tables(folder: str, changed: dict, source: str = SMALL) -> str:
    """A tables folder that links another one, with some tables written anew."""
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(data_dir(source)):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(data_dir(source), name), os.path.join(folder, name))
    for name, table in changed.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_second_resume_sends_nothing_that_was_delivered(spark, scratch_dir):
    source, extra, again = data_dir("sf0.01"), os.path.join(scratch_dir, "appended"), os.path.join(scratch_dir, "again")
    log = spark.read.parquet(os.path.join(source, "delivery_log.parquet")).where("stats is null or partition % 2 = 0")
    replay.resume_replay(spark, _linked_tables(os.path.join(scratch_dir, "stopped"), {"delivery_log": log}, "sf0.01"), extra)
    appended = spark.read.parquet(extra)
    assert appended.select("log_id").distinct().count() == appended.count() > 0
    assert appended.join(log, "log_id").isEmpty()
    run = appended.first().run_id
    extended = log.unionByName(appended)
    done = {(r.slice_start, r.partition) for r in extended.where((F.col("run_id") == run) & F.col("stats").isNotNull()).collect()}
    replay.resume_replay(spark, _linked_tables(os.path.join(scratch_dir, "tables"), {"delivery_log": extended}, "sf0.01"), again)
    resent = {(r.slice_start, r.partition) for r in spark.read.parquet(again).where(F.col("run_id") == run).collect()}
    assert done and not resent & done


def test_ingest_stopped_before_its_commit_commits_on_the_rerun(spark, scratch_dir):
    records = archive.capture_records(spark, data_dir(SMALL))
    progress = spark.read.parquet(os.path.join(data_dir(SMALL), "ingest_progress.parquet"))
    table, first, second = (os.path.join(scratch_dir, n) for n in ("events", "lost", "commits"))
    appended = archive.incremental_ingest(spark, records, progress, table, first).count()
    rerun = archive.incremental_ingest(spark, records, progress, table, second)
    assert appended > 0 and rerun.count() == 0
    columns = ["namespace", "eventhub", "partition_id", "last_sequence_number"]
    rows = [sorted(map(tuple, spark.read.parquet(p).select(*columns).collect())) for p in (first, second)]
    assert rows[0] == rows[1] and rows[0]


def test_unreadable_store_is_an_error_not_an_empty_table(spark, scratch_dir):
    rows = archive.store_rows(archive.capture_records(spark, data_dir(SMALL)).limit(5))
    store = os.path.join(scratch_dir, "store")
    os.makedirs(store)
    with open(os.path.join(store, "part-0.parquet"), "w") as file:
        file.write("not a Parquet file; made up for the test")
    with pytest.raises(Exception, match="part-0|footer|FAILED_READ|CANNOT_READ"):
        archive.merge_into(spark, rows, store)


def test_catalog_source_reads_the_folder_it_is_given(spark):
    spark.range(3).createOrReplaceTempView("devices")
    for sf in (SMALL, "sf0.01"):
        n = spark.read.parquet(os.path.join(data_dir(sf), "devices.parquet")).count()
        assert event_jobs.catalog_source(spark, data_dir(sf)).agg(F.sum("n_devices")).first()[0] == n


def test_skew_report_of_an_empty_archive(spark, scratch_dir):
    none = spark.read.parquet(os.path.join(data_dir(SMALL), "capture_records.parquet")).limit(0)
    folder = _linked_tables(os.path.join(scratch_dir, "tables"), {"capture_records": none})
    rows = routing_reports.partition_skew_report(spark, folder).collect()
    assert sorted((r.eh_partition, r.n_events) for r in rows) == [(k, 0) for k in range(12)]


def test_null_destination_stops_a_replay_before_anything_is_sent(spark, scratch_dir):
    events = spark.createDataFrame([("2026-03-01 00:00:00", b"a", 0), ("2026-03-01 00:00:01", b"b", None)], "ts string, body binary, eh_partition int")
    sink = os.path.join(scratch_dir, "sink")
    with pytest.raises(ValueError, match="destination"):
        replay.replay(spark, events.withColumn("ts", F.to_timestamp("ts")), sink_path=sink)
    assert not os.path.exists(sink)


def test_more_than_a_thousand_hubs(spark, scratch_dir):
    hub = spark.read.parquet(os.path.join(data_dir(SMALL), "target_hubs.parquet")).limit(1)
    hubs = hub.drop("hub_id").join(spark.range(1025).withColumnRenamed("id", "hub_id")).select(*hub.columns)
    folder = _linked_tables(os.path.join(scratch_dir, "tables"), {"target_hubs": hubs})
    assert routing_reports.routing_balance_by_hub(spark, folder).count() == 1025


def test_an_upsert_does_not_gather_a_hub_in_one_task(spark):
    rows = spark.range(6).selectExpr("'ns' namespace", "concat('hub', id % 3) eventhub", "0 partition_id", "id SequenceNumber")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        kept = archive.kept_rows(rows, rows.where("SequenceNumber in (0, 1)"))
        assert "BroadcastHashJoin [eventhub" in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.SequenceNumber for r in kept.collect()) == [3, 4]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
