"""The ledger of accepted batches: killed senders, retried runs and changed plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rewind.operators.ledger import Accepted, SendLedger
from rewind.plans.replay import replay


class FileHub:
    """A made-up hub that keeps each message as a line; kills its sender once ``deadly`` messages have arrived."""

    def __init__(self, folder: str, deadly: int | None = None):
        self.folder, self.deadly = folder, deadly

    def partition_count(self) -> int:
        return 2

    def open(self) -> None: ...

    def close(self) -> None: ...

    def send_batch(self, partition: int, key: str, messages: list[dict]) -> None:
        path = os.path.join(self.folder, key)
        held = open(path).read().count("\n") if os.path.exists(path) else 0
        if self.deadly is not None and partition == 1 and held >= self.deadly:
            os._exit(1)  # the process dies as it would with its machine
        with open(path, "a") as out:
            out.writelines(m["body"].decode() + "\n" for m in messages)


def no_pause(seconds):
    """Tests do not wait."""


@pytest.fixture()
def events(spark):
    start = dt.datetime(2024, 1, 10)
    rows = [(start + dt.timedelta(minutes=20 * k), f"{k:04}".encode(), k % 2) for k in range(200)]
    return spark.createDataFrame(rows, "ts timestamp, body binary, eh_partition int")


def held(folder, key):
    return open(os.path.join(folder, key)).read().split()


def test_nothing_is_lost_or_sent_twice_after_a_killed_sender(spark, scratch_dir, events):
    hub_folder, ledger = os.path.join(scratch_dir, "hub"), SendLedger(f"file:{scratch_dir}/ledger")
    os.makedirs(hub_folder)
    options = {"max_batch_bytes": 16, "pause": no_pause, "ledger": ledger}
    with pytest.raises(Exception, match="worker exited"):
        replay(spark, events, publisher=FileHub(hub_folder, deadly=50), **options)
    assert 50 <= len(held(hub_folder, "1")) < 100
    result = replay(spark, events, publisher=FileHub(hub_folder), **options)
    for key in (0, 1):
        assert held(hub_folder, str(key)) == [f"{k:04}" for k in range(key, 200, 2)]
    assert {r.eh_partition: r.n_events for r in result.totals().collect()} == {0: 100, 1: 100}
    assert result.outcomes.agg(F.sum("n_sends")).first()[0] < result.outcomes.agg(F.sum("n_batches")).first()[0]
    third = replay(spark, events, publisher=FileHub(hub_folder), **options)
    assert third.outcomes.agg(F.sum("n_sends")).first()[0] == 0 and len(held(hub_folder, "0")) == 100


def test_a_ledger_of_another_plan_fails_the_group(spark, scratch_dir, events):
    ledger = SendLedger(f"{scratch_dir}/ledger")
    ledger.note(0, 1, Accepted(2, 3, 12))
    assert ledger.accepted(0, 1) == Accepted(2, 3, 12) and ledger.accepted(1, 1) == Accepted()
    result = replay(spark, events, publisher=FileHub(scratch_dir), max_batch_bytes=16, pause=no_pause, ledger=ledger)
    assert [(r.slice_idx, r.eh_partition, r.error_class) for r in result.outcomes.where("error_class is not null").collect()] == [(0, 1, "LedgerMismatch")]
