"""Shipping the package to executors works whatever store the checkpoint folder is in."""

from __future__ import annotations

import os
import zipfile

from rewind import session


class _Context:
    """Stands in for a SparkContext of a cluster; made up for the test."""

    applicationId = "app-of-this-test"
    master = "spark://cluster:7077"

    def __init__(self):
        self.added = []

    def getCheckpointDir(self):
        return "hdfs://store/checkpoints/1"

    def addPyFile(self, path):
        self.added.append((path, os.path.isfile(path)))


class _Session:
    def __init__(self):
        self.sparkContext = _Context()


def test_package_is_shipped_from_an_existing_local_file():
    spark = _Session()
    session.ship_package(spark)
    session.ship_package(spark)
    [(path, existed)] = spark.sparkContext.added
    assert existed
    assert "rewind/session.py" in zipfile.ZipFile(path).namelist()


def test_staged_tables_lie_in_the_checkpoint_store():
    assert session.staging_path(_Session(), "events").startswith("hdfs://store/checkpoints/1/events-")
