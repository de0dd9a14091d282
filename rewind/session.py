"""Session-level helpers shared by the jobs.

Nothing here creates a session: every job receives the caller's SparkSession.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

import rewind

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster, registering it if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``. On a
    cluster the library never invents one, because a machine-local folder is not
    visible to other executors; only a local-mode session (all executors on this
    machine) gets a fresh temporary folder when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="rewind-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for staged tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rewind`` importable by Python workers (needed by the pandas and Arrow operators).

    The package is zipped once per application into a temporary folder of the driver;
    ``addPyFile`` takes that local file and Spark sends it to every executor, so the
    checkpoint folder may be in any store.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(rewind.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="rewind-package-"), "rewind-package.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
