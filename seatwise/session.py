"""Session settings and the shared work folder.

Jobs that write tables, cut lineage or keep streaming state do so under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Each run gets
a fresh sub-folder, so a job never removes or rewrites files it did not make
in the same run.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the library relies on: UTC timestamps, ANSI arithmetic, adaptive
# execution with skew-join splitting, and streaming state that may outgrow memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

TASK_SIZE = "4m"
FIRST_PARTITIONS = 400
_TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FIRST_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "seatwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that day and hour buckets are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession) -> None:
    """Let the number of tasks after a shuffle follow the data, so that the memory of one task does not.

    Rows are dealt to many small partitions, which adaptive execution merges up to ``TASK_SIZE``.  Sorts and hash tables
    take some 40 times the size of the compressed rows that a task reads.  Settings of the session itself are kept.
    """
    if spark.conf.get(_TASK_SIZE_CONF, None) is None:
        spark.conf.set(_TASK_SIZE_CONF, TASK_SIZE)
    partitions, first = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.conf.get(_FIRST_PARTITIONS_CONF, None)
    if first is None or int(first) < partitions:
        spark.conf.set(_FIRST_PARTITIONS_CONF, str(max(FIRST_PARTITIONS, partitions)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint directory.  When none is configured, a local
    session registers a folder inside its SQL warehouse.  On a cluster that folder could
    be local to one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    fallback = warehouse.rstrip("/") + "/_seatwise_checkpoints"
    sc.setCheckpointDir(fallback)
    return (sc.getCheckpointDir() or fallback).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/seatwise/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED_CONF = "seatwise.python.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers that run its kernels.

    Zips the package once per session and registers it with ``addPyFile``, so
    Spark copies it to every executor.  Clusters that install the package on
    all nodes need nothing else; this keeps plain ``spark-submit`` runs working.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil
    import tempfile

    # Spark serves the archive from the driver, so no store needs to be shared.
    base = tempfile.mkdtemp(prefix="seatwise-code-")
    archive = shutil.make_archive(os.path.join(base, "seatwise"), "zip",
                                  root_dir=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), base_dir="seatwise")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
