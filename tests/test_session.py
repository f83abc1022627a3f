"""The shared work folder, configured or required on a cluster, and the size of tasks."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seatwise.session import bound_tasks, checkpoint_root


def test_a_cluster_needs_a_shared_folder():
    # a made-up session of a cluster without the setting
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_the_configured_folder_is_used(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_tasks_after_a_shuffle_follow_the_data(spark):
    bound_tasks(spark)
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # random numbers do not compress: about 50 MB in few partitions would be over 6 MB each
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("key"), F.xxhash64("id", F.lit(1)).alias("value"))
    parts = rows.repartition("key").rdd.getNumPartitions()
    assert few < parts < 100
