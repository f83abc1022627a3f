"""Streaming jobs: the final tables equal a batch computation over the whole feed, and a restart adds nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise.plans import streams


def _feed_folder(scratch_dir: str, source: str, parts: int, spark) -> str:
    """Copy the feed into several files in arrival order, so the stream sees several batches."""
    folder = os.path.join(scratch_dir, "feed")
    # contiguous slices of the arrival order, as files would land
    w = Window.orderBy("received_at", "application_id")
    df = spark.read.parquet(source).withColumn(
        "_part", F.floor((F.row_number().over(w) - 1) * parts / F.count("*").over(Window.partitionBy())).cast("int"))
    df.repartition(1).write.partitionBy("_part").parquet(os.path.join(scratch_dir, "staged"))
    os.makedirs(folder)
    stamp = 1_700_000_000
    for p in range(parts):
        src = os.path.join(scratch_dir, "staged", f"_part={p}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{p:03d}-{name}")
                shutil.copy(os.path.join(src, name), target)
                # the file source orders files by modification time: make it the landing order
                stamp += 60
                os.utime(target, (stamp, stamp))
    return folder


def batch_channel_counts(apps):
    a = apps.dropDuplicates(["application_id"]).withColumn("channel", F.lower(F.trim("channel")))
    return a.groupBy(F.date_trunc("hour", "applied_at").alias("window_start"), "channel").agg(
        F.countDistinct("application_id").alias("applications"), F.countDistinct("student_id").alias("students"))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def sequential_sessions(rows, gap=1800):
    by_student = {}
    for r in rows:
        by_student.setdefault(r["student_id"], []).append(r)
    out = set()
    for sid, apps in by_student.items():
        apps.sort(key=lambda r: (r["applied_at"], r["application_id"]))
        cur = [apps[0]]
        for a in apps[1:]:
            if (a["applied_at"] - cur[-1]["applied_at"]).total_seconds() > gap:
                out.add((sid, cur[0]["applied_at"], cur[-1]["applied_at"], len(cur),
                         len({x["internship_id"] for x in cur})))
                cur = [a]
            else:
                cur.append(a)
        out.add((sid, cur[0]["applied_at"], cur[-1]["applied_at"], len(cur), len({x["internship_id"] for x in cur})))
    return out


def test_intake_job_counts_a_very_late_application_after_a_restart(spark, scratch_dir):
    # made-up applications: the second file brings one that is 30 days late and repeats an old one
    folder = os.path.join(scratch_dir, "tables", "applications.parquet")

    def land(rows):
        spark.createDataFrame(rows, "application_id long, student_id long, internship_id long, applied_at string, "
                                    "channel string, status string").withColumn(
            "applied_at", F.col("applied_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(folder)

    def run():
        out = streams.application_intake_stream(spark, os.path.join(scratch_dir, "tables"),
                                                os.path.join(scratch_dir, "work"))
        return {(str(r["day"]), r["applications"], r["students"], r["withdrawn"]) for r in out.collect()}

    land([(1, 1, 7, "2026-03-01 10:00:00", "web", "new"), (2, 1, 7, "2026-03-31 10:00:00", "web", "new")])
    assert run() == {("2026-03-01", 1, 1, 0), ("2026-03-31", 1, 1, 0)}
    land([(1, 1, 7, "2026-03-01 10:00:00", "web", "new"), (3, 2, 7, "2026-03-01 11:00:00", "web", " Withdrawn")])
    assert run() == {("2026-03-01", 2, 2, 1), ("2026-03-31", 1, 1, 0)}
    assert run() == {("2026-03-01", 2, 2, 1), ("2026-03-31", 1, 1, 0)}
