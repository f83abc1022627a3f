"""Streaming jobs: each reads its feed as a stream into a work folder and returns the final table.

A job that is given the ``work_dir`` of an earlier run, from any session, goes on where that
run stopped.  Without one it starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans.common import seat_table
from seatwise.session import ensure_utc, new_run_dir
from seatwise.sources.tables import TableSet, table_path
from seatwise.streaming import feeds
from seatwise.streaming import seats as seat_feed


def application_channel_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return feeds.channel_counts(spark, table_path(tables_dir, "applications"),
                                work_dir or new_run_dir(spark, "application_channel_stream"))


def application_intake_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return feeds.intake_counts(spark, table_path(tables_dir, "applications"),
                               work_dir or new_run_dir(spark, "application_intake_stream"))


def student_application_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return feeds.application_sessions(spark, table_path(tables_dir, "applications"),
                                      work_dir or new_run_dir(spark, "student_application_sessions"))


def student_change_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return feeds.student_changes(spark, ts.raw("students"), ts.path("student_edits"),
                                 work_dir or new_run_dir(spark, "student_change_stream"))


def open_seats_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Open seats per internship after all changes of placements that have arrived."""
    ts = TableSet(spark, tables_dir)
    return seat_feed.open_seats(spark, seat_table(ts.internships), ts.placements, ts.path("placement_edits"),
                                work_dir or new_run_dir(spark, "open_seats_stream"))
