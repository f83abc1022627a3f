"""Jobs that apply the change feeds and write the resulting tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import changes as ch
from seatwise.session import new_run_dir
from seatwise.sources.tables import TableSet

log = logging.getLogger(__name__)


def student_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New student snapshot after the whole change feed; rejected changes are quarantined.

    Re-running on the same inputs gives the same snapshot: new ids, acceptance
    and field values depend only on the changes and their order keys.
    """
    ts = TableSet(spark, tables_dir)
    snap, rejected = ch.merge(ts.students, ts.student_edits)
    out = new_run_dir(spark, "student_change_merge")
    rejected.write.parquet(f"{out}/quarantine")
    snap.write.parquet(f"{out}/students")
    return spark.read.parquet(f"{out}/students")


def internship_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New position snapshot after the whole change feed; positions with placements are never deleted.

    Rejected changes are quarantined with their reason.  Re-running on the same inputs gives the same snapshot.
    """
    ts = TableSet(spark, tables_dir)
    snap, rejected = ch.merge(ts.internships, ts.raw("internship_edits"), ch.INTERNSHIP_FEED,
                              in_use=ts.placements.select(F.col("internship_id").alias("id")))
    out = new_run_dir(spark, "internship_change_merge")
    rejected.write.parquet(f"{out}/quarantine")
    snap.write.parquet(f"{out}/internships")
    return spark.read.parquet(f"{out}/internships")


def placement_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placements that stand after all status changes and deletions; rejected changes are quarantined."""
    ts = TableSet(spark, tables_dir)
    kept, rejected = ch.settle_placements(ts.placements, ts.raw("placement_edits"))
    out = new_run_dir(spark, "placement_change_merge")
    rejected.write.parquet(f"{out}/quarantine")
    kept.write.parquet(f"{out}/placements")
    return spark.read.parquet(f"{out}/placements")


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the feed's inserts; append the accepted ones (with created_at) to a copy of the table."""
    ts = TableSet(spark, tables_dir)
    decisions = ch.append(ts.students, ts.student_edits)
    out = new_run_dir(spark, "append_rows")
    decisions.write.parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    inserts = ch.distinct_changes(ts.student_edits).where(F.col("op") == "insert")
    accepted = decided.where("accepted").join(inserts.select("change_id", *ch.EDITABLE, "changed_at"), "change_id")
    rows = accepted.select("id", *ch.EDITABLE, *[F.lit(None).cast(ts.students.schema[c].dataType).alias(c)
                                                 for c in ch.FIXED],
                           F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"))
    ts.students.unionByName(rows.select(*ch.STUDENT_COLUMNS)).write.parquet(f"{out}/students")
    return decided


def patch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return ch.patch(ts.students, ts.student_edits)


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each delete request; write the student table without the deleted ids."""
    ts = TableSet(spark, tables_dir)
    report = ch.delete_requests(ts.students, ts.student_edits, ts.placements)
    out = new_run_dir(spark, "delete_rows")
    report.write.parquet(f"{out}/report")
    done = spark.read.parquet(f"{out}/report")
    gone = done.where("deleted").select(F.col("student_id").alias("id"))
    ts.students.join(gone, "id", "left_anti").write.parquet(f"{out}/students")
    return done


# Reference SQL (DuckDB dialect): a placement is left unless deleted, with the status of its latest update.
PLACEMENT_CHANGE_MERGE_SQL = """
SELECT p.id, student_id, internship_id, similarity_score, success_probability, allocation_round,
       CASE WHEN u.latest IS NULL THEN p.status ELSE u.latest.status END AS status, allocated_at
FROM placements p LEFT JOIN (
  SELECT placement_id, arg_max({'status': status}, (changed_at, change_id)) AS latest
  FROM placement_edits WHERE op = 'update' GROUP BY placement_id) u ON u.placement_id = p.id
WHERE p.id NOT IN (SELECT placement_id FROM placement_edits WHERE op = 'delete' AND placement_id IS NOT NULL)"""


# Reference SQL (DuckDB dialect) for the delete report.
DELETE_ROWS_SQL = """
SELECT r.student_id,
       r.student_id IN (SELECT id FROM students) AS existed,
       r.student_id IN (SELECT student_id FROM placements WHERE student_id IS NOT NULL) AS referenced,
       (r.student_id IN (SELECT id FROM students))
         AND NOT (r.student_id IN (SELECT student_id FROM placements WHERE student_id IS NOT NULL)) AS deleted
FROM (SELECT DISTINCT student_id FROM student_edits WHERE op = 'delete' AND student_id IS NOT NULL) r"""
