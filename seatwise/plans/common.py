"""Building blocks shared by the jobs: scored candidate tables and seat tables."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.numeric import seats
from seatwise.operators import candidates as cand
from seatwise.operators.allocation import AllocationReport
from seatwise.session import new_run_dir
from seatwise.sources.tables import TableSet

log = logging.getLogger(__name__)

TOP_K_OPTIMIZER = 30
TOP_K_HEURISTIC = 15


def seat_table(internships: DataFrame) -> DataFrame:
    """internship_id, seats: capacity with null as one seat and non-positive as none."""
    return internships.select(F.col("id").alias("internship_id"), seats("capacity").alias("seats"))


def applied_scores(ts: TableSet) -> DataFrame:
    """Heuristic scores of every distinct applied-to pair with both ends known."""
    return cand.heuristic_pair_scores(ts.applied_pairs, ts.students, ts.internships)


def applied_top(ts: TableSet, k: int = TOP_K_OPTIMIZER) -> DataFrame:
    """Each student's k best applied-to pairs by combined score (then internship_id)."""
    return cand.top_per_student(applied_scores(ts), k, "combined_score")


def integer_weight(similarity: str = "similarity_score", success: str = "success_probability"):
    """trunc(0.6*trunc(10000*similarity) + 0.4*trunc(10000*success)) as a long."""
    s = F.floor(F.col(similarity) * F.lit(10000.0))
    p = F.floor(F.col(success) * F.lit(10000.0))
    # trunc toward zero, so negative scores are not rounded down
    s = F.when(F.col(similarity) < 0, F.ceil(F.col(similarity) * F.lit(10000.0))).otherwise(s)
    p = F.when(F.col(success) < 0, F.ceil(F.col(success) * F.lit(10000.0))).otherwise(p)
    blended = F.lit(0.6) * s.cast("double") + F.lit(0.4) * p.cast("double")
    return F.when(blended < 0, F.ceil(blended)).otherwise(F.floor(blended)).cast("long")


def record_report(spark: SparkSession, job: str, report: AllocationReport) -> str:
    """Log an allocation report and write it as one JSON row to a fresh run folder; returns the folder.

    The row holds the method, status, rounds, total, upper bound, gap, whether
    the method fell back, and the method's details as a JSON string.
    """
    row = asdict(report)
    row["details"] = json.dumps(row["details"], default=str)
    folder = new_run_dir(spark, job)
    schema = ("method string, rounds int, status string, total double, upper_bound double, gap double, "
              "fallback boolean, details string")
    values = (row["method"], row["rounds"], row["status"], row["total"], row["upper_bound"], row["gap"],
              row["fallback"], row["details"])
    spark.createDataFrame([values], schema).coalesce(1).write.json(f"{folder}/report", ignoreNullFields=False)
    log.info("%s: %s", job, row)
    return folder
