"""Allocation runs and the jobs that keep the stored results.

A run picks candidate pairs, assigns seats, and writes the placements, the
result exports and a run-log row to a fresh folder under the shared
checkpoint root.  Stored inputs are never rewritten.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import keyed_uniform, seats
from seatwise.functions.text import split_list
from seatwise.operators import allocation as alloc
from seatwise.operators import candidates as cand
from seatwise.operators import lookup as lk
from seatwise.operators import store
from seatwise.plans.common import TOP_K_HEURISTIC, applied_top, integer_weight, record_report, seat_table
from seatwise.plans.matching import HEURISTIC_EDGES_SQL, greedy_walk_sql
from seatwise.session import new_run_dir
from seatwise.sources.tables import TableSet

log = logging.getLogger(__name__)

METHODS = ("quota", "max_weight", "greedy")


def bands(ts: TableSet, top: DataFrame | None = None) -> DataFrame:
    """Seat bands per quota category with the number of candidates of that category."""
    top = top if top is not None else applied_top(ts)
    total = ts.internships.agg(F.coalesce(F.sum(seats("capacity")), F.lit(0)).alias("total_seats"))
    rules = ts.quota_rules.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    target = F.floor(F.col("total_seats") * F.col("share"))
    rules = rules.select("category", target.cast("long").alias("target"), "lower_factor", "upper_factor")
    with_students = (top.select("student_id").distinct()
                     .join(ts.students.select(F.col("id").alias("student_id"), "category"), "student_id"))
    cands = with_students.groupBy("category").agg(F.count("*").alias("candidates"))
    out = rules.join(cands, "category", "left")
    lower = F.floor(F.col("lower_factor") * F.col("target")).cast("long")
    upper = F.floor(F.col("upper_factor") * F.col("target")).cast("long")
    n = F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    return out.select("category", "target", lower.alias("lower"), upper.alias("upper"), n.alias("candidates"),
                      (n < lower).alias("shortfall"))


def quota_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands(TableSet(spark, tables_dir))


def quota_edges(ts: TableSet, top: DataFrame) -> DataFrame:
    """Candidate pairs a reserved seat may take, weighted 0.6*similarity + 0.4*success."""
    eligible = lk.reserved_eligibility(top.select("student_id", "internship_id"), ts.students, ts.internships)
    return (top.join(eligible.select("student_id", "internship_id"), ["student_id", "internship_id"], "left_semi")
            .select("student_id", "internship_id", "similarity_score", "success_probability",
                    (F.lit(0.6) * F.col("similarity_score") + F.lit(0.4) * F.col("success_probability"))
                    .alias("weight")))


def run_quota(ts: TableSet, report: alloc.AllocationReport) -> DataFrame:
    top = alloc.materialize(applied_top(ts))
    edges = quota_edges(ts, top)
    cats = ts.students.select(F.col("id").alias("student_id"), "category")
    return alloc.quota_allocate(edges.select("student_id", "internship_id", "weight"), seat_table(ts.internships),
                                cats, bands(ts, top), weight="weight", report=report)


def quota_allocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats under capacity, reserved seats and quota bands; empty when infeasible."""
    ts = TableSet(spark, tables_dir)
    report = alloc.AllocationReport(method="quota")
    out = alloc.materialize(run_quota(ts, report))
    record_report(spark, "quota_allocate", report)
    return out


def run_method(ts: TableSet, method: str, report: alloc.AllocationReport) -> DataFrame:
    """student_id, internship_id of the chosen method's assignment."""
    if method == "quota":
        return run_quota(ts, report).select("student_id", "internship_id")
    edges = applied_top(ts)
    if method == "max_weight":
        e = edges.select("student_id", "internship_id", integer_weight().alias("weight"))
        return alloc.auction_allocate(e, seat_table(ts.internships), weight="weight",
                                      report=report).select("student_id", "internship_id")
    if method == "greedy":
        e = edges.select("student_id", "internship_id", "combined_score")
        return alloc.greedy_allocate(e, seat_table(ts.internships), score="combined_score",
                                     report=report).select("student_id", "internship_id")
    raise ValueError(f"unknown allocation method {method!r}; expected one of {METHODS}")


def allocate(spark: SparkSession, tables_dir: str, method: str = "quota", allocation_round: int | None = None) -> DataFrame:
    """Run ``method``; fall back to greedy only when it finds no feasible result.

    Writes the assignments as placement rows (with round and status) and a
    run-log row naming the method and whether it fell back.
    """
    ts = TableSet(spark, tables_dir)
    report = alloc.AllocationReport(method=method)
    chosen = alloc.materialize(run_method(ts, method, report))
    used = method
    if method != "greedy" and chosen.isEmpty():
        report.fallback = True
        used = "greedy"
        chosen = alloc.materialize(run_method(ts, "greedy", alloc.AllocationReport(method="greedy")))
    result = chosen.select("student_id", "internship_id", F.lit(used).alias("method"))
    out = new_run_dir(spark, "allocate")
    r = allocation_round if allocation_round is not None else next_round(ts)
    scored = cand.heuristic_pair_scores(chosen, ts.students, ts.internships)
    rows = store.placement_rows(scored, ts.placements, r)
    rows.write.parquet(f"{out}/placements")
    stored = spark.read.parquet(f"{out}/placements")
    entry = store.run_log_row(ts.students, ts.internships, stored, ts.run_metrics, r,
                              F.current_timestamp()).withColumn(
        "metrics_json", F.to_json(F.struct(
            F.from_json("metrics_json", "map<string,double>").alias("figures"), F.lit(used).alias("method"),
            F.lit(method).alias("requested_method"), F.lit(report.fallback).alias("fallback"),
            F.lit(report.status).alias("status"))))
    entry.write.parquet(f"{out}/run_log")
    result.write.parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def next_round(ts: TableSet) -> int:
    row = ts.placements.agg(F.max("allocation_round").alias("r")).first()
    return int(row["r"] or 0) + 1


def clear_allocation_round(spark: SparkSession, tables_dir: str, allocation_round: int | None = 1) -> DataFrame:
    """Placements left after removing one round (all rounds when None), written as the new table."""
    ts = TableSet(spark, tables_dir)
    remaining = store.remove_round(ts.placements, allocation_round)
    out = new_run_dir(spark, "clear_allocation_round")
    remaining.write.parquet(f"{out}/placements")
    kept = spark.read.parquet(f"{out}/placements")
    removed = ts.placements.count() - kept.count()
    log.info("removed %d placement rows of round %s", removed, allocation_round)
    return kept.select(*store.PLACEMENT_COLUMNS)


def latest_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.latest_round(TableSet(spark, tables_dir).placements).select(*store.PLACEMENT_COLUMNS)


def run_history(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return store.recent_runs(TableSet(spark, tables_dir).run_metrics, limit)


def run_log_append(spark: SparkSession, tables_dir: str, allocation_round: int = 1,
                   as_of: datetime | None = None) -> DataFrame:
    """Build the run-log row of a round and append it to a copy of the log in this run's folder."""
    ts = TableSet(spark, tables_dir)
    when = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    row = store.run_log_row(ts.students, ts.internships, ts.placements, ts.run_metrics, allocation_round,
                            F.lit(when))
    out = new_run_dir(spark, "run_log_append")
    row.write.parquet(f"{out}/appended")
    appended = spark.read.parquet(f"{out}/appended")
    ts.run_metrics.unionByName(appended).write.parquet(f"{out}/run_metrics")
    return appended


def allocation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return store.details(ts.placements, ts.students, ts.internships)


def results_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detailed and the summary result files; return the summary as read back."""
    ts = TableSet(spark, tables_dir)
    full = store.details(ts.placements, ts.students, ts.internships)
    out = new_run_dir(spark, "results_export")
    store.write_csv(full, f"{out}/detailed")
    store.write_csv(full.select(*store.SUMMARY_COLUMNS), f"{out}/summary")
    return store.read_csv(spark, f"{out}/summary", store.SUMMARY_SCHEMA)


def table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain exports of the three tables without audit timestamps; returns the student export."""
    ts = TableSet(spark, tables_dir)
    out = new_run_dir(spark, "table_export")
    ts.internships.select(*store.INTERNSHIP_EXPORT).write.parquet(f"{out}/internships")
    ts.placements.select(*store.PLACEMENT_EXPORT).write.parquet(f"{out}/placements")
    ts.students.select(*store.STUDENT_EXPORT).write.parquet(f"{out}/students")
    return spark.read.parquet(f"{out}/students")


def sample_rows(spark: SparkSession, tables_dir: str, n_students: int = 100, n_internships: int = 20,
                seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ids of both tables; the full sampled rows are written beside it."""
    ts = TableSet(spark, tables_dir)
    out = new_run_dir(spark, "sample_rows")
    s_ids = store.uniform_sample_ids(ts.raw("students"), n_students, seed)
    i_ids = store.uniform_sample_ids(ts.raw("internships"), n_internships, seed)
    ts.students.join(s_ids, "id", "left_semi").write.parquet(f"{out}/students")
    ts.internships.join(i_ids, "id", "left_semi").write.parquet(f"{out}/internships")
    return (spark.read.parquet(f"{out}/students").select(F.lit("student").alias("kind"), "id")
            .unionByName(spark.read.parquet(f"{out}/internships").select(F.lit("internship").alias("kind"), "id")))


def heuristic_allocation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-pairs heuristic candidates, greedy seats, and the saved results."""
    ts = TableSet(spark, tables_dir)
    out = new_run_dir(spark, "heuristic_allocation_run")
    ts.pin_current(f"{out}/current")
    top = cand.heuristic_candidates(ts.students, ts.internships, k=TOP_K_HEURISTIC)
    scored = alloc.materialize(cand.score_candidates(top, ts.students))
    taken = alloc.greedy_allocate(scored.select("student_id", "internship_id", "combined_score"),
                                  seat_table(ts.internships), score="combined_score")
    result = alloc.materialize(taken.join(scored.drop("rank"), ["student_id", "internship_id", "combined_score"])
                               .select("student_id", "internship_id", "similarity_score", "success_probability",
                                       "combined_score"))
    rows = store.placement_rows(result, ts.placements, next_round(ts))
    rows.write.parquet(f"{out}/placements")
    placed = spark.read.parquet(f"{out}/placements")
    full = store.details(placed, ts.students, ts.internships)
    store.write_csv(full, f"{out}/detailed")
    store.write_csv(full.select(*store.SUMMARY_COLUMNS), f"{out}/summary")
    by_cat = (ts.students.join(placed.select(F.col("student_id").alias("id")).distinct()
                               .withColumn("_p", F.lit(1)), "id", "left")
              .groupBy("category").agg(F.count("*").alias("students"), F.count("_p").alias("placed")))
    by_cat.coalesce(1).write.option("ignoreNullFields", "false").json(f"{out}/summary_by_category")
    return result


def preference_allocation_run(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One seeded-random internship per student among those of the student's preferred companies."""
    ts = TableSet(spark, tables_dir)
    prefs = ts.students.select(F.col("id").alias("student_id"), F.explode(split_list(
        "preferred_companies", ",", strip=True, lower=False, drop_empty=True, distinct=True)).alias("company"))
    # Number each company's internships 0..n-1 and draw, per student, one index
    # over the concatenated ranges of the preferred companies; this is uniform
    # over all matching internships without forming every (student, internship) pair.
    by_company = Window.partitionBy("company").orderBy("internship_id")
    offers = (ts.internships.where(F.col("company").isNotNull())
              .select(F.col("id").alias("internship_id"), "company")
              .withColumn("offset", F.row_number().over(by_company) - 1))
    sizes = offers.groupBy("company").agg(F.count("*").alias("n"))
    mine = prefs.join(sizes, "company")
    per_student = Window.partitionBy("student_id").orderBy("company")
    mine = (mine.withColumn("_start", F.sum("n").over(per_student) - F.col("n"))
            .withColumn("_total", F.sum("n").over(Window.partitionBy("student_id"))))
    draw = F.least(F.floor(keyed_uniform(seed, F.col("student_id")) * F.col("_total")), F.col("_total") - 1)
    mine = mine.withColumn("_idx", draw)
    chosen = mine.where((F.col("_idx") >= F.col("_start")) & (F.col("_idx") < F.col("_start") + F.col("n")))
    pick = (chosen.select("student_id", "company", (F.col("_idx") - F.col("_start")).alias("offset"))
            .join(offers, ["company", "offset"])
            .select("student_id", "internship_id", "company"))
    out = new_run_dir(spark, "preference_allocation_run")
    pick.write.parquet(f"{out}/assignments")
    return spark.read.parquet(f"{out}/assignments")


# Reference SQL (DuckDB dialect) for the stored-result readers above.
LATEST_ALLOCATIONS_SQL = """
SELECT id, student_id, internship_id, similarity_score, success_probability, allocation_round, status, allocated_at
FROM placements WHERE allocation_round = (SELECT max(allocation_round) FROM placements)"""

RUN_HISTORY_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id ASC)::INT AS position, * FROM run_metrics)
WHERE position <= 10"""


# Reference SQL (DuckDB dialect): the heuristic run's seats, greedy over each student's 15 best positions.
HEURISTIC_ALLOCATION_RUN_SQL = greedy_walk_sql(
    HEURISTIC_EDGES_SQL, "combined_score",
    "e.student_id, e.internship_id, e.similarity_score, e.success_probability, e.combined_score")
