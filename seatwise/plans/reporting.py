"""Reporting jobs over stored placements, candidates and the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators import analytics as an
from seatwise.plans.common import applied_scores, applied_top
from seatwise.session import new_run_dir
from seatwise.plans.inputs import LOAD_INTERNSHIPS_SQL, LOAD_STUDENTS_SQL
from seatwise.sources.tables import TableSet


def placement_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.placement_overview(ts.student_keys, ts.internships, ts.placements)


def placement_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.placement_by_category(ts.students, ts.placements)


def fairness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.fairness_score(ts.students, ts.placements)


def capacity_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.capacity_utilization(ts.internships, ts.placements)


def utilization_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.utilization_summary(an.capacity_utilization(ts.internships, ts.placements))


def utilization_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.utilization_histogram(an.capacity_utilization(ts.internships, ts.placements))


def match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.match_quality(TableSet(spark, tables_dir).placements)


def prediction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of heuristic success over applied-to pairs."""
    scored = applied_scores(TableSet(spark, tables_dir))
    return an.score_stats(scored, "success_probability", 0.8, 0.4, "likely", "unlikely")


def similarity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.similarity_histogram(TableSet(spark, tables_dir).placements)


def allocation_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.allocation_statistics(ts.placements, ts.students, ts.internships)


def allocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of the stored placements, also written as JSON."""
    ts = TableSet(spark, tables_dir)
    summary = an.allocation_summary(ts.students, ts.internships, ts.placements)
    out = new_run_dir(spark, "allocation_summary")
    summary.coalesce(1).write.option("ignoreNullFields", "false").json(f"{out}/summary")
    return summary


def value_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.value_distributions(ts.students, ts.internships)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.dataset_profile(ts.students, ts.internships, ts.applications)


def supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.supply_demand(ts.student_keys, ts.internships)


def insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.insights(ts.students, ts.internships, ts.placements)


def allocation_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placement report as one row, also written as one JSON document keeping nulls."""
    ts = TableSet(spark, tables_dir)
    report = an.allocation_report(ts.students, ts.internships, ts.placements)
    out = new_run_dir(spark, "allocation_report")
    report.coalesce(1).write.option("ignoreNullFields", "false").json(f"{out}/report")
    return report


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.dashboard(ts.students, ts.internships)


def placed_vs_unplaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores of placed students against the best applied-to match of unplaced ones."""
    ts = TableSet(spark, tables_dir)
    p = ts.placements.join(ts.student_keys.select(F.col("id").alias("student_id")), "student_id", "left_semi")
    placed = p.groupBy("student_id").agg(F.avg("similarity_score").alias("sim"),
                                         F.avg("success_probability").alias("succ"))
    best = applied_top(ts, k=1).select("student_id", F.col("similarity_score").alias("sim"),
                                       F.col("success_probability").alias("succ"))
    unplaced = best.join(placed.select("student_id"), "student_id", "left_anti")
    groups = (placed.withColumn("group_name", F.lit("placed"))
              .unionByName(unplaced.withColumn("group_name", F.lit("unplaced"))))
    counts = groups.groupBy("group_name").agg(F.count("*").alias("students"), F.avg("sim").alias("mean_similarity"),
                                             F.avg("succ").alias("mean_success"))
    names = spark.createDataFrame([("placed",), ("unplaced",)], "group_name string")
    return names.join(counts, "group_name", "left").select(
        "group_name", F.coalesce(F.col("students"), F.lit(0)).cast("long").alias("students"),
        "mean_similarity", "mean_success")


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.top_companies(ts.placements, ts.internships)


def top_demanded_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_demanded_skills(TableSet(spark, tables_dir).internships)


def top_student_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_student_skills(TableSet(spark, tables_dir).students)


def top_preferred_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_preferred_companies(TableSet(spark, tables_dir).students)


def application_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return an.application_counts(ts.students, ts.internships)


def match_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best candidate pairs overall, with names."""
    ts = TableSet(spark, tables_dir)
    order = [F.col("combined_score").desc(), F.col("student_id").asc(), F.col("internship_id").asc()]
    best = applied_top(ts).orderBy(*order).limit(10)
    best = best.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    named = (best.join(ts.students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name")),
                       "student_id", "left")
             .join(ts.internships.select(F.col("id").alias("internship_id"), "company", "title"),
                   "internship_id", "left"))
    return named.select(F.col("position").cast("int"), "student_id", "student_name", "internship_id", "company",
                        "title", "combined_score")


# Reference SQL (DuckDB dialect, tables as views under their names) for some of the jobs above.
_CURRENT_STUDENTS = "SELECT * FROM students QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
_CURRENT_INTERNSHIPS = ("SELECT * FROM internships "
                        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1")
_SEATS = "CASE WHEN capacity IS NULL THEN 1 WHEN capacity <= 0 THEN 0 ELSE capacity END"

PLACEMENT_OVERVIEW_SQL = f"""
SELECT s.n AS total_students, i.n AS total_internships, i.seats AS total_seats, p.n AS total_assignments,
       CASE WHEN s.n = 0 THEN 0.0 ELSE floor(p.n::DOUBLE / s.n * 10000 + 0.5) / 10000 END AS placement_rate
FROM (SELECT count(DISTINCT id) AS n FROM ({_CURRENT_STUDENTS})) s,
     (SELECT count(DISTINCT id) AS n, coalesce(sum({_SEATS}), 0)::BIGINT AS seats FROM ({_CURRENT_INTERNSHIPS})) i,
     (SELECT count(*) AS n FROM placements) p"""

CAPACITY_UTILIZATION_SQL = f"""
SELECT i.id AS internship_id, i.company, i.capacity, coalesce(p.n, 0) AS assigned,
       CASE WHEN i.capacity IS NULL OR i.capacity <= 0 THEN 0.0 ELSE coalesce(p.n, 0)::DOUBLE / i.capacity END
         AS utilization
FROM ({_CURRENT_INTERNSHIPS}) i
LEFT JOIN (SELECT internship_id, count(*) AS n FROM placements GROUP BY internship_id) p ON p.internship_id = i.id"""

TOP_COMPANIES_SQL = f"""
SELECT company, placements, rank::INT AS rank FROM (
  SELECT company, count(*) AS placements,
         row_number() OVER (ORDER BY count(*) DESC, company ASC) AS rank
  FROM (SELECT coalesce(i.company, 'Unknown') AS company FROM placements p
        LEFT JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = p.internship_id)
  GROUP BY company) WHERE rank <= 10"""

_PLACED_STUDENTS = "SELECT DISTINCT student_id FROM placements"

PLACEMENT_BY_CATEGORY_SQL = f"""
SELECT s.category, count(*) AS total, count(p.student_id) AS placed,
       floor(count(p.student_id)::DOUBLE / count(*) * 10000 + 0.5) / 10000 AS rate
FROM ({_CURRENT_STUDENTS}) s LEFT JOIN ({_PLACED_STUDENTS}) p ON p.student_id = s.id
GROUP BY s.category"""

FAIRNESS_SCORE_SQL = f"""
WITH rates AS (
  SELECT count(p.student_id)::DOUBLE / count(*) AS r
  FROM ({_CURRENT_STUDENTS}) s LEFT JOIN ({_PLACED_STUDENTS}) p ON p.student_id = s.id
  GROUP BY s.category)
SELECT CASE WHEN (SELECT count(*) FROM placements) = 0 THEN 0.0
            WHEN (SELECT count(*) FROM rates) = 1 THEN 1.0
            WHEN avg(r) = 0 THEN 0.0
            ELSE greatest(0.0, 1 - stddev_pop(r) / avg(r)) END AS fairness
FROM rates"""

UTILIZATION_SUMMARY_SQL = f"""
SELECT coalesce(avg(utilization), 0.0) AS mean_utilization,
       count(*) FILTER (WHERE utilization >= 1) AS full_count,
       count(*) FILTER (WHERE utilization < 0.5) AS underused_count
FROM ({CAPACITY_UTILIZATION_SQL})"""

UTILIZATION_HISTOGRAM_SQL = f"""
WITH u AS ({CAPACITY_UTILIZATION_SQL}),
bands(band, band_order, lo, hi) AS (VALUES ('0-50%', 1, 0.0, 0.5), ('50-80%', 2, 0.5, 0.8),
                                          ('80-100%', 3, 0.8, 1.0), ('over 100%', 4, 1.0, 'inf'::DOUBLE))
SELECT b.band, b.band_order::INT AS band_order, count(u.internship_id) AS internships
FROM bands b LEFT JOIN u ON u.utilization > b.lo AND u.utilization <= b.hi
GROUP BY b.band, b.band_order"""

TOP_PREFERRED_COMPANIES_SQL = f"""
SELECT company, mentions, rank::INT AS rank FROM (
  SELECT company, count(*) AS mentions, row_number() OVER (ORDER BY count(*) DESC, company ASC) AS rank
  FROM (SELECT trim(unnest(string_split(preferred_companies, ','))) AS company FROM ({_CURRENT_STUDENTS}))
  WHERE company <> ''
  GROUP BY company) WHERE rank <= 10"""

# Edge white space as the library trims it (Unicode white space and the ASCII separator controls).
_EDGE_WS = r"'^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$'"


def _tokens_sql(column: str, table_sql: str, lower: bool) -> str:
    text = f"lower({column})" if lower else column
    return (f"SELECT regexp_replace(unnest(string_split({text}, ',')), {_EDGE_WS}, '', 'g') AS skill "
            f"FROM ({table_sql}) WHERE {column} IS NOT NULL")


TOP_DEMANDED_SKILLS_SQL = f"""
SELECT skill, n, rank::INT AS rank FROM (
  SELECT skill, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, skill ASC) AS rank
  FROM ({_tokens_sql('skills_required', _CURRENT_INTERNSHIPS, True)}) WHERE length(skill) > 2
  GROUP BY skill) WHERE rank <= 15"""

TOP_STUDENT_SKILLS_SQL = f"""
SELECT skill, n, rank::INT AS rank FROM (
  SELECT skill, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, skill ASC) AS rank
  FROM ({_tokens_sql('skills', _CURRENT_STUDENTS, False)})
  GROUP BY skill) WHERE rank <= 20"""

MATCH_QUALITY_SQL = """
SELECT avg(similarity_score) AS mean_similarity, min(similarity_score) AS min_similarity,
       max(similarity_score) AS max_similarity, stddev_samp(similarity_score) AS std_similarity,
       coalesce((SELECT avg(success_probability) FROM placements), 0.5) AS mean_success,
       count(*) FILTER (WHERE similarity_score >= 0.8) AS high_count,
       count(*) FILTER (WHERE similarity_score < 0.5) AS low_count
FROM placements WHERE similarity_score IS NOT NULL"""

SIMILARITY_HISTOGRAM_SQL = """
WITH v AS (SELECT similarity_score AS x FROM placements WHERE similarity_score IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS width FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(30, floor((v.x - r.lo) / r.width)::INT + 1) END AS bin
      FROM v, r)
SELECT g.bin::INT AS bin, r.lo + (g.bin - 1) * r.width AS lower, r.lo + g.bin * r.width AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM r, range(1, 31) g(bin)"""

SUPPLY_DEMAND_SQL = f"""
WITH s AS (SELECT count(DISTINCT id) AS n FROM ({_CURRENT_STUDENTS})),
i AS (SELECT count(DISTINCT id) AS n, coalesce(sum({_SEATS}), 0) AS seats FROM ({_CURRENT_INTERNSHIPS}))
SELECT CASE WHEN i.n = 0 THEN NULL ELSE round(s.n::DOUBLE / i.n, 2) END AS students_per_internship,
       CASE WHEN i.seats = 0 THEN NULL ELSE round(s.n::DOUBLE / i.seats, 2) END AS students_per_seat,
       CASE WHEN s.n = 0 THEN 0.0 ELSE least(1.0, i.seats::DOUBLE / s.n) END AS coverage
FROM s, i"""

DASHBOARD_REFRESH_SQL = f"""
WITH s AS (SELECT count(DISTINCT id) AS n, avg(gpa) AS gpa FROM ({_CURRENT_STUDENTS})),
i AS (SELECT count(DISTINCT id) AS n, coalesce(sum({_SEATS}), 0)::BIGINT AS seats,
             count(*) FILTER (WHERE is_active IS NULL OR is_active) AS active FROM ({_CURRENT_INTERNSHIPS}))
SELECT s.n AS total_students, i.n AS total_internships, i.seats AS total_seats, i.active AS active_internships,
       s.gpa AS avg_gpa,
       CASE WHEN s.n = 0 THEN 0.0 ELSE least(100.0, 100.0 * i.seats / s.n) END AS seat_coverage_pct
FROM s, i"""

DATASET_PROFILE_SQL = f"""
WITH s AS (SELECT avg(gpa) AS gpa,
                  avg(CASE WHEN skills IS NOT NULL THEN length(skills) - length(replace(skills, ',', '')) + 1 END)
                    AS skills
           FROM ({_CURRENT_STUDENTS})),
i AS (SELECT count(DISTINCT id) AS n, avg(capacity) AS capacity,
             avg(CASE WHEN isfinite(stipend) THEN stipend END) AS stipend,
             avg(CASE WHEN skills_required IS NOT NULL
                      THEN length(skills_required) - length(replace(skills_required, ',', '')) + 1 END) AS skills
      FROM ({_CURRENT_INTERNSHIPS})),
a AS (SELECT count(DISTINCT application_id) AS n FROM applications)
SELECT s.gpa AS avg_gpa, i.capacity AS avg_capacity, i.stipend AS avg_stipend, s.skills AS avg_student_skills,
       i.skills AS avg_required_skills, a.n AS total_applications,
       CASE WHEN i.n = 0 THEN 0.0 ELSE a.n::DOUBLE / i.n END AS avg_applications_per_internship
FROM s, i, a"""

APPLICATION_COUNTS_SQL = f"""
WITH m AS (
  SELECT company, count(*) AS n FROM (
    SELECT DISTINCT id, company FROM (
      SELECT id, regexp_replace(unnest(string_split(preferred_companies, ',')), {_EDGE_WS}, '', 'g') AS company
      FROM ({_CURRENT_STUDENTS}))
    WHERE company <> '')
  GROUP BY company)
SELECT i.id, i.company, coalesce(m.n, 0) AS application_count
FROM ({_CURRENT_INTERNSHIPS}) i LEFT JOIN m ON m.company = i.company"""

ALLOCATION_STATISTICS_SQL = f"""
WITH j AS (SELECT p.similarity_score, p.success_probability, s.category, i.company FROM placements p
           JOIN ({_CURRENT_STUDENTS}) s ON s.id = p.student_id
           JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = p.internship_id)
SELECT 'all' AS level, NULL::VARCHAR AS value,
       CASE WHEN (SELECT count(*) FROM j) = 0 THEN 0 ELSE (SELECT count(*) FROM placements) END AS n,
       (SELECT avg(similarity_score) FROM j) AS avg_similarity, (SELECT avg(success_probability) FROM j) AS avg_success
UNION ALL
SELECT 'category', category, count(*), avg(similarity_score), avg(success_probability) FROM j GROUP BY category
UNION ALL
SELECT 'company', company, count(*), avg(similarity_score), avg(success_probability) FROM j GROUP BY company"""

VALUE_DISTRIBUTIONS_SQL = f"""
WITH s AS ({LOAD_STUDENTS_SQL}), i AS ({LOAD_INTERNSHIPS_SQL}),
v AS (SELECT 'students' AS table_name, 'category' AS column_name, category AS value FROM s
      UNION ALL SELECT 'students', 'location', location FROM s
      UNION ALL SELECT 'students', 'past_internships', past_internships::VARCHAR FROM s
      UNION ALL SELECT 'internships', 'company', company FROM i
      UNION ALL SELECT 'internships', 'title', title FROM i
      UNION ALL SELECT 'internships', 'company_tier', company_tier FROM i
      UNION ALL SELECT 'internships', 'work_mode', work_mode FROM i
      UNION ALL SELECT 'internships', 'reserved_for', reserved_for FROM i)
SELECT table_name, column_name, value, count(*) AS n,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM v WHERE value IS NOT NULL GROUP BY table_name, column_name, value"""
