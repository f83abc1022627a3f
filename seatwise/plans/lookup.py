"""Jobs that find, filter, search and page through current records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import lookup as lk
from seatwise.operators import sketches as sk
from seatwise.sources.tables import TableSet

DEFAULT_CATEGORY = "rural"
DEFAULT_STUDENT_QUERY = "python"
DEFAULT_INTERNSHIP_QUERY = "data"
DEFAULT_COMPANIES = ("labs", "CORVANE", "o_bow")


def lookup_by_key(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Current record for each (kind, value) request, or found = false."""
    ts = TableSet(spark, tables_dir)
    return lk.lookup_by_key(requests, ts.students, ts.internships)


def filter_by_value(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Current students whose category equals ``category`` exactly."""
    return lk.filter_by_category(TableSet(spark, tables_dir).students, category)


def search_students(spark: SparkSession, tables_dir: str, query: str = DEFAULT_STUDENT_QUERY) -> DataFrame:
    return lk.search_students(TableSet(spark, tables_dir).students, query)


def search_internships(spark: SparkSession, tables_dir: str, query: str = DEFAULT_INTERNSHIP_QUERY) -> DataFrame:
    return lk.search_internships(TableSet(spark, tables_dir).internships, query)


def company_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = DEFAULT_COMPANIES) -> DataFrame:
    """Current internships by company name alone, one row per search text and match."""
    return lk.search_companies(TableSet(spark, tables_dir).internships, searches)


def internship_pages(spark: SparkSession, tables_dir: str, size: int = 100, active_only: bool = True) -> DataFrame:
    """The catalogue of current internships by id, cut into pages; a null ``is_active`` counts as active."""
    rows = TableSet(spark, tables_dir).internships
    if active_only:
        rows = rows.where(F.coalesce("is_active", F.lit(True)))
    numbered = lk.number_rows(rows.select("id", "company", "title", "capacity", "location"), "id",
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    return numbered.select("id", lk.page_of(F.col("position"), size).alias("page"), "position", "company", "title",
                           "capacity", "location")


def available_internships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.available_internships(TableSet(spark, tables_dir).internships)


def reserved_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return lk.reserved_eligibility(ts.applied_pairs, ts.students, ts.internships)


def skill_overlap_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return lk.skill_overlap_ratio(ts.applied_pairs, ts.students, ts.internships)


def paginate(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    return lk.paginate(TableSet(spark, tables_dir).students, skip, limit)


def approx_applicants_per_internship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applicants per internship: a sketch for large groups, exact for small ones."""
    apps = TableSet(spark, tables_dir).applications.where(F.col("internship_id").isNotNull())
    out = sk.distinct_per_group(apps, "internship_id", "student_id")
    return out.select("internship_id", F.col("n").alias("applicants"))


def approx_top_demanded_skills(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent required-skill tokens from one frequent-items pass."""
    toks = sk.skill_tokens_long(TableSet(spark, tables_dir).internships)
    return sk.heavy_hitters(toks, "skill", k).select("skill", F.col("n").cast("long"))


def gpa_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPA quartiles and 90th percentile per normalised category (valid GPAs only)."""
    s = TableSet(spark, tables_dir).students
    valid = s.where(F.col("gpa").between(0.0, 10.0)).select(
        F.lower(F.trim(F.col("category"))).alias("category"), "gpa")
    return sk.grouped_quantiles(valid, "category", "gpa", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"])


# Reference SQL (DuckDB dialect, tables as views under their names) stating what some of the jobs
# above return; the tests compare the jobs with it.
CURRENT_STUDENTS_SQL = "SELECT * FROM students QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
CURRENT_INTERNSHIPS_SQL = ("SELECT * FROM internships "
                           "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1")
APPLIED_PAIRS_SQL = f"""
    SELECT DISTINCT a.student_id, a.internship_id FROM applications a
    JOIN ({CURRENT_STUDENTS_SQL}) s ON s.id = a.student_id
    JOIN ({CURRENT_INTERNSHIPS_SQL}) i ON i.id = a.internship_id"""

AVAILABLE_INTERNSHIPS_SQL = f"""
SELECT id, company, title, capacity, location, reserved_for FROM ({CURRENT_INTERNSHIPS_SQL})
WHERE coalesce(is_active, true) AND capacity > 0"""

COMPANY_SEARCH_SQL = f"""
SELECT t.search, i.id, i.company, i.title, i.skills_required, i.location
FROM ({CURRENT_INTERNSHIPS_SQL}) i
JOIN (VALUES ('labs'), ('CORVANE'), ('o_bow')) t(search) ON lower(i.company) LIKE '%' || lower(t.search) || '%'"""

INTERNSHIP_PAGES_SQL = f"""
SELECT id, (position - 1) // 100 + 1 AS page, position, company, title, capacity, location
FROM (SELECT *, row_number() OVER (ORDER BY id) AS position FROM ({CURRENT_INTERNSHIPS_SQL})
      WHERE id IS NOT NULL AND coalesce(is_active, true))"""

FILTER_BY_VALUE_SQL = f"""
SELECT id, name, email, category, gpa FROM ({CURRENT_STUDENTS_SQL}) WHERE category = '{DEFAULT_CATEGORY}'"""

RESERVED_ELIGIBILITY_SQL = f"""
SELECT p.student_id, p.internship_id, coalesce(i.reserved_for, 'none') AS reserved_for, s.category
FROM ({APPLIED_PAIRS_SQL}) p
JOIN ({CURRENT_STUDENTS_SQL}) s ON s.id = p.student_id
JOIN ({CURRENT_INTERNSHIPS_SQL}) i ON i.id = p.internship_id
WHERE coalesce(i.reserved_for, 'none') = 'none' OR coalesce(i.reserved_for, 'none') = s.category"""

SKILL_OVERLAP_RATIO_SQL = f"""
SELECT p.student_id, p.internship_id,
       CASE WHEN s.skills IS NULL OR i.skills_required IS NULL THEN 0.0
            ELSE len(list_intersect(list_distinct(string_split(lower(s.skills), ',')),
                                    list_distinct(string_split(lower(i.skills_required), ','))))::DOUBLE
                 / len(list_distinct(string_split(lower(i.skills_required), ','))) END AS overlap_ratio
FROM ({APPLIED_PAIRS_SQL}) p
JOIN ({CURRENT_STUDENTS_SQL}) s ON s.id = p.student_id
JOIN ({CURRENT_INTERNSHIPS_SQL}) i ON i.id = p.internship_id"""

# Reference SQL (DuckDB dialect) for the first page of current applicants by id.
PAGINATE_SQL = """
SELECT position, id, name, email, category FROM (
  SELECT row_number() OVER (ORDER BY id) AS position, id, name, email, category FROM (
    SELECT * FROM students WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST,
                                email DESC NULLS LAST, gpa DESC NULLS LAST, skills DESC NULLS LAST,
                                education DESC NULLS LAST, college DESC NULLS LAST, location DESC NULLS LAST,
                                category DESC NULLS LAST) = 1))
WHERE position BETWEEN 1 AND 100"""


def _search_sql(table_sql: str, query: str, columns: list[str], keep: list[str]) -> str:
    pattern = "%" + query.replace("'", "''") + "%"
    hits = " OR ".join(f"lower(upper({c})) LIKE lower(upper('{pattern}'))" for c in columns)
    return f"SELECT {', '.join(keep)} FROM ({table_sql}) WHERE {hits}"


# Reference SQL (DuckDB dialect) for the default searches over current applicants and positions.
_CURRENT_INTERNSHIPS_SQL = ("SELECT * FROM internships "
                            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1")
SEARCH_STUDENTS_SQL = _search_sql(CURRENT_STUDENTS_SQL, DEFAULT_STUDENT_QUERY, ["name", "email", "skills"],
                                  ["id", "name", "email", "skills"])
SEARCH_INTERNSHIPS_SQL = _search_sql(_CURRENT_INTERNSHIPS_SQL, DEFAULT_INTERNSHIP_QUERY,
                                     ["company", "title", "skills_required", "location"],
                                     ["id", "company", "title", "skills_required", "location"])
