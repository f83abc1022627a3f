"""Jobs that read, validate and clean the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import text
from seatwise.operators import quality
from seatwise.session import new_run_dir
from seatwise.sources.tables import TableSet, current_rows, stored_columns


def load_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applicant rows, read with the declared schema; written as a table."""
    ts = TableSet(spark, tables_dir)
    current = current_rows(ts.raw("students", require=True))
    out = new_run_dir(spark, "load_students")
    current.write.parquet(f"{out}/students")
    return spark.read.parquet(f"{out}/students")


def load_internships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position rows, read with the declared schema; written as a table."""
    ts = TableSet(spark, tables_dir)
    current = current_rows(ts.raw("internships", require=True))
    out = new_run_dir(spark, "load_internships")
    current.write.parquet(f"{out}/internships")
    return spark.read.parquet(f"{out}/internships")


def clean_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_students(TableSet(spark, tables_dir).students)


def clean_internships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_internships(TableSet(spark, tables_dir).internships)


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six run-stopping checks and warnings over both raw tables."""
    ts = TableSet(spark, tables_dir)
    return quality.input_checks(spark, ts.raw("students"), ts.raw("internships"),
                                stored_columns(spark, ts.path("students")),
                                stored_columns(spark, ts.path("internships")))


def _quarantined(spark: SparkSession, job: str, rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Write the invalid rows with their errors to a quarantine table and return the checks."""
    out = new_run_dir(spark, job)
    rows.join(checks.where(~F.col("valid")), "id").write.parquet(f"{out}/quarantine")
    return checks


def validate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    checks = quality.student_errors(ts.students)
    _quarantined(spark, "validate_students", ts.students, checks)
    return checks


def validate_internships(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    checks = quality.internship_errors(ts.internships)
    _quarantined(spark, "validate_internships", ts.internships, checks)
    return checks


def data_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return quality.data_quality(ts.students, ts.internships)


def tokenize_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-split, trimmed, lower-cased skill tokens per applicant; order and repeats kept."""
    s = TableSet(spark, tables_dir).students
    return s.select("id", text.skill_tokens("skills").alias("tokens"))


def normalize_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoder-ready skill text for every applicant and position."""
    ts = TableSet(spark, tables_dir)
    s = ts.students.select(F.lit("student").alias("owner_kind"), F.col("id").alias("owner_id"),
                           text.normalize_skills("skills").alias("normalized"))
    i = ts.internships.select(F.lit("internship").alias("owner_kind"), F.col("id").alias("owner_id"),
                              text.normalize_skills("skills_required").alias("normalized"))
    return s.unionByName(i)


def student_profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = TableSet(spark, tables_dir).students
    return s.select("id", text.student_profile_text("skills", "education", "past_internships", "gpa")
                    .alias("profile_text"))


def internship_profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = TableSet(spark, tables_dir).internships
    return i.select("id", text.internship_profile_text("skills_required", "title", "company").alias("profile_text"))


def duplicate_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_assignments(TableSet(spark, tables_dir).placements)


def capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return quality.capacity_violations(ts.placements, ts.internships)


def orphan_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return quality.orphan_assignments(ts.placements, ts.raw("students"), ts.raw("internships"))


def validate_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    return quality.validate_assignments(ts.placements, ts.student_keys, ts.internships)


# Reference SQL (DuckDB dialect) for the duplicate-placement listing.
DUPLICATE_ASSIGNMENTS_SQL = """
SELECT student_id, count(*) AS n FROM placements GROUP BY student_id HAVING count(*) >= 2"""

_CURRENT_INTERNSHIPS = ("SELECT * FROM internships "
                        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1")

# Reference SQL (DuckDB dialect) for over-filled internships.
CAPACITY_VIOLATIONS_SQL = f"""
SELECT p.internship_id, p.assigned, coalesce(i.capacity, 0)::INT AS capacity
FROM (SELECT internship_id, count(*) AS assigned FROM placements GROUP BY internship_id) p
LEFT JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = p.internship_id
WHERE p.assigned > coalesce(i.capacity, 0)"""

# Reference SQL (DuckDB dialect) for placements naming unknown students or internships.
ORPHAN_ASSIGNMENTS_SQL = """
SELECT 'student' AS kind, student_id AS ref_id, count(*) AS n FROM placements
WHERE student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL) GROUP BY student_id
UNION ALL
SELECT 'internship', internship_id, count(*) FROM placements
WHERE internship_id NOT IN (SELECT id FROM internships WHERE id IS NOT NULL) GROUP BY internship_id"""

# Current applicant rows with the library's full tie-break: latest updated_at, then every other
# column descending with nulls last, so rows tied on updated_at resolve the same way.
_STUDENT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "name", "email", "gpa", "skills", "education", "college", "location", "category", "past_internships",
    "preferred_companies", "resume_score", "expected_stipend", "availability_start", "created_at"))
LOAD_STUDENTS_SQL = f"""
SELECT * FROM students WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {_STUDENT_ORDER}) = 1"""

_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# Reference SQL (DuckDB dialect) for the lower-case skill tokens of each current applicant.
TOKENIZE_SKILLS_SQL = f"""
SELECT id, coalesce(list_filter(list_transform(string_split(lower(skills), ','),
                    lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')), lambda t: t <> ''), [])
         AS tokens
FROM ({LOAD_STUDENTS_SQL})"""

_INTERNSHIP_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "company", "title", "skills_required", "capacity", "location", "reserved_for", "description",
    "duration_months", "stipend", "is_active", "company_tier", "work_mode", "min_gpa", "application_deadline",
    "created_at"))
LOAD_INTERNSHIPS_SQL = f"""
SELECT * FROM internships WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {_INTERNSHIP_ORDER}) = 1"""


def _normalized_sql(column: str) -> str:
    expand = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in text.SKILL_ABBREVIATIONS.items())
    pieces = (f"list_filter(list_transform(regexp_split_to_array(lower({column}), '[,;|\\n]'), "
              f"lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')), lambda t: t <> '')")
    return f"coalesce(array_to_string(list_transform({pieces}, lambda t: CASE t {expand} ELSE t END), ' '), '')"


# Reference SQL (DuckDB dialect) for the encoder-ready skill text of every owner.
NORMALIZE_SKILLS_SQL = f"""
SELECT 'student' AS owner_kind, id AS owner_id, {_normalized_sql('skills')} AS normalized FROM ({LOAD_STUDENTS_SQL})
UNION ALL
SELECT 'internship', id, {_normalized_sql('skills_required')} FROM ({LOAD_INTERNSHIPS_SQL})"""

_DEGREE_SQL = """CASE WHEN education IS NULL THEN ''
  WHEN contains(lower(education), 'm.tech') OR contains(lower(education), 'master')
       OR contains(lower(education), 'mca') OR contains(lower(education), 'mba') THEN ' advanced degree graduate level'
  WHEN contains(lower(education), 'b.tech') OR contains(lower(education), 'bachelor')
       OR contains(lower(education), 'bca') OR contains(lower(education), 'b.sc') THEN ' undergraduate bachelor degree'
  ELSE '' END"""
_EXPERIENCE_SQL = """CASE WHEN coalesce(past_internships, 0) > 2 THEN ' experienced multiple internships'
  WHEN coalesce(past_internships, 0) > 0 THEN ' some internship experience' ELSE ' entry level fresher' END"""
_ACADEMIC_SQL = """CASE WHEN gpa >= 8.5 THEN ' high achiever excellent academic'
  WHEN gpa >= 7.0 THEN ' good academic performance' ELSE '' END"""

# Reference SQL (DuckDB dialect) for the applicant and position profile texts.
STUDENT_PROFILE_TEXT_SQL = f"""
SELECT id, {_normalized_sql('skills')} || {_DEGREE_SQL} || {_EXPERIENCE_SQL} || {_ACADEMIC_SQL} AS profile_text
FROM ({LOAD_STUDENTS_SQL})"""

INTERNSHIP_PROFILE_TEXT_SQL = f"""
SELECT id, {_normalized_sql('skills_required')} || ' ' || coalesce(lower(title), '') || ' '
           || coalesce(lower(company), '') AS profile_text
FROM ({LOAD_INTERNSHIPS_SQL})"""

# Reference SQL (DuckDB dialect) for display-safe position rows.
CLEAN_INTERNSHIPS_SQL = f"""
SELECT id, coalesce(company, 'Unknown') AS company, coalesce(title, 'Unknown Position') AS title,
       coalesce(skills_required, '') AS skills_required, coalesce(capacity, 1) AS capacity,
       coalesce(location, 'Unknown') AS location, reserved_for, coalesce(description, '') AS description,
       coalesce(duration_months, 3) AS duration_months,
       CASE WHEN isfinite(coalesce(stipend, 0.0)) THEN coalesce(stipend, 0.0) ELSE 0.0 END AS stipend,
       is_active, coalesce(company_tier, 'tier_3') AS company_tier, coalesce(work_mode, 'On-site') AS work_mode,
       min_gpa, application_deadline, created_at, updated_at
FROM ({LOAD_INTERNSHIPS_SQL})"""

# Reference SQL (DuckDB dialect) for display-safe applicant rows.
CLEAN_STUDENTS_SQL = f"""
SELECT id, coalesce(name, 'Unknown') AS name, coalesce(email, 'unknown@email.com') AS email,
       CASE WHEN isfinite(coalesce(gpa, 0.0)) THEN coalesce(gpa, 0.0) ELSE 0.0 END AS gpa,
       coalesce(skills, '') AS skills, coalesce(education, 'Unknown') AS education, coalesce(college, '') AS college,
       coalesce(location, 'Unknown') AS location, coalesce(category, 'general') AS category,
       coalesce(past_internships, 0) AS past_internships, coalesce(preferred_companies, '') AS preferred_companies,
       resume_score, expected_stipend, availability_start, created_at, updated_at
FROM ({LOAD_STUDENTS_SQL})"""
