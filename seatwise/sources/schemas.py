"""Declared schemas of the stored tables.

Every table is read with one of these schemas instead of letting Spark infer
types, so that a re-export with a changed column type fails loudly at read
time rather than silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

STUDENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gpa", T.DoubleType()),
        T.StructField("skills", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("past_internships", T.IntegerType()),
        T.StructField("preferred_companies", T.StringType()),
        T.StructField("resume_score", T.DoubleType()),
        T.StructField("expected_stipend", T.IntegerType()),
        T.StructField("availability_start", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

INTERNSHIPS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("skills_required", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("reserved_for", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("duration_months", T.IntegerType()),
        T.StructField("stipend", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("company_tier", T.StringType()),
        T.StructField("work_mode", T.StringType()),
        T.StructField("min_gpa", T.DoubleType()),
        T.StructField("application_deadline", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("internship_id", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("preference_rank", T.IntegerType()),
        T.StructField("cover_note", T.StringType()),
    ]
)

PLACEMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("internship_id", T.LongType()),
        T.StructField("similarity_score", T.DoubleType()),
        T.StructField("success_probability", T.DoubleType()),
        T.StructField("allocation_round", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("allocated_at", T.TimestampType()),
    ]
)

STUDENT_EDITS = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("set_fields", T.ArrayType(T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gpa", T.DoubleType()),
        T.StructField("skills", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("past_internships", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PROFILE_VECTORS = T.StructType(
    [
        T.StructField("vector_id", T.LongType()),
        T.StructField("owner_kind", T.StringType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("internship_id", T.LongType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("text_sha", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("allocation_round", T.IntegerType()),
        T.StructField("total_students", T.LongType()),
        T.StructField("total_internships", T.LongType()),
        T.StructField("total_allocated", T.LongType()),
        T.StructField("placement_rate", T.DoubleType()),
        T.StructField("avg_similarity", T.DoubleType()),
        T.StructField("avg_success_prob", T.DoubleType()),
        T.StructField("metrics_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

QUOTA_RULES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("lower_factor", T.DoubleType()),
        T.StructField("upper_factor", T.DoubleType()),
    ]
)

# Changes of positions: the fields of ``set_fields`` take the values given here.
INTERNSHIP_EDITS = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("internship_id", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("set_fields", T.ArrayType(T.StringType())),
    *(INTERNSHIPS[c] for c in ("company", "title", "skills_required", "capacity", "location", "reserved_for", "stipend",
                               "is_active")),
    T.StructField("changed_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType())])

PLACEMENT_EDITS = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("placement_id", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType())])

# One row per setting under which seats can be allocated; a null quota sets no limit.
RUN_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("candidates_per_student", T.IntegerType()), T.StructField("rural_quota", T.DoubleType()),
    T.StructField("reserved_quota", T.DoubleType()), T.StructField("female_quota", T.DoubleType())])

# Placements of several rounds, kept for comparison.
ROUND_RESULTS = T.StructType([f for f in PLACEMENTS.fields if f.name != "status"])

SCHEMAS: dict[str, T.StructType] = {
    "students": STUDENTS,
    "internships": INTERNSHIPS,
    "applications": APPLICATIONS,
    "placements": PLACEMENTS,
    "student_edits": STUDENT_EDITS,
    "profile_vectors": PROFILE_VECTORS,
    "run_metrics": RUN_METRICS,
    "quota_rules": QUOTA_RULES,
    "round_results": ROUND_RESULTS,
    "internship_edits": INTERNSHIP_EDITS,
    "placement_edits": PLACEMENT_EDITS,
    "run_settings": RUN_SETTINGS,
}

# Columns without which a run cannot start.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "students": ("id", "name", "email", "gpa", "skills", "category"),
    "internships": ("id", "company", "title", "skills_required", "capacity"),
}
