"""Per-pair model features, built with column expressions over joined pairs.

Every feature is a built-in Spark expression; min-max ranges, competition
counts and standardisation statistics are global aggregates of one row that
are joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.numeric import round_half_up
from seatwise.operators import vectors as vec
from seatwise.session import new_run_dir

# The 24 model features, in model order.
FEATURE_NAMES = (
    "similarity_score", "similarity_score_squared", "similarity_score_log", "gpa_normalized", "high_achiever",
    "academic_tier", "has_experience", "experienced", "experience_tier", "is_masters", "is_tech_degree",
    "is_rural", "is_reserved", "is_female", "is_general", "high_capacity", "capacity_normalized",
    "capacity_tier", "location_match", "skill_overlap_ratio", "similarity_x_gpa", "similarity_x_experience",
    "similarity_x_masters", "competition_normalized",
)

ROW_FEATURES = ("similarity_score", "similarity_score_squared", "similarity_score_log", "high_achiever",
                "has_experience", "experienced", "experience_tier", "is_masters", "is_tech_degree", "is_rural",
                "is_reserved", "is_female", "is_general", "high_capacity", "location_match")

# Degree keywords: masters-level programmes, and technical fields (matched anywhere, any case).
MASTERS_PATTERN = r"m\.tech|master|mca|mba"
TECH_PATTERN = r"tech|engineering|computer|it|cse"


def flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def academic_tier(gpa: Column) -> Column:
    """0 up to 6.5, 1 up to 7.5, 2 up to 8.5, 3 above; right-closed; null as 0."""
    g = F.coalesce(gpa, F.lit(0.0))
    return (F.when(g <= 6.5, 0).when(g <= 7.5, 1).when(g <= 8.5, 2).otherwise(3)).cast("int")


def capacity_tier(capacity: Column) -> Column:
    """0 up to 3 (null included), 1 up to 6, 2 above; right-closed."""
    c = F.coalesce(capacity, F.lit(0))
    return (F.when(c <= 3, 0).when(c <= 6, 1).otherwise(2)).cast("int")


def enrich(pairs: DataFrame, students: DataFrame, internships: DataFrame, how: str = "inner") -> DataFrame:
    """Pairs with the student and internship attributes the features use."""
    s = students.select(F.col("id").alias("student_id"), "gpa", "past_internships", "education", "category",
                        F.col("location").alias("student_location"), "skills")
    i = internships.select(F.col("id").alias("internship_id"), "capacity",
                           F.col("location").alias("internship_location"), "reserved_for", "company",
                           "skills_required")
    return pairs.join(s, "student_id", how).join(i, "internship_id", how)


def with_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Pairs whose both owners have a current vector, with cosine rounded to 4 places as ``s``."""
    return vec.cosine_pairs(pairs, vectors).withColumn("s", round_half_up("cosine", 4)).drop("cosine")


def row_feature_columns() -> dict[str, Column]:
    """Features that depend on one enriched pair row only (needs ``s``)."""
    s = F.col("s")
    exp = F.coalesce(F.col("past_internships"), F.lit(0))
    edu = F.lower(F.col("education"))
    return {
        "similarity_score": s,
        "similarity_score_squared": s * s,
        "similarity_score_log": F.log1p(s),
        "high_achiever": flag(F.col("gpa") >= 8.5),
        "has_experience": flag(exp > 0),
        "experienced": flag(exp >= 2),
        "experience_tier": F.least(exp, F.lit(3)).cast("double"),
        "is_masters": flag(edu.rlike(MASTERS_PATTERN)),
        "is_tech_degree": flag(edu.rlike(TECH_PATTERN)),
        "is_rural": flag(F.col("category") == "rural"),
        "is_reserved": flag(F.col("category") == "reserved"),
        "is_female": flag(F.col("category") == "female"),
        "is_general": flag(F.col("category") == "general"),
        "high_capacity": flag(F.col("capacity") >= 5),
        "location_match": flag(F.col("student_location") == F.col("internship_location")),
    }


def competition(pairs: DataFrame) -> DataFrame:
    """internship_id, competition_level: distinct students paired with each internship."""
    return (pairs.select("student_id", "internship_id").distinct()
            .groupBy("internship_id").agg(F.count("*").alias("competition_level")))


def minmax(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<c>_normalized`` = (x - min) / (max - min) over the whole frame; 0 for null x or max = min."""
    stats = df.agg(*[F.min(c).alias(f"_min_{c}") for c in columns], *[F.max(c).alias(f"_max_{c}") for c in columns])
    out = side_by_side_join(df, stats)
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled = F.when(F.col(c).isNull() | (hi == lo), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - lo) / (hi - lo))
        out = out.withColumn(f"{c}_normalized", scaled)
    return out.drop(*[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns])


def side_by_side_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df`` (broadcast equi-join)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def overlap_ratio() -> Column:
    mine = F.array_distinct(F.split(F.lower("skills"), ",", -1))
    wanted = F.array_distinct(F.split(F.lower("skills_required"), ",", -1))
    ratio = F.size(F.array_intersect(mine, wanted)).cast("double") / F.size(wanted)
    both = F.col("skills").isNotNull() & F.col("skills_required").isNotNull()
    return F.when(both, ratio).otherwise(F.lit(0.0))


def finite_or_zero(c: Column) -> Column:
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c.cast("double"))


def model_features(pairs: DataFrame, students: DataFrame, internships: DataFrame, vectors: DataFrame) -> DataFrame:
    """student_id, internship_id and the 24 named feature columns (nulls and NaN as 0).

    ``pairs`` are distinct applied-to pairs; only those with both entities and
    both current vectors are kept, and ranges and competition are computed over
    that kept pair table.  The joined pairs are written once, since both need all of them first.
    """
    base = enrich(with_similarity(pairs, vectors), students, internships)
    own = {k: v for k, v in row_feature_columns().items() if k != "similarity_score"}
    own |= {"academic_tier": academic_tier(F.col("gpa")).cast("double"),
            "capacity_tier": capacity_tier(F.col("capacity")).cast("double"), "skill_overlap_ratio": overlap_ratio()}
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "pair_features")
    base.select("student_id", "internship_id", "s", "gpa", "capacity", *[v.alias(k) for k, v in own.items()]).write.parquet(folder)
    base = spark.read.parquet(folder)
    base = base.join(competition(base), "internship_id").withColumnRenamed("competition_level", "competition")
    base = minmax(base, ["gpa", "capacity", "competition"])
    base = (base.withColumn("similarity_score", F.col("s"))
            .withColumn("similarity_x_gpa", F.col("s") * F.col("gpa_normalized"))
            .withColumn("similarity_x_experience", F.col("s") * F.col("experience_tier"))
            .withColumn("similarity_x_masters", F.col("s") * F.col("is_masters")))
    return base.select("student_id", "internship_id", *[finite_or_zero(F.col(n)).alias(n) for n in FEATURE_NAMES])


def as_array(df: DataFrame, names=FEATURE_NAMES, out: str = "features") -> DataFrame:
    return df.select("student_id", "internship_id", F.array(*[F.col(n) for n in names]).alias(out))


def fit_standardizer(features: DataFrame, column: str = "features", size: int = len(FEATURE_NAMES)) -> DataFrame:
    """One row: ``mean`` and ``std`` arrays, population deviation per feature position."""
    aggs = [F.avg(F.col(column)[i]).alias(f"m{i}") for i in range(size)]
    aggs += [F.stddev_pop(F.col(column)[i]).alias(f"s{i}") for i in range(size)]
    row = features.agg(*aggs)
    return row.select(F.array(*[F.col(f"m{i}") for i in range(size)]).alias("mean"),
                      F.array(*[F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i in range(size)]).alias("std"))


def apply_standardizer(features: DataFrame, stats: DataFrame, column: str = "features",
                       out: str = "scaled") -> DataFrame:
    """z = (x - mean) / std per position, 0 where std is 0."""
    joined = side_by_side_join(features, stats)
    z = F.zip_with(F.zip_with(F.col(column), F.col("mean"), lambda x, m: x - m), F.col("std"),
                   lambda d, s: F.when(s == 0, F.lit(0.0)).otherwise(d / s))
    return joined.withColumn(out, z).drop("mean", "std")


