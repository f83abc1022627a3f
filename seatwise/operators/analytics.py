"""Placement analytics over stored placements and the entity tables.

All figures are global or grouped aggregates: Spark computes partial
aggregates on each partition and merges them after one small shuffle, so no
step gathers a table in one task.  One-row results are built with
``side_by_side`` from single-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.frames import side_by_side
from seatwise.functions.numeric import is_finite, round_half_up, safe_ratio, seats
from seatwise.functions.text import split_list, strip_ws

UTILIZATION_BANDS = (("0-50%", 1), ("50-80%", 2), ("80-100%", 3), ("over 100%", 4))


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name))


def placed_students(placements: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct known student ids holding at least one placement row."""
    return (placements.select("student_id").distinct()
            .join(_ids(students, "student_id"), "student_id", "left_semi"))


def placement_overview(students: DataFrame, internships: DataFrame, placements: DataFrame) -> DataFrame:
    s = students.agg(F.count("*").alias("total_students"))
    i = internships.agg(F.count("*").alias("total_internships"),
                        F.coalesce(F.sum(seats("capacity")), F.lit(0)).cast("long").alias("total_seats"))
    p = placements.agg(F.count("*").alias("total_assignments"))
    one = side_by_side(s, i, p)
    rate = round_half_up(safe_ratio(F.col("total_assignments"), F.col("total_students")), 4)
    return one.select("total_students", "total_internships", "total_seats", "total_assignments",
                      rate.alias("placement_rate"))


def category_rates(students: DataFrame, placements: DataFrame, category: Column | None = None) -> DataFrame:
    """category, total, placed, rate (unrounded); a student counts once."""
    cat = category if category is not None else F.col("category")
    flagged = students.select(F.col("id").alias("student_id"), cat.alias("category")).join(
        placements.select("student_id").distinct().withColumn("_placed", F.lit(True)), "student_id", "left")
    return flagged.groupBy("category").agg(
        F.count("*").alias("total"), F.count_if(F.col("_placed").isNotNull()).alias("placed")
    ).withColumn("rate", safe_ratio(F.col("placed"), F.col("total")))


def placement_by_category(students: DataFrame, placements: DataFrame) -> DataFrame:
    rates = category_rates(students, placements)
    return rates.select("category", "total", "placed", round_half_up("rate", 4).alias("rate"))


def fairness_score(students: DataFrame, placements: DataFrame) -> DataFrame:
    """max(0, 1 - population std / mean) of the per-category placement rates."""
    rates = category_rates(students, placements).agg(
        F.count("*").alias("_groups"), F.stddev_pop("rate").alias("_sd"), F.avg("rate").alias("_mean"))
    rows = placements.agg(F.count("*").alias("_rows"))
    one = side_by_side(rates, rows)
    value = (F.when(F.col("_rows") == 0, F.lit(0.0))
             .when(F.col("_mean").isNull() | (F.col("_mean") == 0), F.lit(0.0))
             .when(F.col("_groups") == 1, F.lit(1.0))
             .otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_sd") / F.col("_mean"))))
    return one.select(value.alias("fairness"))


def capacity_utilization(internships: DataFrame, placements: DataFrame) -> DataFrame:
    counts = placements.groupBy("internship_id").agg(F.count("*").alias("assigned"))
    out = internships.select(F.col("id").alias("internship_id"), "company", "capacity").join(
        counts, "internship_id", "left")
    assigned = F.coalesce(F.col("assigned"), F.lit(0)).cast("long")
    util = F.when(F.col("capacity").isNull() | (F.col("capacity") <= 0), F.lit(0.0)).otherwise(
        assigned.cast("double") / F.col("capacity").cast("double"))
    return out.select("internship_id", "company", "capacity", assigned.alias("assigned"), util.alias("utilization"))


def utilization_summary(utilization: DataFrame) -> DataFrame:
    return utilization.agg(
        F.coalesce(F.avg("utilization"), F.lit(0.0)).alias("mean_utilization"),
        F.count_if(F.col("utilization") >= 1).alias("full_count"),
        F.count_if(F.col("utilization") < 0.5).alias("underused_count"),
    )


def utilization_histogram(utilization: DataFrame, include_zero: bool = False) -> DataFrame:
    u = F.col("utilization")
    first = (u > 0) & (u <= 0.5)
    if include_zero:
        first = (u >= 0) & (u <= 0.5)
    band = (F.when(first, F.lit(1)).when((u > 0.5) & (u <= 0.8), F.lit(2))
            .when((u > 0.8) & (u <= 1.0), F.lit(3)).when(u > 1.0, F.lit(4)))
    counts = utilization.select(band.alias("band_order")).where(F.col("band_order").isNotNull()).groupBy(
        "band_order").agg(F.count("*").alias("internships"))
    spark = utilization.sparkSession
    bands = spark.createDataFrame(list(UTILIZATION_BANDS), "band string, band_order int")
    return bands.join(counts, "band_order", "left").select(
        "band", "band_order", F.coalesce(F.col("internships"), F.lit(0)).cast("long").alias("internships"))


def match_quality(placements: DataFrame) -> DataFrame:
    sim = F.col("similarity_score")
    return placements.agg(
        F.avg(sim).alias("mean_similarity"), F.min(sim).alias("min_similarity"),
        F.max(sim).alias("max_similarity"), F.stddev_samp(sim).alias("std_similarity"),
        F.coalesce(F.avg("success_probability"), F.lit(0.5)).alias("mean_success"),
        F.count_if(sim >= 0.8).alias("high_count"), F.count_if(sim < 0.5).alias("low_count"),
    )


def score_stats(df: DataFrame, column: str, high: float, low: float, high_name: str, low_name: str) -> DataFrame:
    c = F.col(column)
    return df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max"),
                  F.count_if(c >= high).alias(high_name), F.count_if(c < low).alias(low_name))


def similarity_histogram(placements: DataFrame, bins: int = 30) -> DataFrame:
    vals = placements.select(F.col("similarity_score").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("_n")).where("_n > 0")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = bounds.select("lo", "hi", width.alias("width"),
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1).cast("int")))
    binned = side_by_side(vals, bounds.select("lo", "hi", width.alias("width")))
    counts = binned.select(b.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def allocation_statistics(placements: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    joined = (placements.join(students.select(F.col("id").alias("student_id"), "category"), "student_id")
              .join(internships.select(F.col("id").alias("internship_id"), "company"), "internship_id"))
    aggs = [F.count("*").alias("n"), F.avg("similarity_score").alias("avg_similarity"),
            F.avg("success_probability").alias("avg_success")]
    all_row = side_by_side(joined.agg(*aggs), placements.agg(F.count("*").alias("_rows"))).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("value"),
        F.when(F.col("n") == 0, F.lit(0)).otherwise(F.col("_rows")).cast("long").alias("n"),
        "avg_similarity", "avg_success")
    grouped = joined.groupingSets([["category"], ["company"]], "category", "company").agg(
        *aggs, F.grouping_id().alias("_gid"))
    levels = grouped.select(
        F.when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("company")).alias("level"),
        F.when(F.col("_gid") == 1, F.col("category")).otherwise(F.col("company")).alias("value"),
        "n", "avg_similarity", "avg_success")
    return all_row.unionByName(levels)


def allocation_summary(students: DataFrame, internships: DataFrame, placements: DataFrame) -> DataFrame:
    s = students.agg(F.count("*").alias("total_students"))
    i = internships.agg(F.coalesce(F.sum(seats("capacity")), F.lit(0)).cast("long").alias("total_seats"))
    sim = F.col("similarity_score")
    p = placements.agg(F.count("*").alias("assigned"), F.avg(sim).alias("mean_similarity"),
                       F.avg("success_probability").alias("mean_success"),
                       F.count_if(sim >= 0.8).alias("strong"))
    placed = placed_students(placements, students).agg(F.count("*").alias("placed"))
    per_company = (placements.join(internships.select(F.col("id").alias("internship_id"), "company"),
                                   "internship_id", "left")
                   .select(F.coalesce(F.col("company"), F.lit("Unknown")).alias("company"))
                   .groupBy("company").agg(F.count("*").alias("n"))
                   .agg(F.map_from_entries(F.collect_list(F.struct("company", "n"))).alias("per_company")))
    one = side_by_side(s, i, p, placed, per_company)
    return one.select(
        "total_students", "total_seats", "assigned", "placed",
        safe_ratio(F.col("placed"), F.col("total_students")).alias("placement_rate"),
        safe_ratio(F.col("assigned"), F.col("total_seats")).alias("seat_fill"),
        "mean_similarity", "mean_success", "strong",
        safe_ratio(F.lit(100.0) * F.col("strong"), F.col("assigned")).alias("strong_pct"),
        F.coalesce(F.col("per_company"), F.create_map().cast("map<string,bigint>")).alias("per_company"))


def value_distributions(students: DataFrame, internships: DataFrame) -> DataFrame:
    def melt(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("kv"))
        return stacked.select(F.lit(table).alias("table_name"), "kv.column_name", "kv.value")

    long = melt(students, "students", ["category", "location", "past_internships"]).unionByName(
        melt(internships, "internships", ["company", "title", "company_tier", "work_mode", "reserved_for"]))
    counts = long.where(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("n"))
    totals = counts.groupBy("table_name", "column_name").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), ["table_name", "column_name"]).select(
        "table_name", "column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share"))


def comma_count_plus_one(c: Column) -> Column:
    return (F.length(c) - F.length(F.regexp_replace(c, ",", "")) + 1).cast("double")


def dataset_profile(students: DataFrame, internships: DataFrame, applications: DataFrame) -> DataFrame:
    s = students.agg(F.avg("gpa").alias("avg_gpa"),
                     F.avg(comma_count_plus_one(F.col("skills"))).alias("avg_student_skills"))
    i = internships.agg(
        F.avg("capacity").alias("avg_capacity"),
        F.avg(F.when(is_finite("stipend"), F.col("stipend"))).alias("avg_stipend"),
        F.avg(comma_count_plus_one(F.col("skills_required"))).alias("avg_required_skills"),
        F.count("*").alias("_internships"))
    a = applications.agg(F.count_distinct("application_id").alias("total_applications"))
    one = side_by_side(s, i, a)
    return one.select("avg_gpa", "avg_capacity", "avg_stipend", "avg_student_skills", "avg_required_skills",
                      "total_applications",
                      safe_ratio(F.col("total_applications"), F.col("_internships")).alias(
                          "avg_applications_per_internship"))


def supply_demand(students: DataFrame, internships: DataFrame) -> DataFrame:
    s = students.agg(F.count("*").alias("_s"))
    i = internships.agg(F.count("*").alias("_i"), F.coalesce(F.sum(seats("capacity")), F.lit(0)).alias("_seats"))
    one = side_by_side(s, i)
    return one.select(
        round_half_up(safe_ratio(F.col("_s"), F.col("_i"), None), 2).alias("students_per_internship"),
        round_half_up(safe_ratio(F.col("_s"), F.col("_seats"), None), 2).alias("students_per_seat"),
        F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), F.col("_seats").cast("double") / F.col("_s").cast("double"))).alias("coverage"))


def report_metrics(students: DataFrame, internships: DataFrame, placements: DataFrame) -> DataFrame:
    """The one-row metrics behind the placement report and its insight codes."""
    s = students.agg(F.count("*").alias("total_students"))
    per = internships.select(F.col("id").alias("internship_id"), seats("capacity").alias("_seats")).join(
        placements.groupBy("internship_id").agg(F.count("*").alias("_rows")), "internship_id", "left")
    util = F.when(F.col("_seats") == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_rows"), F.lit(0)).cast("double") / F.col("_seats").cast("double"))
    per = per.withColumn("_u", util)
    i = per.agg(F.count("*").alias("total_internships"),
                F.coalesce(F.sum("_seats"), F.lit(0)).cast("long").alias("total_seats"),
                F.coalesce(F.avg("_u"), F.lit(0.0)).alias("mean_utilization"),
                F.count_if(F.col("_u") >= 1).alias("full_count"),
                F.count_if(F.col("_u") < 0.5).alias("underused_count"))
    placed = placed_students(placements, students).agg(F.count("*").alias("total_allocated"))
    p = placements.agg(F.avg("similarity_score").alias("mean_similarity"), F.count("*").alias("_rows"))
    cat = F.lower(strip_ws(F.col("category")))
    rates = category_rates(students, placements, cat).agg(
        (F.max("rate") - F.min("rate")).alias("_spread"))
    one = side_by_side(s, i, placed, p, rates)
    return one.withColumn("placement_rate",
                          round_half_up(safe_ratio(F.col("total_allocated"), F.col("total_students")), 4))


INSIGHT_RULES = (
    ("low_placement", "placement_rate"),
    ("high_placement", "placement_rate"),
    ("category_disparity", "_spread"),
    ("low_similarity", "mean_similarity"),
    ("high_similarity", "mean_similarity"),
    ("underused_capacity", "mean_utilization"),
)


def insight_flags(m: DataFrame) -> Column:
    """Array of (code, value) structs, in rule order, for the rules that fire."""
    has = F.col("_rows") > 0
    fired = {
        "low_placement": F.col("placement_rate") < 0.6,
        "high_placement": has & (F.col("placement_rate") > 0.9),
        "category_disparity": has & (F.col("_spread") > 0.2),
        "low_similarity": has & (F.col("mean_similarity") < 0.5),
        "high_similarity": has & (F.col("mean_similarity") > 0.8),
        "underused_capacity": has & (F.col("mean_utilization") < 0.7),
    }
    return F.array_compact(F.array(*[
        F.when(F.coalesce(fired[code], F.lit(False)),
               F.struct(F.lit(code).alias("code"), F.col(metric).cast("double").alias("value")))
        for code, metric in INSIGHT_RULES
    ]))


def insights(students: DataFrame, internships: DataFrame, placements: DataFrame) -> DataFrame:
    m = report_metrics(students, internships, placements)
    return m.select(F.inline(insight_flags(m)))


def allocation_report(students: DataFrame, internships: DataFrame, placements: DataFrame) -> DataFrame:
    m = report_metrics(students, internships, placements)
    return m.select("total_students", "total_internships", "total_seats", "total_allocated", "placement_rate",
                    "mean_utilization", "full_count", "underused_count", "mean_similarity",
                    F.transform(insight_flags(m), lambda x: x["code"]).alias("insights"))


def top_counts(tokens: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """Count rows per ``key`` and keep the k largest, ties by key ascending; adds rank."""
    counts = tokens.groupBy(key).agg(F.count("*").alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    # limit after orderBy plans as a distributed take-ordered: each partition keeps k rows
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_companies(placements: DataFrame, internships: DataFrame, k: int = 10) -> DataFrame:
    named = placements.join(internships.select(F.col("id").alias("internship_id"), "company"), "internship_id",
                            "left").select(F.coalesce(F.col("company"), F.lit("Unknown")).alias("company"))
    return top_counts(named, "company", "placements", k)


def top_demanded_skills(internships: DataFrame, k: int = 15) -> DataFrame:
    toks = internships.select(F.explode(split_list("skills_required", ",", strip=True, lower=True,
                                                   drop_empty=False)).alias("skill"))
    return top_counts(toks.where(F.length("skill") > 2), "skill", "n", k)


def top_student_skills(students: DataFrame, k: int = 20) -> DataFrame:
    toks = students.where(F.col("skills").isNotNull()).select(
        F.explode(split_list("skills", ",", strip=True, lower=False, drop_empty=False)).alias("skill"))
    return top_counts(toks, "skill", "n", k)


def preferred_company_lists(students: DataFrame, distinct: bool) -> DataFrame:
    return students.select(F.col("id").alias("student_id"), split_list(
        "preferred_companies", ",", strip=True, lower=False, drop_empty=True, distinct=distinct).alias("companies"))


def top_preferred_companies(students: DataFrame, k: int = 10) -> DataFrame:
    toks = preferred_company_lists(students, distinct=False).select(F.explode("companies").alias("company"))
    return top_counts(toks, "company", "mentions", k)


def application_counts(students: DataFrame, internships: DataFrame) -> DataFrame:
    mentions = (preferred_company_lists(students, distinct=True).select(F.explode("companies").alias("company"))
                .groupBy("company").agg(F.count("*").alias("_m")))
    out = internships.select("id", "company").join(mentions, "company", "left")
    return out.select("id", "company", F.coalesce(F.col("_m"), F.lit(0)).cast("long").alias("application_count"))


def dashboard(students: DataFrame, internships: DataFrame) -> DataFrame:
    s = students.agg(F.count("*").alias("total_students"), F.avg("gpa").alias("avg_gpa"))
    i = internships.agg(F.count("*").alias("total_internships"),
                        F.coalesce(F.sum(seats("capacity")), F.lit(0)).cast("long").alias("total_seats"),
                        F.count_if(F.coalesce(F.col("is_active"), F.lit(True))).alias("active_internships"))
    one = side_by_side(s, i)
    cov = F.when(F.col("total_students") == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.lit(100.0) * F.col("total_seats") / F.col("total_students")))
    return one.select("total_students", "total_internships", "total_seats", "active_internships", "avg_gpa",
                      cov.alias("seat_coverage_pct"))
