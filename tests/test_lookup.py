"""Lookups, searches, paging and approximate aggregates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from seatwise.operators import lookup as lk
from seatwise.operators import sketches as sk
from seatwise.plans import lookup as jobs
from seatwise.sources.tables import TableSet


def _students(spark):
    # made-up applicants, including a shared email, odd case and a null category
    return spark.createDataFrame([
        (3, "Søren Berg", "s@x.org", "Python, SQL", "rural", 7.1),
        (1, "ANA LIMA", "shared@x.org", "java", "Rural", 8.0),
        (2, "Bo Chen", "shared@x.org", "ml_ops; 100%", None, 6.0),
        (5, "Dee", None, None, "rural ", 9.9),
    ], "id long, name string, email string, skills string, category string, gpa double")


def test_lookup_by_key_rules(spark):
    students = _students(spark)
    internships = spark.createDataFrame([(7, "Data Intern")], "id long, title string")
    req = spark.createDataFrame([("student_id", "3"), ("email", "shared@x.org"), ("email", "SHARED@x.org"),
                                 ("internship_id", "7"), ("internship_id", "8"), ("student_id", "abc"),
                                 ("badge", "1")], "kind string, value string")
    got = {(r["kind"], r["value"]): (r["found"], r["matched_id"], r["name"])
           for r in lk.lookup_by_key(req, students, internships).collect()}
    assert got[("student_id", "3")] == (True, 3, "Søren Berg")
    assert got[("email", "shared@x.org")] == (True, 1, "ANA LIMA")
    assert got[("email", "SHARED@x.org")] == (False, None, None)
    assert got[("internship_id", "7")] == (True, 7, "Data Intern")
    assert got[("internship_id", "8")][0] is False
    assert got[("student_id", "abc")][0] is False
    assert got[("badge", "1")][0] is False
    assert len(got) == 7


def test_search_folds_case_and_keeps_wildcards(spark):
    s = _students(spark)
    ids = lambda q: sorted(r["id"] for r in lk.search_students(s, q).collect())
    assert ids("SØREN") == [3]
    assert ids("sql") == [3]
    assert ids("ml_ops") == [2]
    assert ids("m__ops") == [2]
    assert ids("100%") == [2]
    assert ids("zzz") == []


def test_filter_is_exact(spark):
    assert sorted(r["id"] for r in lk.filter_by_category(_students(spark), "rural").collect()) == [3]


def test_paginate_positions(spark):
    s = spark.range(1, 1001).select(F.col("id"), F.lit("n").alias("name"), F.lit(None).cast("string").alias("email"),
                                    F.lit("general").alias("category"))
    page = lk.paginate(s, skip=250, limit=100, partitions=7).orderBy("position").collect()
    assert [r["position"] for r in page] == list(range(251, 351))
    assert [r["id"] for r in page] == list(range(251, 351))
    assert lk.paginate(s, skip=990, limit=100, partitions=7).count() == 10
    assert lk.paginate(s, skip=5000, limit=100).count() == 0


def test_skill_overlap_uses_raw_pieces(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "student_id long, internship_id long")
    st = spark.createDataFrame([(1, "python, java"), (2, None)], "id long, skills string")
    it = spark.createDataFrame([(10, "java, python"), (11, "python, sql")], "id long, skills_required string")
    got = {(r[0], r[1]): r[2] for r in lk.skill_overlap_ratio(pairs, st, it).collect()}
    assert got == {(1, 10): 0.0, (1, 11): 0.5, (2, 10): 0.0}


def test_distinct_counts_within_bound(spark, small_dir):
    apps = TableSet(spark, small_dir).applications
    exact = {r[0]: r[1] for r in apps.groupBy("internship_id").agg(F.countDistinct("student_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_applicants_per_internship(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        elif n >= 1000:
            assert abs(got[k] - n) <= 0.02 * n


def test_heavy_hitters_bound(spark, small_dir):
    toks = sk.skill_tokens_long(TableSet(spark, small_dir).internships)
    exact = {r[0]: r[1] for r in toks.groupBy("skill").count().collect()}
    n = sum(exact.values())
    got = {r["skill"]: r["n"] for r in sk.heavy_hitters(toks, "skill", 15, tracked=16).collect()}
    assert len(got) <= 15
    for skill, est in got.items():
        assert abs(est - exact[skill]) <= n / 9
    full = {r["skill"]: r["n"] for r in jobs.approx_top_demanded_skills(spark, small_dir).collect()}
    for skill, c in exact.items():
        if c > n / 15 + 0.001 * n:
            assert skill in full
    for skill, est in full.items():
        assert abs(est - exact[skill]) <= 0.001 * n


def test_quantiles_rank_error(spark, small_dir):
    out = {r["category"]: r for r in jobs.gpa_quantiles_by_category(spark, small_dir).collect()}
    s = TableSet(spark, small_dir).students.where(F.col("gpa").between(0, 10)).select(
        F.lower(F.trim("category")).alias("category"), "gpa")
    groups = {}
    for r in s.collect():
        groups.setdefault(r["category"], []).append(r["gpa"])
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = out[cat][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_number_rows_after_a_shuffle_is_a_permutation_in_key_order(spark):
    # Input coming out of a shuffle has no fixed row order inside partitions, which is
    # exactly when a recomputed range partitioning could disagree with itself.
    base = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("k"), (F.col("id") % 13).alias("g"))
    shuffled = base.groupBy("k").agg(F.max("g").alias("g")).repartition(7)
    got = lk.number_rows(shuffled, "k", 6).select("k", "position").collect()
    positions = sorted(r["position"] for r in got)
    assert positions == list(range(1, len(got) + 1))
    by_key = sorted(got, key=lambda r: r["k"])
    assert [r["position"] for r in by_key] == list(range(1, len(got) + 1))
