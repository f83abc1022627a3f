"""Model features, stand-in labels, splits and the boosted-tree model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatwise.operators import features as fx
from seatwise.operators import vectors as vec
from seatwise.plans import model as jobs
from seatwise.sources.tables import TableSet


def test_tiers_are_right_closed(spark):
    df = spark.createDataFrame([(None, None), (6.5, 3), (6.51, 4), (7.5, 6), (8.5, 7), (8.51, -1), (12.0, 0)],
                               "gpa double, capacity int")
    got = [(r[0], r[1]) for r in df.select(fx.academic_tier(F.col("gpa")), fx.capacity_tier(F.col("capacity"))).collect()]
    assert got == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 2), (3, 0), (3, 0)]


def test_feature_matrix_shape_and_finite(spark, tiny_dir):
    rows = jobs.feature_matrix(spark, tiny_dir).collect()
    assert rows
    for r in rows:
        assert len(r["features"]) == 24
        assert all(x == x and abs(x) != float("inf") for x in r["features"])


def test_labels_are_seeded_and_independent_of_order(spark, tiny_dir):
    a = {(r[0], r[1]): (r[2], r[3]) for r in jobs.synthetic_labels(spark, tiny_dir).collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in jobs.synthetic_labels(spark, tiny_dir).repartition(3).collect()}
    assert a == b
    assert all(0.1 <= p <= 0.9 for p, _ in a.values())


def test_split_keeps_label_ratio(spark, tiny_dir):
    out = jobs.stratified_split(spark, tiny_dir)
    counts = {(r[0], r[1]): r[2] for r in out.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * n) <= 1


def test_standardizer_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1, [1.0, 5.0]), (1, 2, [3.0, 5.0])], "student_id long, internship_id long, features array<double>")
    stats = fx.fit_standardizer(df, size=2)
    out = sorted(r["scaled"] for r in fx.apply_standardizer(df, stats).collect())
    assert out == [[-1.0, 0.0], [1.0, 0.0]]


def test_scoring_fails_without_a_model_of_the_same_tables(spark, odd_dir, scratch_dir):
    spark.conf.set("spark.seatwise.models.dir", scratch_dir)
    try:
        with pytest.raises(jobs.NoSavedModelError):
            jobs.predict_success(spark, odd_dir)
    finally:
        spark.conf.unset("spark.seatwise.models.dir")


def test_features_join_the_pairs_once(spark, tiny_dir):
    """Ranges and competition are taken from written pairs, so the plan of the features reads no stored table again."""
    ts = TableSet(spark, tiny_dir)
    named = fx.model_features(ts.applied_pairs, ts.students, ts.internships, vec.current_vectors(ts.profile_vectors))
    assert not [f for f in named.inputFiles() if "/pair_features/" not in f]


def test_similarity_keeps_other_columns(spark):
    pairs = spark.createDataFrame([(1, 7, "x"), (1, 8, "y"), (2, 7, "z")], "student_id long, internship_id long, note string")
    vectors = spark.createDataFrame([("student", 1, [3.0, 4.0]), ("internship", 7, [4.0, 3.0]), ("internship", 8, [0.0, 0.0])],
                                    "owner_kind string, owner_id long, vector array<float>")
    got = {(r["internship_id"], r["note"], r["s"]) for r in fx.with_similarity(pairs, vectors).collect()}
    assert got == {(7, "x", 0.96), (8, "y", 0.0)}
