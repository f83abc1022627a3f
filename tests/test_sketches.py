"""Distinct counts: exact for few items however many rows repeat them, close for many."""

from __future__ import annotations

from pyspark.sql import functions as F

from seatwise.operators import sketches as sk


def test_small_counts_are_exact_in_busy_groups(spark):
    # made-up groups: 30,000 rows over 97 items, 60,000 over 20,000, 50 over 50
    busy = spark.range(30_000).select(F.lit(1).alias("g"), (F.col("id") % 97).alias("item"))
    wide = spark.range(60_000).select(F.lit(2).alias("g"), (F.col("id") % 20_000).alias("item"))
    small = spark.range(50).select(F.lit(3).alias("g"), F.col("id").alias("item"))
    got = dict(sk.distinct_per_group(busy.unionByName(wide).unionByName(small), "g", "item").collect())
    assert (got[1], got[3]) == (97, 50)
    assert abs(got[2] - 20_000) <= 400
