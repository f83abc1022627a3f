"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

These answer monitoring questions in one pass over large tables while keeping
the error inside a stated bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.text import split_list
from seatwise.operators.allocation import materialize

# Relative standard error of the distinct-count sketch: HyperLogLog++ with 2^15 registers, whose
# standard error is about 0.57%, so a 2% error is about 3.5 standard errors.  Spark keeps every
# register in the aggregation buffer, so each halving of the error costs four times the buffer.
DISTINCT_RSD = 0.007
# Groups with fewer rows than this need no sketch, and those estimated below the second figure are recounted.
SKETCH_FROM_ROWS = 2000
RECOUNT_BELOW = 200


def distinct_per_group(df: DataFrame, group: str, item: str, rsd: float = DISTINCT_RSD,
                       sketch_from: int = SKETCH_FROM_ROWS, recount_below: int = RECOUNT_BELOW) -> DataFrame:
    """(group, n) with n the number of distinct non-null ``item`` per ``group``.

    A first aggregation counts rows per group (combined map-side, one small row
    per group).  A group with fewer than ``sketch_from`` rows cannot have more
    distinct items than that, so it is counted exactly from its deduplicated
    (group, item) pairs; that shuffle is keyed on both columns and only holds
    small groups, so it cannot be skewed.  Larger groups get a HyperLogLog++
    estimate whose per-partition sketches are merged after the shuffle, so a
    hot group costs one fixed-size sketch per partition rather than its rows,
    and sketches are only built for groups big enough to need them.  A busy group
    with few distinct items shows in its estimate: below ``recount_below`` it is counted
    exactly too, so small counts are exact however many rows repeat them.
    """
    rows = df.groupBy(group).agg(F.count("*").alias("_rows"))
    large = rows.where(F.col("_rows") >= sketch_from).select(group)
    est = materialize(df.join(large, group, "left_semi").groupBy(group)
                      .agg(F.approx_count_distinct(item, rsd).alias("_n")))
    small = rows.where(F.col("_rows") < sketch_from).select(group).unionByName(
        est.where(F.col("_n") < recount_below).select(group))
    exact = (df.join(small, group, "left_semi").where(F.col(item).isNotNull()).select(group, item).distinct()
             .groupBy(group).agg(F.count("*").alias("_n")))
    counted = exact.unionByName(est.where(F.col("_n") >= recount_below))
    return (rows.join(counted, group, "left")
            .select(group, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n")))


# Values tracked by the frequent-items sketch: counts are off by far less than 0.1% of all tokens.
ITEMS_TRACKED = 10000


def heavy_hitters(items: DataFrame, item: str, k: int, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Up to k most frequent values of ``item`` with estimated counts ``n``."""
    top = items.where(F.col(item).isNotNull()).agg(F.expr(f"approx_top_k(`{item}`, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(item), F.col("t.count").alias("n"))


def skill_tokens_long(internships: DataFrame) -> DataFrame:
    """Every required-skill token longer than two characters, trimmed and lower-cased."""
    toks = internships.select(F.explode(split_list("skills_required", ",", strip=True, lower=True,
                                                   drop_empty=False)).alias("skill"))
    return toks.where(F.length("skill") > 2)


QUANTILE_ACCURACY = 10000


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float], names: list[str],
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: row count and approximate quantiles whose rank error is at most n / accuracy."""
    q = F.percentile_approx(value, probs, accuracy)
    out = df.groupBy(group).agg(F.count("*").alias("students"), q.alias("_q"))
    return out.select(group, "students", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
