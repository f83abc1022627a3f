"""Helpers for one-row summary frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregate frames next to each other as a single row.

    Each input must hold exactly one row (a global ``agg``).  They are joined
    on a constant key, so the plan is a broadcast equi-join of single rows.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed).drop("_one")
