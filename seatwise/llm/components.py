"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (a, b) that is not itself the smallest.

    Returns node, component.  Each round links every node's neighbours to the
    smallest of them, first the larger neighbours, then the smaller.  Rounds grow with
    the logarithm of the graph's width.  Every round is checkpointed, so lost
    executors cost one round at most.  Raises if ``most_rounds`` do not suffice.
    """
    checkpoint_root(edges.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = edges.where("a != b").select(high.alias("node"), low.alias("component")).distinct().checkpoint()
    state = None
    for _ in range(most_rounds):
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("first"))
        large = (both.join(least, "node").where(F.col("component") > F.col("node"))
                 .select(F.col("component").alias("node"), F.least("first", "node").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("first"))
        small = (large.join(least, "node").where(F.col("component") != F.col("first"))
                 .select(F.col("component").alias("node"), F.col("first").alias("component")))
        links = (small.unionByName(least.withColumnRenamed("first", "component")).where("node != component")
                 .distinct().checkpoint())
        # Sums of hashes tell whether anything changed; xor-like overflow is avoided by 32-bit parts.
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % 2**31)).first()
        if after == state:
            return links
        state = after
    raise RuntimeError(f"components not settled after {most_rounds} rounds")
