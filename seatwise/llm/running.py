"""Running totals in groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: str, value: str, order: list[str | Column], name: str,
                  part: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before this one in its ``group``.

    Rows of a group are in a fixed pseudo-random order: by a hash of ``order``,
    then by ``order``.  The hash deals every group over 1,024 buckets; a
    small table of bucket sums supplies what earlier buckets add up to, so the
    largest window holds about a thousandth of the largest group.  ``group``
    must not be null.  Rows that tie in ``order`` follow each other in any order.

    ``part`` replaces the hash: rows are in the order of ``part``, then of ``order``, and
    no part of a group may be too large for one task.
    """
    bucket, inside, earlier, total = (f"{name}__{x}" for x in ("bucket", "inside", "earlier", "total"))
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(BUCKETS)) if part is None else part)
    upto = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = (dealt.groupBy(group, bucket).agg(F.sum(value).alias(total))
            .withColumn(earlier, F.coalesce(F.sum(total).over(upto), F.lit(0))).drop(total))
    here = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(sums, [group, bucket])
            .withColumn(inside, F.coalesce(F.sum(value).over(here), F.lit(0)))
            .withColumn(name, F.col(inside) + F.col(earlier))
            .drop(bucket, inside, earlier))
