"""Mix sources by a curriculum: weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1.  Its integral sets
the source's share of the word budget.  The schedule's running integral is
the source's cumulative demand; inverting it at the words that precede a
document gives the moment at which the document is due.  Sorting by that
moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.running import running_total
from seatwise.llm.words import WORD_PATTERN
from seatwise.session import checkpoint_root

Schedule = Sequence[tuple[float, float]]  # (time, weight), straight lines between, from time 0 to time 1

# Mean weights 5, 2 and 1. The heavy sources grow towards the end of training, the others fade.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 4.0), (1.0, 6.0)), ((0.0, 2.5), (1.0, 1.5)), ((0.0, 1.25), (1.0, 0.75)))
BUDGET = 1.5
MOST_REPEATS = 2


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def due_time(schedule: Schedule, share: Column) -> Column:
    """The time by which ``share`` (0 to 1) of the schedule's integral has passed."""
    area, passed, time = integral(schedule), 0.0, F.lit(1.0)
    pieces = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        rest = F.greatest(share * area - passed, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        passed += (t1 - t0) * (w0 + w1) / 2
        pieces.append((share * area <= passed, t0 + F.when(rest > 0, 2 * rest / (w0 + root)).otherwise(0.0)))
    for fits, at in reversed(pieces):
        time = F.when(fits, F.least(at, F.lit(1.0))).otherwise(time)
    return time


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], budget: float, most: float) -> DataFrame:
    """Add ``schedule`` (its number) and ``target`` to a table of source, source_size.

    Schedules are dealt to the sources in code point order, null last, and
    repeat.  Each target is the source's share of ``budget`` times all words,
    but at most ``most`` times its own words; what is cut off goes to the other
    sources by weight.  The table has one row per source, so its windows are small.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    number = (F.row_number().over(in_order) - 1) % len(schedules)
    weight = F.element_at(F.array(*[F.lit(integral(s)) for s in schedules]), F.col("schedule") + 1)
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), "schedule", F.col("source").isNull(), "source")
    limit = F.lit(float(most)) * F.col("source_size")
    table = (sources.withColumn("schedule", number).withColumn("weight", weight)
             .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget)))
             .withColumn("left", F.col("budget") - F.coalesce(
                 F.sum(limit).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             .withColumn("rest", F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("full", F.col("left") * F.col("weight") >= limit * F.col("rest")))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    spent = F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), limit).otherwise((F.col("budget") - spent) * F.col("weight") / open_weight)
    return table.withColumn("target", target).select("source", "source_size", "schedule", "target")


def curriculum(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, budget: float = BUDGET,
               most: int = MOST_REPEATS) -> DataFrame:
    """Plan the mix of ``docs`` (doc_id, source, size in words).

    One row per input row: doc_id, size, source_size, target, taken (words used,
    repeats counted) and positions: the training time, 0 to 1, of each copy used.
    A source's documents are used in a fixed pseudo-random order, again from
    the start for the second copy; the document at the target is cut there, so
    a source's taken words equal its rounded target.  Null sizes count as 0,
    and documents without words are never used.  Null is a source like others.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    slim = (docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
            .withColumn("key", key).checkpoint())
    sums = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sums, schedules, budget, most).withColumn("key", key).drop("source")
    placed = running_total(slim, "key", "size", ["doc_id", "size"], "before")
    # One row per source: small beside the documents, and sent to all tasks only below Spark's size limit.
    planned = placed.join(targets, "key")
    words = F.round("target").cast("long")
    uses = [F.greatest(F.lit(0), F.least(F.col("size"), words - F.col("before") - copy * F.col("source_size")))
            for copy in range(most)]
    moments = []
    for copy, used in enumerate(uses):
        share = (F.col("before") + copy * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0))
        when = F.lit(None).cast("double")
        for number, schedule in enumerate(schedules):
            when = F.when(F.col("schedule") == number, due_time(schedule, share)).otherwise(when)
        moments.append(F.when(used > 0, when))
    return planned.select("doc_id", "size", "source_size", "target", sum(uses[1:], uses[0]).alias("taken"),
                          F.array_compact(F.array(*moments)).alias("positions"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def training_order(docs: DataFrame, **plan) -> DataFrame:
    """The documents of the mix in training order: every column of ``docs``, one row per copy used.

    Texts stay whole.  Documents that the mix does not use are left out.
    ``doc_id`` joins the plan to the documents, so repeated rows of one
    id are used as often as the plan uses that id's first row.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    due = (curriculum(sized, **plan).where(F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max("positions").alias("curriculum__positions")))
    copies = docs.join(due, "doc_id").withColumn("curriculum__at", F.explode("curriculum__positions"))
    return copies.repartitionByRange(F.col("curriculum__at")).sortWithinPartitions("curriculum__at").select(docs.columns)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a mix of all documents at 150% of their words, in training order.

    Sources weigh 5, 2 and 1 in turn and are used at most twice.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    plan = curriculum(docs.select("doc_id", "source", word_count().alias("size")))
    # The second key spreads the documents that the mix leaves out.
    return plan.orderBy(F.array_min("positions").asc_nulls_last(), F.xxhash64("doc_id"))
