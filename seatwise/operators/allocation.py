"""Seat assignment as iterative DataFrame jobs.

Edges are candidate pairs ``(student_id, internship_id, score)``; seats are
``(internship_id, seats)``.  Every algorithm here runs in rounds of joins and
windows over the live edges, with lineage cut by a reliable checkpoint each
round.  Nothing is collected to the driver except per-round counts.

* ``greedy_allocate``: the sequential greedy walk (score desc, student asc,
  internship asc), computed exactly by locally-dominant rounds: an edge is
  taken when it is its student's best live edge and ranks within the seats
  left among *all* live edges of its internship.
* ``deferred_acceptance``: student-proposing deferred acceptance.
* ``auction_allocate``: a capacitated auction for the maximum-weight
  assignment, with a dual upper bound and a greedy fill when its budget ends.
* ``quota_allocate``: maximum total score under reserved seats and
  per-category bands, by exchanges within blocks of internships.

Ranking inside an internship is skew-safe: edges are salted by student, each
(internship, salt) slice keeps only its best ``seats_left`` edges, and only
those survivors are ranked per internship.  A position holding a third of all
edges is spread over ``salts`` tasks.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators.banded import allocate_plans
from seatwise.session import checkpoint_root


class RoundLimitError(RuntimeError):
    """An iterative allocation hit its round limit before converging."""


@dataclass
class AllocationReport:
    """What an allocation run did, for logs and callers."""

    method: str
    rounds: int = 0
    status: str = "ok"
    total: float | None = None
    upper_bound: float | None = None
    gap: float | None = None
    fallback: bool = False
    details: dict = field(default_factory=dict)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_salts(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def top_within_group(df: DataFrame, group: str, order: list, limit_col: str, salt_key: str,
                     salts: int) -> DataFrame:
    """Rows of ``df`` whose rank in ``group`` under ``order`` is <= ``limit_col``.

    Two-level: rank inside (group, salt) slices first, keep the top
    ``limit_col`` of each slice, then rank the survivors per group.  Adds
    ``group_rank``.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= F.col(limit_col))
    w2 = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("group_rank", F.row_number().over(w2))
    return ranked.where(F.col("group_rank") <= F.col(limit_col)).drop("_salt", "_r1")


def _edge_order_for_internship(score: str) -> list:
    return [F.col(score).desc(), F.col("student_id").asc()]


def _edge_order_for_student(score: str) -> list:
    return [F.col(score).desc(), F.col("internship_id").asc()]


def _empty_like(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).limit(0)


def greedy_allocate(edges: DataFrame, seats: DataFrame, *, score: str = "score", max_rounds: int = 200,
                    salts: int | None = None, report: AllocationReport | None = None) -> DataFrame:
    """The sequential greedy assignment, computed in parallel rounds.

    ``edges``: student_id, internship_id, ``score`` (one row per pair).
    ``seats``: internship_id, seats (non-negative).  Returns the taken edges
    with their score.  Raises ``RoundLimitError`` instead of looping forever.
    """
    spark = edges.sparkSession
    salts = salts or default_salts(spark)
    live_seats = materialize(seats.select("internship_id", F.col("seats").cast("long").alias("seats"))
                             .where(F.col("seats") > 0))
    live = materialize(
        edges.select("student_id", "internship_id", F.col(score).alias("_score"))
        .join(live_seats.select("internship_id"), "internship_id", "left_semi"))
    taken_parts: list[DataFrame] = []
    rounds = 0
    while True:
        if live.isEmpty():
            break
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitError(f"greedy allocation did not finish within {max_rounds} rounds")
        ws = Window.partitionBy("student_id").orderBy(*_edge_order_for_student("_score"))
        flagged = (live.withColumn("_student_top", F.row_number().over(ws) == 1)
                   .join(live_seats, "internship_id"))
        within = top_within_group(flagged, "internship_id", _edge_order_for_internship("_score"),
                                  "seats", "student_id", salts)
        accepted = materialize(within.where("_student_top").select("student_id", "internship_id", "_score"))
        taken_parts.append(accepted)
        used = accepted.groupBy("internship_id").agg(F.count("*").alias("_used"))
        live_seats = materialize(
            live_seats.join(used, "internship_id", "left")
            .select("internship_id", (F.col("seats") - F.coalesce(F.col("_used"), F.lit(0))).alias("seats"))
            .where(F.col("seats") > 0))
        live = materialize(
            live.join(accepted.select("student_id"), "student_id", "left_anti")
            .join(live_seats.select("internship_id"), "internship_id", "left_semi"))
    if report is not None:
        report.rounds = rounds
    if not taken_parts:
        return _empty_like(live, ["student_id", "internship_id", "_score"]).withColumnRenamed("_score", score)
    out = taken_parts[0]
    for part in taken_parts[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("_score", score)


def deferred_acceptance(edges: DataFrame, seats: DataFrame, *, score: str = "score", max_rounds: int = 500,
                        salts: int | None = None, report: AllocationReport | None = None) -> DataFrame:
    """Student-proposing deferred acceptance; both sides rank edges by ``score``.

    Students prefer higher score, then lower internship_id; internships prefer
    higher score, then lower student_id.  Returns the stable assignment.
    """
    spark = edges.sparkSession
    salts = salts or default_salts(spark)
    cap = materialize(seats.select("internship_id", F.col("seats").cast("long").alias("seats"))
                      .where(F.col("seats") > 0))
    remaining = materialize(
        edges.select("student_id", "internship_id", F.col(score).alias("_score"))
        .join(cap.select("internship_id"), "internship_id", "left_semi"))
    held = _empty_like(remaining, ["student_id", "internship_id", "_score"])
    rounds = 0
    while True:
        free_edges = remaining.join(held.select("student_id"), "student_id", "left_anti")
        ws = Window.partitionBy("student_id").orderBy(*_edge_order_for_student("_score"))
        proposals = free_edges.withColumn("_r", F.row_number().over(ws)).where("_r = 1").drop("_r")
        proposals = materialize(proposals)
        if proposals.isEmpty():
            break
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitError(f"deferred acceptance did not finish within {max_rounds} rounds")
        pool = held.unionByName(proposals).join(cap, "internship_id")
        kept = top_within_group(pool, "internship_id", _edge_order_for_internship("_score"), "seats",
                                "student_id", salts)
        kept = materialize(kept.select("student_id", "internship_id", "_score"))
        rejected = proposals.join(kept, ["student_id", "internship_id"], "left_anti").select(
            "student_id", "internship_id")
        bumped = held.join(kept, ["student_id", "internship_id"], "left_anti").select(
            "student_id", "internship_id")
        remaining = materialize(
            remaining.join(rejected.unionByName(bumped), ["student_id", "internship_id"], "left_anti"))
        held = kept
    if report is not None:
        report.rounds = rounds
    return held.withColumnRenamed("_score", score)


def assignment_total(assignments: DataFrame, weight: str) -> float:
    row = assignments.agg(F.sum(weight).alias("t")).first()
    return float(row["t"] or 0)


def auction_allocate(edges: DataFrame, seats: DataFrame, *, weight: str = "weight", epsilon: int = 100,
                     max_rounds: int = 60, time_budget_s: float = 90.0, salts: int | None = None,
                     report: AllocationReport | None = None) -> DataFrame:
    """Maximum-weight assignment by a capacitated auction on integer weights.

    Each free student bids on its best net value ``weight - price`` (staying
    unplaced is worth 0), raising that price by ``best - second + epsilon``.
    Each internship keeps its top ``seats`` bids and, once full, is priced at
    the lowest bid it holds.  When the round or time budget runs out, free
    seats are filled greedily.  The better of that result and the plain greedy
    assignment is returned.  ``report`` receives the total, the dual upper
    bound ``sum_s max(0, max_i w - p_i) + sum_i seats_i * p_i`` and the gap.
    """
    spark = edges.sparkSession
    salts = salts or default_salts(spark)
    started = time.monotonic()
    cap = materialize(seats.select("internship_id", F.col("seats").cast("long").alias("seats"))
                      .where(F.col("seats") > 0))
    e = materialize(edges.select("student_id", "internship_id", F.col(weight).cast("long").alias("w"))
                    .where(F.col("w") > 0).join(cap.select("internship_id"), "internship_id", "left_semi"))
    prices = cap.select("internship_id", F.lit(0).cast("long").alias("price"))
    held = e.select("student_id", "internship_id", F.lit(0).cast("long").alias("bid")).limit(0)
    rounds = 0
    converged = False
    while rounds < max_rounds and time.monotonic() - started < time_budget_s:
        free = e.join(held.select("student_id"), "student_id", "left_anti").join(prices, "internship_id")
        free = free.withColumn("net", F.col("w") - F.col("price")).where(F.col("net") > 0)
        ws = Window.partitionBy("student_id").orderBy(F.col("net").desc(), F.col("internship_id").asc())
        top2 = free.withColumn("_r", F.row_number().over(ws)).where("_r <= 2")
        best = top2.groupBy("student_id").agg(
            F.max_by(F.struct("internship_id", "price", "net"), F.struct(F.col("net"), -F.col("internship_id")))
            .alias("b"),
            F.count("*").alias("n"),
            F.min("net").alias("low"),
        )
        second = F.when(F.col("n") >= 2, F.col("low")).otherwise(F.lit(0))
        bids = materialize(best.select(
            "student_id", F.col("b.internship_id").alias("internship_id"),
            (F.col("b.price") + F.col("b.net") - second + F.lit(epsilon)).alias("bid")))
        if bids.isEmpty():
            converged = True
            break
        rounds += 1
        pool = held.unionByName(bids).join(cap, "internship_id")
        order = [F.col("bid").desc(), F.col("student_id").asc()]
        kept = top_within_group(pool, "internship_id", order, "seats", "student_id", salts)
        held = materialize(kept.select("student_id", "internship_id", "bid"))
        full = (held.groupBy("internship_id").agg(F.count("*").alias("n"), F.min("bid").alias("low"))
                .join(cap, "internship_id")
                .where(F.col("n") >= F.col("seats"))
                .select("internship_id", F.col("low").alias("price")))
        prices = materialize(cap.select("internship_id").join(full, "internship_id", "left")
                             .select("internship_id", F.coalesce(F.col("price"), F.lit(0)).cast("long").alias("price")))

    auction = held.join(e, ["student_id", "internship_id"]).select("student_id", "internship_id", "w")
    used = auction.groupBy("internship_id").agg(F.count("*").alias("_u"))
    rest_seats = (cap.join(used, "internship_id", "left")
                  .select("internship_id", (F.col("seats") - F.coalesce(F.col("_u"), F.lit(0))).alias("seats")))
    rest_edges = e.join(auction.select("student_id"), "student_id", "left_anti")
    fill = greedy_allocate(rest_edges, rest_seats, score="w", salts=salts)
    auctioned = materialize(auction.unionByName(fill))
    greedy = materialize(greedy_allocate(e, cap, score="w", salts=salts))
    t_auction = assignment_total(auctioned, "w")
    t_greedy = assignment_total(greedy, "w")
    chosen, total = (auctioned, t_auction) if t_auction >= t_greedy else (greedy, t_greedy)

    dual_students = (e.join(prices, "internship_id")
                     .groupBy("student_id").agg(F.max(F.col("w") - F.col("price")).alias("v"))
                     .agg(F.sum(F.greatest(F.col("v"), F.lit(0))).alias("t")).first()["t"] or 0)
    dual_items = (cap.join(prices, "internship_id")
                  .agg(F.sum(F.col("seats") * F.col("price")).alias("t")).first()["t"] or 0)
    upper = float(dual_students) + float(dual_items)
    if report is not None:
        report.rounds = rounds
        report.total = total
        report.upper_bound = upper
        report.gap = (upper - total) / upper if upper > 0 else 0.0
        report.status = "converged" if converged else "budget_exhausted"
        report.details.update({"auction_total": t_auction, "greedy_total": t_greedy,
                               "chosen": "auction" if t_auction >= t_greedy else "greedy",
                               "epsilon": epsilon})
    return chosen.withColumnRenamed("w", weight)


def quota_allocate(edges: DataFrame, seats: DataFrame, students: DataFrame, bands: DataFrame, *,
                   weight: str = "weight", report: AllocationReport | None = None,
                   time_budget_s: float | None = None) -> DataFrame:
    """Maximum total weight with per-category bands on the number placed.

    ``edges`` must already exclude pairs a reserved seat may not take.
    ``students``: student_id, category.  ``bands``: category, lower, upper,
    candidates.  Categories without candidates are skipped.  If no assignment meets every
    band, the result is empty and the status ``infeasible``; it is ``unmet`` if the search
    over several blocks ended, or ``time_budget_s`` ran out, before it met them.  See ``banded`` for the method.
    """
    rep = report if report is not None else AllocationReport(method="quota")
    found = bands.where("candidates > 0").collect()
    if any(b["candidates"] < b["lower"] for b in found):
        rep.status, rep.details["reason"] = "infeasible", "too few candidates"
        return edges.select("student_id", "internship_id", F.col(weight).cast("double").alias(weight)).limit(0)
    active = {b["category"]: (b["lower"], b["upper"]) for b in found}
    plan = F.lit(0).alias("plan")
    pairs = edges.join(students.select("student_id", "category"), "student_id", "left").select(
        plan, "student_id", "internship_id", "category", F.col(weight).cast("double").alias("weight"))
    chosen, results = allocate_plans(pairs, seats.select(plan, "internship_id", "seats"), {0: active},
                                     time_budget_s=time_budget_s)
    result = results[0]
    rep.status, rep.total, rep.upper_bound, rep.gap = result.status, result.total, result.upper_bound, result.gap
    rep.details["placed"] = {str(c): n for c, n in result.placed.items()}
    return chosen.select("student_id", "internship_id", F.col("weight").alias(weight))
