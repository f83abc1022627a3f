"""Seat assignment: the parallel rounds must equal the sequential walks they stand for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatwise.operators import allocation as alloc
from seatwise.plans.common import applied_top, seat_table
from seatwise.sources.tables import TableSet


def sequential_greedy(edges, seats):
    """The reference walk: score desc, student asc, internship asc."""
    left = dict(seats)
    taken, placed = [], set()
    for s, i, w in sorted(edges, key=lambda e: (-e[2], e[0], e[1])):
        if s in placed or left.get(i, 0) <= 0:
            continue
        taken.append((s, i))
        placed.add(s)
        left[i] -= 1
    return sorted(taken)


def sequential_deferred_acceptance(edges, seats):
    prefs = {}
    for s, i, w in edges:
        prefs.setdefault(s, []).append((-w, i))
    for s in prefs:
        prefs[s].sort()
    nxt = {s: 0 for s in prefs}
    held = {i: [] for i in seats}
    free = sorted(prefs)
    score = {(s, i): w for s, i, w in edges}
    while free:
        s = free.pop()
        if nxt[s] >= len(prefs[s]):
            continue
        _, i = prefs[s][nxt[s]]
        nxt[s] += 1
        if seats.get(i, 0) <= 0:
            free.append(s)
            continue
        held[i].append(s)
        held[i].sort(key=lambda x: (-score[(x, i)], x))
        if len(held[i]) > seats[i]:
            free.append(held[i].pop())
    return sorted((s, i) for i, ss in held.items() for s in ss)


def test_greedy_ties_and_a_hot_internship(spark):
    # made-up edges: one internship wanted by everyone, equal scores everywhere
    rows = [(s, 1, 0.5) for s in range(1, 41)] + [(s, 2, 0.5) for s in range(1, 41, 3)] + [(7, 3, 0.9)]
    edges = spark.createDataFrame(rows, "student_id long, internship_id long, score double")
    seats = spark.createDataFrame([(1, 5), (2, 3), (3, 0)], "internship_id long, seats long")
    got = sorted(tuple(r) for r in alloc.greedy_allocate(edges, seats, salts=4)
                 .select("student_id", "internship_id").collect())
    assert got == sequential_greedy(rows, {1: 5, 2: 3, 3: 0})


def test_greedy_round_limit_fails_instead_of_looping(spark):
    rows = [(s, i, 1.0 - 0.01 * s - 0.001 * i) for s in range(1, 6) for i in range(1, 4)]
    edges = spark.createDataFrame(rows, "student_id long, internship_id long, score double")
    seats = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "internship_id long, seats long")
    with pytest.raises(alloc.RoundLimitError):
        alloc.greedy_allocate(edges, seats, max_rounds=1).collect()


def test_deferred_acceptance_is_the_stable_matching(spark, tiny_dir):
    ts = TableSet(spark, tiny_dir)
    e = applied_top(ts).select("student_id", "internship_id", "combined_score")
    edges = [tuple(r) for r in e.collect()]
    seats = {r[0]: r[1] for r in seat_table(ts.internships).collect()}
    got = sorted(tuple(r) for r in alloc.deferred_acceptance(e, seat_table(ts.internships), score="combined_score")
                 .select("student_id", "internship_id").collect())
    assert got == sequential_deferred_acceptance(edges, seats)


def test_quota_bands_follow_capacity(spark, tiny_dir):
    from seatwise.plans import runs

    out = {r["category"]: r for r in runs.quota_bands(spark, tiny_dir).collect()}
    total = TableSet(spark, tiny_dir).internships.agg(
        F.sum(F.when(F.col("capacity").isNull(), 1).when(F.col("capacity") <= 0, 0).otherwise(F.col("capacity")))
    ).first()[0]
    rules = {r["category"]: r for r in TableSet(spark, tiny_dir).quota_rules.collect()}
    for cat, rule in rules.items():
        target = int(total * rule["share"])
        assert out[cat]["target"] == target
        assert out[cat]["lower"] == int(rule["lower_factor"] * target)
        assert out[cat]["shortfall"] == (out[cat]["candidates"] < out[cat]["lower"])
