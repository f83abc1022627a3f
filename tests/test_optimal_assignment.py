"""Maximum-weight and quota-banded assignment against exhaustive search on small instances."""

from __future__ import annotations

import random

import numpy as np
import pytest

from seatwise.operators import allocation as alloc


def _instance(seed: int, students: int = 8, internships: int = 4):
    """A made-up bipartite instance: 1-3 edges per student, 0-2 seats per internship."""
    rng = random.Random(seed)
    edges = []
    for s in range(1, students + 1):
        for i in rng.sample(range(101, 101 + internships), rng.randint(1, 3)):
            edges.append((s, i, rng.randint(-500, 9000)))
    seats = [(i, rng.choice([0, 1, 1, 2])) for i in range(101, 101 + internships)]
    seats.append((101 + internships, None))  # an internship nobody applied to
    return edges, seats


def _best(edges, seats, cats=None, bands=None):
    """Exhaustive optimum: each student takes one of its edges or none, within seats and bands."""
    cap = {i: (1 if c is None else max(0, c)) for i, c in seats}
    by_student: dict[int, list] = {}
    for s, i, w in edges:
        by_student.setdefault(s, []).append((i, w))
    order = sorted(by_student)
    best = None

    def ok_bands(counts):
        if not bands:
            return True
        return all(lo <= counts.get(c, 0) <= hi for c, (lo, hi) in bands.items())

    def walk(k, used, counts, total):
        nonlocal best
        if k == len(order):
            if ok_bands(counts) and (best is None or total > best):
                best = total
            return
        s = order[k]
        walk(k + 1, used, counts, total)
        for i, w in by_student[s]:
            if used.get(i, 0) < cap.get(i, 0):
                used[i] = used.get(i, 0) + 1
                c = cats[s] if cats else None
                counts[c] = counts.get(c, 0) + 1
                walk(k + 1, used, counts, total + w)
                counts[c] -= 1
                used[i] -= 1

    walk(0, {}, {}, 0)
    return best


def _feasible(rows, seats):
    cap = {i: (1 if c is None else max(0, c)) for i, c in seats}
    students = [r[0] for r in rows]
    assert len(students) == len(set(students))
    for i in {r[1] for r in rows}:
        assert sum(1 for r in rows if r[1] == i) <= cap.get(i, 0)


@pytest.mark.parametrize("seed", range(6))
def test_auction_is_near_optimal_and_bounded(spark, seed):
    edges, seats = _instance(seed)
    e = spark.createDataFrame(edges, "student_id long, internship_id long, weight long")
    s = spark.createDataFrame(seats, "internship_id long, seats int").selectExpr(
        "internship_id", "CASE WHEN seats IS NULL THEN 1 WHEN seats <= 0 THEN 0 ELSE seats END AS seats")
    report = alloc.AllocationReport(method="max_weight")
    got = [tuple(r) for r in alloc.auction_allocate(e, s, weight="weight", epsilon=1, report=report).collect()]
    _feasible(got, seats)
    weights = {(a, b): w for a, b, w in edges}
    assert all(weights[(a, b)] == w for a, b, w in got)
    total = sum(w for _, _, w in got)
    best = _best(edges, seats)
    assert total >= 0.995 * best
    assert report.upper_bound >= best
    assert report.total == total


def _quota_case(seed: int):
    edges, seats = _instance(seed, students=9, internships=4)
    rng = random.Random(1000 + seed)
    students = sorted({s for s, _, _ in edges})
    cats = {s: rng.choice(["rural", "female", "general"]) for s in students}
    return edges, seats, cats


@pytest.mark.parametrize("seed", range(6))
def test_quota_allocation_meets_bands_or_reports(spark, seed):
    edges, seats, cats = _quota_case(seed)
    wedges = [(s, i, float(w) / 10000.0) for s, i, w in edges]
    e = spark.createDataFrame(wedges, "student_id long, internship_id long, weight double")
    s = spark.createDataFrame(seats, "internship_id long, seats int").selectExpr(
        "internship_id", "CASE WHEN seats IS NULL THEN 1 WHEN seats <= 0 THEN 0 ELSE seats END AS seats")
    st = spark.createDataFrame(sorted(cats.items()), "student_id long, category string")
    n_rural = sum(1 for c in cats.values() if c == "rural")
    # a category without candidates is skipped, as the job does
    bands = {"rural": (1, 2)} if n_rural else {}
    b = spark.createDataFrame([("rural", 1, 2, n_rural)], "category string, lower long, upper long, candidates long")
    report = alloc.AllocationReport(method="quota")
    got = [tuple(r) for r in alloc.quota_allocate(e, s, st, b, weight="weight", report=report).collect()]
    best = _best(wedges, seats, cats, bands)
    if best is None:
        assert got == [] and report.status == "infeasible"
        return
    assert report.status == "ok", report
    _feasible(got, seats)
    placed_rural = sum(1 for r in got if cats[r[0]] == "rural")
    assert not bands or 1 <= placed_rural <= 2
    total = sum(w for _, _, w in got)
    assert total >= 0.995 * best - 1e-9
    assert report.upper_bound >= best - 1e-9


def _rival_categories(spark, seats: int, lower: int):
    """Ten general students at 0.90 and ten rural ones at 0.70 to 0.79 compete for one internship."""
    pairs = [(i, 1, 0.9) for i in range(10)] + [(10 + i, 1, 0.7 + i / 100) for i in range(10)]
    students = [(i, "general" if i < 10 else "rural") for i in range(20)]
    report = alloc.AllocationReport(method="quota")
    rows = alloc.quota_allocate(
        spark.createDataFrame(pairs, "student_id long, internship_id long, weight double"),
        spark.createDataFrame([(1, seats)], "internship_id long, seats int"),
        spark.createDataFrame(students, "student_id long, category string"),
        spark.createDataFrame([("rural", lower, 10, 10)], "category string, lower long, upper long, candidates long"),
        report=report).collect()
    return rows, report


def test_quota_places_no_more_than_the_band_asks_for(spark):
    rows, report = _rival_categories(spark, seats=10, lower=1)
    assert report.status == "ok" and len(rows) == 10
    assert sum(r["weight"] for r in rows) >= 0.995 * (9 * 0.9 + 0.79)


def test_quota_beyond_the_seats_is_infeasible(spark):
    rows, report = _rival_categories(spark, seats=2, lower=5)
    assert rows == [] and report.status == "infeasible"


def _banded(spark, edges, seats, cats, bands):
    report = alloc.AllocationReport(method="quota")
    rows = alloc.quota_allocate(
        spark.createDataFrame(edges, "student_id long, internship_id long, weight double"),
        spark.createDataFrame(seats, "internship_id long, seats int"),
        spark.createDataFrame(cats, "student_id long, category string"),
        spark.createDataFrame(bands, "category string, lower long, upper long, candidates long"),
        weight="weight", report=report).collect()
    category = dict(cats)
    return report.status, sorted(category[r["student_id"]] for r in rows)


def test_quota_parts_students_of_equal_weight(spark):
    cats = [(i, "A" if i < 10 else "B") for i in range(20)]
    edges = [(i, 1, 0.87 if c == "A" else 0.80) for i, c in cats]
    status, placed = _banded(spark, edges, [(1, 10)], cats, [("A", 3, 5, 10), ("B", 0, 10, 10)])
    assert status == "ok" and 3 <= placed.count("A") <= 5 and len(placed) == 10


def test_exchanges_find_every_feasible_assignment(spark):
    # Only student 2 can take internship 2, so student 0 must get internship 1 from student 2 of the same band.
    edges, cats = [(0, 1, 0.1), (2, 1, 0.9), (2, 2, 0.2), (3, 2, 0.8)], [(0, "A"), (2, "B"), (3, "C")]
    bands = [("A", 1, 1, 1), ("B", 1, 1, 1), ("C", 0, 1, 1)]
    assert _banded(spark, edges, [(1, 1), (2, 1)], cats, bands) == ("ok", ["A", "B"])
    assert _banded(spark, edges, [(1, 1), (2, 1)], cats, [*bands[:2], ("C", 1, 1, 1)]) == ("infeasible", [])
