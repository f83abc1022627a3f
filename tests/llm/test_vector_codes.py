"""Product codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from seatwise.llm import vector_codes as vc

SCHEMA = "vec_id long, label int, embedding array<float>, error string"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], list]:
    """Codes and codebooks by Python integers and full comparison."""
    kept = [(i, label, v) for i, label, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    cut = lambda v: [[math.floor(4096 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)]
    points = [cut([float(np.float32(x)) for x in v]) for *_, v in kept]
    books = [[points[i][p] for i in range(min(entries, len(points)))] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda point, book: min(range(len(book)), key=lambda e: (apart(point, book[e]), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = [[] for _ in books[p]]
            for point in points:
                groups[nearest(point[p], books[p])].append(point[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, books[p])]
    out = []
    for (i, label, _), point in zip(kept, points):
        code = [nearest(point[p], books[p]) for p in range(parts)]
        out.append((i, label, "".join(f"{c:02x}" for c in code), sum(apart(point[p], books[p][c]) for p, c in enumerate(code))))
    return out, books


@pytest.mark.parametrize("n", [0, 1, 5, 40, 700])
def test_codes_equal_full_comparison(spark, n):
    rng = np.random.default_rng(n)
    middles = rng.normal(size=(7, 8))
    rows = [(int(i), int(i % 3) if i % 5 else None, [float(x) for x in middles[i % 7] + rng.normal(size=8) * 0.05], "x") for i in range(n)]
    if n > 20:
        rows += [rows[3], (None, 1, rows[4][2], "x"), (2000, 1, None, "x"), (2001, 1, [float("nan")] * 8, "x"),
                 (2002, 1, [None] + [0.0] * 7, "x"), (2003, 1, [float("-inf")] * 8, "x")] + [(3000 + i, 2, [0.25] * 8, "x") for i in range(90)]
    coded, books = vc.encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=4, entries=6, rounds=3)
    want, want_books = plain_codes(rows, 4, 6, 3)
    assert sorted(map(str, map(tuple, coded.collect()))) == sorted(map(str, want))
    assert books.tolist() == want_books
    sums = {}
    for _, label, _, error in want:
        sums[label] = sums.get(label, 0) + error
    got = vc.with_label_error(coded).collect()
    assert len(got) == len(want) and all(r["label_error"] == sums[r["label"]] for r in got)


def test_trees_spare_most_comparisons_of_grouped_points():
    rng = np.random.default_rng(1)
    entries = rng.integers(-40000, 40000, (16, 4))
    points = entries[rng.integers(0, 16, 4000)] + rng.integers(-100, 100, (4000, 4))
    depth = vc.leaf_depth(len(points), vc.LEAF)
    tree = vc.build_tree(points[vc.tree_order(points, depth)], depth)
    compared: list[int] = []
    labels, sums, counts = vc.assign(tree, entries, compared)
    assert (labels == vc.distances(tree.points, entries).argmin(axis=1)).all()
    assert all((sums[e] == tree.points[labels == e].sum(axis=0)).all() for e in range(16)) and counts.sum() == 4000
    assert compared[0] < 1500


def test_unequal_and_huge_vectors_are_refused():
    with pytest.raises(ValueError):
        vc.as_integers(np.full((1, 8), 1e9), 4)
    with pytest.raises(ValueError):
        vc.as_integers(np.zeros((1, 6)), 4)
