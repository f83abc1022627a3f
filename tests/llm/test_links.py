"""Trust and distrust over host links, against a plain iteration."""

from __future__ import annotations

import random

import pytest

from seatwise.llm import links


def plain_scores(edges, seeds, rounds=300):
    """The same walk by dictionaries, with far more rounds than it needs."""
    out = {}
    for kind in ("trust", "distrust"):
        arcs = {}
        for a, b, weight in edges:
            src, dst = (a, b) if kind == "trust" else (b, a)
            arcs.setdefault(src, []).append((dst, weight))
        start = {host: score for k, host, score in seeds if k == kind}
        scores = start
        for _ in range(rounds):
            moved = {host: (1 - links.DAMPING) * score for host, score in start.items()}
            for src, score in scores.items():
                total = sum(weight for _, weight in arcs.get(src, []))
                for dst, weight in arcs.get(src, []):
                    moved[dst] = moved.get(dst, 0) + links.DAMPING * score * weight / total
            scores = moved
        out |= {(kind, host): score for host, score in scores.items()}
    return out


def test_scores_equal_a_plain_iteration(spark):
    rng = random.Random(3)
    edges = [(f"h{i}", f"h{i + 1}", 1) for i in range(20)]  # a chain, so that trust has far to go
    edges += sorted({(f"g{rng.randrange(9)}", f"g{rng.randrange(9)}", 2) for _ in range(25)})
    edges = [e for e in edges if e[0] != e[1]]
    seeds = [("trust", "h0", 1.0), ("trust", "g1", 0.5), ("distrust", "g2", 1.0), ("distrust", "h20", 0.25)]
    got = links.propagate(spark.createDataFrame(edges, "src string, dst string, weight long"),
                          spark.createDataFrame(seeds, "kind string, host string, score double"))
    scores = {(r["kind"], r["host"]): r["score"] for r in got.collect()}
    want = plain_scores(edges, seeds)
    assert set(scores) == set(want)
    assert all(scores[k] == pytest.approx(v, abs=1e-3) for k, v in want.items())
    assert scores["trust", "h20"] > 0
