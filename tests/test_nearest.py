"""The best matches over all pairs, against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from seatwise.operators import candidates


def clustered(rng, centres, n, spread):
    return (centres[rng.integers(0, len(centres), n)] + rng.normal(0, spread, (n, centres.shape[1]))).astype(np.float32)


def brute_force(left, right, k):
    norms = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)[None, :]
    scores = np.where(norms == 0, 0.0, left @ right.T / np.where(norms == 0, 1, norms)).round(6)
    return {(i, int(j), r + 1) for i, row in enumerate(scores) for r, j in enumerate(np.lexsort((np.arange(len(right)), -row))[:k])}


def test_only_the_lowest_ids_of_like_internships_can_win(spark):
    rows = [(i, ["b", "a"] if i % 2 else ["a", "b"], None if i % 3 else "Pune") for i in range(60)] + [(99, [], "Pune")]
    kept = candidates.possible_winners(spark.createDataFrame(rows, "internship_id long, i_tokens array<string>, i_location string"), 4)
    assert sorted(r["internship_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 9, 99]
