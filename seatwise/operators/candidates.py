"""Candidate pairs and their heuristic scores.

Two ways to get candidates:

* applied-to pairs (the application feed), scored with column expressions;
* every applicant against every position (``heuristic_candidates``), via the
  blocked top-k operator, because the score of a pair that shares no skill is
  not zero and a token join alone would miss such pairs.

The heuristic: ``base = 0.6*jaccard + 0.2*min(1, gpa/10) + 0.2*(1 if same
location else 0.8)``, clamped to [0.30, 0.95], or a flat 0.55 when the position
requires no skill.  Success adds a GPA bonus capped at 0.95; the combined
score blends the two 60/40.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.text import skill_tokens
from seatwise.operators.blocked import blocked_top_k, incidence, token_numbers


@dataclass(frozen=True)
class HeuristicWeights:
    """Weights and bounds of the skill-GPA-location heuristic."""

    skill: float = 0.6
    gpa: float = 0.2
    location: float = 0.2
    other_location: float = 0.8
    floor: float = 0.30
    cap: float = 0.95
    no_skill_similarity: float = 0.55
    success_cap: float = 0.95
    gpa_bonus_cap: float = 0.2
    similarity_share: float = 0.6
    success_share: float = 0.4


DEFAULT_WEIGHTS = HeuristicWeights()


def student_skill_view(students: DataFrame) -> DataFrame:
    """Applicant attributes used by the heuristic: distinct tokens, GPA (null as 0), city."""
    return students.select(
        F.col("id").alias("student_id"),
        skill_tokens("skills", distinct=True).alias("s_tokens"),
        F.coalesce(F.col("gpa"), F.lit(0.0)).alias("g"),
        F.col("location").alias("s_location"),
    )


def internship_skill_view(internships: DataFrame) -> DataFrame:
    return internships.select(
        F.col("id").alias("internship_id"),
        skill_tokens("skills_required", distinct=True).alias("i_tokens"),
        F.col("location").alias("i_location"),
    )


def jaccard_expr(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| over distinct token arrays; 0 when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union.cast("double"))


def similarity_expr(j: Column, g: Column, same_location: Column, n_required: Column,
                    w: HeuristicWeights = DEFAULT_WEIGHTS) -> Column:
    base = (F.lit(w.skill) * j + F.lit(w.gpa) * F.least(F.lit(1.0), g / F.lit(10.0))
            + F.lit(w.location) * F.when(same_location, F.lit(1.0)).otherwise(F.lit(w.other_location)))
    clamped = F.least(F.lit(w.cap), F.greatest(F.lit(w.floor), base))
    return F.when(n_required == 0, F.lit(w.no_skill_similarity)).otherwise(clamped)


def success_expr(similarity: Column, g: Column, w: HeuristicWeights = DEFAULT_WEIGHTS) -> Column:
    bonus = F.least(F.lit(w.gpa_bonus_cap), (g - F.lit(6.0)) / F.lit(4.0) * F.lit(0.2))
    return F.least(F.lit(w.success_cap), similarity + bonus)


def combined_expr(similarity: Column, success: Column, w: HeuristicWeights = DEFAULT_WEIGHTS) -> Column:
    return F.lit(w.similarity_share) * similarity + F.lit(w.success_share) * success


def jaccard_pairs(pairs: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    """Jaccard of trimmed, lower-cased comma token sets for each given pair."""
    joined = (pairs.join(student_skill_view(students), "student_id")
              .join(internship_skill_view(internships), "internship_id"))
    return joined.select("student_id", "internship_id",
                         jaccard_expr(F.col("s_tokens"), F.col("i_tokens")).alias("jaccard"))


def heuristic_pair_scores(pairs: DataFrame, students: DataFrame, internships: DataFrame,
                          w: HeuristicWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Similarity, success and combined score of each given (student, internship) pair."""
    joined = (pairs.join(student_skill_view(students), "student_id")
              .join(internship_skill_view(internships), "internship_id"))
    j = jaccard_expr(F.col("s_tokens"), F.col("i_tokens"))
    same = F.coalesce(F.col("s_location") == F.col("i_location"), F.lit(False))
    sim = similarity_expr(j, F.col("g"), same, F.size("i_tokens"), w)
    scored = joined.select("student_id", "internship_id", "g", sim.alias("similarity_score"))
    succ = success_expr(F.col("similarity_score"), F.col("g"), w)
    scored = scored.withColumn("success_probability", succ)
    return scored.select(
        "student_id", "internship_id", "similarity_score", "success_probability",
        combined_expr(F.col("similarity_score"), F.col("success_probability"), w).alias("combined_score"),
    )


def top_per_student(scored: DataFrame, k: int, score: str = "combined_score") -> DataFrame:
    """Each student's k best pairs by ``score`` descending, then internship_id; adds ``rank``."""
    w = Window.partitionBy("student_id").orderBy(F.col(score).desc(), F.col("internship_id").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def heuristic_score_fn(w: HeuristicWeights = DEFAULT_WEIGHTS):
    """Vectorised twin of ``similarity_expr`` over a tile of students x internships.

    The arithmetic follows the column expression step by step, so both give the
    same doubles.
    """

    def prepare(right: pd.DataFrame):
        vocab = token_numbers(right["i_tokens"])
        required = incidence(right["i_tokens"], vocab).T
        nb = np.array([0 if t is None else len(t) for t in right["i_tokens"]], dtype=np.float64)
        codes: dict[str, int] = {}
        rc = np.array([codes.setdefault(v, len(codes)) if v is not None else -2 for v in right["i_location"]], np.int64)

        def score(left: pd.DataFrame) -> np.ndarray:
            n = (incidence(left["s_tokens"], vocab) @ required).astype(np.float64)
            na = np.array([0 if t is None else len(t) for t in left["s_tokens"]], dtype=np.float64)
            union = na[:, None] + nb[None, :] - n
            j = np.where(union == 0, 0.0, n / np.where(union == 0, 1.0, union))
            g = left["g"].to_numpy(dtype=np.float64)
            lc = np.array([codes.get(v, -1) for v in left["s_location"]], np.int64)
            loc = np.where(lc[:, None] == rc[None, :], 1.0, w.other_location)
            base = w.skill * j + (w.gpa * np.minimum(1.0, g / 10.0))[:, None] + w.location * loc
            clamped = np.minimum(w.cap, np.maximum(w.floor, base))
            return np.where((nb == 0)[None, :], w.no_skill_similarity, clamped)

        return score

    return prepare


def possible_winners(internships: DataFrame, k: int) -> DataFrame:
    """Leave out internships that cannot be among anyone's best ``k``.

    All internships that ask for the same skills in the same place have the same score for a
    student, and ties go to the lower id, so only the ``k`` lowest ids of such a group can win.
    What remains grows with the distinct requirements, not with the internships.
    """
    alike = Window.partitionBy("_skills", "i_location").orderBy("internship_id")
    return (internships.withColumn("_skills", F.array_sort("i_tokens"))
            .withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= k).drop("_skills", "_place"))


def heuristic_candidates(students: DataFrame, internships: DataFrame, k: int = 15,
                         w: HeuristicWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every student against every internship; each student's k best by similarity.

    Ties go to the lower internship_id.  Returns student_id, internship_id,
    similarity_score (unrounded) and rank 1..k.
    """
    left = student_skill_view(students)
    right = possible_winners(internship_skill_view(internships), k)
    top = blocked_top_k(left, right, left_key="student_id", right_key="internship_id", k=k,
                        score_fn=heuristic_score_fn(w))
    return top.select("student_id", "internship_id", F.col("score").alias("similarity_score"),
                      F.col("rank").cast("int").alias("rank"))


def score_candidates(candidates: DataFrame, students: DataFrame,
                     w: HeuristicWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add success and combined scores to candidates that carry ``similarity_score``."""
    g = students.select(F.col("id").alias("student_id"), F.coalesce(F.col("gpa"), F.lit(0.0)).alias("g"))
    out = candidates.join(g, "student_id")
    out = out.withColumn("success_probability", success_expr(F.col("similarity_score"), F.col("g"), w))
    out = out.withColumn("combined_score", combined_expr(F.col("similarity_score"),
                                                         F.col("success_probability"), w))
    return out.drop("g")
