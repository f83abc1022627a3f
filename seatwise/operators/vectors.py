"""Profile vectors: current-vector selection, cosine scoring, top-k candidates
and a built-in hashed-term encoder.

Cosine of given pairs is a column expression in double.  Cosine of every
applicant against every position goes through ``nearest.cosine_top_k``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.numeric import round_half_up
from seatwise.operators.nearest import cosine_top_k

DEFAULT_ENCODER = "lexhash-32"


def current_vectors(profile_vectors: DataFrame, encoder: str = DEFAULT_ENCODER) -> DataFrame:
    """Each owner's latest non-null vector of ``encoder`` (ties to the higher vector_id)."""
    owner = F.when(F.col("owner_kind") == "student", F.col("student_id")).when(
        F.col("owner_kind") == "internship", F.col("internship_id"))
    v = (profile_vectors.where((F.col("encoder") == encoder) & F.col("vector").isNotNull())
         .withColumn("owner_id", owner).where(F.col("owner_id").isNotNull()))
    w = Window.partitionBy("owner_kind", "owner_id").orderBy(F.col("computed_at").desc(),
                                                             F.col("vector_id").desc())
    return (v.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("owner_kind", "owner_id", "vector_id", "vector", "computed_at"))


def _dot(a: Column, b: Column) -> Column:
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def _norm(a: Column) -> Column:
    return F.sqrt(_dot(a, a))


def cosine_expr(a: Column, b: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot(a, b) / (|a| |b|) in double; 0 when either norm is 0."""
    den = norm_a * norm_b
    return F.when(den == 0, F.lit(0.0)).otherwise(_dot(a, b) / den)


def split_owners(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    students = vectors.where(F.col("owner_kind") == "student").select(
        F.col("owner_id").alias("student_id"), F.col("vector"))
    internships = vectors.where(F.col("owner_kind") == "internship").select(
        F.col("owner_id").alias("internship_id"), F.col("vector"))
    return students, internships


def cosine_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of each (student_id, internship_id) pair whose both owners have a vector; other columns are kept."""
    s, i = split_owners(vectors)
    # An owner is in many pairs, so its norm is taken before the joins.
    s, i = (side.select(key, F.col("vector").alias(f"{name}v"), _norm(F.col("vector")).alias(f"{name}n"))
            for side, key, name in ((s, "student_id", "_s"), (i, "internship_id", "_i")))
    joined = pairs.join(s, "student_id").join(i, "internship_id")
    return joined.select(*pairs.columns, cosine_expr(*map(F.col, ("_sv", "_iv", "_sn", "_in"))).alias("cosine"))


def topk_candidates(vectors: DataFrame, k: int = 50, threshold: float = 0.3, fallback: int = 5,
                    places: int | None = None) -> DataFrame:
    """Each student's best internships by cosine.

    Keeps rank <= k with score >= threshold; a student with no score at the
    threshold keeps ranks 1..min(fallback, k).  Scores are rounded to 4 places
    after ranking.  With ``places``, scores that agree to so many places are ties.
    Returns student_id, internship_id, similarity_score, rank.
    """
    s, i = split_owners(vectors)
    top = cosine_top_k(s, i, left_key="student_id", right_key="internship_id", k=max(k, fallback), places=places)
    kept = top.where(
        ((F.col("rank") <= k) & (F.col("score") >= threshold))
        | ((F.col("best") < threshold) & (F.col("rank") <= min(fallback, k))))
    return kept.select("student_id", "internship_id", round_half_up("score", 4).alias("similarity_score"),
                       F.col("rank").cast("int").alias("rank"))


def lexhash_vectors(texts: DataFrame, key_cols: list[str], text_col: str, dim: int = 32) -> DataFrame:
    """Unit-length hashed term vectors of ``text_col``, one per key.

    Tokens are the lower-cased, white-space separated words.  Each token adds
    +1 or -1 (one md5 bit) to the bucket given by its md5 modulo ``dim``; the
    bucket sums are scaled to unit length.  An empty text gives the zero
    vector.  The plan is an explode, a grouped sum and a regroup per key, all
    built-in operators.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"),
                      lambda t: t != F.lit(""))
    exploded = texts.select(*key_cols, F.explode_outer(tokens).alias("_tok"))
    digest = F.md5(F.col("_tok"))
    hashed = exploded.select(
        *key_cols,
        F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int").alias("_b"),
        F.when(F.col("_tok").isNull(), F.lit(0.0))
        .when(F.conv(F.substring(digest, 9, 1), 16, 10).cast("int") % 2 == 0, F.lit(1.0))
        .otherwise(F.lit(-1.0)).alias("_s"))
    sums = hashed.groupBy(*key_cols, "_b").agg(F.sum("_s").alias("_v"))
    per_key = sums.groupBy(*key_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.coalesce(F.col("_b"), F.lit(0)), F.col("_v")))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda d: F.coalesce(F.try_element_at(F.col("_m"), d), F.lit(0.0)))
    with_dense = per_key.select(*key_cols, dense.alias("_d"))
    norm = F.sqrt(F.aggregate(F.col("_d"), F.lit(0.0), lambda acc, x: acc + x * x))
    return with_dense.select(*key_cols, F.transform(
        F.col("_d"), lambda x: F.when(norm == 0, F.lit(0.0)).otherwise(x / norm).cast("float")).alias("vector"))


def model_embedder(make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]], dim: int,
                   batch_size: int = 32):
    """Wrap a sentence encoder as an Arrow-batched column function.

    ``make_predict_fn`` is called once per Python worker and returns a function
    from an array of texts to a (n, dim) array of vectors; the output is scaled
    to unit length.  Use it for an encoder supplied by the caller.
    """
    from pyspark.ml.functions import predict_batch_udf

    def factory():
        predict = make_predict_fn()

        def run(texts: np.ndarray) -> np.ndarray:
            out = np.asarray(predict(texts), dtype=np.float32)
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return np.where(norms == 0, 0.0, out / np.where(norms == 0, 1.0, norms)).astype(np.float32)

        return run

    return predict_batch_udf(factory, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                             input_tensor_shapes=None)
