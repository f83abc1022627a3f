"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector by multiplying them after shifting each by its place.  A
text's profile is the sum over all its letter triples.  A language's prototype is
the sum of the unit profiles of known texts.  A text gets the language whose
prototype has the largest cosine with the text's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from seatwise.llm.words import slices
from seatwise.session import ship_package

UNKNOWN = "und"
DIMENSIONS = 512
SYMBOLS = 64  # 0 is the gap between words, 1 to 26 are a to z, other letters share the rest
TEXTS_PER_LANGUAGE = 2000


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The bound vectors of every pair of symbols in the first two places, and of every symbol in the third."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None] * second[None]).reshape(-1, DIMENSIONS), letters


@cache
def symbol_table() -> np.ndarray:
    """Symbol of each character below U+10000, in lower case."""
    table = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code * 40503 % 65536 % (SYMBOLS - 27)
    return table


def symbols(text: str) -> np.ndarray:
    """Symbols of a text with one gap at the start, at the end and between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    table = symbol_table()
    found = table[np.minimum(codes, 0xFFFF)]
    for at in np.flatnonzero(codes > 0xFFFF):
        found[at] = 27 + int(codes[at]) % (SYMBOLS - 27) if chr(codes[at]).isalpha() else 0
    found = np.concatenate([[0], found, [0]]).astype(np.uint32)
    return found[np.concatenate([[True], (found[1:] != 0) | (found[:-1] != 0)])]


def profile(text: str | None) -> np.ndarray | None:
    """Unit profile of a text; None if it has no letter."""
    found = symbols(text or "")
    if not found.any():
        return None
    triples = np.sort(found[:-2] * SYMBOLS**2 + found[1:-1] * SYMBOLS + found[2:])
    at = np.flatnonzero(np.concatenate([[True], triples[1:] != triples[:-1]]))
    counts = np.diff(np.append(at, len(triples))).astype(np.float32)
    pairs, letters = letter_vectors()
    bound = pairs[triples[at] // SYMBOLS] * letters[triples[at] % SYMBOLS]
    bundle = counts @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def _partial_prototypes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            vector = profile(text)
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                      "bundle": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def learn_prototypes(docs: DataFrame, usable: Column, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototype of every language in ``docs`` (doc_id, text, lang) where ``usable`` holds.

    At most ``per_language`` texts of a language are used, chosen by a hash
    of their ids.  Rows without a language or text are left out.
    """
    ship_package(docs.sparkSession)
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id", "lang")
    for part in ([F.pmod(F.hash("doc_id"), F.lit(256))], []):  # in slices first, so that no task orders a whole language
        ranked = Window.partitionBy("lang", *part).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language).drop("rank")
    chosen = chosen.select("doc_id")
    # Languages times ``per_language`` ids: a bounded table.
    texts = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    partial = texts.mapInArrow(_partial_prototypes, "lang string, bundle array<double>")
    sums = (partial.select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("bundle")).collect())
    vectors = {row["lang"]: np.array([x["value"] for x in row["bundle"]]) for row in sums}
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(vectors.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with the best prototype (0 to 1), to every row.

    ``keep`` names the columns to return beside these; by default all of them.

    A null text, a text without letters and every text when there are no
    prototypes get ``und`` with score 0.  Equal cosines go to the first
    language in alphabetical order.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    keep = docs.columns if keep is None else keep
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, scores = [], []
            for value in batch.column(text):
                vector = profile(value.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = int(np.argmax(cosines)) if cosines is not None else -1
                found.append(names[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*keep, "lang_pred", "score"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, by a checksum of the id; prototypes never see them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), learn_prototypes(docs, ~held_out()), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
