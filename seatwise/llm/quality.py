"""Text quality by weak supervision: noisy rules vote, and their agreement tells how far to trust each.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation over
the counts of vote patterns estimates how often each rule votes each way on good
and on bad texts, without any labels.  A text is kept if its posterior
probability of being good is at least one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seatwise.llm.words import hash_ranges, mix, slices, split_words, windows
from seatwise.session import checkpoint_root, ship_package

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper",
          "n_shouts", "n_distinct")


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for each text; all are 0 for a null or empty text."""
    words = split_words(texts)
    data, offsets, first, rows = words.data, words.offsets, words.first, words.rows
    n = len(offsets) - 1

    def per_text(flags: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    lead = (data & 0xC0) != 0x80  # bytes that begin a character
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    upper = (data >= 65) & (data <= 90)
    letters = upper | ((data >= 97) & (data <= 122)) | (data >= 0xC3)
    hashes = words.hashes()
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))  # keeps equal words of two texts apart

    starts, keys = windows(hashes, first, REPEAT_WINDOW)
    twice, _ = repeats(keys ^ own[rows[starts]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, starts[twice], 1)
    np.add.at(covered, starts[twice] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_stops = np.sort(np.concatenate([offsets[1:], breaks]))
    seen = np.concatenate([[0], np.cumsum(~blank)])
    filled = seen[line_stops] > seen[line_starts]
    line_starts, line_stops = line_starts[filled], line_stops[filled]
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    _, again = repeats(hash_ranges(data, line_starts, line_stops) ^ own[line_rows])
    _, known = repeats(hashes ^ own[rows])
    return {
        "n_words": words.counts, "word_chars": per_text(lead & ~blank),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_rows[again], minlength=n), "n_repeat_words": per_text(repeated, first),
        "n_lines": np.bincount(line_rows, minlength=n), "n_letters": per_text(letters), "n_upper": per_text(upper),
        "n_shouts": per_text(data == 33), "n_distinct": per_text(~known, first),
    }


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts in ``COUNTS`` for every row."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = text_counts(batch.column(text))
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                                             names=[key, *COUNTS])

    kept = docs.select(key, text)
    schema = StructType([kept.schema[key], *(StructField(name, LongType()) for name in COUNTS)])
    return kept.mapInArrow(count, schema)


def ballot(bad: Column, good: Column | None = None) -> Column:
    """-1 for bad, 1 for good, 0 for no opinion."""
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def votes() -> list[Column]:
    """What each rule says about a row of ``measure_texts``.

    Most rules only recognise one kind of damage and abstain otherwise.  None
    votes good for mere length, which would make length the trait that sets texts apart.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    variety = F.col("n_distinct") / F.sqrt(words)  # grows slowly with the length of natural text
    return [
        ballot(F.col("n_words") < 5),
        ballot(~(F.col("word_chars") / words).between(2, 14)),
        ballot(share("n_symbols", "n_words") > 0.1, share("n_symbols", "n_words") < 0.02),
        ballot(share("n_dup_lines", "n_lines") > 0.3),
        ballot(share("n_repeat_words", "n_words") > 0.2),
        ballot(share("n_upper", "n_letters") > 0.4, share("n_upper", "n_letters") < 0.15),
        ballot(share("n_letters", "word_chars") < 0.7),
        ballot(share("n_shouts", "n_words") > 0.15),
        ballot(variety < 2),
    ]


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good for each vote pattern, by expectation-maximisation.

    Texts are either good or damaged in one of several ways, one way per rule to
    begin with, as rules that see the same damage complain together.  The start
    takes complaints at their word.  Smoothing by a tenth of a vote keeps every rate above 0.
    """
    if not len(patterns):
        return np.zeros(0)
    complaints = (patterns < 0).astype(float)
    total = complaints.sum(axis=1, keepdims=True)
    bad = 0.95 * complaints / np.maximum(total, 1)
    belief = np.hstack([1 - bad.sum(axis=1, keepdims=True), bad])  # pattern, class; class 0 is good
    cast = np.stack([patterns == v for v in (-1, 0, 1)]).astype(float)  # vote, pattern, rule
    for _ in range(rounds):
        weight = belief * counts[:, None]
        size = weight.sum(axis=0)
        rates = (np.einsum("vpr,pc->vrc", cast, weight) + 0.1) / (size + 0.3)
        logs = np.einsum("vpr,vrc->pc", cast, np.log(rates)) + np.log((size + 0.1) / (size.sum() + 0.1 * len(size)))
        updated = np.exp(logs - logs.max(axis=1, keepdims=True))
        updated /= updated.sum(axis=1, keepdims=True)
        if np.abs(updated - belief).max() < 1e-9:
            break
        belief = updated
    return belief[:, 0]


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add ``p_good``, the posterior probability that a text is good, to the rows of ``measure_texts``.

    The votes of all rows are counted by pattern; nine rules with three answers
    make 19,683 patterns at most, whatever the number of rows.
    """
    checkpoint_root(measured.sparkSession)
    voted = measured.withColumn("votes", F.concat_ws(",", *votes())).checkpoint()
    found = voted.groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([[int(v) for v in r["votes"].split(",")] for r in found]).reshape(len(found), len(votes()))
    chances = good_probability(patterns, np.array([r["count"] for r in found], float))
    table = measured.sparkSession.createDataFrame(
        [(r["votes"], float(p)) for r, p in zip(found, chances)], "votes string, p_good double")
    return voted.join(F.broadcast(table), "votes").drop("votes")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts under 20 words, or with over 30% of their words in
    repeated 8-word windows.  The rest are ``kept`` if they are more likely good than bad.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge_quality(measure_texts(docs)).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
