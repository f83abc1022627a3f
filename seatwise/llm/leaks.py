"""Find benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Benchmark items are cut into passages with TF-IDF weights.  A singular value
decomposition of a group of passages gives a small latent space in which every word has
a vector.  Groups are small enough for each passage to keep most of its length.
A window of a document is compared with all passages by cosine.  Candidates are
then checked word by word: most of the item must appear in order (longest common
subsequence), and so must its rarest words, which carry the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.words import slices, split_words
from seatwise.session import ship_package

TERMS = 1 << 18  # words share this many slots
RANK = 192
LEAST_KEPT = 0.8  # share of its length that a passage keeps in its latent space
PASSAGE = 32  # words in a passage or window
STRIDE = 8
LEAST_COSINE = 0.35
LEAST_OVERLAP = 0.7
LEAST_ANSWER = 0.5
CHARACTERS_AT_ONCE = 1_000_000  # of benchmark text; about 4,000 items of 40 words


def term_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and slot of every word in lower case, and where each text's words begin."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    return hashes, (hashes % np.uint64(TERMS)).astype(np.int64), words.first


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse frequency weight of every term slot, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(term_slots(batch.column("text"))[1], minlength=TERMS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counts = np.zeros(TERMS)
    rows = (docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            .toPandas())  # one row per slot
    counts[rows["slot"]] = rows["n"]
    return np.log1p(counts.sum() / PASSAGE / (1 + counts)).astype(np.float32)


def passage_spans(first: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and stop of windows of ``PASSAGE`` words; each text's last window ends with the text."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, 1 + -(-np.maximum(sizes - PASSAGE, 0) // stride), 0)
    rows = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    start = first[rows] + np.minimum(number * stride, np.maximum(sizes[rows] - PASSAGE, 0))
    return rows, start, np.minimum(start + PASSAGE, first[rows + 1])


@dataclass
class LatentSpace:
    """A group of passages and the weighted latent vectors of the terms that they use.

    ``row`` leads from a term slot to its vector; it is 0, a zero vector, for all other terms.
    ``passages`` holds a unit vector per passage and ``owner`` the item of each.
    """

    row: np.ndarray
    vectors: np.ndarray
    passages: np.ndarray
    owner: np.ndarray


def latent_spaces(passages: list[np.ndarray], owner: np.ndarray, weights: np.ndarray, rank: int = RANK) -> list[LatentSpace]:
    """Latent spaces that together hold all ``passages`` (the term slots of each).

    A space is spanned by the leading right singular vectors of its passages' TF-IDF
    matrix.  The cosine of an exact copy is the share of its length that a passage keeps
    there.  If any keeps less than ``LEAST_KEPT``, each half of the passages gets
    a space of its own; up to ``rank`` passages keep all.
    """
    if len(passages) > 2 * rank:
        return [space for lo in range(0, len(passages), 2 * rank)
                for space in latent_spaces(passages[lo:lo + 2 * rank], owner[lo:lo + 2 * rank], weights, rank)]
    if not passages:
        return []
    slots, column = np.unique(np.concatenate(passages), return_inverse=True)
    matrix = np.zeros((len(passages), len(slots)))
    np.add.at(matrix, (np.repeat(np.arange(len(passages)), [len(p) for p in passages]), column), weights[slots][column])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    power, turn = np.linalg.eigh(matrix @ matrix.T)
    leading = np.flatnonzero(power > 1e-9)[-rank:]
    length = np.sqrt(power[leading])
    latent = turn[:, leading] * length
    kept = np.linalg.norm(latent, axis=1, keepdims=True)
    if len(passages) > rank and kept.min() < LEAST_KEPT:
        half = len(passages) // 2
        return (latent_spaces(passages[:half], owner[:half], weights, rank)
                + latent_spaces(passages[half:], owner[half:], weights, rank))
    row = np.zeros(TERMS, np.int32)
    row[slots] = np.arange(1, len(slots) + 1)
    vectors = matrix.T @ (turn[:, leading] / length) * weights[slots, None]
    vectors = np.vstack([np.zeros((1, len(leading))), vectors]).astype(np.float32)
    return [LatentSpace(row, vectors, (latent / np.maximum(kept, 1e-9)).astype(np.float32), owner)]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine-word operation per word of ``text``."""
    places: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


@dataclass
class Items:
    """Benchmark items: word hashes and rarest words per item, and the latent spaces of their passages."""

    ids: list
    words: list[np.ndarray]
    rare: list[np.ndarray]
    spaces: list[LatentSpace]

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(words) for words in self.words], np.int64)


class RareWords:
    """Where the items' rarest words stand in a run of texts, to count them between any two positions."""

    def __init__(self, items: Items, hashes: np.ndarray):
        self.counts = np.array([len(rare) for rare in items.rare], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        known, self.numbers = np.unique(np.concatenate([*items.rare, np.zeros(0, np.uint64)]), return_inverse=True)
        self.span = len(hashes) + 1
        number = np.searchsorted(known, hashes)
        at = np.flatnonzero(known[np.minimum(number, len(known) - 1)] == hashes) if len(known) else np.zeros(0, np.int64)
        self.places = np.sort(number[at] * self.span + at)

    def share(self, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Share of each item's rarest words that occur from ``begin`` up to ``end``."""
        counts = self.counts[item]
        pair = np.repeat(np.arange(len(item)), counts)
        word = self.numbers[np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[item][pair]]
        here = (np.searchsorted(self.places, word * self.span + end[pair])
                > np.searchsorted(self.places, word * self.span + begin[pair]))
        return np.bincount(pair[here], minlength=len(item)) / np.maximum(counts, 1)


def prepare_items(ids: list, texts: pa.Array, weights: np.ndarray) -> Items:
    hashes, slots, first = term_slots(texts)
    words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    rare = []
    for a, b in zip(first[:-1], first[1:]):
        _, at = np.unique(hashes[a:b], return_index=True)
        rare.append(hashes[a:b][at[np.argsort(-weights[slots[a:b]][at], kind="stable")[:max(1, len(at) // 3)]]])
    owner, start, stop = passage_spans(first, PASSAGE // 2)
    return Items(ids, words, rare, latent_spaces([slots[a:b] for a, b in zip(start, stop)], owner, weights))


def search_texts(texts: pa.Array, items: Items, weights: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
    """Cosine and overlap of every (text, item) that passes all checks."""
    hashes, slots, first = term_slots(texts)
    rows, start, stop = passage_spans(first, STRIDE)
    power = (weights ** 2)[slots]
    total = np.concatenate([[0.0], np.cumsum(power, dtype=np.float64)])
    total = total[stop] - total[start]
    size = np.sqrt(np.maximum(total, 1e-9))
    ends = np.concatenate([np.repeat(first[1:], np.diff(first)), [len(slots)]])
    places = RareWords(items, hashes)
    sizes = items.sizes
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for space in items.spaces:
        terms = np.concatenate([space.row[slots], np.zeros(STRIDE, np.int32)])
        shared = np.concatenate([[0.0], np.cumsum(power * (terms[:len(slots)] > 0), dtype=np.float64)])
        # A cosine is at most the root of the weight share of words that the passages use, which rules out most windows.
        near = np.flatnonzero(shared[stop] - shared[start] >= LEAST_COSINE ** 2 * total)
        for lo in range(0, len(near), 2048):
            part = near[lo:lo + 2048]
            # Windows overlap, so the vectors of each run of STRIDE words are added up once for all of them.
            runs = start[part, None] + np.arange(0, PASSAGE, STRIDE)
            runs, used = np.unique(np.where(runs < stop[part, None], runs, len(slots)), return_inverse=True)
            sums = sum(space.vectors[terms[runs + k] * (runs + k < ends[runs])] for k in range(STRIDE))
            latent = sum(sums[column] for column in used.reshape(len(part), -1).T)
            window, passage = np.nonzero(latent @ space.passages.T >= LEAST_COSINE * size[part, None])
            item, at = space.owner[passage], part[window]
            begin = np.maximum(first[rows[at]], start[at] - sizes[item])
            end = np.minimum(first[rows[at] + 1], stop[at] + sizes[item])
            for k in np.flatnonzero(places.share(item, begin, end) >= LEAST_ANSWER):
                words = items.words[item[k]]
                overlap = common_words(words, hashes[begin[k]:end[k]]) / len(words)
                if overlap >= LEAST_OVERLAP:
                    pair = int(rows[at[k]]), int(item[k])
                    cosine = float(latent[window[k]] @ space.passages[passage[k]] / size[at[k]])
                    best = found.get(pair, (0.0, 0.0))
                    found[pair] = max(best[0], cosine), max(best[1], overlap)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, cosine and overlap.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.  Overlap is the
    share of the item's words found in order.  Null and blank texts match nothing.  Every window
    of every text is compared with every item; items are taken about ``CHARACTERS_AT_ONCE`` at a time,
    so what a task holds does not grow with the benchmark.
    """
    ship_package(docs.sparkSession)
    kept = docs.select("doc_id", "text")
    weights = rarity(kept)
    filled = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0)
    rounds = -(-(filled.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // CHARACTERS_AT_ONCE)
    schema = f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, item_id {filled.schema['item_id'].dataType.simpleString()}, cosine double, overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(rounds):
        rows = filled.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number).orderBy("item_id", "text").collect()
        items = prepare_items([r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()), weights)
        found = found.unionByName(kept.mapInArrow(_searcher(items, weights, kept, filled), schema))
    return found


def _searcher(items: Items, weights: np.ndarray, docs: DataFrame, benchmark: DataFrame):
    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    # Sent once to every executor: term weights of fixed size, and a bounded number of items with their latent spaces.
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        for batch in slices(batches, "text"):
            hits = search_texts(batch.column("text"), items, weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([row for row, _ in hits], pa.int64())),
                 pa.array([items.ids[item] for _, item in hits], item_type),
                 pa.array([c for c, _ in hits.values()], pa.float64()), pa.array([o for _, o in hits.values()], pa.float64())],
                names=["doc_id", "item_id", "cosine", "overlap"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item: doc_id, item_id, cosine and overlap."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
