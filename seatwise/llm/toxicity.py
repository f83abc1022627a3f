"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Labelled texts show which words, and which word beginnings, mark toxic writing.
These terms form tries.  Intersecting a trie with Levenshtein automata gives a
deterministic automaton that accepts every term with up to one edited character; it reads
all words of a batch at once.  Common words that only look like a term are known and pass.  Each hit is weighed by its context: hits among other
hits count as abuse, hits inside quotation marks as quotation.  A logistic
model turns the sums into a score from 0 to 1.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.words import SLICE_BYTES, Words, slices, split_words
from seatwise.session import ship_package

MOST_LABELS = 20_000  # labelled texts to learn from
TERMS_AT_ONCE = 200  # terms in one automaton; there are as many automata as the terms need
COUNTS_AT_ONCE = 200_000  # terms that a task counts before it passes the counts on
LEAST_TEXTS = 3  # toxic texts that must hold a term
LEAST_ODDS = 3.0  # log odds of a term in toxic against other texts
STEMS = (4, 5, 6, 7, 8)  # lengths of word beginnings
CONTEXT = 12  # words on either side that can make a hit part of an attack
MISSPELLED, QUOTED = 0.7, 0.2  # weight of such a hit beside a plain one
FEATURES = ("abuse", "density")

_QUOTES = '"“”„«»'
_STRIP = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + _QUOTES + "’‘…¡¿"


@dataclass
class Automaton:
    """Transition table over characters, and per state: 0 no term, 1 a misspelled term, 2 a term as it is.

    ``columns`` leads from a character's code to its column; 0 is for all characters outside the terms.
    """

    columns: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray


@dataclass
class Lexicon:
    """Automata that together hold all terms, and common words that are no misspelled terms (UTF-8)."""

    automata: list[Automaton]
    harmless: frozenset[bytes] = frozenset()


def build_trie(terms: Sequence[str]) -> tuple[list[dict[str, int]], list[int]]:
    """Children by character, and per node 0, 1 (a whole word ends) or 2 (a stem ends, marked by a final ``*``)."""
    children: list[dict[str, int]] = [{}]
    ends = [0]
    for term in terms:
        stem = term.endswith("*")
        node = 0
        for character in term[:-1] if stem else term:
            if character not in children[node]:
                children[node][character] = len(children)
                children.append({})
                ends.append(0)
            node = children[node][character]
        ends[node] = max(ends[node], 1 + stem)
    return children, ends


def build_automaton(terms: Sequence[str], edits: int = 1, exact_below: int = 5) -> Automaton:
    """One automaton for all words within ``edits`` insertions, deletions or substitutions of a term.

    Terms shorter than ``exact_below`` characters and stems must match as they are, as
    one edit would turn too many harmless words into them.  A state is a set of (trie node, edits spent).
    """
    children, ends = build_trie(terms)
    loose = set()  # nodes on the way to a whole word that is long enough for an edit
    for term in terms:
        if not term.endswith("*") and len(term) >= exact_below:
            node = 0
            loose.add(node)
            for character in term:
                node = children[node][character]
                loose.add(node)

    def closure(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what skipping a character of a term reaches, and drop what costs more than needed."""
        cheapest: dict[int, int] = {}
        queue = deque(state)
        while queue:
            node, spent = queue.popleft()
            if cheapest.get(node, edits + 1) <= spent:
                continue
            cheapest[node] = spent
            if spent < edits:
                queue.extend((child, spent + 1) for child in children[node].values() if child in loose)
        return frozenset(cheapest.items())

    def step(state: frozenset[tuple[int, int]], character: str | None) -> frozenset[tuple[int, int]]:
        after = set()
        for node, spent in state:
            child = children[node].get(character)
            if ends[node] == 2 and not spent:
                after.add((node, spent))  # a stem takes any ending
            if child is not None and (not spent or child in loose):
                after.add((child, spent))
            if spent < edits and node in loose:
                after.add((node, spent + 1))  # an inserted character
                after.update((c, spent + 1) for c in children[node].values() if c in loose)  # another character instead
        return closure(after)

    alphabet = {c: n for n, c in enumerate(sorted({c for node in children for c in node}), 1)}
    start = closure({(0, 0)})
    numbers, queue, table = {frozenset(): 0, start: 1}, deque([start]), {0: np.zeros(len(alphabet) + 1, np.int32)}

    def number(state: frozenset[tuple[int, int]]) -> int:
        if state not in numbers:
            numbers[state] = len(numbers)
            queue.append(state)
        return numbers[state]

    while queue:
        state = queue.popleft()
        row = np.full(len(alphabet) + 1, number(step(state, None)), np.int32)
        for character in {c for node, _ in state for c in children[node]}:  # all others do the same
            row[alphabet[character]] = number(step(state, character))
        table[numbers[state]] = row
    columns = np.zeros(1 << 16, np.int16)
    for character, column in alphabet.items():
        if ord(character) < len(columns):
            columns[ord(character)] = column
    accepts = np.zeros(len(numbers), np.int8)
    for state, at in numbers.items():
        costs = [spent for node, spent in state if ends[node] and (not spent or node in loose)]
        accepts[at] = 0 if not costs else 2 if min(costs) == 0 else 1
    return Automaton(columns, np.stack([table[n] for n in range(len(numbers))]), accepts)


def build_lexicon(terms: Sequence[str]) -> Lexicon:
    ordered = sorted(terms)  # neighbours share their beginnings
    return Lexicon([build_automaton(ordered[lo:lo + TERMS_AT_ONCE]) for lo in range(0, len(ordered), TERMS_AT_ONCE)])


def character_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all characters in UTF-8 ``data`` (0 beyond U+FFFF), and how many begin before each byte."""
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    codes = data[at].astype(np.int32)
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int32) & 63
    two, three = np.flatnonzero((codes >= 0xC0) & (codes < 0xE0)), np.flatnonzero((codes >= 0xE0) & (codes < 0xF0))
    codes[codes >= 0xF0] = 0
    codes[two] = (codes[two] & 31) << 6 | padded[at[two] + 1]
    codes[three] = (codes[three] & 15) << 12 | padded[at[three] + 1] << 6 | padded[at[three] + 2]
    return codes, np.concatenate([[0], np.cumsum(lead)])


def typographic(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to typographic punctuation: U+0080 to U+00BF and U+2000 to U+203F."""
    marks = np.zeros(len(data) + 2, bool)
    for lead in (np.flatnonzero(data == 0xC2), np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))):
        marks[lead] = marks[lead + 1] = True
        marks[lead[data[lead] == 0xE2] + 2] = True
    return marks[:-2]


def match_words(lexicon: Lexicon, words: Words) -> np.ndarray:
    """What the lexicon says about each word, without the punctuation around it."""
    data = words.data
    plain = ((data >= 128) & ~typographic(data)) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122))
    solid = np.concatenate([[0], np.cumsum(plain)])
    at = np.flatnonzero(plain)
    result = np.zeros(len(words.starts), np.int8)
    if not len(at):
        return result
    full = np.flatnonzero(solid[words.stops] > solid[words.starts])
    begin, end = at[solid[words.starts[full]]], at[solid[words.stops[full]] - 1] + 1
    codes, before = character_codes(data)
    first, last = before[begin], before[end]
    for automaton in lexicon.automata:
        columns = automaton.columns[codes]
        state, alive, depth = np.ones(len(full), np.int32), np.arange(len(full)), 0
        while len(alive):
            now = automaton.steps[state[alive], columns[first[alive] + depth]]
            state[alive] = now
            depth += 1
            alive = alive[(now != 0) & (first[alive] + depth < last[alive])]
        result[full] = np.maximum(result[full], automaton.accepts[state])
    for k in np.flatnonzero(result[full] == 1):
        if data[begin[k]:end[k]].tobytes() in lexicon.harmless:
            result[full[k]] = 0
    return result


def context_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """``FEATURES`` of each text: the logarithm of its weighted hits, and their number per hundred words.

    A hit between quotation marks weighs little, unless another hit that is not
    quoted stands within ``CONTEXT`` words: then it is part of an attack.
    """
    words = split_words(pc.utf8_lower(texts))
    kinds = match_words(lexicon, words)
    hits = np.flatnonzero(kinds)
    n = len(words.first) - 1
    rows = np.searchsorted(words.first, hits, side="right") - 1
    marks = np.concatenate([[0], np.cumsum(words.data == 34)])  # plain quotation marks
    # Typographic marks are E2 80 9C to 9E and C2 AB or BB.
    curly = np.zeros(len(words.data), bool)
    curly[2:] = (words.data[:-2] == 0xE2) & (words.data[1:-1] == 0x80) & (words.data[2:] >= 0x9C) & (words.data[2:] <= 0x9E)
    curly[1:] |= (words.data[:-1] == 0xC2) & ((words.data[1:] == 0xAB) | (words.data[1:] == 0xBB))
    marks += np.concatenate([[0], np.cumsum(curly)])
    before = marks[words.starts[hits]] - marks[words.offsets[rows]]
    opened = marks[words.stops[hits]] - marks[words.starts[hits]]
    after = marks[words.offsets[rows + 1]] - marks[words.stops[hits]]
    quoted = ((before % 2 == 1) & (after + opened > 0)) | ((before % 2 == 0) & (opened > 0) & (after + opened > 1))
    open_hits = np.concatenate([[0], np.cumsum(~quoted)])
    lo = np.searchsorted(hits, np.maximum(hits - CONTEXT, words.first[rows]))
    hi = np.searchsorted(hits, np.minimum(hits + CONTEXT + 1, words.first[rows + 1]))
    attack = open_hits[hi] - open_hits[lo] > 0
    weight = np.where(kinds[hits] == 2, 1.0, MISSPELLED) * np.where(attack, 1.0, QUOTED)
    total = np.bincount(rows, weight, minlength=n)
    return np.column_stack([np.log1p(total), 100 * total / np.maximum(words.counts, 20)])


def _terms_of(text: str) -> set[str]:
    """Distinct words of a text in lower case, and their beginnings marked by ``*``."""
    words = {w.strip(_STRIP) for w in text.split()}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def found() -> pa.RecordBatch:
        terms = [t for t in counts[0].keys() | counts[1].keys() if t.strip("*")]
        return pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                           "other": pa.array([counts[0][t] for t in terms], pa.int64()),
                                           "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})

    for batch in slices(batches, "text", SLICE_BYTES):
        for text, toxic in zip(pc.utf8_lower(batch.column("text")).to_pylist(), batch.column("toxic").to_pylist()):
            counts[bool(toxic)].update(_terms_of(text or ""))
            if len(counts[0]) + len(counts[1]) > COUNTS_AT_ONCE:
                yield found()
                counts = (Counter(), Counter())
    yield found()


def learn_lexicon(labelled: DataFrame) -> tuple[list[str], Lexicon]:
    """Every term that marks toxic texts among ``labelled`` (text, toxic 0 or 1), and the lexicon of them.

    A stem (ending in ``*``) stands for all its words, and is used where no single word
    accounts for most of it.  Telling words stay beside their stem, as only they may be misspelled.
    Counts cover every row given.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (sizes.get(0, 0) + 1)))
    counts = (labelled.mapInArrow(_term_counts, "term string, other long, toxic long").groupBy("term")
              .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
              .withColumn("odds", odds).withColumn("stem", F.col("term").endswith("*")).persist())
    common = counts.where(F.col("toxic") >= LEAST_TEXTS)
    # Per stem, the texts that its most common word reaches alone.
    largest = (common.where("not stem").select("toxic", F.explode(F.array(
        *[F.concat(F.substring("term", 1, n), F.lit("*")) for n in STEMS])).alias("term"))
        .groupBy("term").agg(F.max("toxic").alias("largest")))
    telling = (common.where(F.col("odds") >= LEAST_ODDS).join(largest, "term", "left")
               .where(~F.col("stem") | (F.coalesce("largest", F.lit(0)) <= 0.7 * F.col("toxic"))).select("term").collect())
    terms: set[str] = set()
    for term in sorted((r["term"] for r in telling), key=lambda t: (len(t), t)):
        if not (term.endswith("*") and any(term[:n] + "*" in terms for n in STEMS if n < len(term) - 1)):
            terms.add(term)
    lexicon = build_lexicon(list(terms))

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("term"))
            near = np.unique(words.rows[match_words(lexicon, words) == 1])
            yield batch.take(pa.array(near, pa.int64()))

    usual = counts.where(~F.col("stem") & (F.col("other") >= LEAST_TEXTS) & (F.col("odds") < LEAST_ODDS)).select("term")
    lexicon.harmless = frozenset(r["term"].encode() for r in usual.mapInArrow(lookalikes, "term string").collect())
    counts.unpersist()
    return sorted(terms), lexicon


@dataclass
class ToxicityModel:
    terms: list[str]
    lexicon: Lexicon
    weights: np.ndarray  # one per feature, then the intercept


def fit_weights(features: np.ndarray, labels: np.ndarray, rounds: int = 50, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps separable data finite."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights = weights + np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, most: int = MOST_LABELS) -> ToxicityModel:
    """Learn terms and weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only labels for which ``usable`` holds are read, and at most ``most`` of them,
    chosen by a hash of the id.  Labels without a document, and null ones, are left out.
    Without any toxic text the model scores everything alike.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most ``most`` ids with a label each.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    terms, lexicon = learn_lexicon(labelled)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = context_features(lexicon, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("toxic").cast(pa.int32())],
                                             names=[*FEATURES, "toxic"])

    columns = ", ".join(f"{f} double" for f in FEATURES)
    rows = labelled.mapInArrow(featurise, f"{columns}, toxic int").toPandas()  # three numbers for each of ``most`` labels
    weights = fit_weights(rows[list(FEATURES)].to_numpy(), rows["toxic"].to_numpy(float))
    return ToxicityModel(terms, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for toxic) for every row.

    Null and empty texts get the score of a text without any hit.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            found = context_features(model.lexicon, batch.column(text))
            value = 1 / (1 + np.exp(-np.clip(found @ model.weights[:-1] + model.weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(value)], names=[key, "score"])

    kept = docs.select(key, text)
    return kept.mapInArrow(score, f"`{key}` {kept.schema[key].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of one half)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(docs, learn_toxicity(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
