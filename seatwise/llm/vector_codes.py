"""Product codes for vectors, by Lloyd's method on two trees.

Vectors are cut into parts, and each part position has a codebook of its own.  Every block
of vectors keeps one box tree per part position, with the sum of the parts below each node.  In each
round the codebook's entries get a box tree too, and both trees are walked down together.
Bounds on the distance between two boxes rule out whole groups of entries for whole
groups of parts.  A node with one entry left goes to it by its stored sum; only leaves that stay
undecided compare parts one by one.  All arithmetic is on integers, so results do not depend on order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seatwise.session import new_run_dir, ship_package

SCALE = 4096
LARGEST = 2**30  # whole distances of larger components would not fit into 64 bits
BLOCK = 4096
LEAF = 32
SALTS = 32


@dataclass
class BoxTree:
    """A balanced tree over integer points: node i of level l covers points n*i>>l up to n*(i+1)>>l."""

    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @property
    def depth(self) -> int:
        return len(self.low) - 1

    def bounds(self, level: int) -> np.ndarray:
        return len(self.points) * np.arange(2**level + 1) >> level


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of ``points`` in which each node of the tree is a run, halved across its widest side."""
    order, n = np.arange(len(points)), len(points)
    for level in range(depth):
        for node in range(2**level):
            start, middle, stop = (n * at >> level + 1 for at in (2 * node, 2 * node + 1, 2 * node + 2))
            if stop - start > 1:
                inside = points[order[start:stop]]
                side = inside[:, np.argmax(np.ptp(inside, axis=0))]
                order[start:stop] = order[start:stop][np.argsort(side, kind="stable")]
    return order


def build_tree(points: np.ndarray, depth: int) -> BoxTree:
    """The boxes and sums over ``points``, which are in the tree's order; every node must hold a point."""
    tree = BoxTree(points, [], [], [])
    for level in range(depth + 1):
        starts = tree.bounds(level)[:-1]
        tree.low.append(np.minimum.reduceat(points, starts))
        tree.high.append(np.maximum.reduceat(points, starts))
        tree.sums.append(np.add.reduceat(points, starts))
    return tree


def leaf_depth(n: int, leaf: int) -> int:
    return max(0, (n // leaf).bit_length() - 1)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry, less the point's own square."""
    return (entries * entries).sum(axis=1) - 2 * (points @ entries.T)


def assign(tree: BoxTree, entries: np.ndarray, compared: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, and the sum and number of the points of each entry.

    Ties go to the entry that comes first.  ``compared`` receives the number of points compared one by one.
    """
    k = len(entries)
    levels = leaf_depth(k, 1)
    order = tree_order(entries, levels)
    groups = build_tree(entries[order], levels)
    # Entries that the last level of their tree still groups (their number may be no power of two) stay one by one.
    last = [np.repeat(np.arange(2**levels), np.diff(groups.bounds(levels))), order]
    labels = np.full(len(tree.points), -1, np.int16)
    sums, counts = np.zeros_like(entries), np.zeros(k, np.int64)
    nodes, alive = np.zeros(1, np.int64), np.ones((1, 1), bool)  # undecided nodes, and the entry groups left to each
    single = False
    for level in range(tree.depth + 1):
        low, high, bounds = tree.low[level][nodes], tree.high[level][nodes], tree.bounds(level)
        while True:
            if single:
                box_low = box_high = entries
            else:
                box_low, box_high = groups.low[min(level, levels)], groups.high[min(level, levels)]
            apart = np.maximum(np.maximum(box_low - high[:, None], low[:, None] - box_high), 0)
            reach = np.maximum(box_high - low[:, None], high[:, None] - box_low)
            farthest = np.where(alive, (reach * reach).sum(axis=2), np.iinfo(np.int64).max)
            alive = alive & ((apart * apart).sum(axis=2) <= farthest.min(axis=1, keepdims=True))
            if single or level < levels:
                break
            single, spread = True, np.zeros((len(nodes), k), bool)
            spread[:, last[1]] = alive[:, last[0]]
            alive = spread
        if single:
            # The entry nearest to the middle also rules out those that no corner of the box is nearer to.
            middle = np.where(alive, distances(low + high, 2 * entries), np.iinfo(np.int64).max)
            best = entries[middle.argmin(axis=1)][:, None]
            corner = np.where(entries > best, high[:, None], low[:, None])
            lead = ((entries - best) * (entries + best - 2 * corner)).sum(axis=2)
            alive &= lead <= 0
            settled = alive.sum(axis=1) == 1
            to = alive[settled].argmax(axis=1)
            np.add.at(sums, to, tree.sums[level][nodes[settled]])
            for node, entry in zip(nodes[settled], to):
                labels[bounds[node]:bounds[node + 1]] = entry
            nodes, alive = nodes[~settled], alive[~settled]
        if level < tree.depth:
            nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
            alive = np.repeat(alive, 2, axis=0)
            if not single:
                alive = np.repeat(alive, 2, axis=1)
    open_points = np.flatnonzero(labels < 0)
    if compared is not None:
        compared.append(len(open_points))
    mine = tree.points[open_points]
    labels[open_points] = distances(mine, entries).argmin(axis=1)
    np.add.at(sums, labels[open_points], mine)
    counts += np.bincount(labels, minlength=k)
    return labels, sums, counts


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def as_integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """floor(4096 * x) of equally long vectors, as rows x parts x components."""
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of length {vectors.shape[1]} cannot be cut into {parts} equal parts")
    if len(scaled) and np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64).reshape(len(vectors), parts, -1)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which must be equally long."""
    sizes = np.asarray(column.value_lengths())
    if len(set(sizes.tolist())) > 1:
        raise ValueError("vectors must all have the same length")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def store_trees(rows: DataFrame, key: str, label: str, vector: str, parts: int, folder: str) -> DataFrame:
    """Write blocks of vectors with a tree per part position, and read them back.

    A block holds the keys, labels and, per part position, the parts in tree order and that order.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                points = as_integers(matrix(block.column(2)), parts)
                orders = [tree_order(points[:, part], leaf_depth(len(points), LEAF)) for part in range(parts)]
                packed = [points[order, part].astype(np.int32).tobytes() for part, order in enumerate(orders)]
                yield pa.RecordBatch.from_arrays([
                    *(pa.ListArray.from_arrays([0, block.num_rows], block.column(i)) for i in (0, 1)),
                    pa.array([packed], pa.list_(pa.binary())),
                    pa.array([[order.astype(np.int16).tobytes() for order in orders]], pa.list_(pa.binary()))],
                    names=["keys", "labels", "points", "orders"])

    kept = rows.select(key, label, vector)
    kinds = [kept.schema[name].dataType.simpleString() for name in (key, label)]
    kept.mapInArrow(build, f"keys array<{kinds[0]}>, labels array<{kinds[1]}>, points array<binary>, "
                    "orders array<binary>").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def read_tree(packed: bytes, width: int) -> BoxTree:
    points = np.frombuffer(packed, np.int32).reshape(-1, width).astype(np.int64)
    return build_tree(points, leaf_depth(len(points), LEAF))


def add_up(blocks: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts next to each entry, over all blocks."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, packed in enumerate(trees):
                    _, more, number = assign(read_tree(packed.as_py(), codebooks.shape[2]), codebooks[part])
                    sums[part] += more
                    counts[part] += number
        values = np.concatenate([sums.ravel(), counts.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    found = blocks.select("points").mapInArrow(gather, "at long, value long").groupBy("at").agg(F.sum("value").alias("value"))
    values = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
    for at, value in found.collect():  # as many rows as the codebooks have numbers
        values[at] = value
    return values[:codebooks.size].reshape(codebooks.shape), values[codebooks.size:].reshape(codebooks.shape[:2])


def encode_blocks(blocks: DataFrame, codebooks: np.ndarray, key: str, label: str, kinds: list) -> DataFrame:
    """``key``, ``label``, the code and the squared error of every vector."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                keys, labels = (batch.column(i)[at].values for i in (0, 1))
                codes, errors = np.zeros((len(keys), len(codebooks)), np.uint8), np.zeros(len(keys), np.int64)
                for part, (packed, order) in enumerate(zip(batch.column(2)[at].as_py(), batch.column(3)[at].as_py())):
                    tree, order = read_tree(packed, codebooks.shape[2]), np.frombuffer(order, np.int16)
                    nearest, _, _ = assign(tree, codebooks[part])
                    codes[order, part] = nearest
                    errors[order] += ((tree.points - codebooks[part][nearest]) ** 2).sum(axis=1)
                digits, width = codes.tobytes().hex(), 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [keys, labels, pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()),
                     pa.array(errors)], names=[key, label, "code", "error"])

    return blocks.mapInArrow(encode, StructType([
        StructField(key, kinds[0]), StructField(label, kinds[1]), StructField("code", StringType()), StructField("error", LongType())]))


def encode_vectors(rows: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Product codes of all whole vectors, and the codebooks (parts x entries x components).

    Returns ``key``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance between the
    vector's integers and its code's.  Vectors that are null or hold a null or non-finite component are left out;
    repeated rows and null keys stay.  The codebooks start from the vectors with the smallest keys, nulls
    last, and are smaller if there are fewer vectors.  At most 256 entries.  All vectors must have one length.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kept = whole_vectors(rows.select(key, label, vector), vector)
    first = [r[0] for r in kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()]
    codebooks = as_integers(np.array(first, np.float64).reshape(len(first), -1), parts).transpose(1, 0, 2) if first \
        else np.zeros((parts, 0, 0), np.int64)
    kinds = [kept.schema[name].dataType for name in (key, label)]
    if not first:
        return spark.createDataFrame([], StructType([StructField(key, kinds[0]), StructField(label, kinds[1]),
                                                     StructField("code", StringType()), StructField("error", LongType())])), codebooks
    blocks = store_trees(kept, key, label, vector, parts, new_run_dir(spark, "vector_trees"))
    for _ in range(rounds):
        sums, counts = add_up(blocks, codebooks)
        codebooks = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebooks)
    return encode_blocks(blocks, codebooks, key, label, kinds), codebooks


def with_label_error(coded: DataFrame, key: str = "vec_id", label: str = "label") -> DataFrame:
    """Add ``label_error``, the error of all rows of the same label, nulls together.

    Each label's sum is repeated under 32 salts, so that the rows of a frequent label are spread over tasks.
    """
    salted = coded.withColumn("salt", F.pmod(F.xxhash64(key, "code"), F.lit(SALTS)).cast("int"))
    sums = (coded.groupBy(F.col(label).alias("other")).agg(F.sum("error").alias("label_error"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return salted.join(sums, (F.col("salt") == F.col("with")) & F.col(label).eqNullSafe(F.col("other"))).drop(
        "salt", "with", "other")


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code of every embedding: vec_id, code, error, label_error and a hash of the codebooks it refers to."""
    coded, codebooks = encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
