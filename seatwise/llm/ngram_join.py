"""Jaccard join of documents on word shingles by parity sketches.

A document's shingles are XOR-hashed into a bit sketch: each flips one bit.  Two
sketches differ in at most as many bits as the two sets differ in members.
Similar sets of a known size differ in at most k members, so when a sketch is cut
into k + 1 pieces, at least one piece is equal.  Documents of a size band that share a
piece are candidates.  Whole sketches then rule out most pairs, and the shingle sets of
the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.packs import PACK_SCHEMA, bucket_count, first_holders, pack, unpack
from seatwise.llm.quality import repeats
from seatwise.llm.words import NO_ID, mix, slices, split_words, windows
from seatwise.session import new_run_dir, ship_package

BAND = 1.25  # ratio of the largest to the smallest set in a size band
TILE = 256  # documents on either side of a comparison
SKETCH_TILE = 1024  # the same where only sketches are compared
WIDEST = 1 << 14  # bits in the sketch of a very large set


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their hashes, and ``first[i]:first[i+1]`` as those of text i.

    A text with fewer than ``n`` words has one shingle, its whole word sequence; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    starts, found = windows(hashes, words.first, n)
    rows = words.rows[starts]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        at, whole = windows(hashes, words.first, size)
        where = np.searchsorted(at, words.first[short])
        rows, found = np.concatenate([rows, short]), np.concatenate([found, whole[where]])
    order = np.argsort(rows, kind="stable")
    rows, found = rows[order], found[order]
    _, later = repeats(found ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    return found[~later], np.searchsorted(rows[~later], np.arange(len(counts) + 1))


def size_band(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(np.int64)


def piece_keys(found: np.ndarray, first: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch pieces of every set, and the set that each belongs to.

    A set's sketch is cut for its own size band, and again for each lower band that a
    smaller partner can be in.  A band has one piece more than its partners can
    differ in, and some spare ones.  A piece that holds hardly any members would match by
    chance.  Equal pieces hold equally many, so a set leaves out its sparse
    pieces as long as they are no more than the spare ones.
    """
    sizes = np.diff(first)
    band, lowest = size_band(sizes), size_band(-(-share * sizes // 100))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for down in range(int((band - lowest).max(initial=0)) + 1):
        takes = (band - down >= lowest) & (sizes > 0)
        number = np.maximum(band - down, 0)
        largest = np.ceil(BAND ** (number + 1.0)).astype(np.int64)
        differ = (100 - share) * (largest + largest * 100 // share) // (100 + share)
        spare = np.where(differ > 0, (differ + 1) // 8 + 1, 0)
        pieces = np.where(takes, differ + 1 + spare, 0)
        least = np.where(largest >= 6 * pieces, 3, 1)
        start = np.concatenate([[0], np.cumsum(pieces)])
        inside = takes[owner]
        members, rows = found[inside], owner[inside]
        slot = start[rows] + (members % np.maximum(pieces[rows], 1).astype(np.uint64)).astype(np.int64)
        parity = np.zeros(start[-1], np.uint64)
        np.bitwise_xor.at(parity, slot, mix(members))
        holder = np.repeat(np.arange(len(sizes)), pieces)
        sparse = np.bincount(slot, minlength=start[-1]) < least[holder]
        few = np.bincount(holder[sparse], minlength=len(sizes)) <= spare
        sent = ~(sparse & few[holder])
        place = (np.arange(start[-1]) - start[holder] + (number[holder] << 32)).astype(np.uint64)
        keys.append(mix(parity ^ mix(place + np.uint64(1)))[sent])
        owners.append(holder[sent])
    return np.concatenate(keys), np.concatenate(owners)


def whole_sketches(found: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Parity sketch of every set, with at least one bit for each member up to ``WIDEST`` bits."""
    sketches = []
    for a, b in zip(first[:-1], first[1:]):
        width = min(max(64, 1 << int(b - a - 1).bit_length()), WIDEST) if b > a else 64
        odd = np.bincount((mix(found[a:b]) % np.uint64(width)).astype(np.int64), minlength=width) % 2
        sketches.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
    return sketches


def fingerprint(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit number for each whole shingle set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found, dtype=np.uint64)])
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def measure_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, and two fingerprints and the sketch of the whole shingle set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = shingle_sets(batch.column("text"), n)
            prints = [fingerprint(members, first) for members in (found, mix(found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, prints),
                 pa.array(whole_sketches(found, first), pa.binary())],
                names=["doc_id", "n_shingles", "print1", "print2", "sketch"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, print1 long, print2 long, sketch binary")


def candidate_edges(docs: DataFrame, n: int, share: int) -> DataFrame:
    """Link every distinct shingle set to the first one that shares a sketch piece with it.

    Sets go by the first of their fingerprints, so copies of a document are one set and need no links.  Sets that share
    a piece end up in one connected group, with no more edges than pieces.  Of the holders of a piece in one batch, only
    the first is sent on.
    """
    buckets = bucket_count(docs.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = shingle_sets(batch.column("text"), n)
            _, kept = np.unique(fingerprint(found, first), return_index=True)
            keys, owner = piece_keys(found, first, share)
            once = np.isin(owner, kept)
            keys, ids = keys[once], fingerprint(found, first)[owner[once]]
            holder = first_holders(keys, ids)
            own = ids == holder
            # Half a key is enough within a bucket: a chance match only costs a comparison.
            yield pack(keys[own] % np.uint64(buckets), (keys[own] >> np.uint64(32)).astype(np.uint32), ids[own])
            pairs = np.unique(np.column_stack([ids[~own], holder[~own]]), axis=0)
            # Links within the batch travel in negative buckets, which hold nothing else.
            yield pack(-1 - pairs[:, 0] % buckets, pairs[:, 0], pairs[:, 1])

    def meet(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            a, b = unpack(table, np.int64)
        else:
            keys, a = unpack(table, np.uint32)
            b = first_holders(keys, a)
        pairs = np.unique(np.column_stack([a, b])[a != b], axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return docs.mapInArrow(scatter, PACK_SCHEMA).groupBy("bucket").applyInArrow(meet, "a long, b long")


def smallest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest id that each document reaches over the links of a tile."""
    root = ids.copy()
    rows, columns = np.nonzero(linked)
    while True:
        better = root.copy()
        np.minimum.at(better, rows, root[columns])
        if (better == root).all():
            return root
        root = better


def compare_sketches(table: pa.Table, share: int) -> pa.Table:
    """Link the documents of one tile whose sketches do not rule out enough common shingles.

    A wide sketch folds to a narrower one, so all are brought to the narrowest width.
    Returns each linked document with the smallest one that it reaches inside the tile.
    """
    ids, sizes, side = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "side"))
    wide = [np.frombuffer(sketch, np.uint64) for sketch in table.column("sketch").to_pylist()]
    width = min(map(len, wide))
    bits = np.array([np.bitwise_xor.reduce(sketch.reshape(-1, width), axis=0) for sketch in wide])
    linked = np.zeros((len(ids), len(ids)), bool)
    for lo in range(0, len(ids), 128):
        part = slice(lo, lo + 128)
        differ = np.zeros((len(ids[part]), len(ids)), np.int64)
        for column in bits.T:
            differ += np.bitwise_count(column[part, None] ^ column[None])
        linked[part] = (100 + share) * differ <= (100 - share) * (sizes[part, None] + sizes[None])
    if side.any():
        linked &= side[:, None] != side[None]
    root = smallest_reached(ids, linked)
    return pa.table({"a": ids, "b": root}).filter(pa.array(ids != root))


def compare_tile(table: pa.Table, n: int, share: int) -> pa.Table:
    """Compare the documents of one tile exactly.

    Returns each document with the number of documents it links to, copies counted, and the
    smallest document that it reaches inside the tile.
    """
    ids, copies, side = (table.column(c).to_numpy() for c in ("doc_id", "copies", "side"))
    found, first = shingle_sets(table.column("text"), n)
    sizes, rows = np.diff(first), np.repeat(np.arange(len(ids)), np.diff(first))
    _, column, holders = np.unique(found, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    number = (np.cumsum(holders > 1) - 1)[column[shared]]
    rows = rows[shared]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(number, kind="stable")
    number, rows = number[order], rows[order]
    for lo in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, (lo, lo + 4096))
        part = np.zeros((len(ids), 4096), np.float32)
        part[rows[a:b], number[a:b] - lo] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None] - common
    linked = (100 * common >= share * union) & (union > 0)
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None]  # pairs of one block belong to that block's own tile
    return pa.table({"doc_id": ids, "root": smallest_reached(ids, linked), "links": (linked * copies[None]).sum(axis=1).astype(np.int64)})


def group_members(clusters: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """The documents of every cluster that stand for a distinct set: doc_id, cluster, n_shingles and copies.

    The nodes of ``clusters`` are values of ``node``, a column of ``groups``.
    """
    heads = clusters.select(F.col("component").alias("node"), "component").distinct()
    return (clusters.unionByName(heads).select(F.col("node").alias(node), F.col("component").alias("cluster"))
            .join(groups.select(*{node, "doc_id"}, "n_shingles", "copies"), node).select("doc_id", "cluster", "n_shingles", "copies"))


def comparison_tiles(members: DataFrame, share: int, block_size: int) -> DataFrame:
    """Deal the documents of every candidate group (doc_id, cluster, n_shingles, copies) to tiles.

    Only documents whose sizes allow a link need to meet, so a group is cut into size
    classes, and a class into blocks of about ``block_size`` documents.  Each block gets a tile of
    its own and one with every other block of its class and of the next class.
    """
    level = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100.0 / share)) + 1e-9).cast("int")
    members = members.withColumn("level", level)
    counted = (members.groupBy("cluster", "level").agg(F.count("*").alias("size"))
               .select("cluster", "level", F.ceil(F.col("size") / block_size).cast("int").alias("blocks"), "size"))
    near = counted.select("cluster", F.explode(F.array(*[
        F.struct((F.col("level") + move).alias("level"), *[
            F.when(F.lit(at == move), F.col("blocks")).otherwise(0).alias(name)
            for name, at in (("below", 1), ("here", 0), ("above", -1))], F.col("size").alias("size"))
        for move in (-1, 0, 1)])).alias("x")).select("cluster", "x.*")
    grid = (near.groupBy("cluster", "level").agg(*[F.sum(c).alias(c) for c in ("below", "here", "above", "size")])
            .where("here > 0 AND size > 1").drop("size"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("here")).cast("int")

    def tiles(count: str, name) -> Column:
        numbers = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, name)

    def tile(level_a, block_a, level_b, block_b, side):
        return F.struct(F.concat_ws(":", level_a, block_a, level_b, block_b).alias("tile"), side.cast("int").alias("side"))

    level, own = F.col("level"), F.col("block")
    met = F.concat(
        tiles("here", lambda b: tile(level, F.least(own, b), level, F.greatest(own, b), own > b)),
        tiles("above", lambda b: tile(level, own, level + 1, b, F.lit(0))),
        tiles("below", lambda b: tile(level - 1, b, level, own, F.lit(1))))
    return (members.join(grid, ["cluster", "level"]).withColumn("block", block).withColumn("met", F.explode(met))
            .select("doc_id", "copies", "cluster", "met.tile", "met.side"))


def jaccard_groups(docs: DataFrame, n: int = 5, share: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard index of at least ``share`` percent.

    ``docs`` has doc_id (whole numbers that identify a document) and text.
    Shingles are ``n`` words, with A-Z in lower case.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and n_links
    (documents that it links to).  Null, empty and blank texts have no shingles
    and link to nothing.  Equal sets are compared once for all their copies.
    Rows without a doc_id count as one document, the last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    folder = new_run_dir(spark, "jaccard")
    measure_sets(docs, n).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    prints = ["n_shingles", "print1", "print2"]
    groups = (sets.where("n_shingles > 0").groupBy(*prints)
              .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).checkpoint())
    clusters = connected_components(candidate_edges(docs.select("text"), n, share))
    # Common passages chain many unlike documents together; their short sketches part them before any text moves.
    sketched = (comparison_tiles(group_members(clusters, groups, "print1"), share, SKETCH_TILE)
                .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    clusters = connected_components(sketched.groupBy("cluster", "tile").applyInArrow(
        lambda table: compare_sketches(table, share), "a long, b long"))
    tiles = comparison_tiles(group_members(clusters, groups, "doc_id"), share, TILE).join(docs, "doc_id")
    (tiles.groupBy("cluster", "tile").applyInArrow(
        lambda table: compare_tile(table, n, share), "doc_id long, root long, links long")
     .where("links > 0").write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    components = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    placed = (groups.withColumnRenamed("doc_id", "first")
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .join(links.withColumnRenamed("doc_id", "first"), "first", "left"))
    # Many documents can share one set, and all documents without words would share none: those stay out of the join.
    full = sets.where("n_shingles > 0").join(placed, prints).select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    empty = sets.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return full.unionByName(empty).withColumns({c: F.nullif(c, F.lit(NO_ID)) for c in ("doc_id", "component_id")})


def one_per_group(docs: DataFrame, n: int = 5, share: int = 80) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their group of near copies; rows without words all stay."""
    groups = jaccard_groups(docs.select("doc_id", "text"), n, share)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def shingle_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles.

    doc_id, n_shingles, component_id and n_links for every document.
    """
    return jaccard_groups(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), n=3, share=90)
