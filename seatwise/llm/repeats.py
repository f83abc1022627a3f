"""Remove passages that an earlier document already holds, by fixed-block anchors.

Reference blocks of six words are laid end to end over every document, and
every document probes the blocks of all others with each of its own six-word windows.
A repeat of 50 words contains at least seven whole reference blocks in a row.
Of any seven in a row, both sides choose the one with the smallest hash, so only
chosen blocks are indexed and only chosen windows probe.  Hits are extended to
the maximal exact repeats of at least 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.packs import PACK_SCHEMA, bucket_count, first_holders, pack, unpack
from seatwise.llm.words import NO_ID, Words, mix, slices, split_words, windows
from seatwise.session import new_run_dir, ship_package

WINDOW = 50
BLOCK = 6
RUN = 7  # blocks in a row; RUN * BLOCK + BLOCK - 1 must not exceed the window


def chosen_anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of each six-word window that probes, and whether it is an indexed reference block."""
    n = len(hashes)
    starts, found = windows(hashes, first, BLOCK)
    value = np.full(n + RUN * BLOCK, np.iinfo(np.uint64).max, np.uint64)
    value[starts] = found
    full = windows_fit(first, n, RUN * BLOCK)
    least = value[:n].copy()
    for k in range(1, RUN):
        np.minimum(least, value[k * BLOCK:n + k * BLOCK], out=least)
    chosen = np.zeros(n + RUN * BLOCK, bool)
    for k in range(RUN):
        chosen[k * BLOCK:n + k * BLOCK] |= full & (value[k * BLOCK:n + k * BLOCK] == least)
    at = np.flatnonzero(chosen[:n])
    place = at - np.repeat(first[:-1], np.diff(first))[at]
    return at, value[at], place % BLOCK == 0


def windows_fit(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Whether ``size`` words from each word on stay in its text."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(n) >= size


def near_hits(words: Words, hits: np.ndarray) -> np.ndarray:
    """Which words begin a 50-word window that contains one of the hit anchors (start positions)."""
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, np.maximum(hits + BLOCK - WINDOW, 0), 1)
    np.add.at(edges, hits + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def joined_text(words: Words, removed: np.ndarray) -> pa.Array:
    """The words of each text that are not removed, joined by one blank."""
    data, kept = words.data.copy(), np.flatnonzero(~removed)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.stops[kept]] -= 1
    stay = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    rows = words.rows[kept]
    gaps = words.stops[kept[:-1][rows[1:] == rows[:-1]]]  # a blank follows every word but a text's last
    data[gaps], stay[gaps] = 32, True
    offsets = np.concatenate([[0], np.cumsum(stay)])[words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stay])).cast(pa.string())


def pairs_by_document(table: pa.Table, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every packed key combined with its document, and what to combine the keys of the documents ``ids`` with."""
    keys, owners = unpack(table)
    salt = mix(ids.astype(np.uint64) + np.uint64(1))
    return np.unique(keys ^ mix(owners.astype(np.uint64) + np.uint64(1))), salt


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word covered by a 50-word window that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id (whole numbers) and text.  Returns one row per input row: doc_id,
    n_words, n_removed and text: the words left, joined by one blank.  Windows are judged
    on the input, so the order of removal does not matter.  Null and empty texts have no words.
    Rows that repeat a doc_id count as one document and do not remove each other.  Rows without
    a doc_id count as one document too, the last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    buckets = bucket_count(spark)
    codes = np.uint64(buckets << 31)  # an anchor's code: its bucket and 31 more bits

    def home(ids: np.ndarray) -> np.ndarray:
        """Bucket of a document's own row."""
        return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            at, found, indexed = chosen_anchors(words.hashes(), words.first)
            code, ids = found % codes, batch.column("doc_id").to_numpy()[words.rows[at]]
            order = np.lexsort((ids, code))
            code, ids, indexed = code[order], ids[order], indexed[order]
            fresh = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[:len(code)])
            if not len(fresh):
                continue
            last = np.append(fresh[1:], len(code)) - 1
            # Anchors that several documents of this batch hold are hits already; one of them stands for all elsewhere.
            hit = np.repeat(ids[fresh] != ids[last], last - fresh + 1)
            yield pack(-1 - home(ids[hit]), code[hit], ids[hit])
            short = (code[fresh] // np.uint64(buckets) * np.uint64(2) + np.logical_or.reduceat(indexed, fresh)).astype(np.uint32)
            by_id = np.argsort(ids[fresh], kind="stable")
            yield pack((code[fresh] % np.uint64(buckets))[by_id], short[by_id], ids[fresh][by_id])

    def answer(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            return table.set_column(0, "bucket", pa.array(np.full(len(table), -1 - bucket, np.int32)))
        short, ids = unpack(table, np.uint32)
        order = np.argsort(short)
        short, ids = short[order], ids[order]
        code = short >> np.uint32(1)
        fresh = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        size = np.diff(np.append(fresh, len(code)))
        hit = np.repeat((np.minimum.reduceat(ids, fresh) != np.maximum.reduceat(ids, fresh))
                        & np.bitwise_or.reduceat(short & np.uint32(1), fresh).astype(bool), size)
        full = code[hit].astype(np.uint64) * np.uint64(buckets) + np.uint64(bucket)
        return pa.Table.from_batches([pack(home(ids[hit]), full, ids[hit])])

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        """Windows around hits: those that a smaller document of this group holds are answered, the rest go on."""
        out = [pack(*[np.zeros(0, np.int64)] * 3)]
        known, salt = pairs_by_document(hits, texts.column("doc_id").to_numpy())
        at_row = 0
        for batch in slices(iter(texts.to_batches()) if len(known) else iter(()), "text"):
            words, ids = split_words(batch.column("text")), batch.column("doc_id").to_numpy()
            hashes, rows = words.hashes(), words.rows
            at, found, _ = chosen_anchors(hashes, words.first)
            own = salt[at_row:at_row + len(ids)]
            at_row += len(ids)
            near = near_hits(words, at[np.isin((found % codes) ^ own[rows[at]], known)])
            starts, keys = windows(hashes, words.first, WINDOW)
            keep = near[starts]
            keys, holders = keys[keep], ids[rows[starts[keep]]]
            first = first_holders(keys, holders)
            later = first != holders
            out.append(pack(-1 - home(holders[later]), keys[later], holders[later]))
            out.append(pack((keys[~later] % np.uint64(buckets)).astype(np.int64), keys[~later], holders[~later]))
        return pa.Table.from_batches([b.cast(out[0].schema) for b in out])

    def judge(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            return table.set_column(0, "bucket", pa.array(np.full(len(table), -1 - bucket, np.int32)))
        keys, ids = unpack(table)
        later = first_holders(keys, ids) != ids
        return pa.Table.from_batches([pack(home(ids[later]), keys[later], ids[later])])

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        known, salt = pairs_by_document(repeated, texts.column("doc_id").to_numpy())
        out, at_row = [], 0
        for batch in slices(iter(texts.to_batches()), "text"):
            words = split_words(batch.column("text"))
            own = salt[at_row:at_row + batch.num_rows]
            at_row += batch.num_rows
            edges = np.zeros(len(words.starts) + 1, np.int64)
            if len(known):
                starts, keys = windows(words.hashes(), words.first, WINDOW)
                bad = starts[np.isin(keys ^ own[words.rows[starts]], known)]
                np.add.at(edges, bad, 1)
                np.add.at(edges, bad + WINDOW, -1)
            removed = np.cumsum(edges[:-1]) > 0
            gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(gone), joined_text(words, removed)], schema=result))
        return pa.Table.from_batches(out, schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    folder = new_run_dir(spark, "repeats")
    docs_home = docs.mapInArrow(
        lambda batches: (b.append_column("bucket", pa.array(home(b.column("doc_id").to_numpy()).astype(np.int32)))
                         for b in batches), "doc_id long, text string, bucket int")
    hits = docs.mapInArrow(probe, PACK_SCHEMA).groupBy("bucket").applyInArrow(answer, PACK_SCHEMA)
    spread = docs_home.groupBy("bucket").cogroup(hits.groupBy("bucket")).applyInArrow(extend, PACK_SCHEMA)
    spread.groupBy("bucket").applyInArrow(judge, PACK_SCHEMA).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    return (docs_home.groupBy("bucket").cogroup(repeated.groupBy("bucket"))
            .applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def passage_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones.

    doc_id, n_words, n_removed and kept_sha256, a checksum of the words left.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
