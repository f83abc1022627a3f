"""Match hashed keys across all documents, packed by key range so that billions of keys shuffle as few rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PACK_SCHEMA = "bucket int, keys binary, ids binary"


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal keys to: two per shuffle partition, so their size follows the session's partition size."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def first_holders(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry, the smallest id that comes with the same key."""
    order = np.lexsort((ids, keys))
    ordered = keys[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)]
    holder = np.empty_like(ids)
    holder[order] = ids[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(keys) else ids
    return holder


def pack(where: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row per bucket number in ``where``, holding the keys and document ids that go there.

    Ids are kept as differences: neighbours are mostly equal, so they compress to almost nothing.
    """
    order = np.argsort(where, kind="stable")
    keys, ids, where = keys[order], ids[order], where[order].astype(np.int32)
    cuts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1], [True]])) if len(where) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(where[cuts[:-1]], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([np.diff(ids[a:b], prepend=0).tobytes() for a, b in spans], pa.binary())], names=["bucket", "keys", "ids"])


def unpack(table: pa.Table, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Keys and ids of all rows of a packed table."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), kind)
    ids = [np.cumsum(np.frombuffer(part, np.int64)) for part in table.column("ids").to_pylist()]
    return keys, np.concatenate([*ids, np.zeros(0, np.int64)])
