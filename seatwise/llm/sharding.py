"""Rendezvous hashing: records keep their shard when the number of shards changes.

Every record draws one pseudo-random cost per shard from its key and takes the
cheapest shard.  A new shard only wins the records for which it is cheapest, so
it takes about its fair share from the others and nothing moves between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.running import running_total

SHARDS = 16
ROWS_AT_ONCE = 1 << 14  # rows of a file that are numbered together


def rendezvous(key: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Shard number (0-based) of a record.

    A shard's share of the records is proportional to its weight.  Changing one
    weight moves records only to or from that shard.
    """
    costs = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) * F.lit(2.0 ** -53)
        costs.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*costs))["shard"]


def assign_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless 0-based position within the shard, to every record.

    Records with equal keys, null included, share a shard.  Repeated rows each
    get a slot of their own.  An empty input gives an empty result.  Existing
    columns named ``shard`` or ``slot`` are replaced.
    """
    one = "slot__one"
    placed = docs.drop("shard", "slot").withColumn("shard", rendezvous([key], weights)).withColumn(one, F.lit(1))
    return running_total(placed, "shard", one, [key], "slot").select(*docs.drop("shard", "slot").columns, "shard", "slot")


def assign_shards_in_order(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Like ``assign_shards``, but slots follow the order of the rows in the files that ``docs`` is read from.

    Files count in the order in which Spark numbers them when it writes a table.
    """
    one, path, row = "slot__one", "slot__path", "slot__row"
    read = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row))
    placed = read.drop("shard", "slot").withColumn("shard", rendezvous([key], weights)).withColumn(one, F.lit(1))
    # Numbers in file names have five digits or more, so longer names come later.
    part = F.struct(F.length(path), F.col(path), F.floor(F.col(row) / ROWS_AT_ONCE))
    return (running_total(placed, "shard", one, [row], "slot", part)
            .select(*docs.drop("shard", "slot").columns, "shard", "slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Put every document into one of 16 equal shards by its id.

    doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law (``key``),
    shard, slot and grown_shard: the shard under 17 shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(slim).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        rendezvous(["doc_id"], (1.0,) * (SHARDS + 1)).alias("grown_shard"))
