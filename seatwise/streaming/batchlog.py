"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

Each micro-batch writes its output to a folder named after its batch id.  A
batch that is replayed after a failure rewrites only its own folder, and
readers of "everything before batch N" never see a half-written replay of N,
so restarting from the stream checkpoint never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """Parquet output partitioned by micro-batch id under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        # overwrite touches only this batch's folder: a replay of the same batch
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """All logged rows (with ``batch``), or only those of batches before ``before``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.root)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], full)
        return df if before is None else df.where(F.col("batch") < F.lit(before))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop; resumable from ``checkpoint``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or query.id} failed") from None
