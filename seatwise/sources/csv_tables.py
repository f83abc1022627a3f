"""Reading students and internships from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.session import ensure_utc
from seatwise.sources import schemas
from seatwise.sources.tables import MissingColumnsError

# Field texts that stand for a missing value, besides the empty field.
MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")

DIALECT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}


def read_csv_table(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows with the types of ``table``, records that do not fit them) of the CSV file or folder at ``path``.

    Columns are found by their header names; optional ones may be absent.  Text is kept exactly,
    line breaks included, so one file is read by one task: split large exports into several files.
    """
    ensure_utc(spark)
    reader = spark.read.options(**DIALECT, multiLine=True, columnPruning=False)
    stored = reader.csv(path).columns
    missing = [c for c in schemas.REQUIRED_COLUMNS.get(table, ()) if c not in stored]
    if missing:
        raise MissingColumnsError(f"{table} at {path} lacks required columns: {', '.join(missing)}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*stored, "_corrupt_record"]])
    raw = reader.schema(texts).csv(path)
    fields, misfit = [], F.col("_corrupt_record").isNotNull()
    for field in schemas.SCHEMAS[table].fields:
        if field.name not in stored:
            fields.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        given = F.when(~text.isin("", *MISSING), text)
        fields.append(given.try_cast(field.dataType).alias(field.name))
        misfit = misfit | (given.isNotNull() & given.try_cast(field.dataType).isNull())
    return raw.where(~misfit).select(*fields), raw.where(misfit)
