"""Jobs that import CSV exports into current-row tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.session import new_run_dir
from seatwise.sources.csv_tables import read_csv_table
from seatwise.sources.tables import current_rows


def import_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Write the current row of every id in a CSV export of ``table`` and return the written table.

    Records that do not fit the declared types go to a quarantine folder beside it.
    """
    rows, misfits = read_csv_table(spark, csv_path, table)
    out = new_run_dir(spark, f"import_{table}")
    misfits.write.parquet(f"{out}/quarantine")
    current_rows(rows).write.parquet(f"{out}/{table}")
    return spark.read.parquet(f"{out}/{table}")
