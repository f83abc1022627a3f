"""Reading the stored tables.

``TableSet`` points at a folder holding one Parquet table per name
(``students.parquet``, ``internships.parquet``, ...).  Each table is read with
its declared schema.  Entity tables are exports that may hold several rows per
id; ``current()`` keeps the row with the latest ``updated_at``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.session import bound_tasks, ensure_utc
from seatwise.sources import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a run needs."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names as stored in the Parquet footers (no data is read)."""
    return spark.read.parquet(path).columns


def check_required(spark: SparkSession, path: str, table: str) -> list[str]:
    """Return the required columns of ``table`` that the file at ``path`` lacks."""
    present = set(stored_columns(spark, path))
    return [c for c in schemas.REQUIRED_COLUMNS.get(table, ()) if c not in present]


def read_table(spark: SparkSession, path: str, table: str, *, require: bool = False) -> DataFrame:
    """Read ``table`` from ``path`` with its declared schema.

    With ``require=True`` the read fails when a required column is missing from
    the stored file, instead of silently returning nulls for it.
    """
    if require:
        missing = check_required(spark, path, table)
        if missing:
            raise MissingColumnsError(f"{table} at {path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(path)


def current_rows(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``version``.

    Exact copies collapse to one row.  Rows that tie on the version are ordered
    by the remaining columns so the pick is deterministic.  Catalyst plans the
    ``row_number() = 1`` filter as a window group limit, which keeps only one
    candidate per key on each side of the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def key_values(df: DataFrame, key: str = "id") -> DataFrame:
    """The distinct non-null values of ``key`` as a one-column frame."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


class TableSet:
    """The stored tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        bound_tasks(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def raw(self, name: str, *, require: bool = False) -> DataFrame:
        return read_table(self.spark, self.path(name), name, require=require)

    @cached_property
    def students(self) -> DataFrame:
        """Current applicant rows, one per id."""
        return current_rows(self.raw("students"))

    @cached_property
    def internships(self) -> DataFrame:
        """Current position rows, one per id."""
        return current_rows(self.raw("internships"))

    def pin_current(self, folder: str) -> None:
        """Write the current applicant and position rows under ``folder`` and read them from there.

        Choosing the current row of each id is a shuffle over whole rows.  A job
        that uses the current tables many times pays it once this way, and its
        later scans read only the columns they need from the written Parquet.
        """
        for name, rows in (("students", self.students), ("internships", self.internships)):
            rows.write.parquet(f"{folder}/{name}")
        self.__dict__["students"] = self.spark.read.parquet(f"{folder}/students")
        self.__dict__["internships"] = self.spark.read.parquet(f"{folder}/internships")

    @cached_property
    def student_keys(self) -> DataFrame:
        """``id`` of every current applicant, read from the id column alone.

        The set of current ids does not depend on which row of an id is
        current, so semi- and anti-joins on ids use this instead of
        ``students``, whose row choice needs every column.
        """
        return key_values(self.raw("students"))

    @cached_property
    def internship_keys(self) -> DataFrame:
        """``id`` of every current position, read from the id column alone."""
        return key_values(self.raw("internships"))

    @cached_property
    def applications(self) -> DataFrame:
        return self.raw("applications")

    @cached_property
    def placements(self) -> DataFrame:
        return self.raw("placements")

    @cached_property
    def student_edits(self) -> DataFrame:
        return self.raw("student_edits")

    @cached_property
    def profile_vectors(self) -> DataFrame:
        return self.raw("profile_vectors")

    @cached_property
    def run_metrics(self) -> DataFrame:
        return self.raw("run_metrics")

    @cached_property
    def quota_rules(self) -> DataFrame:
        return self.raw("quota_rules")

    @cached_property
    def applied_pairs(self) -> DataFrame:
        """Distinct applied-to (student_id, internship_id) whose both ends exist."""
        return applied_pairs(self.applications, self.student_keys, self.internship_keys)


def applied_pairs(applications: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    """Distinct (student_id, internship_id) pairs of the feed with both ends known.

    The distinct runs first, so redelivered rows and repeat applications are
    folded map-side before any join.  The key semi-joins are planned by Spark:
    broadcast when the id list is under the broadcast threshold, otherwise a
    sort-merge join whose hot keys adaptive execution splits.
    """
    pairs = applications.select("student_id", "internship_id").distinct()
    return (
        pairs.join(students.select(F.col("id").alias("student_id")), "student_id", "left_semi")
        .join(internships.select(F.col("id").alias("internship_id")), "internship_id", "left_semi")
        .select("student_id", "internship_id")
    )
