"""Applying change feeds of applicants, positions and placements: inserts, partial updates and deletes.

Changes are applied per applicant id in (changed_at, change_id) order, so a
change that arrives late still takes its proper place.  Whether a change is
accepted depends only on the nearest earlier insert or delete of the same id,
which one ordered window per id gives; the final field values are then
``max_by`` aggregates over the accepted changes, one per field.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.frames import side_by_side
from seatwise.operators.allocation import materialize
from seatwise.operators.lookup import number_rows
from seatwise.sources import schemas

# Fields a change can supply.
EDITABLE = ("name", "email", "gpa", "skills", "category", "location", "past_internships")
STUDENT_COLUMNS = [f.name for f in schemas.STUDENTS.fields]
FIXED = [c for c in STUDENT_COLUMNS if c not in EDITABLE and c not in ("id", "created_at", "updated_at")]


@dataclass(frozen=True)
class Feed:
    """A change feed: the column that names a record, the record's columns, those that a change can supply, and
    the values that an insert gives to columns it does not supply (others become null)."""

    key: str
    schema: T.StructType
    editable: tuple[str, ...]
    defaults: dict = field(default_factory=dict)

    @property
    def fixed(self) -> list[str]:
        return [c for c in self.schema.names if c not in (*self.editable, "id", "created_at", "updated_at")]

    def default(self, column: str) -> Column:
        return F.lit(self.defaults.get(column)).cast(self.schema[column].dataType)


STUDENT_FEED = Feed("student_id", schemas.STUDENTS, EDITABLE)
INTERNSHIP_FEED = Feed("internship_id", schemas.INTERNSHIPS,
                       ("company", "title", "skills_required", "capacity", "location", "reserved_for", "stipend", "is_active"),
                       {"reserved_for": "none", "duration_months": 3, "stipend": 0.0, "is_active": True})


def _epoch() -> Column:
    """An order key before every change, for the starting snapshot row."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def distinct_changes(edits: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical)."""
    return edits.dropDuplicates(["change_id"])


def assign_new_ids(changes: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Give inserts with a null id fresh ids above every id in ``used_ids`` (column ``id``).

    New ids follow (changed_at, change_id) order, numbered without a
    single-task window.
    """
    spark = changes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = used_ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    blank = changes.where((F.col("op") == "insert") & F.col("student_id").isNull())
    numbered = number_rows(blank.select("change_id", "changed_at"), ["changed_at", "change_id"], parts)
    fresh = side_by_side(numbered, top).select("change_id", (F.col("_top") + F.col("position")).alias("_new_id"))
    return (changes.join(fresh, "change_id", "left")
            .withColumn("student_id", F.coalesce(F.col("student_id"), F.col("_new_id"))).drop("_new_id"))


def _contains(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))


def decide(base: DataFrame, changes: DataFrame, feed: Feed = STUDENT_FEED) -> DataFrame:
    """All events per id (the snapshot row as op 'base', then the changes) with ``accepted`` and ``reason``.

    A change with ``in_use`` set may not delete its record.
    """
    b = base.select(F.col("id").alias(feed.key), F.lit(-1).cast("long").alias("change_id"),
                    F.lit("base").alias("op"), F.lit(None).cast("array<string>").alias("set_fields"),
                    *feed.editable, *feed.fixed, "created_at",
                    F.col("updated_at").alias("changed_at"), F.lit(True).alias("_is_base"), F.lit(False).alias("in_use"))
    in_use = F.col("in_use") if "in_use" in changes.columns else F.lit(False).alias("in_use")
    c = changes.select(feed.key, "change_id", "op", "set_fields", *feed.editable,
                       *[feed.default(c).alias(c) for c in feed.fixed],
                       F.lit(None).cast("timestamp").alias("created_at"), "changed_at",
                       F.lit(False).alias("_is_base"), in_use)
    events = b.unionByName(c).where(F.col(feed.key).isNotNull())
    ts = F.when(F.col("_is_base"), _epoch()).otherwise(F.col("changed_at"))
    events = events.withColumn("_ord", F.struct(ts.alias("t"), F.col("change_id").alias("c")))
    w = Window.partitionBy(feed.key).orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    marker = F.when(F.col("op").isin("base", "insert") | ((F.col("op") == "delete") & ~F.col("in_use")), F.col("op"))
    # existence flips only at inserts and deletes; a rejected one leaves it unchanged either way
    before = F.last(marker, ignorenulls=True).over(w)
    present = F.coalesce(before.isin("base", "insert"), F.lit(False))
    accepted = (F.when(F.col("op") == "base", True)
                .when(F.col("op") == "insert", ~present)
                .when(F.col("op") == "update", present)
                .when(F.col("op") == "delete", present & ~F.col("in_use"))
                .otherwise(False))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(F.col("op") == "insert", "id_exists")
              .when((F.col("op") == "delete") & present, "in_use")
              .when(F.col("op").isin("update", "delete"), "unknown_id")
              .otherwise("unknown_op"))
    return events.withColumn("accepted", accepted).withColumn("reason", reason)


def snapshot(decided: DataFrame, feed: Feed = STUDENT_FEED) -> DataFrame:
    """The final rows from decided events: one row per live id."""
    ok = decided.where("accepted")
    start = F.when(F.col("op").isin("base", "insert"), F.col("_ord"))
    per_id = Window.partitionBy(feed.key)
    ok = ok.withColumn("_start", F.max(start).over(per_id))
    live = ok.where(F.col("_ord") >= F.col("_start"))
    creating = F.col("op").isin("base", "insert")
    aggs = []
    for f in feed.editable:
        contrib = creating | ((F.col("op") == "update") & _contains(f))
        value = F.when((F.col("op") == "insert") & ~_contains(f), feed.default(f)).otherwise(F.col(f))
        aggs.append(F.max_by(F.when(contrib, F.struct(value.alias("v"))), F.when(contrib, F.col("_ord")))["v"]
                    .alias(f))
    for f in feed.fixed:
        aggs.append(F.max_by(F.col(f), F.when(creating, F.col("_ord"))).alias(f))
    created = F.when(F.col("op") == "base", F.col("created_at")).otherwise(F.col("changed_at"))
    aggs.append(F.max_by(created, F.when(creating, F.col("_ord"))).alias("created_at"))
    aggs.append(F.max_by(F.col("changed_at"), F.col("_ord")).alias("updated_at"))
    aggs.append(F.max_by(F.col("op"), F.col("_ord")).alias("_last_op"))
    out = live.groupBy(F.col(feed.key).alias("id")).agg(*aggs)
    return out.where(F.col("_last_op") != "delete").select(*feed.schema.names)


def merge(base: DataFrame, edits: DataFrame, feed: Feed = STUDENT_FEED,
          in_use: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new snapshot, rejected changes with reason) after applying every change of ``edits``.

    Records whose id is in ``in_use`` (column ``id``) cannot be deleted.  Only records that a change
    names are put in order; all others are passed on as they are.
    """
    changes = distinct_changes(edits)
    if feed is STUDENT_FEED:
        used = base.select("id").unionByName(changes.select(F.col("student_id").alias("id")))
        changes = assign_new_ids(changes, used)
    if in_use is not None:
        held = in_use.select(F.col("id").alias(feed.key), F.lit(True).alias("in_use")).distinct()
        changes = changes.join(held, feed.key, "left").withColumn("in_use", F.coalesce("in_use", F.lit(False)))
    changes = materialize(changes)
    named = changes.select(F.col(feed.key).alias("id")).distinct()
    decided = materialize(decide(base.join(named, "id", "left_semi"), changes, feed))
    rejected = decided.where(~F.col("accepted")).select("change_id", feed.key, "op", "changed_at", "reason")
    untouched = base.join(named, "id", "left_anti").select(*feed.schema.names)
    return snapshot(decided, feed).unionByName(untouched), rejected


def settle_placements(placements: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(placements that still stand, rejected changes with reason) after all status changes and deletions.

    The latest status before a placement's first deletion would count, but a deleted placement is gone for good.
    So the latest status alone decides those that are left, and no change has to be put in order.
    """
    order = F.struct("changed_at", "change_id")
    changes = distinct_changes(edits).withColumn("order", order)
    ends = changes.where("op = 'delete'").groupBy("placement_id").agg(F.min("order").alias("end"))
    latest = (changes.where("op = 'update'").groupBy("placement_id")
              .agg(F.max_by(F.struct("status"), "order").alias("latest")))
    kept = (placements.join(ends.select(F.col("placement_id").alias("id")), "id", "left_anti")
            .join(latest.withColumnRenamed("placement_id", "id"), "id", "left")
            .withColumn("status", F.when(F.col("latest").isNull(), F.col("status")).otherwise(F.col("latest.status"))))
    known = placements.select(F.col("id").alias("placement_id"), F.lit(True).alias("known")).distinct()
    judged = changes.join(known, "placement_id", "left").join(ends, "placement_id", "left").withColumn(
        "reason", F.when(F.coalesce(~F.col("op").isin("update", "delete"), F.lit(True)), "unknown_op")
        .when(F.col("known").isNull(), "unknown_id").when(F.col("order") > F.col("end"), "deleted"))
    rejected = judged.where("reason IS NOT NULL").select("change_id", "placement_id", "op", "changed_at", "reason")
    return kept.select(*placements.columns), rejected


def patch(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Final values of existing ids touched by updates; each field from the last update naming it."""
    ups = distinct_changes(edits).where(F.col("op") == "update").join(
        base.select(F.col("id").alias("student_id")), "student_id", "left_semi")
    ordk = F.struct("changed_at", "change_id")
    aggs = [F.max_by(F.when(_contains(f), F.struct(F.col(f).alias("v"))), F.when(_contains(f), ordk)).alias(f"_{f}")
            for f in EDITABLE]
    changed = ups.groupBy(F.col("student_id").alias("id")).agg(*aggs, F.max_by("changed_at", ordk).alias("updated_at"))
    joined = changed.join(base.select("id", *EDITABLE), "id")
    return joined.select("id", *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f)
                                 for f in EDITABLE], "updated_at")


def delete_requests(base: DataFrame, edits: DataFrame, placements: DataFrame) -> DataFrame:
    req = (edits.where((F.col("op") == "delete") & F.col("student_id").isNotNull())
           .select("student_id").distinct())
    existing = base.select(F.col("id").alias("student_id"), F.lit(True).alias("existed"))
    referenced = placements.select("student_id").distinct().withColumn("referenced", F.lit(True))
    out = req.join(existing, "student_id", "left").join(referenced, "student_id", "left")
    existed = F.coalesce(F.col("existed"), F.lit(False))
    ref = F.coalesce(F.col("referenced"), F.lit(False))
    return out.select("student_id", existed.alias("existed"), ref.alias("referenced"), (existed & ~ref).alias("deleted"))


def append(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Decide every insert: accepted, or rejected for a duplicate id (checked first) or email.

    Inserts are accepted in rounds.  One that comes first among the undecided
    inserts of both its id and its email is accepted, and every other undecided insert of
    that id or email is out at once, so any number of inserts for one email take one
    round.  The earliest undecided insert is always accepted, so the rounds end.  Reasons
    follow from the accepted inserts that came before.
    """
    inserts = distinct_changes(edits).where(F.col("op") == "insert").withColumn(
        "_was_null", F.col("student_id").isNull())
    used_all = base.select("id").unionByName(inserts.select(F.col("student_id").alias("id")))
    inserts = materialize(assign_new_ids(inserts, used_all).select(
        "change_id", F.col("student_id").alias("id"), "email", "_was_null",
        F.struct("changed_at", "change_id").alias("_ord")))
    stored_ids = base.select("id").distinct()

    def without(rows: DataFrame, taken: DataFrame) -> DataFrame:
        return (rows.join(taken.select("id"), "id", "left_anti")
                .join(taken.select("email").distinct(), "email", "left_anti"))

    pending = materialize(without(inserts, base))
    accepted = pending.limit(0).select("id", "_ord")
    while not pending.isEmpty():
        first_id = pending.groupBy("id").agg(F.min("_ord").alias("_first_id"))
        first_mail = pending.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("_ord").alias("_first_mail"))
        now = materialize(pending.join(first_id, "id").join(first_mail, "email", "left").where(
            (F.col("_ord") == F.col("_first_id")) & (F.col("email").isNull() | (F.col("_ord") == F.col("_first_mail"))))
            .select("id", "email", "_ord"))
        accepted = accepted.unionByName(now.select("id", "_ord"))
        pending = materialize(without(pending, now))
    holders = stored_ids.withColumn("_held", F.lit(None).cast(accepted.schema["_ord"].dataType)).unionByName(
        accepted.withColumnRenamed("_ord", "_held")).withColumn("_known", F.lit(True))
    took = F.coalesce(F.col("_held") == F.col("_ord"), F.lit(False))
    id_used = F.col("_known").isNotNull() & (F.col("_held").isNull() | (F.col("_held") < F.col("_ord")))
    reason = F.when(took, F.lit(None)).when(id_used, "duplicate_id").otherwise("duplicate_email")
    return inserts.join(holders, "id", "left").select(
        "change_id", F.when(took | ~F.col("_was_null"), F.col("id")).alias("id"), took.alias("accepted"),
        reason.alias("reason"))
