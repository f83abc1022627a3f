"""Record lookups, filters, searches and pages over the current entity tables.

All of these are joins, filters and per-partition numbering that Spark runs in
parallel; none gathers a table on the driver or in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


REQUEST_KINDS = ("student_id", "email", "internship_id")


def lookup_by_key(requests: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    """Resolve (kind, value) requests to the current record, one output row per request.

    ``student_id`` and ``internship_id`` match on the id; ``email`` matches the
    exact email, and when several applicants share it the lowest id wins.
    Unknown kinds and values that match nothing come back with found = false.
    """
    req = requests.select(F.col("kind").cast("string"), F.col("value").cast("string"))
    as_id = F.expr("try_cast(value as bigint)")
    by_student = (students.select(F.col("id").alias("_sid"), F.col("name").alias("_sname")))
    by_email = (students.where(F.col("email").isNotNull())
                .groupBy(F.col("email").alias("_email"))
                .agg(F.min(F.struct(F.col("id"), F.col("name"))).alias("_first"))
                .select("_email", F.col("_first.id").alias("_eid"), F.col("_first.name").alias("_ename")))
    by_internship = internships.select(F.col("id").alias("_iid"), F.col("title").alias("_ititle"))
    out = (req.withColumn("_num", as_id)
           .join(by_student, (F.col("kind") == "student_id") & (F.col("_num") == F.col("_sid")), "left")
           .join(by_email, (F.col("kind") == "email") & (F.col("value") == F.col("_email")), "left")
           .join(by_internship, (F.col("kind") == "internship_id") & (F.col("_num") == F.col("_iid")), "left"))
    matched = F.coalesce("_sid", "_eid", "_iid")
    return out.select("kind", "value", matched.isNotNull().alias("found"), matched.alias("matched_id"),
                      F.coalesce("_sname", "_ename", "_ititle").alias("name"))


def filter_by_category(students: DataFrame, category: str) -> DataFrame:
    """Students whose category equals ``category`` exactly; null never matches."""
    return students.where(F.col("category") == F.lit(category)).select("id", "name", "email", "category", "gpa")


def filter_by_internship(placements: DataFrame, internship_id: int) -> DataFrame:
    """Stored placements of one internship."""
    return placements.where(F.col("internship_id") == F.lit(internship_id))


def _folded(c: Column) -> Column:
    # upper then lower folds the usual case pairs, including expansions such as 'ß' -> 'ss'
    return F.lower(F.upper(c))


def like_pattern(query: str) -> Column:
    """A contains-pattern for ``query``: '%' and '_' stay wildcards, backslashes are literal."""
    return F.lit("%" + query.replace("\\", "\\\\") + "%")


def text_search(df: DataFrame, query: str, columns: list[str], keep: list[str]) -> DataFrame:
    """Rows where ``query`` occurs in any of ``columns``, ignoring case."""
    pattern = _folded(like_pattern(query))
    hit = None
    for c in columns:
        cond = F.coalesce(F.like(_folded(F.col(c)), pattern), F.lit(False))
        hit = cond if hit is None else hit | cond
    return df.where(hit).select(*keep)


def search_students(students: DataFrame, query: str) -> DataFrame:
    return text_search(students, query, ["name", "email", "skills"], ["id", "name", "email", "skills"])


def search_internships(internships: DataFrame, query: str) -> DataFrame:
    cols = ["company", "title", "skills_required", "location"]
    return text_search(internships, query, cols, ["id"] + cols)


def available_internships(internships: DataFrame) -> DataFrame:
    """Active (or unset) positions with at least one seat; taken seats are not subtracted."""
    active = F.coalesce(F.col("is_active"), F.lit(True))
    return (internships.where(active & (F.col("capacity") > 0))
            .select("id", "company", "title", "capacity", "location", "reserved_for"))


def reserved_eligibility(pairs: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    """Pairs a reserved position may accept: reserved_for is 'none' or equals the category exactly."""
    s = students.select(F.col("id").alias("student_id"), "category")
    i = internships.select(F.col("id").alias("internship_id"),
                           F.coalesce(F.col("reserved_for"), F.lit("none")).alias("reserved_for"))
    joined = pairs.join(s, "student_id").join(i, "internship_id")
    keep = (F.col("reserved_for") == "none") | (F.col("reserved_for") == F.col("category"))
    return joined.where(F.coalesce(keep, F.lit(False))).select("student_id", "internship_id", "reserved_for",
                                                               "category")


def skill_overlap_ratio(pairs: DataFrame, students: DataFrame, internships: DataFrame) -> DataFrame:
    """|S ∩ R| / |R| over lower-cased, comma-split, untrimmed skill sets; 0 when a text is null."""
    s = students.select(F.col("id").alias("student_id"), F.col("skills"))
    i = internships.select(F.col("id").alias("internship_id"), F.col("skills_required"))
    joined = pairs.join(s, "student_id").join(i, "internship_id")
    mine = F.array_distinct(F.split(F.lower("skills"), ",", -1))
    wanted = F.array_distinct(F.split(F.lower("skills_required"), ",", -1))
    ratio = F.size(F.array_intersect(mine, wanted)).cast("double") / F.size(wanted)
    both = F.col("skills").isNotNull() & F.col("skills_required").isNotNull()
    return joined.select("student_id", "internship_id",
                         F.when(both, ratio).otherwise(F.lit(0.0)).alias("overlap_ratio"))


def number_rows(df: DataFrame, key: str | list[str], partitions: int) -> DataFrame:
    """Add a 1-based ``position`` in ascending ``key`` order without a single-task window.

    Rows are range-partitioned and sorted on ``key``; each row is tagged with
    its partition and its index inside it (the two halves of
    ``monotonically_increasing_id``) and the tagged rows are checkpointed, so
    the per-partition counts and the rows they number come from one stored
    copy.  (Recomputing the range partitioning could place rows differently,
    because its bounds are sampled from input whose order follows upstream
    shuffles.)  A partition's offset is the sum of the counts before it, one
    small row per partition.  The keys must be unique and non-null for the
    order to be stable.
    """
    from seatwise.session import checkpoint_root

    keys = [key] if isinstance(key, str) else list(key)
    ranged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    checkpoint_root(df.sparkSession)
    tagged = (ranged.withColumn("_part", F.shiftright(mid, 33)).withColumn("_idx", mid.bitwiseAND((1 << 33) - 1))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", (F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_offset") + F.col("_idx") + 1)
            .drop("_part", "_idx", "_offset"))


def page_of(position: Column, size: int) -> Column:
    """The 1-based page of ``size`` rows that holds a 1-based position."""
    return F.floor((position - 1) / size) + 1


def search_companies(internships: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Internships whose company contains a search text, ignoring case; % and _ are wildcards."""
    hits = [F.when(F.col("company").ilike(f"%{text}%"), F.lit(text)) for text in dict.fromkeys(searches)]
    return internships.select(F.explode(F.array_compact(F.array(*hits))).alias("search"), "id", "company", "title",
                              "skills_required", "location")


def paginate(students: DataFrame, skip: int = 0, limit: int = 100, partitions: int | None = None) -> DataFrame:
    """Rows skip+1 .. skip+limit of the students ordered by id, with their position."""
    n = partitions or int(students.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_rows(students.select("id", "name", "email", "category"), "id", n)
    page = numbered.where((F.col("position") > skip) & (F.col("position") <= skip + limit))
    return page.select(F.col("position").cast("long"), "id", "name", "email", "category")
