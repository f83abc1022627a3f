"""The change feed: Spark results against a plain sequential application of the changes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seatwise.operators import changes as ch
from seatwise.plans import changes as jobs
from seatwise.plans import streams
from seatwise.sources.tables import TableSet


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sequential_merge(base_rows, edits_rows, new_ids):
    """Apply changes one by one in (changed_at, change_id) order."""
    table = {r["id"]: dict(r) for r in base_rows}
    seen = set()
    changes = []
    for e in edits_rows:
        if e["change_id"] in seen:
            continue
        seen.add(e["change_id"])
        changes.append(dict(e))
    for c in changes:
        if c["student_id"] is None and c["op"] == "insert":
            c["student_id"] = new_ids[c["change_id"]]
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        sid, op = c["student_id"], c["op"]
        if sid is None:
            continue
        fields = c["set_fields"] or []
        if op == "insert" and sid not in table:
            row = {k: None for k in ch.STUDENT_COLUMNS}
            row.update({f: c[f] for f in ch.EDITABLE if f in fields})
            row.update(id=sid, created_at=c["changed_at"], updated_at=c["changed_at"])
            table[sid] = row
        elif op == "update" and sid in table:
            table[sid].update({f: c[f] for f in ch.EDITABLE if f in fields})
            table[sid]["updated_at"] = c["changed_at"]
        elif op == "delete" and sid in table:
            del table[sid]
    return {k: {f: _clean(v) for f, v in row.items()} for k, row in table.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_equals_sequential_application(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    ts = TableSet(spark, folder)
    snap, rejected = ch.merge(ts.students, ts.student_edits)
    got = {r["id"]: {f: _clean(v) for f, v in r.asDict().items()} for r in snap.collect()}
    # ids given to inserts without one are checked apart: fresh, unused, in change order
    blanks = ts.student_edits.where((F.col("op") == "insert") & F.col("student_id").isNull()) \
        .dropDuplicates(["change_id"]).orderBy("changed_at", "change_id").collect()
    used = {r[0] for r in ts.raw("students").select("id").collect()} | \
           {r[0] for r in ts.student_edits.select("student_id").collect()}
    top = max(x for x in used if x is not None)
    new_ids = {r["change_id"]: top + n for n, r in enumerate(blanks, start=1)}
    want = sequential_merge([r.asDict() for r in ts.students.collect()],
                            [r.asDict() for r in ts.student_edits.collect()], new_ids)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_merge_handles_made_up_edge_cases(spark):
    # made-up applicants and changes: delete then re-insert, late update, null-set field, unknown id
    base = spark.createDataFrame(
        [(1, "Ann", "a@x.org", 7.0, "py", None, None, "X", "general", 1, None, None, None, None,
          "2026-01-01 00:00:00", "2026-01-01 00:00:00")],
        "id long, name string, email string, gpa double, skills string, education string, college string, "
        "location string, category string, past_internships int, preferred_companies string, resume_score double, "
        "expected_stipend int, availability_start date, created_at string, updated_at string"
    ).withColumn("created_at", F.col("created_at").cast("timestamp")).withColumn(
        "updated_at", F.col("updated_at").cast("timestamp"))
    rows = [
        (10, 1, "update", ["gpa"], None, None, 9.0, None, None, None, None, "2026-01-03 00:00:00"),
        (11, 1, "delete", [], None, None, None, None, None, None, None, "2026-01-04 00:00:00"),
        (12, 1, "insert", ["name", "email"], "Ann B", None, None, None, None, None, None, "2026-01-05 00:00:00"),
        (13, 1, "update", ["location"], None, None, None, None, None, None, None, "2026-01-02 00:00:00"),
        (14, 9, "update", ["name"], "Ghost", None, None, None, None, None, None, "2026-01-02 00:00:00"),
        (15, 1, "update", ["skills"], None, None, None, "sql", None, None, None, "2026-01-06 00:00:00"),
        (15, 1, "update", ["skills"], None, None, None, "sql", None, None, None, "2026-01-06 00:00:00"),
    ]
    edits = spark.createDataFrame(rows, "change_id long, student_id long, op string, set_fields array<string>, "
                                        "name string, email string, gpa double, skills string, category string, "
                                        "location string, past_internships int, changed_at string") \
        .withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    snap, rejected = ch.merge(base, edits)
    out = [r.asDict() for r in snap.collect()]
    assert len(out) == 1
    row = out[0]
    assert (row["name"], row["email"], row["gpa"], row["skills"], row["location"]) == ("Ann B", None, None, "sql", None)
    assert {r["change_id"]: r["reason"] for r in rejected.collect()} == {14: "unknown_id"}


def sequential_append(base_ids, base_emails, inserts, new_ids):
    used_ids, used_emails, out = set(base_ids), set(base_emails), {}
    for c in sorted(inserts, key=lambda c: (c["changed_at"], c["change_id"])):
        sid = c["student_id"] if c["student_id"] is not None else new_ids[c["change_id"]]
        if sid in used_ids:
            out[c["change_id"]] = (None if c["student_id"] is None else sid, False, "duplicate_id")
        elif c["email"] is not None and c["email"] in used_emails:
            out[c["change_id"]] = (None if c["student_id"] is None else sid, False, "duplicate_email")
        else:
            used_ids.add(sid)
            if c["email"] is not None:
                used_emails.add(c["email"])
            out[c["change_id"]] = (sid, True, None)
    return out


def test_append_equals_sequential_decisions(spark, odd_dir):
    ts = TableSet(spark, odd_dir)
    got = {r["change_id"]: (r["id"], r["accepted"], r["reason"]) for r in ch.append(ts.students, ts.student_edits).collect()}
    inserts = [r.asDict() for r in ts.student_edits.where(F.col("op") == "insert").dropDuplicates(["change_id"]).collect()]
    used = [r[0] for r in ts.students.select("id").collect()] + [c["student_id"] for c in inserts]
    top = max(x for x in used if x is not None)
    blanks = sorted((c for c in inserts if c["student_id"] is None), key=lambda c: (c["changed_at"], c["change_id"]))
    new_ids = {c["change_id"]: top + n for n, c in enumerate(blanks, start=1)}
    emails = [r[0] for r in ts.students.where(F.col("email").isNotNull()).select("email").collect()]
    want = sequential_append([r[0] for r in ts.students.select("id").collect()], emails, inserts, new_ids)
    assert got == want


def test_stream_ends_at_the_merged_table(spark, odd_dir):
    ts = TableSet(spark, odd_dir)
    merged = {r["id"]: r.asDict() for r in ch.merge(ts.students, ts.student_edits)[0].collect()}
    streamed = {r["id"]: r.asDict() for r in streams.student_change_stream(spark, odd_dir).collect()}
    assert streamed == merged


def test_delete_refuses_placed_students(spark, odd_dir):
    out = jobs.delete_rows(spark, odd_dir).collect()
    placed = {r[0] for r in TableSet(spark, odd_dir).placements.select("student_id").collect()}
    for r in out:
        assert r["referenced"] == (r["student_id"] in placed)
        assert r["deleted"] == (r["existed"] and not r["referenced"])


def test_many_inserts_for_one_email_and_a_chain_of_conflicts(spark, odd_dir):
    # made-up inserts: 5,000 share an email, then ids and emails conflict in turn
    base = TableSet(spark, odd_dir).students.limit(0)
    rows = [(n, n, "same@x.org") for n in range(1, 5001)]
    rows += [(6001, 6001, "a@x.org"), (6002, 6002, "a@x.org"), (6003, 6002, "b@x.org"), (6004, 6003, "b@x.org"),
             (6005, 6003, "a@x.org"), (6006, 6003, None), (6007, 6003, "a@x.org")]
    edits = spark.createDataFrame(rows, "change_id long, student_id long, email string").select(
        "*", F.lit("insert").alias("op"), F.timestamp_seconds("change_id").alias("changed_at"))
    got = {r["change_id"]: (r["id"], r["accepted"], r["reason"]) for r in ch.append(base, edits).collect()}
    inserts = [r.asDict() for r in edits.collect()]
    assert got == sequential_append([], [], inserts, {})
    assert sum(accepted for _, accepted, _ in got.values()) == 4
