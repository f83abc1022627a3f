"""Position and placement changes against one-by-one application, in batch and as a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatwise.operators import changes as ch
from seatwise.plans import changes as jobs
from seatwise.sources.tables import TableSet

DEFAULTS = {"reserved_for": "none", "duration_months": 3, "stipend": 0.0, "is_active": True}


def in_order(edits):
    """Each change once, by time of change."""
    return sorted({e["change_id"]: e for e in edits}.values(), key=lambda e: (e["changed_at"], e["change_id"]))


def merged_positions(rows, edits, in_use):
    table = {r["id"]: r.asDict() for r in rows}
    for e in in_order(edits):
        key, given = e["internship_id"], {f: e[f] for f in e["set_fields"] or []}
        if e["op"] == "insert" and key not in table:
            table[key] = {c: DEFAULTS.get(c) for c in ch.INTERNSHIP_FEED.schema.names} | given | {
                "id": key, "created_at": e["changed_at"], "updated_at": e["changed_at"]}
        elif e["op"] == "update" and key in table:
            table[key] |= given | {"updated_at": e["changed_at"]}
        elif e["op"] == "delete" and key not in in_use:
            table.pop(key, None)
    return table


def standing_placements(rows, edits):
    table = {r["id"]: r.asDict() for r in rows}
    for e in in_order(edits):
        if e["op"] == "delete":
            table.pop(e["placement_id"], None)
        elif e["op"] == "update" and e["placement_id"] in table:
            table[e["placement_id"]]["status"] = e["status"]
    return table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_position_changes_equal_one_by_one_application(spark, small_dir, odd_dir, which):
    ts = TableSet(spark, small_dir if which == "small" else odd_dir)
    got = {r["id"]: r.asDict() for r in jobs.internship_change_merge(spark, ts.root).collect()}
    in_use = {r["internship_id"] for r in ts.placements.collect()}
    want = merged_positions(ts.internships.collect(), ts.raw("internship_edits").collect(), in_use)
    assert {k: str(v) for k, v in got.items()} == {k: str({c: v[c] for c in got[k]}) for k, v in want.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_placement_changes_equal_one_by_one_application(spark, small_dir, odd_dir, which):
    ts = TableSet(spark, small_dir if which == "small" else odd_dir)
    got = {r["id"]: r.asDict() for r in jobs.placement_change_merge(spark, ts.root).collect()}
    assert got == standing_placements(ts.placements.collect(), ts.raw("placement_edits").collect())


def test_rejected_changes_carry_a_reason(spark):
    when = lambda day: f"2026-01-{day:02d} 00:00:00"
    edits = spark.createDataFrame(
        [(1, 7, "delete", None, when(3)), (2, 7, "update", "confirmed", when(5)), (3, 7, "update", "declined", when(1)),
         (4, 8, "update", None, when(1)), (5, 9, "merge", None, when(1))],
        "change_id long, placement_id long, op string, status string, at string").withColumn("changed_at", F.to_timestamp("at"))
    placements = spark.createDataFrame([(7, "allocated"), (9, "allocated")], "id long, status string")
    kept, rejected = ch.settle_placements(placements, edits)
    assert [tuple(r) for r in kept.collect()] == [(9, "allocated")]
    assert {r["change_id"]: r["reason"] for r in rejected.collect()} == {2: "deleted", 4: "unknown_id", 5: "unknown_op"}
