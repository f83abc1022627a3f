"""Jobs over the stored tables against values worked out row by row in Python."""

from __future__ import annotations

import json
import statistics
from collections import Counter
from datetime import datetime

import pytest

from seatwise.plans import changes, inputs, model, reporting, runs
from seatwise.plans.common import applied_scores, applied_top, seat_table
from seatwise.sources.tables import TableSet


class Tables:
    """The current students and internships by id, and the stored placements, as dictionaries."""

    def __init__(self, spark, folder):
        self.folder, self.ts = folder, TableSet(spark, folder)
        self.students = {r["id"]: r.asDict() for r in self.ts.students.collect()}
        self.internships = {r["id"]: r.asDict() for r in self.ts.internships.collect()}
        self.placements = [r.asDict() for r in self.ts.placements.collect()]
        self.seats = {r["internship_id"]: r["seats"] for r in seat_table(self.ts.internships).collect()}

    @property
    def placed(self):
        return {p["student_id"] for p in self.placements} & set(self.students)


@pytest.fixture(scope="module", params=["tiny", "odd"])
def data(request, spark, tiny_dir, odd_dir):
    return Tables(spark, tiny_dir if request.param == "tiny" else odd_dir)


def mean(values):
    kept = [v for v in values if v is not None]
    return sum(kept) / len(kept) if kept else None


def only(frame):
    rows = frame.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def by_key(rows, key):
    return sorted((str(dict(r)) for r in rows), key=str) if key is None else {r[key]: dict(r) for r in rows}


def test_clearing_a_round_keeps_all_other_rows(spark, data):
    for number in (1, 2, None):
        left = runs.clear_allocation_round(spark, data.folder, number).collect()
        want = [] if number is None else [p for p in data.placements if p["allocation_round"] != number]
        assert by_key([r.asDict() for r in left], "id") == by_key(want, "id")


def test_run_log_row(spark, data):
    got = only(runs.run_log_append(spark, data.folder, 1, datetime(2026, 2, 3)))
    rows = [p for p in data.placements if p["allocation_round"] == 1]
    last = max(r["id"] for r in data.ts.run_metrics.collect())
    assert (got["id"], got["total_students"], got["total_internships"], got["total_allocated"]) == (
        last + 1, len(data.students), len(data.internships), len(rows))
    assert got["placement_rate"] == pytest.approx(len({p["student_id"] for p in rows}) / len(data.students), abs=5e-5)
    assert got["avg_similarity"] == pytest.approx(mean([p["similarity_score"] for p in rows]) or 0)
    assert json.loads(got["metrics_json"])["total_allocated"] == len(rows) and got["created_at"] == datetime(2026, 2, 3)


def test_details_and_exports_carry_the_stored_text(spark, data):
    details = {r["placement_id"]: r for r in runs.allocation_details(spark, data.folder).collect()}
    summary = {r["placement_id"]: r for r in runs.results_export(spark, data.folder).collect()}
    assert set(details) == set(summary) == {p["id"] for p in data.placements}
    for p in data.placements:
        s, i = data.students.get(p["student_id"], {}), data.internships.get(p["internship_id"], {})
        d = details[p["id"]]
        assert (d["student_name"], d["student_skills"], d["student_experience"]) == (s.get("name"), s.get("skills"), s.get("past_internships"))
        assert (d["company"], d["required_skills"], d["internship_capacity"]) == (i.get("company"), i.get("skills_required"), i.get("capacity"))
        assert (summary[p["id"]]["student_name"], summary[p["id"]]["title"]) == (s.get("name"), i.get("title"))
    exported = {r["id"]: r.asDict() for r in runs.table_export(spark, data.folder).collect()}
    assert exported == {k: {c: s[c] for c in exported[k]} for k, s in data.students.items()}


def test_samples_have_the_exact_size(spark, data):
    first, second = (sorted(map(tuple, runs.sample_rows(spark, data.folder).collect())) for _ in range(2))
    assert first == second and len(set(first)) == len(first)
    assert Counter(kind for kind, _ in first) == {"student": min(100, len(data.students)), "internship": min(20, len(data.internships))}


def test_patches_equal_one_by_one_updates(spark, data):
    want = {}
    edits = {e["change_id"]: e for e in data.ts.student_edits.collect() if e["op"] == "update" and e["student_id"] in data.students}
    for e in sorted(edits.values(), key=lambda e: (e["changed_at"], e["change_id"])):
        row = want.setdefault(e["student_id"], dict(data.students[e["student_id"]]))
        row.update({f: e[f] for f in e["set_fields"] or []}, updated_at=e["changed_at"])
    got = {r["id"]: r.asDict() for r in changes.patch_rows(spark, data.folder).collect()}
    assert {k: str(v) for k, v in got.items()} == {k: str({c: v[c] for c in got[k]}) for k, v in want.items()}


def test_preference_run_gives_each_student_a_preferred_company(spark, data):
    companies = {i["company"] for i in data.internships.values()}
    wishes = {k: {c.strip() for c in (s["preferred_companies"] or "").split(",")} & companies - {""} for k, s in data.students.items()}
    rows = runs.preference_allocation_run(spark, data.folder).collect()
    assert sorted(r["student_id"] for r in rows) == sorted(k for k, w in wishes.items() if w)
    assert all(r["company"] in wishes[r["student_id"]] and data.internships[r["internship_id"]]["company"] == r["company"] for r in rows)


def test_checks_of_stored_placements(spark, data):
    got = only(inputs.validate_assignments(spark, data.folder))
    students, internships = (Counter(p[c] for p in data.placements) for c in ("student_id", "internship_id"))
    assert got["duplicate_students"] == sum(n > 1 for n in students.values())
    assert got["over_capacity"] == sum(n > (data.internships.get(i, {}).get("capacity") or 0) for i, n in internships.items())
    assert got["orphan_students"] == len(set(students) - set(data.students))
    assert got["orphan_internships"] == len(set(internships) - set(data.internships))
    assert not got["valid"] and not got["empty"]


def test_data_quality_score(spark, data):
    got = only(inputs.data_quality_score(spark, data.folder))
    sizes = list(Counter(s["category"] for s in data.students.values() if s["category"] is not None).values())
    parts = [mean([float(s["skills"] is not None) for s in data.students.values()]),
             mean([float(i["skills_required"] is not None) for i in data.internships.values()]),
             max(0.0, 1 - statistics.stdev(sizes) / statistics.mean(sizes))]
    assert [got["student_skill_share"], got["internship_skill_share"], got["category_balance"]] == pytest.approx(parts)
    assert got["quality_score"] == pytest.approx(mean(parts), abs=6e-4)


def test_summaries_of_scores(spark, data):
    got = only(reporting.allocation_summary(spark, data.folder))
    assert (got["assigned"], got["placed"], got["total_seats"]) == (len(data.placements), len(data.placed), sum(data.seats.values()))
    assert got["mean_similarity"] == pytest.approx(mean([p["similarity_score"] for p in data.placements]))
    assert got["per_company"] == Counter(data.internships.get(p["internship_id"], {}).get("company", "Unknown") for p in data.placements)
    chances = [r["success_probability"] for r in applied_scores(data.ts).collect()]
    stats = only(reporting.prediction_stats(spark, data.folder))
    assert (stats["n"], stats["likely"], stats["unlikely"]) == (len(chances), sum(c >= 0.8 for c in chances), sum(c < 0.4 for c in chances))
    assert stats["mean"] == pytest.approx(mean(chances))


def test_placed_and_unplaced_students_are_compared(spark, data):
    got = {r["group_name"]: r for r in reporting.placed_vs_unplaced(spark, data.folder).collect()}
    own = {s: mean([p["similarity_score"] for p in data.placements if p["student_id"] == s]) for s in data.placed}
    first = {r["student_id"]: r["similarity_score"] for r in applied_top(data.ts, 1).collect() if r["student_id"] not in data.placed}
    assert (got["placed"]["students"], got["unplaced"]["students"]) == (len(own), len(first))
    assert got["placed"]["mean_similarity"] == pytest.approx(mean(own.values()))
    assert got["unplaced"]["mean_similarity"] == pytest.approx(mean(first.values()))


def test_preview_lists_the_ten_best_pairs(spark, data):
    best = sorted(applied_top(data.ts).collect(), key=lambda r: (-r["combined_score"], r["student_id"], r["internship_id"]))[:10]
    got = sorted(reporting.match_preview(spark, data.folder).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["student_id"], r["internship_id"], r["student_name"]) for r in got] == [
        (n, r["student_id"], r["internship_id"], data.students[r["student_id"]]["name"]) for n, r in enumerate(best, 1)]


def test_predictions_are_scored_against_outcomes(spark, data):
    labels = {"confirmed": 1, "declined": 0}
    rows = [(p["success_probability"], labels[p["status"].strip().lower()]) for p in data.placements
            if p["success_probability"] is not None and p["status"] and p["status"].strip().lower() in labels]
    got = only(model.classification_metrics(spark, data.folder))
    assert got["n"] == len(rows)
    assert got["accuracy"] == pytest.approx(mean([float((s >= 0.5) == y) for s, y in rows]))
    ups, downs = [s for s, y in rows if y], [s for s, y in rows if not y]
    assert got["auc"] == pytest.approx(mean([(a > b) + (a == b) / 2 for a in ups for b in downs]))
