"""CSV exports, written by Python's csv module, give the same tables as Parquet."""

from __future__ import annotations

import csv
import math
import os

import pytest

from seatwise.plans import imports
from seatwise.sources.csv_tables import MISSING, read_csv_table
from seatwise.sources.tables import MissingColumnsError, TableSet


def _plain(value):
    return None if value in ("", *MISSING) or isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("table", ["students", "internships"])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_import_equals_the_stored_table(spark, tiny_dir, odd_dir, scratch_dir, which, table):
    ts = TableSet(spark, tiny_dir if which == "tiny" else odd_dir)
    # one row per id, so that ties between versions play no part
    rows = [r.asDict() for r in getattr(ts, table).collect()]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.DictWriter(file, list(reversed(rows[0])), lineterminator="\n")
        out.writeheader()
        out.writerows(rows)
    got = {r["id"]: r.asDict() for r in imports.import_csv(spark, path, table).collect()}
    assert got == {r["id"]: {c: _plain(v) for c, v in r.items()} for r in rows}


def test_missing_values_text_and_misfits(spark, scratch_dir):
    # made-up export: markers, kept blanks, quotes, backslashes and line breaks, then two records that do not fit
    path = os.path.join(scratch_dir, "made_up.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write('gpa,id,name,email,skills,category\n7.5,1," A ""B""\\ \r\nC",NA," NA ","None"\n'
                   'high,2,x,y,z,w\n8,3,x,y,z,w,extra\n')
    rows, misfits = read_csv_table(spark, path, "students")
    (row,) = rows.collect()
    assert (row["id"], row["gpa"], row["name"], row["email"], row["skills"], row["category"], row["college"]) == (
        1, 7.5, ' A "B"\\ \r\nC', None, " NA ", None, None)
    assert {r["id"] for r in misfits.collect()} == {"2", "3"}


def test_a_required_column_must_exist(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("id,name\n1,x\n")
    with pytest.raises(MissingColumnsError):
        read_csv_table(spark, path, "students")
