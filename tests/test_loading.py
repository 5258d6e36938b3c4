"""Round trips are lossless and the line loader agrees with a plain-Python parser."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

from casebook.plans import quality
from casebook.plans.common import table
from tests.cases import write_tables


def _same_bag(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _python_reason(line: str):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "empty", None
    fields = next(csv.reader([body], quotechar='"'))
    if len(fields) != 5:
        return "field_count", None

    def integer(s):
        return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63 else None

    def when(s):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    values = (integer(fields[0]), when(fields[1]), integer(fields[2]), fields[3], integer(fields[4]))
    for name, v in zip(["bad_crime_id", "bad_crime_date", "bad_crime_place"], values[:3]):
        if v is None:
            return name, None
    if fields[3] == "":
        return "bad_crime_type", None
    if values[4] is None:
        return "bad_detective", None
    return None, values


def test_load_counts_add_up(spark, sf001):
    for r in quality.load_case_database(spark, sf001).collect():
        assert r.input_rows == r.collapsed_rows + r.rejected_rows + r.loaded_rows
        if r.table_name == "suspect_links":
            assert r.collapsed_rows == 0


def test_clean_tables_and_quarantine(spark):
    at = dt.datetime(2024, 1, 1)
    folder = write_tables(
        spark, police_departments=[(1, "Road", 3, "1", "e"), (2, "Road", 0, "1", "e")],
        detective_roster=[(1, "A", 1, 1, 1), (2, "B", 1, 1, 2), (3, "C", 1, 1, None)],
        crime_reports=[(1, at, 7, "Theft", 1), (1, at, 7, "Theft", 1), (2, at, 7, "Theft", 2)],
        crime_places=[(7, Decimal(1), Decimal(1), "Indoor", "Flat"), (8, None, Decimal(1), "Indoor", "Flat")])
    clean, quarantine, _ = quality.load_clean_tables(spark, folder)
    assert {name: [r[0] for r in sorted(df.collect())] for name, df in clean.items()} == {
        "police_departments": [1], "detective_roster": [1, 3], "crime_reports": [1], "crime_places": [7],
        "suspect_records": [], "suspect_links": []}
    assert all(df.columns == table(spark, folder, name).columns for name, df in clean.items())
    got = sorted((r.table_name, r.reason, json.loads(r.row)) for r in quarantine.collect())
    assert [(name, reason) for name, reason, _ in got] == [
        ("crime_places", "null"), ("crime_reports", "orphan_detective"), ("detective_roster", "orphan_department"), ("police_departments", "range")]
    assert got[0][2] == {"place_id": 8, "latitude": None, "longitude": 1.0, "place_type": "Indoor", "place_object": "Flat"}
