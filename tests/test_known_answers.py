"""Answers worked out by hand over one small set of case tables.

The tables hold repeated rows, nulls, ties, a suspect registered twice, and
references that lead nowhere. All names and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import history, lookups, quality, reports
from tests.cases import write_tables

T = dt.datetime
PHONE = "(555) 012-3456"
LONG_EMAIL = "desk@" + "x" * 26
TABLES = {
    "police_departments": [
        (1, "1 Main St", 50, PHONE, "a@example.org"), (2, "2 Main St", 500, PHONE, "b" * 30),
        (3, "3 Main St", None, PHONE, LONG_EMAIL)],
    "detective_roster": [
        (10, "Ann Oak", 5, 30, 1), (11, "Bob Elm", 25, 50, 1), (12, "Cy Ash", 3, 4, 2), (13, "Di Fir", None, None, None)],
    "crime_places": [
        (100, Decimal(10), Decimal(20), "Street", "Shop"), (101, Decimal(11), Decimal(21), "Street", "Bank"),
        (102, Decimal(12), Decimal(22), None, "Shop"), (103, Decimal(91), Decimal(23), "Park", "Pond")],
    "crime_reports": [
        (1, T(2020, 5, 1), 100, "Theft", 10), (2, T(2020, 6, 1), 100, "Arson", 10),
        (3, T(2021, 1, 1), 101, "Theft", 12), (3, T(2021, 1, 1), 101, "Theft", 12),
        (4, T(2022, 3, 1), 102, None, None), (5, T(2022, 4, 1), 999, "Theft", 99)],
    "suspect_records": [
        (1000, "Sam One", "f", 20, "Ashford Vale", 2, T(2020, 1, 1)),
        (1000, "Sam Uno", "f", 21, "Ashford Vale", 4, T(2021, 1, 1)),
        (1001, "Pat Two", "m", 20, "Brook", 8, T(2020, 1, 1)),
        (1002, "Kim Three", "x", None, None, None, T(2020, 1, 1)),
        (1003, "Lee Pellworth", "m", 40, "Brook", 8, T(2020, 1, 1))],
    "suspect_links": [(1000, 1), (1000, 1), (1001, 1), (1001, 3), (1002, 4), (None, 1), (1000, 77)],
}

ANSWERS = [
    (reports.yearly_suspect_crime_mean, "crime_year mean_crimes_num", [(2021, 8.0), (2020, 4.0), (2022, None)]),
    (reports.solved_average, "actual_avg calc_avg", [(28.0, 21)]),
    (reports.mean_crimes_at_age, "mean_crimes", [(5.0,)]),
    (reports.place_type_crime_stats, "place_type crimes_num last_crime",
     [("Street", 4, T(2021, 1, 1)), (None, 1, T(2022, 3, 1))]),
    (reports.place_object_type_counts, "place_object crime_type crimes_num",
     [("Shop", "Theft", 1), ("Shop", "Arson", 1), ("Shop", None, 1), ("Bank", "Theft", 2)]),
    (reports.objects_last_crime_in_year, "place_object crimes_num last_crime", [("Shop", 3, T(2022, 3, 1))]),
    (reports.town_crime_totals, "home_town total_crimes", [("Ashford Vale", 6), ("Brook", 16), (None, None)]),
    (reports.max_town_crime_total, "max_total", [(16,)]),
    (reports.crime_type_frequency, "crime_type crimes_num", [("Theft", 4), ("Arson", 1), (None, 1)]),
    (reports.max_solved_in_department, "department_id max_solved", [(1, 50), (2, 4), (3, None)]),
    (reports.place_object_crime_count, "place_object crimes_num", [("Shop", 3), ("Bank", 2), ("Pond", 0)]),
    (reports.top_suspects_per_town, "full_name crimes_num", [("Sam Uno", 4), ("Pat Two", 8), ("Lee Pellworth", 8)]),
    (reports.approx_distinct_suspects_per_year, "crime_year suspects_est", [(2020, 2.0), (2021, 1.0), (2022, 1.0)]),
    (history.dedup_suspect_records, "suspect_id full_name age",
     [(1000, "Sam Uno", 21), (1001, "Pat Two", 20), (1002, "Kim Three", None), (1003, "Lee Pellworth", 40)]),
    (lookups.detectives_by_filter, "detective_id", [(10,)]),
    (lookups.detectives_small_departments, "detective_id department_size", [(10, 50), (11, 50)]),
    (lookups.suspects_name_suffix, "suspect_id", [(1003,)]),
    (lookups.suspect_name_lookup, "suspect_id full_name",
     [(1000, "Sam One"), (1000, "Sam Uno"), (1001, "Pat Two"), (1002, "Kim Three")]),
    (lookups.detective_suspects, "detective_id crime_id suspect_id suspect_name",
     [(10, 1, 1000, "Sam One")] * 2 + [(10, 1, 1000, "Sam Uno")] * 2 + [(10, 1, 1001, "Pat Two")]
     + [(12, 3, 1001, "Pat Two")] * 2),
    (lookups.detective_crimes_outer, "detective_id crime_id",
     [(10, 1), (10, 2), (11, None), (12, 3), (12, 3), (13, None)]),
    (lookups.crime_detective_pairs, "crime.crime_id detective.detective_id", [(1, 10), (2, 10), (3, 12), (3, 12)]),
    (lookups.crimes_with_suspect_from_town, "crime_id crime_type", [(1, "Theft")] * 2),
    (lookups.crimes_of_weak_detectives, "crime_id", [(3,), (3,)]),
    (lookups.crimes_of_modal_town, "crime_id suspect home_town",
     [(1, "Sam One", "Ashford Vale")] * 2 + [(1, "Sam Uno", "Ashford Vale")] * 2 + [(1, "Pat Two", "Brook")]
     + [(3, "Pat Two", "Brook")] * 2),
    (quality.check_primary_keys, "table_name key_value occurrences",
     [("crime_reports", 3, 2), ("suspect_records", 1000, 2)]),
    (quality.check_foreign_keys, "fk_name missing_key referencing_rows",
     [("crime_reports.crime_place", 999, 1), ("crime_reports.detective", 99, 1), ("suspect_links.crime_id", 77, 1)]),
    (quality.check_text_lengths, "table_name column_name row_key value char_length",
     [("police_departments", "email", 3, LONG_EMAIL, 31)]),
]


@pytest.fixture(scope="module")
def cases(spark):
    return write_tables(spark, **TABLES)


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("job,columns,expected", ANSWERS, ids=[job.__name__ for job, *_ in ANSWERS])
def test_answer(spark, cases, job, columns, expected):
    assert _bag(job(spark, cases).select(*columns.split()).collect()) == _bag(expected)


def test_frequent_types_come_first(spark, cases):
    assert [r.crime_type for r in reports.crime_type_frequency(spark, cases).collect()] == ["Theft", "Arson", None]


def test_missing_values_and_broken_ranges(spark, cases):
    nulls = quality.check_required_fields(spark, cases).where("null_rows > 0").collect()
    assert {(r.table_name, r.column_name): r.null_rows for r in nulls} == dict.fromkeys([
        ("crime_reports", "crime_type"), ("crime_reports", "detective"), ("crime_places", "place_type"),
        ("suspect_records", "age"), ("suspect_records", "home_town"), ("suspect_records", "crimes_num"),
        ("detective_roster", "experience"), ("detective_roster", "solved_crimes_num"), ("detective_roster", "department"),
        ("police_departments", "department_size"), ("suspect_links", "suspect_id")], 1)
    ranges = {r.rule_name: r.violations for r in quality.check_value_ranges(spark, cases).collect()}
    assert len(ranges) == 7 and {k: n for k, n in ranges.items() if n} == {"latitude_range": 1}


def test_case_files(spark, cases):
    columns = ["crime_id", "place_type", "place_object", "detective_name", "department_id", "department_size"]
    got = [(*(r[c] for c in columns), [tuple(s) for s in r.suspects]) for r in history.crime_case_files(spark, cases).collect()]
    assert _bag(got) == _bag([
        (1, "Street", "Shop", "Ann Oak", 1, 50, [(1000, "Sam Uno"), (1000, "Sam Uno"), (1001, "Pat Two")]),
        (2, "Street", "Shop", "Ann Oak", 1, 50, []),
        *[(3, "Street", "Bank", "Cy Ash", 2, 500, [(1001, "Pat Two")])] * 2,
        (4, None, "Shop", None, None, None, [(1002, "Kim Three")]),
        (5, None, None, None, None, None, [])])


def test_rows_are_appended_all_or_none(spark, cases):
    columns = "detective_id long, full_name string, experience int, solved_crimes_num int, department long"
    good = [(20, "Eve Yew", 1, 1, 1), (21, "Flo Bay", 1, 1, None)]
    bad = [(10, "Key Taken", 1, 1, 1), (22, "Key Twice", 1, 1, 1), (22, "Key Twice", 1, 1, 1), (23, "No Such Desk", 1, 1, 9),
           (24, None, 1, 1, 1), (25, "n" * 41, 1, 1, 1), (26, "Too Long There", 51, 1, 1)]
    after, broken = quality.append_rows(spark, cases, "detective_roster", spark.createDataFrame(good, columns))
    assert broken.isEmpty()
    assert _bag(after.collect()) == _bag(TABLES["detective_roster"] + good)
    after, broken = quality.append_rows(spark, cases, "detective_roster", spark.createDataFrame(good + bad, columns))
    assert _bag(after.collect()) == _bag(TABLES["detective_roster"])
    assert {(r.detective_id, r.reason) for r in broken.collect()} == {
        (10, "existing_key"), (22, "duplicate_key"), (23, "orphan_department"), (24, "null"), (25, "length"), (26, "range")}
