"""Lookups, changes, routines and panels on small tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import dashboard, history, lookups, maintenance, reports, routines
from tests.cases import write_tables

AT = dt.datetime(2020, 5, 6)
OTHER = dt.datetime(2019, 1, 1)

DETECTIVES = [(1, "Ann Ash", 0, 14, 10), (2, "Bo Beck", 5, 15, 10), (3, "Cy Cole", 9, 40, 11), (4, "Di Dorn", 0, 11, None),
              (5, "Ed Eck", 9, None, 10), (6, "Fay Foss", 1, 39, 99)]
DEPARTMENTS = [(10, "a", 99, "p", "e"), (11, "b", 100, "p", "e"), (111, "c", 300, "p", "e"), (212, "d", 7, "p", "e")]
CRIMES = [(100, AT, 50, "Theft", 1), (100, OTHER, 51, "Theft", 2), (101, AT, 50, "Fraud", 3), (102, None, None, None, None), (103, AT, 59, "Theft", 4)]
LINKS = [(7, 100), (7, 100), (8, 101), (9, 102), (7, 999), (None, 100), (6, 103)]
SUSPECTS = [(7, "Al  B Cee", "f", 20, "Vale", 3, AT), (8, " Di\tEff ", "m", 25, "Moor", 6, AT), (9, "Solo", None, 36, None, 1, AT), (8, " Di\tEff ", "m", 25, "Moor", 6, OTHER)]
PLACES = [(50, Decimal("1.5"), Decimal("-2.25"), "Outdoor", "Park"), (51, None, None, "Indoor", "Bar")]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, detective_roster=DETECTIVES, police_departments=DEPARTMENTS, crime_reports=CRIMES, suspect_links=LINKS,
                        suspect_records=SUSPECTS, crime_places=PLACES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(df, expected):
    assert rows(df) == sorted(expected, key=str)


def test_seniority_and_small_departments(spark, folder):
    levels = {r.detective_id: r.level for r in lookups.detective_seniority(spark, folder).collect()}
    assert levels == {1: "Junior", 2: "Middle", 3: "Senior", 4: "Junior", 5: "Senior", 6: "Middle"}
    same(lookups.detectives_small_departments(spark, folder), [(1, "Ann Ash", 10, 99), (2, "Bo Beck", 10, 99), (5, "Ed Eck", 10, 99)])


def test_department_statistics_beside_each_row(spark, folder):
    same(lookups.department_solved_stats(spark, folder), [
        (1, 10, 14, 14.5, 14, 15), (2, 10, 15, 14.5, 14, 15), (5, 10, None, 14.5, 14, 15), (3, 11, 40, 40.0, 40, 40),
        (4, None, 11, 11.0, 11, 11), (6, 99, 39, 39.0, 39, 39)])
    deviations = {r.detective_id: r.deviation for r in lookups.solved_deviation_from_department(spark, folder).collect()}
    assert deviations == {1: -1, 2: 0, 3: 0, 4: 0, 5: None, 6: 0}


def test_age_bands_as_a_bag_and_as_a_set(spark, folder):
    same(lookups.suspects_two_age_bands(spark, folder), [(7, "Al  B Cee", 20)] + [(8, " Di\tEff ", 25)] * 4)
    same(lookups.distinct_suspect_union(spark, folder), [(1, 7, "Al  B Cee", 20), (2, 8, " Di\tEff ", 25)])
    same(lookups.distinct_suspect_union(spark, folder, n=1), [(1, 7, "Al  B Cee", 20)])


def test_words_of_names_reversed(spark, folder):
    assert {r.suspect_id: r.reversed_name for r in lookups.suspect_names_reversed(spark, folder).collect()} == {7: "Cee B Al", 8: "Eff Di", 9: "Solo"}


def test_crimes_of_suspects_by_job_and_by_routine(spark, folder):
    both = [(100, AT, 50, "Theft", 1), (100, OTHER, 51, "Theft", 2)]
    expected = [(7, *crime) for crime in both * 2] + [(8, 101, AT, 50, "Fraud", 3), (9, 102, None, None, None, None)]
    same(lookups.suspect_crimes(spark, folder), expected)
    same(routines.suspect_crimes_by_routine(spark, folder), expected)
    same(lookups.suspect_crimes(spark, folder, [6]), [(6, 103, AT, 59, "Theft", 4)])
    same(lookups.crimes_with_suspect_from_town(spark, folder, "Vale"), [(100, "Theft")] * 4)


def test_suspects_of_detectives_by_routine(spark, folder):
    same(routines.detective_suspects_by_routine(spark, folder),
         [(d, 100, 7, "Al  B Cee") for d in (1, 1, 2, 2)] + [(3, 101, 8, " Di\tEff ")] * 2)


def test_largest_solved_count_by_routine(spark, folder):
    same(routines.max_solved_by_routine(spark, folder), [(10, 15), (11, 40), (111, None), (212, None)])


def test_age_range_profile(spark, folder):
    # Crime counts 3, 6 and 6 have a mean of 5.
    expected = [(7, 20, -2, 5, 3, 6), (8, 25, 1, 5, 3, 6), (8, 25, 1, 5, 3, 6)]
    same(reports.suspect_age_range_profile(spark, folder, 20, 35), expected)
    same(routines.age_profile_by_routine(spark, folder, 20, 35), expected)


def test_coordinates_tell_unknown_places_from_unknown_positions(spark, folder):
    same(lookups.crime_coordinates(spark, folder), [
        (100, (Decimal("1.500000"), Decimal("-2.250000"))), (100, (None, None)), (101, (Decimal("1.500000"), Decimal("-2.250000"))),
        (102, None), (103, None)])


def test_literal_rows_are_appended(spark, folder):
    new = [(100, AT, None, "Theft", None), (100, AT, None, "Theft", None)]
    same(maintenance.insert_crime_rows(spark, folder, new), CRIMES + new)


def test_last_department_takes_the_largest_size_far_below(spark, folder):
    # Only ids below 212 - 100 count, so 300 at 111 does.
    assert {r.department_id: r.department_size for r in maintenance.update_last_department_size(spark, folder).collect()} == {
        10: 99, 11: 100, 111: 300, 212: 300}
    assert maintenance.update_last_department_size(spark, folder, gap=150).where("department_id = 212").first().department_size == 100


def test_changes_by_key(spark, folder):
    changes = [(1, 11, 2), (1, None, 3), (2, 11, None), (2, 10, None), (2, None, 1), (77, 10, 5), (4, 12, None), (5, None, 4)]
    got = {r.detective_id: (r.solved_crimes_num, r.department) for r in maintenance.update_detectives_by_key(spark, folder, changes).collect()}
    assert got == {1: (19, 11), 2: (16, 10), 3: (40, 11), 4: (11, 12), 5: (None, 10), 6: (39, 99)}


def test_purge_takes_links_and_every_row_of_a_crime(spark, folder):
    # Detectives 1 and 4 have no experience but over ten solved cases, so crimes 100 and 103 go whole.
    same(maintenance.purge_inexperienced_detectives(spark, folder), CRIMES[2:4])


def test_soft_delete_clears_the_department_only(spark, folder):
    same(maintenance.soft_delete_detectives(spark, folder, [1, 1, 3, 77]),
         [(*d[:4], None if d[0] in (1, 3) else d[4]) for d in DETECTIVES])
    same(maintenance.soft_delete_detectives(spark, folder), [(*d[:4], None if d[0] == 6 else d[4]) for d in DETECTIVES])


def test_renumbered_places_swap(spark, folder):
    got = maintenance.renumber_places(spark, folder, [(50, 51), (51, 50), (1, 2)])
    same(got, [(c, at, {50: 51, 51: 50}.get(place, place), kind, d) for c, at, place, kind, d in CRIMES])


def test_hierarchy_of_one_department(spark):
    # Ranks 1 to 5 by experience; 2 and 3 report to 1, 4 to 2, 5 to 3.
    staff = [(i, f"d{i}", 30 - i, 0, 10) for i in range(1, 6)] + [(9, "d9", 1, 1, 11), (8, "d8", 1, 1, None)]
    folder = write_tables(spark, detective_roster=staff)
    ladder = [(1, "d1", 10, None, 0), (2, "d2", 10, 1, 1), (3, "d3", 10, 1, 1), (4, "d4", 10, 2, 2), (5, "d5", 10, 3, 2)]
    same(history.department_hierarchy(spark, folder), ladder)
    same(history.department_hierarchy(spark, folder, 11), [(9, "d9", 11, None, 0)])
    same(history.department_hierarchy(spark, folder, 12), [])


def test_panels(spark, folder):
    assert list(map(tuple, dashboard.panel_yearly_counts(spark, folder).collect())) == [(2019, 1), (2020, 3)]
    assert list(map(tuple, dashboard.panel_yearly_counts(spark, folder, 1).collect())) == [(2019, 1)]
    same(dashboard.panel_crime_type_counts(spark, folder), [(1, "Theft", 3), (2, "Fraud", 1), (3, None, 1)])
    assert list(map(tuple, dashboard.panel_town_counts(spark, folder).collect())) == [("Moor", 2), ("Vale", 1), (None, 1)]
    same(dashboard.panel_gender_share(spark, folder), [("f", 1, 25.0), ("m", 2, 50.0), (None, 1, 25.0)])
