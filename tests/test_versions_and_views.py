"""Repaired histories, crime versions, views, map cells, spellings and merged documents, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from casebook.operators.temporal import settled_history
from casebook.plans import dashboard, documents, spelling, versions, views
from casebook.tables import table_path
from tests.cases import write_tables

DAY = dt.date(2020, 1, 1)
OPEN = dt.date(5999, 12, 31)


def day(n):
    return DAY + dt.timedelta(days=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_older_version_holds_again_after_a_younger_one(spark):
    assignments = [(1, 7, day(0), OPEN), (1, 8, day(10), day(19)), (1, 9, day(15), day(12)), (None, 7, day(0), day(1)),
                   (2, 5, day(0), day(4)), (2, 5, day(5), day(9)), (2, 5, day(3), day(9)), (2, 10, day(20), day(20)), (2, 9, day(20), day(21))]
    grades = [(1, "b", day(0), day(5)), (1, "B", day(0), day(3))]
    got = versions.repair_detective_histories(spark, write_tables(spark, assignment_history=assignments, grade_history=grades))
    a, g = "assignment_history", "grade_history"
    assert rows(got) == sorted([
        (a, 1, "7", day(0), day(9)), (a, 1, "8", day(10), day(19)), (a, 1, "7", day(20), OPEN),
        (a, 2, "5", day(0), day(9)), (a, 2, "9", day(20), day(21)),
        (g, 1, "B", day(0), day(3)), (g, 1, "b", day(4), day(5))], key=str)


def test_settled_history_matches_a_reading_day_by_day(spark):
    pick = random.Random(6)
    schema = "k long, v string, f date, t date"
    history = []
    for _ in range(250):
        start = pick.randrange(60)
        history.append((pick.randrange(12), pick.choice("abc"), day(start), day(start + pick.randrange(-2, 25))))
    held = {}
    for k in range(12):
        for n in range(90):
            covering = [(-(f - DAY).days, v) for key, v, f, t in history if key == k and f <= day(n) <= t]
            if covering:
                held[k, n] = min(covering)[1]
    settled = settled_history(spark.createDataFrame(history, schema), "k", "v", "f", "t")
    got = rows(settled)
    assert {(k, n): v for k, v, f, t in got for n in range((f - DAY).days, (t - DAY).days + 1)} == held
    assert all(held.get((k, (t - DAY).days + 1)) != v for k, v, f, t in got)
    assert rows(settled_history(settled, "k", "v", "f", "t")) == got


def test_crime_versions(spark):
    at = lambda n: dt.datetime(2026, 1, n)
    image = (at(1), 3, "Theft", 4)
    changes = [(1, 50, "I", at(1), *image), (2, 50, "U", at(5), *image), (2, 50, "U", at(5), *image), (3, 50, "D", at(4), None, None, None, None),
               (4, 50, "U", at(9), *image), (5, 51, "D", at(2), None, None, None, None)]
    got = versions.crime_version_history(spark, write_tables(spark, crime_changes=changes))
    assert [(r.change_id, r.valid_from, r.valid_to) for r in got.orderBy("change_id").collect()] == [
        (1, at(1), at(5)), (2, at(5), at(4)), (4, at(9), dt.datetime(5999, 12, 31))]


def test_views_follow_their_tables(spark):
    folder = write_tables(spark, detective_roster=[(1, "Ann", 3, 4, 5)], suspect_records=[(1, "x", "f", 20, "t", 1, dt.datetime(2024, 1, n)) for n in (1, 2)])
    for _ in range(2):
        assert rows(views.publish_case_views(spark, folder)) == [("case_files_view", 0), ("current_suspects_view", 1), ("detectives_view", 1)]
    spark.createDataFrame([(2, "Bo", 3, 4, 5)], spark.table("detectives_view").schema).write.mode("append").parquet(table_path(folder, "detective_roster"))
    assert spark.table("detectives_view").count() == 2
    for _ in range(2):
        views.drop_case_views(spark)
    assert not spark.catalog.tableExists("detectives_view")
    assert spark.read.parquet(table_path(folder, "detective_roster")).count() == 2


def test_views_show_what_the_jobs_return(spark, sf0001):
    from casebook.plans.history import crime_case_files, dedup_suspect_records
    views.publish_case_views(spark, sf0001)
    for name, job in (("current_suspects_view", dedup_suspect_records), ("case_files_view", crime_case_files)):
        shown, made = spark.table(name), job(spark, sf0001)
        assert shown.exceptAll(made).isEmpty() and made.exceptAll(shown).isEmpty()
    views.drop_case_views(spark)


def test_map_cells_have_exact_edges(spark):
    places = [(1, "0.3", "-0.1"), (2, "0.299999", "-0.100001"), (3, "90", "180"), (4, "90.000001", "0"), (5, None, None)]
    from decimal import Decimal
    places = [(i, lat and Decimal(lat), lon and Decimal(lon), "Outdoor", "Park") for i, lat, lon in places]
    crimes = [(i, dt.datetime(2020, 1, i), place, "Theft", 1) for i, place in enumerate([1, 1, 2, 3, 4, 5, 6, None], 1)]
    got = dashboard.crime_map_density(spark, write_tables(spark, crime_places=places, crime_reports=crimes), "0.1")
    assert [(str(r.cell_south), str(r.cell_west), r.crimes_num, r.last_crime.day) for r in got.orderBy("cell_south").collect()] == [
        ("None", "None", 4, 8), ("0.200000", "-0.200000", 1, 3), ("0.300000", "-0.100000", 2, 2), ("90.000000", "180.000000", 1, 4)]


def test_most_frequent_spelling_is_the_standard(spark):
    towns = ["Vale", "vale ", " VALE", "VALE", "Moor  End", "moor end", None, "Vale"]
    people = [(i, "n", "F" if i else "f", 20, town, 0, None) for i, town in enumerate(towns)]
    got = spelling.standardize_text_values(spark, write_tables(spark, suspect_records=people))
    place = "suspect_records.home_town"
    assert rows(got) == sorted([
        (place, "Vale", "VALE", 2), (place, "vale ", "VALE", 1), (place, " VALE", "VALE", 1), (place, "VALE", "VALE", 1),
        (place, "Moor  End", "Moor End", 1), (place, "moor end", "Moor End", 1),
        ("suspect_records.gender", "f", "F", 1), ("suspect_records.gender", "F", "F", 7)], key=str)


def test_documents_merge_into_crimes(spark):
    at = lambda n: dt.datetime(2026, 1, n)
    crimes = [(1, at(1), 10, "Theft", 20), (1, at(2), 11, None, 21), (2, at(3), 12, "Fraud", 22)]
    # Documents made up for the test, some of them broken.
    docs = [(1, "crime", '{"crime_id": 1, "crime_type": "Old"}', at(1)), (2, "crime", '{"crime_id": "1", "crime_type": "New", "detective": null}', at(2)),
            (3, "crime", '{"crime_id": 3, "crime_date": "2026-01-05 00:00:00", "crime_place": 13, "crime_type": "Arson", "detective": 23}', at(1)),
            (4, "crime", '{"crime_id": 4, "crime_type": "Arson"}', at(1)), (5, "crime", "{", at(1)), (6, "crime", "[1]", at(1)),
            (7, "crime", '{"crime_type": "Arson"}', at(1)), (8, "detective", '{"crime_id": 2, "crime_type": "Other"}', at(1))]
    got = documents.merge_crime_documents(spark, write_tables(spark, crime_reports=crimes, case_documents=docs))
    assert rows(got) == sorted([(1, at(1), 10, "New", 20, "updated"), (1, at(2), 11, "New", 21, "updated"),
                                (2, at(3), 12, "Fraud", 22, "kept"), (3, at(5), 13, "Arson", 23, "inserted")], key=str)
