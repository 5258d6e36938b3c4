"""Stored results are served until refreshed; period reloads replace the whole target."""

from __future__ import annotations

import datetime as dt
import tempfile

from casebook.plans import dashboard, live, maintenance
from casebook.plans.common import table
from casebook.streaming.counts import CountStore
from tests.cases import write_tables

T = dt.datetime


def test_store_serves_stored_rows_until_refresh(spark):
    small = write_tables(spark, crime_reports=[(1, T(2020, 1, 1), None, "Theft", None)])
    grown = write_tables(spark, crime_reports=[(1, T(2020, 1, 1), None, "Theft", None),
                                               (2, T(2020, 1, 2), None, "Theft", None),
                                               (3, T(2020, 1, 3), None, None, None)])
    store = CountStore(spark, tempfile.mkdtemp(prefix="store-") + "/counts")
    store.refresh(table(spark, small, "crime_reports"))
    assert {(r.crime_type, r.crimes_num) for r in store.read().collect()} == {("Theft", 1)}
    # The table grows, but reads still serve the stored counts.
    assert {(r.crime_type, r.crimes_num) for r in store.read().collect()} == {("Theft", 1)}
    store.refresh(table(spark, grown, "crime_reports"))
    assert {(r.crime_type, r.crimes_num) for r in store.read().collect()} == {("Theft", 2), (None, 1)}
    looked = {r.crime_type: r.crimes_num for r in live.crime_type_count_lookup(
        spark, grown, ["Theft", "Piracy", None], store=store.root).collect()}
    assert looked == {"Theft": 2, "Piracy": 0, None: 1}


def test_period_reload_replaces_whole_target(spark):
    folder = write_tables(spark, crime_reports=[(1, T(2020, 1, 1), None, "Theft", None),
                                                (2, T(2020, 12, 31, 8), None, "Theft", None),
                                                (3, T(2021, 1, 1), None, "Theft", None)])
    target = "casebook_reload_test.period"
    first = sorted(r.crime_id for r in maintenance.reload_crime_period(
        spark, folder, "2020-01-01", "2020-12-31", target).collect())
    again = sorted(r.crime_id for r in maintenance.reload_crime_period(
        spark, folder, "2020-01-01", "2020-12-31", target).collect())
    other = sorted(r.crime_id for r in maintenance.reload_crime_period(
        spark, folder, "2021-01-01", "2021-01-01", target).collect())
    assert first == again == [1]
    assert other == [3]


def test_dashboard_publishes_the_five_panels(spark, sf001):
    published = dashboard.publish_dashboard(spark, table(spark, sf001, "crime_reports"),
                                            table(spark, sf001, "suspect_records"))
    for name, df in published.items():
        single = getattr(dashboard, name)(spark, sf001)
        assert df.exceptAll(single).isEmpty() and single.exceptAll(df).isEmpty()
    counts = {r.dataset: r.row_count for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert counts == {name: df.count() for name, df in published.items()}
