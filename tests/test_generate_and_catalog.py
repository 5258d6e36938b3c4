"""Generated data keeps its invariants; catalog jobs report what is stored."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.plans import synthetic
from casebook.sources.generate import case_tables
from casebook.tables import CORE_TABLES


def test_generated_tables_are_clean(spark, sf0001):
    for r in synthetic.generate_case_data(spark, sf0001, scale=2.0).collect():
        assert r.duplicate_keys == 0 and r.orphan_rows == 0 and r.row_count > 0


def test_generated_values_follow_their_rules(spark):
    sizes = {"police_departments": 50, "detective_roster": 200, "crime_places": 3000,
             "suspect_records": 300, "crime_reports": 2000, "suspect_links": 4000}
    first, second = case_tables(spark, sizes, seed=11), case_tables(spark, sizes, seed=11)
    for name in CORE_TABLES:
        assert first[name].exceptAll(second[name]).isEmpty()
    crimes = first["crime_reports"]
    rising = crimes.withColumn("_prev", F.lag("crime_date").over(Window.orderBy("crime_id")))
    assert rising.where(F.col("_prev") > F.col("crime_date")).isEmpty()
    shares = {r.place_type: r.n / sizes["crime_places"]
              for r in first["crime_places"].groupBy("place_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    for kind, weight in [("Outdoor", 36), ("Indoor", 45), ("Transit", 20)]:
        assert abs(shares[kind] - weight / 101) < 0.04
    dets = first["detective_roster"]
    assert dets.where(~F.col("experience").between(0, 30) | ~F.col("solved_crimes_num").between(0, 50)).isEmpty()
