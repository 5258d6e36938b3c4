"""The five dashboard datasets and their joint refresh.

Each panel is aggregated in Spark; the dashboard only draws the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.aggregates import (
    count_rows, first_n_by_value_counts, positions, share_of_total,
)
from casebook.plans.common import table, tables
from casebook.sources.storage import publish_all


def _yearly(crimes: DataFrame, max_years: int) -> DataFrame:
    return (crimes.where(F.col("crime_date").isNotNull())
            .groupBy(F.year("crime_date").cast("int").alias("crime_year"))
            .agg(F.count(F.lit(1)).alias("crimes_num"))
            .orderBy("crime_year").limit(max_years))


def panel_yearly_counts(spark: SparkSession, folder: str, max_years: int = 1000) -> DataFrame:
    """Crimes per calendar year, ascending, at most ``max_years`` years."""
    return _yearly(table(spark, folder, "crime_reports"), max_years)


PANEL_YEARLY_COUNTS_SQL = """
SELECT CAST(year(crime_date) AS INTEGER) AS crime_year, count(*) AS crimes_num
FROM crime_reports WHERE crime_date IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 1000
"""


def _type_counts(crimes: DataFrame) -> DataFrame:
    counts = count_rows(crimes, ["crime_type"], "crimes_num")
    return positions(counts, [F.desc("crimes_num"), F.asc_nulls_last("crime_type")]) \
        .select("position", "crime_type", "crimes_num")


def panel_crime_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes per stored type with their display position, largest first."""
    return _type_counts(table(spark, folder, "crime_reports"))


PANEL_CRIME_TYPE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, crime_type ASC NULLS LAST) AS INTEGER) AS position,
       crime_type, count(*) AS crimes_num
FROM crime_reports GROUP BY crime_type
"""


def _towns(suspects: DataFrame) -> DataFrame:
    return count_rows(suspects, ["home_town"], "suspects_num").orderBy(F.asc_nulls_last("home_town"))


def panel_town_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect records per home town, by town."""
    return _towns(table(spark, folder, "suspect_records"))


PANEL_TOWN_COUNTS_SQL = """
SELECT home_town, count(*) AS suspects_num FROM suspect_records GROUP BY home_town ORDER BY home_town
"""


def _ages(suspects: DataFrame, limit: int) -> DataFrame:
    return first_n_by_value_counts(suspects, "age", limit, "suspects_num")


def panel_age_histogram(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Suspects per exact age among the ``limit`` youngest records."""
    return _ages(table(spark, folder, "suspect_records"), limit)


PANEL_AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS suspects_num FROM (
  SELECT age FROM suspect_records ORDER BY age ASC NULLS LAST LIMIT 1000) t
GROUP BY age
"""


def _genders(suspects: DataFrame) -> DataFrame:
    return share_of_total(count_rows(suspects, ["gender"], "suspects_num"),
                          "suspects_num", "share_pct")


def panel_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect records per gender and their percentage of all records."""
    return _genders(table(spark, folder, "suspect_records"))


PANEL_GENDER_SHARE_SQL = """
SELECT gender, count(*) AS suspects_num,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM suspect_records GROUP BY gender
"""


def publish_dashboard(spark: SparkSession, crimes: DataFrame, suspects: DataFrame) -> dict[str, DataFrame]:
    """Recompute all five panels and publish them together.

    Every panel is written as a table before any is returned, so readers
    see either the new set of panels or the old one.
    """
    return publish_all(spark, {
        "panel_yearly_counts": _yearly(crimes, 1000),
        "panel_crime_type_counts": _type_counts(crimes),
        "panel_town_counts": _towns(suspects),
        "panel_age_histogram": _ages(suspects, 1000),
        "panel_gender_share": _genders(suspects),
    }, "dashboard")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five panels from the current tables; list each with its row count."""
    published = publish_dashboard(spark, table(spark, folder, "crime_reports"),
                                  table(spark, folder, "suspect_records"))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "row_count")
             for name, df in published.items()]
    return reduce(DataFrame.unionByName, parts)


def crime_map_density(spark: SparkSession, folder: str, cell_degrees: str = "1") -> DataFrame:
    """Crimes per cell of a map grid, with the latest date; edges are exact decimals.

    A point on an edge belongs to the cell north or east of it. Crimes without
    a known and possible position form one row with null edges. Crimes are
    counted per place before they meet the places, so a busy place is one row.
    """
    crimes, places = tables(spark, folder, "crime_reports", "crime_places")
    per_place = crimes.groupBy(F.col("crime_place").alias("place_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("crime_date").alias("last"))
    size = F.lit(cell_degrees).cast("decimal(10,6)")
    located = places.where(F.abs("latitude") <= 90).where(F.abs("longitude") <= 180).select(
        "place_id", *[(F.floor(F.col(c) / size) * size).cast("decimal(10,6)").alias(edge)
                      for c, edge in (("latitude", "cell_south"), ("longitude", "cell_west"))])
    return (per_place.join(located, "place_id", "left").groupBy("cell_south", "cell_west")
            .agg(F.sum("n").alias("crimes_num"), F.max("last").alias("last_crime")))


CRIME_MAP_DENSITY_SQL = """
SELECT CAST(floor(p.latitude) AS DECIMAL(10,6)) AS cell_south, CAST(floor(p.longitude) AS DECIMAL(10,6)) AS cell_west,
       count(*) AS crimes_num, max(c.crime_date) AS last_crime
FROM crime_reports c LEFT JOIN crime_places p
  ON p.place_id = c.crime_place AND p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
GROUP BY 1, 2
"""
