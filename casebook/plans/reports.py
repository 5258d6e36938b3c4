"""Aggregate reports over crimes, suspects and detectives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.numbers import exact_mean, int_div, round_half_away
from casebook.operators.aggregates import (
    best_positive, count_rows, ratio_per_parent, rows_at_group_max,
)
from casebook.plans.common import id_frame, table, tables
from casebook.sources.storage import snapshot


def solved_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean solved cases per detective, exactly and by integer division."""
    det = table(spark, folder, "detective_roster")
    return det.agg(
        F.avg("solved_crimes_num").alias("actual_avg"),
        F.sum("solved_crimes_num").alias("_sum"),
        F.count("detective_id").alias("_n"),
    ).select("actual_avg", int_div("_sum", "_n").cast("bigint").alias("calc_avg"))


SOLVED_AVERAGE_SQL = """
SELECT avg(solved_crimes_num) AS actual_avg,
       CAST(CASE WHEN count(detective_id) > 0
                 THEN trunc(sum(solved_crimes_num) / count(detective_id)) END AS BIGINT) AS calc_avg
FROM detective_roster
"""


def mean_crimes_at_age(spark: SparkSession, folder: str, age: int = 20) -> DataFrame:
    """Mean stored crime count of the suspect records of one exact age."""
    sus = table(spark, folder, "suspect_records")
    return sus.where(F.col("age") == age).agg(F.avg("crimes_num").alias("mean_crimes"))


MEAN_CRIMES_AT_AGE_SQL = """
SELECT avg(crimes_num) AS mean_crimes FROM suspect_records WHERE age = 20
"""


def _place_stats(spark: SparkSession, folder: str, group: list[str], extra: list[str] = ()) -> DataFrame:
    """Crime count and latest crime date per place attribute(s).

    Crimes are first reduced per (place, extra keys) map-side, so a place
    holding a large share of all crimes is one row before it meets the
    places table; unknown and null places drop out at the join.
    """
    crimes, places = tables(spark, folder, "crime_reports", "crime_places")
    per_place = (crimes.where(F.col("crime_place").isNotNull())
                 .groupBy(F.col("crime_place").alias("place_id"), *extra)
                 .agg(F.count(F.lit(1)).alias("_n"), F.max("crime_date").alias("_last")))
    joined = per_place.join(places.select("place_id", *group), "place_id")
    return joined.groupBy(*group, *extra).agg(F.sum("_n").cast("bigint").alias("crimes_num"),
                                               F.max("_last").alias("last_crime"))


def place_type_crime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes and the latest crime date per place type."""
    return _place_stats(spark, folder, ["place_type"])


PLACE_TYPE_CRIME_STATS_SQL = """
SELECT p.place_type, count(*) AS crimes_num, max(c.crime_date) AS last_crime
FROM crime_reports c JOIN crime_places p ON c.crime_place = p.place_id
GROUP BY p.place_type
"""


def place_object_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes per (place object, crime type), stored as a snapshot table."""
    counts = _place_stats(spark, folder, ["place_object"], ["crime_type"]).drop("last_crime")
    return snapshot(spark, counts, "place_object_type_counts")


PLACE_OBJECT_TYPE_COUNTS_SQL = """
SELECT p.place_object, c.crime_type, count(*) AS crimes_num
FROM crime_reports c JOIN crime_places p ON c.crime_place = p.place_id
GROUP BY p.place_object, c.crime_type
"""


def objects_last_crime_in_year(spark: SparkSession, folder: str,
                               year: int = 2022) -> DataFrame:
    """Place objects whose latest crime happened in ``year``."""
    return _place_stats(spark, folder, ["place_object"]).where(F.year("last_crime") == year)


OBJECTS_LAST_CRIME_IN_YEAR_SQL = """
SELECT place_object, crimes_num, last_crime FROM (
  SELECT p.place_object, count(*) AS crimes_num, max(c.crime_date) AS last_crime
  FROM crime_reports c JOIN crime_places p ON c.crime_place = p.place_id
  GROUP BY p.place_object) t
WHERE year(last_crime) = 2022
"""


def town_crime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total stored crime counts of suspect records per home town."""
    sus = table(spark, folder, "suspect_records")
    return sus.groupBy("home_town").agg(F.sum("crimes_num").cast("bigint").alias("total_crimes"))


TOWN_CRIME_TOTALS_SQL = """
SELECT home_town, CAST(sum(crimes_num) AS BIGINT) AS total_crimes
FROM suspect_records GROUP BY home_town
"""


def max_town_crime_total(spark: SparkSession, folder: str) -> DataFrame:
    """The largest per-town total of stored suspect crime counts."""
    return town_crime_totals(spark, folder).agg(F.max("total_crimes").alias("max_total"))


MAX_TOWN_CRIME_TOTAL_SQL = """
SELECT max(total_crimes) AS max_total FROM (
  SELECT CAST(sum(crimes_num) AS BIGINT) AS total_crimes FROM suspect_records GROUP BY home_town) t
"""


def yearly_suspect_crime_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored crime count of linked suspects per crime year.

    Each chain crime -> link -> suspect record counts once. Crimes and links
    are first reduced to chain multiplicities per (year, suspect), so the
    join to suspects carries at most one row per year for a suspect however
    many links it has; suspect records are reduced to (sum, count) pairs.
    """
    crimes, links, suspects = tables(spark, folder, "crime_reports", "suspect_links",
                                     "suspect_records")
    # Both sides are hash-partitioned on crime_id once: the per-crime counts
    # and the join on crime_id then reuse that partitioning (crime ids are
    # near-unique, so a map-side combine would save little).
    crime_years = (crimes.select("crime_id", F.year("crime_date").alias("crime_year"))
                   .repartition("crime_id")
                   .groupBy("crime_id", "crime_year").agg(F.count(F.lit(1)).alias("_c")))
    link_counts = (links.where(F.col("suspect_id").isNotNull()).select("crime_id", "suspect_id")
                   .repartition("crime_id")
                   .groupBy("crime_id", "suspect_id").agg(F.count(F.lit(1)).alias("_l")))
    chains = (crime_years.join(link_counts, "crime_id")
              .groupBy("crime_year", "suspect_id")
              .agg(F.sum(F.col("_c") * F.col("_l")).alias("_n")))
    per_suspect = suspects.groupBy("suspect_id").agg(
        F.sum("crimes_num").alias("_s"), F.count("crimes_num").alias("_k"))
    weighted = chains.join(per_suspect, "suspect_id")
    out = (weighted.groupBy("crime_year")
           .agg(F.sum(F.col("_n") * F.col("_s")).alias("_num"),
                F.sum(F.col("_n") * F.col("_k")).alias("_den"))
           .select(F.col("crime_year").cast("int"),
                   F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))
                   .cast("double").alias("mean_crimes_num")))
    return out.orderBy(F.desc_nulls_last("mean_crimes_num"), "crime_year")


YEARLY_SUSPECT_CRIME_MEAN_SQL = """
SELECT CAST(year(c.crime_date) AS INTEGER) AS crime_year, avg(s.crimes_num) AS mean_crimes_num
FROM crime_reports c
JOIN suspect_links l ON c.crime_id = l.crime_id
JOIN suspect_records s ON s.suspect_id = l.suspect_id
GROUP BY 1
ORDER BY mean_crimes_num DESC
"""


def crime_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes per stored crime type, most frequent first."""
    crimes = table(spark, folder, "crime_reports")
    return (count_rows(crimes, ["crime_type"], "crimes_num")
            .orderBy(F.desc("crimes_num"), F.asc_nulls_last("crime_type")))


CRIME_TYPE_FREQUENCY_SQL = """
SELECT crime_type, count(*) AS crimes_num FROM crime_reports
GROUP BY crime_type ORDER BY crimes_num DESC
"""


def department_solve_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Solved cases per detective for every department, null when empty."""
    deps, dets = tables(spark, folder, "police_departments", "detective_roster")
    return ratio_per_parent(deps, "department_id", dets, "department",
                            "solved_crimes_num", "solve_ratio")


DEPARTMENT_SOLVE_RATIO_SQL = """
SELECT d.department_id, r.solve_ratio
FROM police_departments d LEFT JOIN (
  SELECT department, sum(solved_crimes_num) / count(*) AS solve_ratio
  FROM detective_roster WHERE department IS NOT NULL GROUP BY department) r
ON d.department_id = r.department
"""


def most_productive_department(spark: SparkSession, folder: str) -> DataFrame:
    """The department with the best positive ratio, ties to the lowest id."""
    return best_positive(department_solve_ratio(spark, folder), "department_id", "solve_ratio")


MOST_PRODUCTIVE_DEPARTMENT_SQL = """
WITH r AS (""" + DEPARTMENT_SOLVE_RATIO_SQL + """),
best AS (SELECT department_id, solve_ratio FROM r WHERE solve_ratio > 0
         ORDER BY solve_ratio DESC, department_id LIMIT 1)
SELECT b.department_id, b.solve_ratio FROM (SELECT 1) one LEFT JOIN best b ON true
"""


def max_solved_in_department(spark: SparkSession, folder: str,
                             departments=None) -> DataFrame:
    """Largest solved count per department, null when it has no detectives.

    ``departments`` lists the ids to report (a list or a DataFrame); by
    default every department row is reported.
    """
    deps, dets = tables(spark, folder, "police_departments", "detective_roster")
    wanted = (deps.select("department_id") if departments is None
              else id_frame(spark, departments, "department_id"))
    maxima = (dets.where(F.col("department").isNotNull())
              .groupBy(F.col("department").alias("department_id"))
              .agg(F.max("solved_crimes_num").alias("max_solved")))
    return wanted.join(maxima, "department_id", "left")


MAX_SOLVED_IN_DEPARTMENT_SQL = """
SELECT d.department_id, m.max_solved FROM police_departments d LEFT JOIN (
  SELECT department, max(solved_crimes_num) AS max_solved FROM detective_roster GROUP BY department) m
ON d.department_id = m.department
"""


def place_object_crime_count(spark: SparkSession, folder: str,
                             place_object: str | None = None) -> DataFrame:
    """Crimes at each kind of place object, 0 when none."""
    crimes, places = tables(spark, folder, "crime_reports", "crime_places")
    if place_object is not None:
        places = places.where(F.col("place_object") == place_object)
    per_place = (crimes.where(F.col("crime_place").isNotNull())
                 .groupBy(F.col("crime_place").alias("place_id"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    objects = places.select("place_object").distinct()
    counts = (places.select("place_id", "place_object").join(per_place, "place_id")
              .groupBy("place_object").agg(F.sum("_n").alias("_n")))
    return (objects.join(counts, "place_object", "left")
            .select("place_object", F.coalesce("_n", F.lit(0)).cast("bigint").alias("crimes_num")))


PLACE_OBJECT_CRIME_COUNT_SQL = """
SELECT o.place_object, coalesce(n.crimes_num, 0) AS crimes_num
FROM (SELECT DISTINCT place_object FROM crime_places) o
LEFT JOIN (SELECT p.place_object, count(*) AS crimes_num
           FROM crime_reports c JOIN crime_places p ON c.crime_place = p.place_id
           GROUP BY p.place_object) n
ON o.place_object = n.place_object
"""


def top_suspects_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect records whose crime count is the highest of their town."""
    sus = table(spark, folder, "suspect_records")
    return (rows_at_group_max(sus, "home_town", "crimes_num")
            .select("suspect_id", "full_name", "home_town", "crimes_num"))


TOP_SUSPECTS_PER_TOWN_SQL = """
SELECT s.suspect_id, s.full_name, s.home_town, s.crimes_num
FROM suspect_records s JOIN (
  SELECT home_town, max(crimes_num) AS m FROM suspect_records
  WHERE home_town IS NOT NULL GROUP BY home_town) t
ON s.home_town = t.home_town AND s.crimes_num = t.m
"""


def approx_distinct_suspects_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct suspects linked to each crime year.

    Computed as an exact two-stage distinct count: (year, suspect) pairs are
    reduced map-side and then counted per year. The result is exact, which
    meets any error bound, and the shuffle carries distinct pairs only.
    """
    crimes, links = tables(spark, folder, "crime_reports", "suspect_links")
    years = crimes.select("crime_id", F.year("crime_date").alias("crime_year")).distinct()
    pairs = (links.where(F.col("suspect_id").isNotNull()).select("crime_id", "suspect_id")
             .distinct().join(years, "crime_id").select("crime_year", "suspect_id").distinct())
    return (pairs.groupBy("crime_year").agg(F.count(F.lit(1)).cast("double").alias("suspects_est"))
            .select(F.col("crime_year").cast("int"), "suspects_est"))


APPROX_DISTINCT_SUSPECTS_PER_YEAR_SQL = """
SELECT CAST(year(c.crime_date) AS INTEGER) AS crime_year,
       CAST(count(DISTINCT l.suspect_id) AS DOUBLE) AS suspects_est
FROM crime_reports c JOIN suspect_links l ON c.crime_id = l.crime_id
WHERE l.suspect_id IS NOT NULL GROUP BY 1
"""


def suspect_age_range_profile(spark: SparkSession, folder: str, lo: int = 18,
                              hi: int = 61) -> DataFrame:
    """Suspects of an age range beside the range's rounded mean, min and max.

    The range statistics are scalar subqueries, computed once.
    """
    sus = table(spark, folder, "suspect_records")
    picked = sus.where(F.col("age").between(lo, hi))
    avg = picked.select(round_half_away(exact_mean("crimes_num"))).scalar()
    low = picked.select(F.min("crimes_num")).scalar()
    high = picked.select(F.max("crimes_num")).scalar()
    return picked.select(
        "suspect_id", "age", (F.col("crimes_num") - avg).cast("int").alias("crimes_diff"),
        avg.alias("crimes_avg"), low.alias("crimes_min"), high.alias("crimes_max"))


SUSPECT_AGE_RANGE_PROFILE_SQL = """
WITH q AS (SELECT * FROM suspect_records WHERE age BETWEEN 18 AND 61),
s AS (SELECT CAST(round(avg(CAST(crimes_num AS DECIMAL(38,6)))) AS INTEGER) AS crimes_avg,
             min(crimes_num) AS crimes_min, max(crimes_num) AS crimes_max FROM q)
SELECT q.suspect_id, q.age, CAST(q.crimes_num - s.crimes_avg AS INTEGER) AS crimes_diff,
       s.crimes_avg, s.crimes_min, s.crimes_max
FROM q, s
"""


def department_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Detectives per department beside the stored size, and the drift between them.

    The stored department_size is maintained by transfers and edits, so it
    can drift from the roster; drift = department_size - members.
    """
    deps, dets = tables(spark, folder, "police_departments", "detective_roster")
    members = (dets.where(F.col("department").isNotNull())
               .groupBy(F.col("department").alias("department_id"))
               .agg(F.count(F.lit(1)).alias("_m")))
    return (deps.select("department_id", "department_size").join(members, "department_id", "left")
            .select("department_id", "department_size",
                    F.coalesce("_m", F.lit(0)).cast("bigint").alias("members"),
                    (F.col("department_size") - F.coalesce("_m", F.lit(0))).cast("bigint").alias("drift")))


DEPARTMENT_MEMBER_COUNTS_SQL = """
SELECT d.department_id, d.department_size, coalesce(m.n, 0) AS members,
       CAST(d.department_size - coalesce(m.n, 0) AS BIGINT) AS drift
FROM police_departments d LEFT JOIN (
  SELECT department, count(*) AS n FROM detective_roster WHERE department IS NOT NULL GROUP BY department) m
ON m.department = d.department_id
"""


def stale_department_sizes(spark: SparkSession, folder: str, tolerance: int = 0) -> DataFrame:
    """Departments whose stored size is missing or off the head count by more than ``tolerance``.

    The worklist of a size repair: department_id, department_size, members
    and drift as in ``department_member_counts``, only for departments with a
    null size or an absolute drift above the tolerance.
    """
    counts = department_member_counts(spark, folder)
    return counts.where(F.col("department_size").isNull() | (F.abs("drift") > F.lit(tolerance)))


STALE_DEPARTMENT_SIZES_SQL = """
SELECT * FROM (""" + DEPARTMENT_MEMBER_COUNTS_SQL + """) c
WHERE department_size IS NULL OR abs(drift) > 0
"""
