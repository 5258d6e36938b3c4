"""Filters, joins, subqueries, set operations and per-department windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import as_timestamp, day_start, recency_label
from casebook.functions.numbers import exact_mean, round_half_away
from casebook.functions.text import ends_with_exact, reverse_words
from casebook.operators.aggregates import positions
from casebook.operators.relational import greater_than_all, hot_keys, salted_join
from casebook.operators.windows import dense_rank_in_group, with_group_stats
from casebook.plans.common import id_frame, table, tables

CRIME_COLUMNS = ["crime_id", "crime_date", "crime_place", "crime_type", "detective"]
DETECTIVE_COLUMNS = ["detective_id", "full_name", "experience", "solved_crimes_num", "department"]
SUSPECT_COLUMNS = ["suspect_id", "full_name", "gender", "age", "home_town", "crimes_num",
                   "registered_at"]

# Parameter defaults used when a caller gives none.
DEFAULT_TOWN = "Ashford Vale"
DEFAULT_SURNAME = "Pellworth"
DEFAULT_CRIME_TYPE = "Robbery"
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)


def largest_department(dets: DataFrame) -> Column:
    """The department with the most detectives, ties to the lowest id (a scalar)."""
    counts = (dets.where(F.col("department").isNotNull())
              .groupBy("department").agg(F.count(F.lit(1)).alias("_n")))
    return counts.select(F.max_by("department", F.struct(F.col("_n"), -F.col("department")))).scalar()


def detectives_by_filter(spark: SparkSession, folder: str, department: int | None = None,
                         max_experience: int = 20, min_solved: int = 20) -> DataFrame:
    """Detectives of one department with experience < 20 and solved > 20.

    Without a department, the largest department is used.
    """
    dets = table(spark, folder, "detective_roster")
    keep = (F.col("experience") < max_experience) & (F.col("solved_crimes_num") > min_solved)
    chosen = largest_department(dets) if department is None else F.lit(department)
    return dets.where((F.col("department") == chosen) & keep).select(*DETECTIVE_COLUMNS)


DETECTIVES_BY_FILTER_SQL = """
WITH best AS (SELECT department FROM detective_roster WHERE department IS NOT NULL
              GROUP BY department ORDER BY count(*) DESC, department LIMIT 1)
SELECT detective_id, full_name, experience, solved_crimes_num, department
FROM detective_roster WHERE department = (SELECT department FROM best)
  AND experience < 20 AND solved_crimes_num > 20
"""


def crimes_in_year(spark: SparkSession, folder: str, year: int = 2003) -> DataFrame:
    """Crimes from 1 January to 31 December of ``year``, both at midnight."""
    crimes = table(spark, folder, "crime_reports")
    lo, hi = day_start(f"{year:04d}-01-01"), day_start(f"{year:04d}-12-31")
    return (crimes.where(F.col("crime_date").between(lo, hi))
            .select("crime_id", "crime_date").orderBy("crime_date", "crime_id"))


CRIMES_IN_YEAR_SQL = """
SELECT crime_id, crime_date FROM crime_reports
WHERE crime_date BETWEEN TIMESTAMP '2003-01-01 00:00:00' AND TIMESTAMP '2003-12-31 00:00:00'
ORDER BY crime_date, crime_id
"""


def suspects_name_suffix(spark: SparkSession, folder: str,
                         suffix: str = DEFAULT_SURNAME) -> DataFrame:
    """Suspect records whose full name ends exactly with ``suffix``."""
    sus = table(spark, folder, "suspect_records")
    return sus.where(ends_with_exact(F.col("full_name"), suffix)).select("suspect_id", "full_name")


SUSPECTS_NAME_SUFFIX_SQL = f"""
SELECT suspect_id, full_name FROM suspect_records WHERE suffix(full_name, '{DEFAULT_SURNAME}')
"""


def suspect_name_lookup(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Names of the requested suspect ids, one row per matching record.

    ``ids`` is a list or a DataFrame of ids; by default every suspect that
    appears in the link table is looked up.
    """
    sus, links = tables(spark, folder, "suspect_records", "suspect_links")
    wanted = id_frame(spark, links.select("suspect_id") if ids is None else ids, "suspect_id")
    return sus.join(wanted, "suspect_id", "left_semi").select("suspect_id", "full_name")


SUSPECT_NAME_LOOKUP_SQL = """
SELECT suspect_id, full_name FROM suspect_records
WHERE suspect_id IN (SELECT suspect_id FROM suspect_links)
"""


def crime_age_labels(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every crime labelled this year, last year or n years ago."""
    crimes = table(spark, folder, "crime_reports")
    return crimes.select(*CRIME_COLUMNS,
                         recency_label(F.col("crime_date"), as_timestamp(as_of)).alias("when_label"))


CRIME_AGE_LABELS_SQL = """
SELECT crime_id, crime_date, crime_place, crime_type, detective,
  CASE WHEN crime_date IS NULL THEN NULL
       WHEN year(crime_date) = 2026 THEN 'This year'
       WHEN year(crime_date) = 2025 THEN 'Last year'
       ELSE substr(CAST((CASE WHEN crime_date <= TIMESTAMP '2026-06-30 12:00:00'
              THEN datediff('year', crime_date, TIMESTAMP '2026-06-30 12:00:00')
                   - CASE WHEN strftime(crime_date, '%m%d%H%M%S%f') > '0630120000000000' THEN 1 ELSE 0 END
              ELSE -(datediff('year', TIMESTAMP '2026-06-30 12:00:00', crime_date)
                   - CASE WHEN strftime(crime_date, '%m%d%H%M%S%f') < '0630120000000000' THEN 1 ELSE 0 END)
              END) AS VARCHAR), 1, 2) || ' years ago' END AS when_label
FROM crime_reports
"""


def detective_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Junior under 15 solved cases, Middle under 40, otherwise Senior."""
    dets = table(spark, folder, "detective_roster")
    solved = F.col("solved_crimes_num")
    level = F.when(solved < 15, "Junior").when(solved < 40, "Middle").otherwise("Senior")
    return dets.select(*DETECTIVE_COLUMNS, level.alias("level"))


DETECTIVE_SENIORITY_SQL = """
SELECT detective_id, full_name, experience, solved_crimes_num, department,
  CASE WHEN solved_crimes_num < 15 THEN 'Junior' WHEN solved_crimes_num < 40 THEN 'Middle'
       ELSE 'Senior' END AS level
FROM detective_roster
"""


def detectives_small_departments(spark: SparkSession, folder: str,
                                 max_size: int = 100) -> DataFrame:
    """Detectives of departments whose stored size is under ``max_size``."""
    dets, deps = tables(spark, folder, "detective_roster", "police_departments")
    small = deps.where(F.col("department_size") < max_size).select(F.col("department_id").alias("department"), "department_size")
    # Headquarters can hold a large share of all detectives: salt its rows.
    return (salted_join(dets, small, "department")
            .select("detective_id", "full_name", "department", "department_size"))


DETECTIVES_SMALL_DEPARTMENTS_SQL = """
SELECT d.detective_id, d.full_name, d.department, p.department_size
FROM detective_roster d JOIN police_departments p ON d.department = p.department_id
WHERE p.department_size < 100
"""


def detective_suspects(spark: SparkSession, folder: str, detectives=None) -> DataFrame:
    """Suspects linked to each detective's crimes, as a bag of chains."""
    crimes, links, sus = tables(spark, folder, "crime_reports", "suspect_links", "suspect_records")
    crimes = crimes.select(F.col("detective").alias("detective_id"), "crime_id") \
        .where(F.col("detective_id").isNotNull())
    if detectives is not None:
        crimes = crimes.join(id_frame(spark, detectives, "detective_id"), "detective_id", "left_semi")
    linked = links.where(F.col("suspect_id").isNotNull())
    chains = crimes.join(linked, "crime_id")
    names = sus.select("suspect_id", F.col("full_name").alias("suspect_name"))
    # A repeat suspect can hold a large share of all links: salt its chains.
    return (salted_join(chains, names, "suspect_id", hot=hot_keys(linked, "suspect_id", 0.001))
            .select("detective_id", "crime_id", "suspect_id", "suspect_name"))


DETECTIVE_SUSPECTS_SQL = """
SELECT c.detective AS detective_id, c.crime_id, l.suspect_id, s.full_name AS suspect_name
FROM crime_reports c JOIN suspect_links l ON c.crime_id = l.crime_id
JOIN suspect_records s ON s.suspect_id = l.suspect_id
WHERE c.detective IS NOT NULL
"""


def detective_crimes_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every detective with each of their crimes, or one row of nulls.

    Written as an inner join with the crimes as the streamed side plus the
    detectives without crimes: a busy detective's crimes can then be split
    across tasks, which the preserved side of an outer join cannot.
    """
    dets, crimes = tables(spark, folder, "detective_roster", "crime_reports")
    names = dets.select("detective_id", "full_name")
    handled = crimes.select(F.col("detective").alias("detective_id"), "crime_id", "crime_date", "crime_type")
    matched = salted_join(handled, names, "detective_id")
    idle = (names.join(handled.select("detective_id"), "detective_id", "left_anti")
            .select("detective_id", "full_name", F.lit(None).cast("bigint").alias("crime_id"),
                    F.lit(None).cast("timestamp_ntz").alias("crime_date"),
                    F.lit(None).cast("string").alias("crime_type")))
    return matched.select("detective_id", "full_name", "crime_id", "crime_date", "crime_type") \
        .unionByName(idle)


DETECTIVE_CRIMES_OUTER_SQL = """
SELECT d.detective_id, d.full_name, c.crime_id, c.crime_date, c.crime_type
FROM detective_roster d LEFT JOIN crime_reports c ON d.detective_id = c.detective
"""


def crime_detective_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime with its detective, both kept whole as nested records."""
    crimes, dets = tables(spark, folder, "crime_reports", "detective_roster")
    left = crimes.select(F.struct(*CRIME_COLUMNS).alias("crime"), F.col("detective").alias("_k"))
    right = dets.select(F.struct(*DETECTIVE_COLUMNS).alias("detective"), F.col("detective_id").alias("_k"))
    # A busy detective can handle a large share of all crimes: salt its rows.
    return salted_join(left, right, "_k").select("crime", "detective")


CRIME_DETECTIVE_PAIRS_SQL = """
SELECT {'crime_id': c.crime_id, 'crime_date': c.crime_date, 'crime_place': c.crime_place,
        'crime_type': c.crime_type, 'detective': c.detective} AS crime,
       {'detective_id': d.detective_id, 'full_name': d.full_name, 'experience': d.experience,
        'solved_crimes_num': d.solved_crimes_num, 'department': d.department} AS detective
FROM crime_reports c JOIN detective_roster d ON c.detective = d.detective_id
"""


def crimes_with_suspect_from_town(spark: SparkSession, folder: str,
                                  town: str = DEFAULT_TOWN) -> DataFrame:
    """Crimes linked to a suspect from ``town``, one row per such link."""
    crimes, links, sus = tables(spark, folder, "crime_reports", "suspect_links", "suspect_records")
    from_town = sus.where(F.col("home_town") == town).select("suspect_id").distinct()
    # A repeat suspect can hold a large share of the links: salt their rows.
    town_links = salted_join(links, from_town, "suspect_id").select("crime_id")
    return crimes.join(town_links, "crime_id").select("crime_id", "crime_type")


CRIMES_WITH_SUSPECT_FROM_TOWN_SQL = f"""
SELECT c.crime_id, c.crime_type FROM crime_reports c JOIN suspect_links l ON c.crime_id = l.crime_id
WHERE l.suspect_id IN (SELECT suspect_id FROM suspect_records WHERE home_town = '{DEFAULT_TOWN}')
"""


def crimes_of_weak_detectives(spark: SparkSession, folder: str, below: int = 5) -> DataFrame:
    """Crimes whose detective has solved fewer than ``below`` cases."""
    crimes, dets = tables(spark, folder, "crime_reports", "detective_roster")
    weak = dets.where(F.col("solved_crimes_num") < below).select(F.col("detective_id").alias("detective"))
    return (crimes.join(weak, "detective", "left_semi")
            .select("crime_id", "crime_date", "crime_type", "detective"))


CRIMES_OF_WEAK_DETECTIVES_SQL = """
SELECT crime_id, crime_date, crime_type, detective FROM crime_reports c
WHERE EXISTS (SELECT 1 FROM detective_roster d WHERE d.detective_id = c.detective
              AND d.solved_crimes_num < 5)
"""


def suspects_older_than_town(spark: SparkSession, folder: str,
                             town: str = DEFAULT_TOWN) -> DataFrame:
    """Suspect records older than every suspect from ``town`` (SQL ALL rules)."""
    sus = table(spark, folder, "suspect_records")
    others = sus.where(F.col("home_town") == town).select("age")
    return greater_than_all(sus, "age", others, "age").select(*SUSPECT_COLUMNS)


SUSPECTS_OLDER_THAN_TOWN_SQL = f"""
SELECT * FROM suspect_records
WHERE age > ALL (SELECT age FROM suspect_records WHERE home_town = '{DEFAULT_TOWN}')
"""


def crimes_by_type_with_detective(spark: SparkSession, folder: str,
                                  crime_type: str = DEFAULT_CRIME_TYPE) -> DataFrame:
    """Crimes of one type with the detective's name and linked suspect count.

    The suspect count is null, not 0, for a crime without linked suspects.
    Only links of the chosen crimes are kept, and links and suspect records
    are reduced to counts before they are joined.
    """
    crimes, dets, links, sus = tables(spark, folder, "crime_reports", "detective_roster",
                                      "suspect_links", "suspect_records")
    picked = crimes.where(F.col("crime_type") == crime_type)
    records = sus.groupBy("suspect_id").agg(F.count(F.lit(1)).alias("_r"))
    picked_links = links.join(picked.select("crime_id").distinct(), "crime_id", "left_semi")
    pair_counts = (picked_links.groupBy("crime_id", "suspect_id").agg(F.count(F.lit(1)).alias("_l"))
                   .join(records, "suspect_id")
                   .groupBy("crime_id").agg(F.sum(F.col("_l") * F.col("_r")).alias("suspects_num")))
    names = dets.select(F.col("detective_id").alias("detective"),
                        F.col("full_name").alias("detective_name"))
    return (picked.join(names, "detective", "left").join(pair_counts, "crime_id", "left")
            .select("crime_id", "crime_date", "crime_type", "detective_name",
                    F.col("suspects_num").cast("bigint")))


CRIMES_BY_TYPE_WITH_DETECTIVE_SQL = f"""
SELECT c.crime_id, c.crime_date, c.crime_type,
  (SELECT d.full_name FROM detective_roster d WHERE d.detective_id = c.detective) AS detective_name,
  (SELECT count(*) FROM suspect_links l JOIN suspect_records s ON s.suspect_id = l.suspect_id
   WHERE l.crime_id = c.crime_id GROUP BY l.crime_id) AS suspects_num
FROM crime_reports c WHERE c.crime_type = '{DEFAULT_CRIME_TYPE}'
"""


def crimes_of_modal_town(spark: SparkSession, folder: str) -> DataFrame:
    """Crime chains of suspects from the town(s) with the most suspect records."""
    crimes, links, sus = tables(spark, folder, "crime_reports", "suspect_links", "suspect_records")
    counts = (sus.where(F.col("home_town").isNotNull())
              .groupBy("home_town").agg(F.count(F.lit(1)).alias("_n")))
    modal = counts.where(F.col("_n") == counts.select(F.max("_n")).scalar()).select("home_town")
    modal_sus = (sus.join(modal, "home_town", "left_semi")
                 .select("suspect_id", F.col("full_name").alias("suspect"), "home_town"))
    chains = crimes.select("crime_id", "crime_type").join(links, "crime_id")
    hot = hot_keys(links.where(F.col("suspect_id").isNotNull()), "suspect_id", 0.001)
    return salted_join(chains, modal_sus, "suspect_id", hot=hot) \
        .select("crime_id", "crime_type", "suspect", "home_town")


CRIMES_OF_MODAL_TOWN_SQL = """
WITH t AS (SELECT home_town, count(*) n FROM suspect_records WHERE home_town IS NOT NULL
           GROUP BY home_town),
m AS (SELECT home_town FROM t WHERE n = (SELECT max(n) FROM t))
SELECT c.crime_id, c.crime_type, s.full_name AS suspect, s.home_town
FROM crime_reports c JOIN suspect_links l ON c.crime_id = l.crime_id
JOIN suspect_records s ON s.suspect_id = l.suspect_id
WHERE s.home_town IN (SELECT home_town FROM m)
"""


def suspect_crimes(spark: SparkSession, folder: str, suspects=None) -> DataFrame:
    """The crimes of each requested suspect, one row per link and crime row.

    ``suspects`` is a list or DataFrame of ids; by default every suspect
    with a record is requested.
    """
    links, crimes, sus = tables(spark, folder, "suspect_links", "crime_reports", "suspect_records")
    wanted = id_frame(spark, sus.select("suspect_id") if suspects is None else suspects,
                      "suspect_id")
    return (salted_join(links, wanted, "suspect_id").join(crimes, "crime_id")
            .select("suspect_id", *CRIME_COLUMNS))


SUSPECT_CRIMES_SQL = """
SELECT l.suspect_id, c.crime_id, c.crime_date, c.crime_place, c.crime_type, c.detective
FROM suspect_links l JOIN crime_reports c ON l.crime_id = c.crime_id
WHERE l.suspect_id IN (SELECT suspect_id FROM suspect_records)
"""


def suspect_names_reversed(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect names with their word order reversed."""
    sus = table(spark, folder, "suspect_records")
    return sus.select("suspect_id", "full_name",
                      reverse_words(F.col("full_name")).alias("reversed_name"))


SUSPECT_NAMES_REVERSED_SQL = r"""
SELECT suspect_id, full_name,
       array_to_string(list_reverse(list_filter(regexp_split_to_array(full_name, '\s+'), lambda x: x <> '')), ' ')
       AS reversed_name
FROM suspect_records
"""


def top_crime_ids(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` crime rows with the highest ids, numbered in a total order."""
    crimes = table(spark, folder, "crime_reports")
    order = [F.desc_nulls_last("crime_id"), F.asc_nulls_last("crime_type"),
             F.asc_nulls_last("detective"), F.asc_nulls_last("crime_place"),
             F.asc_nulls_last("crime_date")]
    return positions(crimes.orderBy(*order).limit(k), order, bounded=True).select("position", *CRIME_COLUMNS)


TOP_CRIME_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crime_id DESC, crime_type, detective, crime_place, crime_date)
            AS INTEGER) AS position, crime_id, crime_date, crime_place, crime_type, detective
FROM crime_reports ORDER BY position LIMIT 5
"""


def _band(sus: DataFrame, lo: int, hi: int) -> DataFrame:
    return sus.where(F.col("age").between(lo, hi)).select("suspect_id", "full_name", "age")


def suspects_two_age_bands(spark: SparkSession, folder: str, first=(20, 30),
                           second=(25, 35)) -> DataFrame:
    """Suspects of two age bands combined as a bag (UNION ALL)."""
    sus = table(spark, folder, "suspect_records")
    return _band(sus, *first).unionByName(_band(sus, *second))


SUSPECTS_TWO_AGE_BANDS_SQL = """
SELECT suspect_id, full_name, age FROM suspect_records WHERE age BETWEEN 20 AND 30
UNION ALL
SELECT suspect_id, full_name, age FROM suspect_records WHERE age BETWEEN 25 AND 35
"""


def distinct_suspect_union(spark: SparkSession, folder: str, first=(20, 30),
                           second=(25, 35), n: int = 15) -> DataFrame:
    """The first ``n`` rows of the distinct union of two age bands."""
    sus = table(spark, folder, "suspect_records")
    union = _band(sus, *first).unionByName(_band(sus, *second)).distinct()
    order = [F.asc_nulls_last("suspect_id"), F.asc_nulls_last("full_name"), F.asc_nulls_last("age")]
    return positions(union.orderBy(*order).limit(n), order, bounded=True) \
        .select("position", "suspect_id", "full_name", "age")


DISTINCT_SUSPECT_UNION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY suspect_id, full_name, age) AS INTEGER) AS position,
       suspect_id, full_name, age FROM (
  SELECT suspect_id, full_name, age FROM suspect_records WHERE age BETWEEN 20 AND 30
  UNION
  SELECT suspect_id, full_name, age FROM suspect_records WHERE age BETWEEN 25 AND 35) u
ORDER BY position LIMIT 15
"""


def crime_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime with its place's (latitude, longitude), null when unknown."""
    crimes, places = tables(spark, folder, "crime_reports", "crime_places")
    coords = places.select(F.col("place_id").alias("crime_place"),
                           F.struct("latitude", "longitude").alias("coords"))
    # One place can hold a large share of all crimes: salt its rows.
    return salted_join(crimes.select("crime_id", "crime_place"), coords, "crime_place", "left") \
        .select("crime_id", "coords")


CRIME_COORDINATES_SQL = """
SELECT c.crime_id, CASE WHEN p.place_id IS NOT NULL
  THEN {'latitude': p.latitude, 'longitude': p.longitude} END AS coords
FROM crime_reports c LEFT JOIN crime_places p ON c.crime_place = p.place_id
"""


def department_solved_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each detective beside the mean, minimum and maximum of their department."""
    dets = table(spark, folder, "detective_roster")
    out = with_group_stats(dets, "department", {
        "dept_avg": F.avg("solved_crimes_num"),
        "dept_min": F.min("solved_crimes_num"),
        "dept_max": F.max("solved_crimes_num"),
    })
    return out.select("detective_id", "department", "solved_crimes_num",
                      "dept_avg", "dept_min", "dept_max")


DEPARTMENT_SOLVED_STATS_SQL = """
SELECT detective_id, department, solved_crimes_num,
  avg(solved_crimes_num) OVER (PARTITION BY department) AS dept_avg,
  min(solved_crimes_num) OVER (PARTITION BY department) AS dept_min,
  max(solved_crimes_num) OVER (PARTITION BY department) AS dept_max
FROM detective_roster
"""


def detective_department_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank by experience, then solved cases, within each department."""
    dets = table(spark, folder, "detective_roster")
    ranked = dense_rank_in_group(dets, "department",
                                 [("experience", True), ("solved_crimes_num", True)], "dept_rank")
    return ranked.select("detective_id", "department", "experience", "solved_crimes_num",
                         "dept_rank")


DETECTIVE_DEPARTMENT_RANK_SQL = """
SELECT detective_id, department, experience, solved_crimes_num,
  CAST(dense_rank() OVER (PARTITION BY department
        ORDER BY experience DESC NULLS LAST, solved_crimes_num DESC NULLS LAST) AS INTEGER) AS dept_rank
FROM detective_roster
"""


def solved_deviation_from_department(spark: SparkSession, folder: str) -> DataFrame:
    """Solved cases minus the department mean rounded half away from zero."""
    dets = table(spark, folder, "detective_roster")
    out = with_group_stats(dets, "department", {
        "dept_mean_rounded": round_half_away(exact_mean("solved_crimes_num")),
    })
    return out.select("detective_id", "department", "solved_crimes_num", "dept_mean_rounded",
                      (F.col("solved_crimes_num") - F.col("dept_mean_rounded")).alias("deviation"))


SOLVED_DEVIATION_FROM_DEPARTMENT_SQL = """
SELECT detective_id, department, solved_crimes_num, m AS dept_mean_rounded,
       solved_crimes_num - m AS deviation FROM (
  SELECT *, CAST(round(avg(CAST(solved_crimes_num AS DECIMAL(38,6))) OVER (PARTITION BY department))
                 AS INTEGER) AS m
  FROM detective_roster) t
"""


DEFAULT_GIVEN_NAME = "Ada"


def suspects_name_prefix(spark: SparkSession, folder: str, prefix: str = DEFAULT_GIVEN_NAME) -> DataFrame:
    """Suspect records whose full name starts exactly with ``prefix``.

    Case matters and no character of the prefix is a wildcard.
    """
    sus = table(spark, folder, "suspect_records")
    return sus.where(F.startswith(F.col("full_name"), F.lit(prefix))).select("suspect_id", "full_name")


SUSPECTS_NAME_PREFIX_SQL = f"""
SELECT suspect_id, full_name FROM suspect_records WHERE starts_with(full_name, '{DEFAULT_GIVEN_NAME}')
"""
