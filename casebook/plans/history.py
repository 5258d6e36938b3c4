"""Versioned histories, boss hierarchies and per-crime case files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.hierarchy import forest_levels, ladder_parents
from casebook.operators.relational import hot_keys, salted_join
from casebook.operators.temporal import as_of_value, interval_join, range_problems
from casebook.operators.windows import dense_rank_in_group
from casebook.plans.common import table, tables
from casebook.plans.lookups import largest_department
from casebook.sources.storage import snapshot


def assignment_grade_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Department and grade histories joined over time, clipped to overlaps."""
    assign, grades = tables(spark, folder, "assignment_history", "grade_history")
    return interval_join(assign, grades, "detective_id", "valid_from", "valid_to",
                         ["department"], ["grade"]) \
        .select("detective_id", "department", "grade", "valid_from", "valid_to")


ASSIGNMENT_GRADE_TIMELINE_SQL = """
SELECT * FROM (
  SELECT coalesce(a.detective_id, g.detective_id) AS detective_id, a.department, g.grade,
         greatest(a.valid_from, g.valid_from) AS valid_from, least(a.valid_to, g.valid_to) AS valid_to
  FROM assignment_history a FULL JOIN grade_history g ON a.detective_id = g.detective_id) t
WHERE valid_from <= valid_to
"""


def _crime_departments(crimes: DataFrame, assign: DataFrame) -> DataFrame:
    days = crimes.select("detective", F.to_date("crime_date").alias("_day"))
    return as_of_value(days, "detective", "_day", assign, "detective_id", "department",
                       "valid_from", "valid_to")


def crime_department_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime with the department its detective belonged to that day."""
    crimes, assign = tables(spark, folder, "crime_reports", "assignment_history")
    mapping = _crime_departments(crimes, assign)
    dated = crimes.withColumn("_day", F.to_date("crime_date"))
    return (dated.join(mapping, ["detective", "_day"], "left")
            .select("crime_id", "crime_date", "detective", "department"))


_AS_OF_SQL = """
WITH m AS (
  SELECT detective, day, arg_max(department, [epoch_ms(valid_from)::BIGINT, -department]) AS department
  FROM (SELECT DISTINCT detective, CAST(crime_date AS DATE) AS day FROM crime_reports
        WHERE detective IS NOT NULL) c
  JOIN assignment_history a ON a.detective_id = c.detective AND a.valid_from <= c.day AND c.day <= a.valid_to
  GROUP BY detective, day)
"""

CRIME_DEPARTMENT_AS_OF_SQL = _AS_OF_SQL + """
SELECT c.crime_id, c.crime_date, c.detective, m.department
FROM crime_reports c LEFT JOIN m ON m.detective = c.detective AND m.day = CAST(c.crime_date AS DATE)
"""


def department_yearly_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes per department and year, by the detective's department that day.

    Crimes are first counted per (detective, day); only those counts meet
    the history, and the department totals add them up.
    """
    crimes, assign = tables(spark, folder, "crime_reports", "assignment_history")
    per_day = (crimes.where(F.col("crime_date").isNotNull())
               .groupBy("detective", F.to_date("crime_date").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_n")))
    mapping = as_of_value(per_day, "detective", "_day", assign, "detective_id", "department",
                          "valid_from", "valid_to")
    return (per_day.join(mapping, ["detective", "_day"], "left")
            .groupBy("department", F.year("_day").cast("int").alias("crime_year"))
            .agg(F.sum("_n").cast("bigint").alias("crimes_num")))


DEPARTMENT_YEARLY_CRIMES_SQL = _AS_OF_SQL + """
SELECT m.department, CAST(year(c.crime_date) AS INTEGER) AS crime_year, count(*) AS crimes_num
FROM crime_reports c LEFT JOIN m ON m.detective = c.detective AND m.day = CAST(c.crime_date AS DATE)
WHERE c.crime_date IS NOT NULL GROUP BY 1, 2
"""


def check_history_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Null ids, reversed ranges, overlaps and gaps in both histories."""
    assign, grades = tables(spark, folder, "assignment_history", "grade_history")
    a = range_problems(assign, "detective_id", "department", "valid_from", "valid_to")
    g = range_problems(grades, "detective_id", "grade", "valid_from", "valid_to")
    cols = ["detective_id", "value", "valid_from", "valid_to", "problem"]
    return (a.select(F.lit("assignment_history").alias("table_name"), *cols)
            .unionByName(g.select(F.lit("grade_history").alias("table_name"), *cols)))


def _history_problems_sql(table_name: str, value: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, detective_id, value, valid_from, valid_to, problem FROM (
  WITH r AS (SELECT DISTINCT detective_id, CAST({value} AS VARCHAR) AS value, valid_from, valid_to
             FROM {table_name}),
  ok AS (SELECT * FROM r WHERE detective_id IS NOT NULL AND valid_from <= valid_to)
  SELECT *, 'null_id' AS problem FROM r WHERE detective_id IS NULL
  UNION ALL SELECT *, 'reversed' FROM r WHERE valid_from > valid_to
  UNION ALL SELECT *, 'overlap' FROM ok a WHERE EXISTS (
    SELECT 1 FROM ok b WHERE b.detective_id = a.detective_id
      AND (b.value IS DISTINCT FROM a.value OR b.valid_from <> a.valid_from OR b.valid_to <> a.valid_to)
      AND b.valid_from <= a.valid_to AND a.valid_from <= b.valid_to)
  UNION ALL SELECT *, 'gap' FROM ok a WHERE (
    SELECT min(b.valid_from) FROM ok b WHERE b.detective_id = a.detective_id
      AND b.valid_from > a.valid_from) > a.valid_to + 1) t
"""


CHECK_HISTORY_RANGES_SQL = (_history_problems_sql("assignment_history", "department")
                            + " UNION ALL " + _history_problems_sql("grade_history", "grade"))


def _ranked_detectives(dets: DataFrame) -> DataFrame:
    staffed = dets.where(F.col("department").isNotNull())
    return dense_rank_in_group(staffed, "department",
                               [("experience", True), ("solved_crimes_num", True)], "dept_rank")


def _bosses(dets: DataFrame) -> DataFrame:
    return ladder_parents(_ranked_detectives(dets), "department", "dept_rank",
                          "detective_id", "boss")


def detective_boss_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each staffed detective's boss from the department seniority ladder."""
    dets = table(spark, folder, "detective_roster")
    return _bosses(dets).select("detective_id", "full_name", "department", "dept_rank", "boss")


DETECTIVE_BOSS_ASSIGNMENT_SQL = """
WITH r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY department
             ORDER BY experience DESC, solved_crimes_num DESC) AS INTEGER) AS dept_rank
           FROM detective_roster WHERE department IS NOT NULL),
h AS (SELECT department, dept_rank, min(detective_id) AS head FROM r GROUP BY ALL)
SELECT r.detective_id, r.full_name, r.department, r.dept_rank, h.head AS boss
FROM r LEFT JOIN h ON h.department = r.department
  AND h.dept_rank = CASE WHEN r.dept_rank IN (2, 3) THEN 1 WHEN r.dept_rank >= 4 THEN r.dept_rank - 2 END
"""


def _levels(dets: DataFrame) -> DataFrame:
    bosses = _bosses(dets)
    levels = forest_levels(bosses.select("detective_id", "boss"), "detective_id", "boss")
    return (bosses.join(levels, "detective_id")
            .select("detective_id", "full_name", "department", "boss",
                    F.col("level").alias("boss_level")))


def detective_boss_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every detective below the top of their department's hierarchy."""
    return _levels(table(spark, folder, "detective_roster"))


DETECTIVE_BOSS_LEVELS_SQL = """
WITH RECURSIVE r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY department
             ORDER BY experience DESC, solved_crimes_num DESC) AS INTEGER) AS dept_rank
           FROM detective_roster WHERE department IS NOT NULL),
h AS (SELECT department, dept_rank, min(detective_id) AS head FROM r GROUP BY ALL),
b AS (SELECT r.detective_id, r.full_name, r.department, h.head AS boss FROM r LEFT JOIN h
      ON h.department = r.department AND h.dept_rank = CASE WHEN r.dept_rank IN (2, 3) THEN 1
         WHEN r.dept_rank >= 4 THEN r.dept_rank - 2 END),
w AS (SELECT detective_id, full_name, department, boss, 0 AS boss_level FROM b WHERE boss IS NULL
      UNION ALL
      SELECT b.detective_id, b.full_name, b.department, b.boss, w.boss_level + 1
      FROM b JOIN w ON b.boss = w.detective_id)
SELECT detective_id, full_name, department, boss, CAST(boss_level AS INTEGER) AS boss_level FROM w
"""


def department_hierarchy(spark: SparkSession, folder: str, department: int | None = None) -> DataFrame:
    """The boss hierarchy walked from one department's top detectives.

    Without a department, the largest department is walked. Bosses belong to
    the department of their detectives, so no other department is read further.
    """
    dets = table(spark, folder, "detective_roster")
    chosen = largest_department(dets) if department is None else F.lit(department).cast("bigint")
    return _levels(dets.where(F.col("department") == chosen))


DEPARTMENT_HIERARCHY_SQL = """
SELECT * FROM (""" + DETECTIVE_BOSS_LEVELS_SQL + """) w
WHERE department = (SELECT department FROM detective_roster WHERE department IS NOT NULL
                    GROUP BY department ORDER BY count(*) DESC, department LIMIT 1)
"""


def dedup_suspect_records(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per suspect from repeated registrations."""
    return current_suspects(table(spark, folder, "suspect_records"))


def current_suspects(sus: DataFrame) -> DataFrame:
    """Latest registration per suspect; ties by most crimes, oldest age, name.

    One partial aggregate (min_by over a composite key) per suspect, so
    repeated registrations of a hot suspect combine map-side.
    """
    cols = sus.columns
    key = F.struct(
        (-F.unix_micros(F.col("registered_at").cast("timestamp"))).alias("k1"),
        (-F.col("crimes_num")).alias("k2"),
        F.col("age").isNull().cast("int").alias("k3"),
        (-F.col("age")).alias("k4"),
        F.col("full_name").alias("k5"))
    picked = sus.groupBy("suspect_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), key).alias("_row"))
    return picked.select("_row.*")


DEDUP_SUSPECT_RECORDS_SQL = """
SELECT suspect_id, full_name, gender, age, home_town, crimes_num, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY suspect_id ORDER BY registered_at DESC,
           crimes_num DESC, age DESC NULLS LAST, full_name) AS rn FROM suspect_records) t
WHERE rn = 1
"""


def crime_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """One denormalized case file per crime row, written as a table."""
    crimes, places, dets, deps, links, sus = tables(
        spark, folder, "crime_reports", "crime_places", "detective_roster",
        "police_departments", "suspect_links", "suspect_records")
    current = current_suspects(sus).select("suspect_id", "full_name")
    linked = links.where(F.col("suspect_id").isNotNull()).select("crime_id", "suspect_id")
    per_crime = (salted_join(linked, current, "suspect_id", "left")
                 .groupBy("crime_id")
                 .agg(F.array_sort(F.collect_list(F.struct("suspect_id", "full_name"))).alias("suspects")))
    places = places.select(F.col("place_id").alias("crime_place"), "place_type", "place_object")
    files = (salted_join(crimes.select("crime_id", "crime_date", "crime_type", "crime_place", "detective"),
                         places, "crime_place", "left")
             .join(per_crime, "crime_id", "left"))
    # A large department or a busy detective holds many crimes, so departments
    # join the detectives first and crimes meet both in one salted join.
    staff = (dets.select(F.col("detective_id").alias("detective"), F.col("full_name").alias("detective_name"),
                         F.col("department").alias("department_id"))
             .join(deps.select("department_id", "department_size"), "department_id", "left"))
    files = (salted_join(files, staff, "detective", "left", hot=hot_keys(crimes, "detective", 0.001))
             .select("crime_id", "crime_date", "crime_type", "place_type", "place_object",
                     "detective_name", "department_id", "department_size",
                     F.coalesce("suspects", F.array().cast(
                         "array<struct<suspect_id:bigint,full_name:string>>")).alias("suspects")))
    return snapshot(spark, files, "crime_case_files")


CRIME_CASE_FILES_SQL = """
WITH cur AS (""" + DEDUP_SUSPECT_RECORDS_SQL + """),
s AS (SELECT l.crime_id, list({'suspect_id': l.suspect_id, 'full_name': cur.full_name}
                            ORDER BY l.suspect_id, cur.full_name) AS suspects
      FROM suspect_links l LEFT JOIN cur ON cur.suspect_id = l.suspect_id
      WHERE l.suspect_id IS NOT NULL GROUP BY l.crime_id)
SELECT c.crime_id, c.crime_date, c.crime_type, p.place_type, p.place_object,
       d.full_name AS detective_name, d.department AS department_id, dp.department_size,
       coalesce(s.suspects, []) AS suspects
FROM crime_reports c
LEFT JOIN crime_places p ON p.place_id = c.crime_place
LEFT JOIN detective_roster d ON d.detective_id = c.detective
LEFT JOIN police_departments dp ON dp.department_id = d.department
LEFT JOIN s ON s.crime_id = c.crime_id
"""


def detective_workload_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes handled, distinct crimes and suspects, and latest crime per detective."""
    dets, crimes, links = tables(spark, folder, "detective_roster", "crime_reports", "suspect_links")
    mine = crimes.where(F.col("detective").isNotNull())
    per_crime = (mine.groupBy("detective", "crime_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.max("crime_date").alias("_last")))
    totals = per_crime.groupBy("detective").agg(
        F.sum("_n").alias("crime_rows"), F.count(F.lit(1)).alias("distinct_crimes"),
        F.max("_last").alias("last_crime"))
    pairs = links.where(F.col("suspect_id").isNotNull()).select("crime_id", "suspect_id").distinct()
    suspects = (per_crime.select("detective", "crime_id").join(pairs, "crime_id")
                .select("detective", "suspect_id").distinct()
                .groupBy("detective").agg(F.count(F.lit(1)).alias("distinct_suspects")))
    out = (dets.select("detective_id", "department")
           .join(totals.withColumnRenamed("detective", "detective_id"), "detective_id", "left")
           .join(suspects.withColumnRenamed("detective", "detective_id"), "detective_id", "left"))
    return out.select("detective_id", "department",
                      F.coalesce("crime_rows", F.lit(0)).cast("bigint").alias("crime_rows"),
                      F.coalesce("distinct_crimes", F.lit(0)).cast("bigint").alias("distinct_crimes"),
                      F.coalesce("distinct_suspects", F.lit(0)).cast("bigint").alias("distinct_suspects"),
                      "last_crime")


DETECTIVE_WORKLOAD_SUMMARY_SQL = """
SELECT d.detective_id, d.department,
  (SELECT count(*) FROM crime_reports c WHERE c.detective = d.detective_id) AS crime_rows,
  (SELECT count(DISTINCT crime_id) FROM crime_reports c WHERE c.detective = d.detective_id) AS distinct_crimes,
  (SELECT count(DISTINCT l.suspect_id) FROM suspect_links l WHERE l.crime_id IN
     (SELECT crime_id FROM crime_reports c WHERE c.detective = d.detective_id)) AS distinct_suspects,
  (SELECT max(crime_date) FROM crime_reports c WHERE c.detective = d.detective_id) AS last_crime
FROM detective_roster d
"""


def crime_time_spine(spark: SparkSession, folder: str, start=None, stop=None,
                     step: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Crimes per step of an inclusive time series from ``start`` to ``stop``.

    Each crime is bucketed by arithmetic on its timestamp and counted, then
    the counts meet a spine generated by ``spark.range``; there is no range
    join. Without bounds, the series runs from midnight of the first crime
    day to the last crime.
    """
    crimes = table(spark, folder, "crime_reports")
    step_us = int(step.total_seconds() * 1_000_000)
    if step_us <= 0:
        raise ValueError("step must be a positive duration")
    if start is None or stop is None:
        bounds = crimes.agg(F.min("crime_date").alias("lo"), F.max("crime_date").alias("hi")).first()
        if bounds["lo"] is None:
            return spark.createDataFrame([], "slot_start timestamp_ntz, crimes_num bigint")
        start = start if start is not None else dt.datetime.combine(bounds["lo"].date(), dt.time())
        stop = stop if stop is not None else bounds["hi"]
    start, stop = _as_datetime(start), _as_datetime(stop)
    if start > stop:
        return spark.createDataFrame([], "slot_start timestamp_ntz, crimes_num bigint")
    slots = int((stop - start) // step) + 1
    start_us = _micros(start)
    spine = spark.range(slots).select(
        F.col("id").alias("_i"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us))
        .cast("timestamp_ntz").alias("slot_start"))
    offset = F.unix_micros(F.col("crime_date").cast("timestamp")) - F.lit(start_us)
    counts = (crimes.where(F.col("crime_date").isNotNull())
              .select(F.floor(offset / F.lit(step_us)).alias("_i"))
              .where((F.col("_i") >= 0) & (F.col("_i") < slots))
              .groupBy("_i").agg(F.count(F.lit(1)).alias("_n")))
    return (spine.join(counts, "_i", "left")
            .select("slot_start", F.coalesce("_n", F.lit(0)).cast("bigint").alias("crimes_num")))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def _micros(value: dt.datetime) -> int:
    return (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


CRIME_TIME_SPINE_SQL = """
WITH b AS (SELECT CAST(CAST(min(crime_date) AS DATE) AS TIMESTAMP) AS lo, max(crime_date) AS hi
           FROM crime_reports),
s AS (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS slot_start FROM b)
SELECT s.slot_start, count(c.crime_id) AS crimes_num
FROM s LEFT JOIN crime_reports c ON c.crime_date >= s.slot_start
  AND c.crime_date < s.slot_start + INTERVAL 7 DAY
GROUP BY s.slot_start
"""
