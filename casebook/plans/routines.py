"""The case lookups as SQL routines, for callers who work in SQL.

Routines are temporary SQL functions over temporary views of the tables.
Catalyst inlines their bodies into the calling query and decorrelates the
subqueries into joins and aggregates, so calling a routine per row costs
the same as the DataFrame job. Python functions run on executors and
cannot read tables, so routines that read tables are written in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.plans.common import table
from casebook.plans import lookups, reports

ROUTINES = [
    """CREATE OR REPLACE TEMPORARY FUNCTION max_solved_in_dep(dep BIGINT) RETURNS INT
       RETURN SELECT max(solved_crimes_num) FROM detective_roster WHERE department = dep""",
    """CREATE OR REPLACE TEMPORARY FUNCTION suspect_crimes_of(sid BIGINT)
       RETURNS TABLE (suspect_id BIGINT, crime_id BIGINT, crime_date TIMESTAMP_NTZ,
                      crime_place BIGINT, crime_type STRING, detective BIGINT)
       RETURN SELECT l.suspect_id, c.crime_id, c.crime_date, c.crime_place, c.crime_type, c.detective
              FROM suspect_links l JOIN crime_reports c ON l.crime_id = c.crime_id
              WHERE l.suspect_id = sid""",
    """CREATE OR REPLACE TEMPORARY FUNCTION detective_suspects_of(did BIGINT)
       RETURNS TABLE (detective_id BIGINT, crime_id BIGINT, suspect_id BIGINT, suspect_name STRING)
       RETURN SELECT c.detective, c.crime_id, l.suspect_id, s.full_name
              FROM crime_reports c JOIN suspect_links l ON c.crime_id = l.crime_id
              JOIN suspect_records s ON s.suspect_id = l.suspect_id
              WHERE c.detective = did""",
    """CREATE OR REPLACE TEMPORARY FUNCTION crimes_num_info(lo INT, hi INT)
       RETURNS TABLE (suspect_id BIGINT, age INT, crimes_diff INT, crimes_avg INT,
                      crimes_min INT, crimes_max INT)
       RETURN WITH q AS (SELECT * FROM suspect_records WHERE age BETWEEN lo AND hi),
              s AS (SELECT CAST(round(sum(CAST(crimes_num AS DECIMAL(38,0))) / count(crimes_num), 0) AS INT)
                             AS crimes_avg, min(crimes_num) AS crimes_min, max(crimes_num) AS crimes_max
                    FROM q)
              SELECT q.suspect_id, q.age, CAST(q.crimes_num - s.crimes_avg AS INT), s.crimes_avg,
                     s.crimes_min, s.crimes_max
              FROM q CROSS JOIN s""",
]


def register_routines(spark: SparkSession, folder: str) -> None:
    """Register the case tables as temporary views and the routines over them."""
    for name in ["detective_roster", "police_departments", "suspect_links", "crime_reports",
                 "suspect_records"]:
        table(spark, folder, name).createOrReplaceTempView(name)
    for ddl in ROUTINES:
        spark.sql(ddl)


def max_solved_by_routine(spark: SparkSession, folder: str) -> DataFrame:
    """Largest solved count per department through the scalar SQL routine."""
    register_routines(spark, folder)
    return spark.sql("SELECT department_id, max_solved_in_dep(department_id) AS max_solved "
                     "FROM police_departments")


def suspect_crimes_by_routine(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes of every suspect through the SQL table routine, called laterally."""
    register_routines(spark, folder)
    return spark.sql("SELECT f.* FROM (SELECT DISTINCT suspect_id FROM suspect_records) s, "
                     "LATERAL suspect_crimes_of(s.suspect_id) f")


def detective_suspects_by_routine(spark: SparkSession, folder: str) -> DataFrame:
    """Suspects of every detective's crimes through the four-table SQL routine."""
    register_routines(spark, folder)
    return spark.sql("SELECT f.* FROM (SELECT DISTINCT detective FROM crime_reports "
                     "WHERE detective IS NOT NULL) d, LATERAL detective_suspects_of(d.detective) f")


def age_profile_by_routine(spark: SparkSession, folder: str, lo: int = 18, hi: int = 61) -> DataFrame:
    """The suspect age-range profile through the SQL table routine."""
    register_routines(spark, folder)
    return spark.sql("SELECT * FROM crimes_num_info(:lo, :hi)", args={"lo": lo, "hi": hi})


MAX_SOLVED_BY_ROUTINE_SQL = reports.MAX_SOLVED_IN_DEPARTMENT_SQL
SUSPECT_CRIMES_BY_ROUTINE_SQL = lookups.SUSPECT_CRIMES_SQL
DETECTIVE_SUSPECTS_BY_ROUTINE_SQL = lookups.DETECTIVE_SUSPECTS_SQL
AGE_PROFILE_BY_ROUTINE_SQL = reports.SUSPECT_AGE_RANGE_PROFILE_SQL
