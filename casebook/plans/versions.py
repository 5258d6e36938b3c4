"""Versioned tables: repaired detective histories, staff numbers over time, and crime versions from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.temporal import concurrent_counts, settled_history
from casebook.plans.common import table, tables
from casebook.sources.storage import publish_all, snapshot
from casebook.tables import OPEN_END


def repair_detective_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Both detective histories with one value per detective and day, each written as a table.

    Rows without a detective, or with a missing or reversed range, are stored
    apart as ``rejected``, with the reason.
    """
    assignments, grades = tables(spark, folder, "assignment_history", "grade_history")
    written, rejected = {}, []
    for name, rows, value in (("assignment_history", assignments, "department"), ("grade_history", grades, "grade")):
        written[name] = settled_history(rows, "detective_id", value, "valid_from", "valid_to")
        reason = (F.when(F.col("detective_id").isNull(), "no detective")
                  .when(F.col("valid_from").isNull() | F.col("valid_to").isNull(), "no range")
                  .when(F.col("valid_from") > F.col("valid_to"), "reversed range"))
        rejected.append(rows.select(F.lit(name).alias("table_name"), "detective_id", F.col(value).cast("string").alias("value"),
                                    "valid_from", "valid_to", reason.alias("reason")).where("reason is not null"))
    stored = publish_all(spark, {**written, "rejected": rejected[0].unionAll(rejected[1])}, "repaired_histories")
    parts = [stored[name].select(F.lit(name).alias("table_name"), "detective_id", F.col(value).cast("string").alias("value"),
                                 "valid_from", "valid_to")
             for name, value in (("assignment_history", "department"), ("grade_history", "grade"))]
    return parts[0].unionAll(parts[1])


_REPAIRED_SQL = """
SELECT '{table}' AS table_name, detective_id, CAST(any_value(held) AS VARCHAR) AS value,
       min(day) AS valid_from, max(until) AS valid_to
FROM (SELECT *, sum(fresh::INT) OVER (PARTITION BY detective_id ORDER BY day) AS run
      FROM (SELECT *, coalesce(lag(until) OVER w + 1 <> day OR lag(held) OVER w IS DISTINCT FROM held, true) AS fresh
            FROM (SELECT detective_id, day, until, (
                      SELECT h.{value} FROM {table} h
                      WHERE h.detective_id = t.detective_id AND t.day BETWEEN h.valid_from AND h.valid_to
                      ORDER BY h.valid_from DESC, h.{value} LIMIT 1) AS held
                  FROM (SELECT detective_id, day, CAST(lead(day) OVER (PARTITION BY detective_id ORDER BY day) - 1 AS DATE) AS until
                        FROM (SELECT detective_id, valid_from AS day FROM {table} WHERE valid_from <= valid_to
                              UNION SELECT detective_id, valid_to + 1 FROM {table} WHERE valid_from <= valid_to)) t
                  WHERE detective_id IS NOT NULL)
            WHERE held IS NOT NULL
            WINDOW w AS (PARTITION BY detective_id ORDER BY day)))
GROUP BY detective_id, run
"""
REPAIR_DETECTIVE_HISTORIES_SQL = (_REPAIRED_SQL.format(table="assignment_history", value="department") + "UNION ALL"
                                  + _REPAIRED_SQL.format(table="grade_history", value="grade"))


def department_staffing_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How many detectives each department had from when to when, by the assignment history.

    A detective counts for one department a day: that of the assignment which
    began last. One row lasts for as long as the number stays the same, even
    if detectives replace each other.
    """
    settled = settled_history(table(spark, folder, "assignment_history"), "detective_id", "department", "valid_from", "valid_to")
    return concurrent_counts(settled, "department", "valid_from", "valid_to", "detectives_num")


DEPARTMENT_STAFFING_TIMELINE_SQL = """
WITH held AS (SELECT CAST(value AS BIGINT) AS department, valid_from, valid_to
              FROM (""" + _REPAIRED_SQL.format(table="assignment_history", value="department") + """)),
days AS (SELECT department, valid_from AS day FROM held UNION SELECT department, CAST(valid_to + 1 AS DATE) FROM held),
counted AS (SELECT department, day, (SELECT count(*) FROM held h WHERE h.department = d.department
                                     AND d.day BETWEEN h.valid_from AND h.valid_to) AS n FROM days d),
turns AS (SELECT * FROM counted QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY department ORDER BY day))
SELECT department, day AS valid_from, valid_to, n AS detectives_num
FROM (SELECT *, CAST(lead(day) OVER (PARTITION BY department ORDER BY day) - 1 AS DATE) AS valid_to FROM turns)
WHERE n > 0
"""


def crime_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each crime's record said from when to when, by the change feed; written as a table.

    A version holds from its change up to, but not including, the crime's next
    change by change id. A crime's changes are few, however large the feed.
    """
    changes = table(spark, folder, "crime_changes").dropDuplicates(["change_id"])
    after = F.lead("changed_at").over(Window.partitionBy("crime_id").orderBy("change_id"))
    last = F.lead("change_id").over(Window.partitionBy("crime_id").orderBy("change_id")).isNull()
    versions = changes.select(
        "crime_id", "change_id", "crime_date", "crime_place", "crime_type", "detective", F.col("changed_at").alias("valid_from"),
        F.when(last, F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(after).alias("valid_to"), "op")
    return snapshot(spark, versions.where("op <> 'D'").drop("op"), "crime_versions")


CRIME_VERSION_HISTORY_SQL = """
SELECT crime_id, change_id, crime_date, crime_place, crime_type, detective, changed_at AS valid_from, valid_to
FROM (SELECT *, lead(changed_at, 1, TIMESTAMP '5999-12-31') OVER (PARTITION BY crime_id ORDER BY change_id) AS valid_to
      FROM (SELECT DISTINCT * FROM crime_changes))
WHERE op <> 'D'
"""
