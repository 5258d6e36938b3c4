"""Shared definitions as named views in the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import apply_runtime_conf
from casebook.sources.catalog import drop_stored_view, publish_view
from casebook.tables import CORE_TABLES, table_path

# Spark SQL over the stored tables; {name} stands for a table.
DETECTIVES_VIEW = "SELECT * FROM {detective_roster}"

CURRENT_SUSPECTS_VIEW = """
SELECT suspect_id, full_name, gender, age, home_town, crimes_num, registered_at
FROM (SELECT *, row_number() OVER (PARTITION BY suspect_id ORDER BY registered_at DESC, crimes_num DESC,
                                   age DESC NULLS LAST, full_name) AS place FROM {suspect_records})
WHERE place = 1
"""

CASE_FILES_VIEW = """
SELECT c.crime_id, c.crime_date, c.crime_type, p.place_type, p.place_object, d.full_name AS detective_name,
       d.department AS department_id, u.department_size,
       coalesce(s.suspects, cast(array() AS array<struct<suspect_id: bigint, full_name: string>>)) AS suspects
FROM {crime_reports} c
LEFT JOIN {crime_places} p ON p.place_id = c.crime_place
LEFT JOIN {detective_roster} d ON d.detective_id = c.detective
LEFT JOIN {police_departments} u ON u.department_id = d.department
LEFT JOIN (SELECT l.crime_id, array_sort(collect_list(struct(l.suspect_id, n.full_name))) AS suspects
           FROM {suspect_links} l LEFT JOIN (""" + CURRENT_SUSPECTS_VIEW + """) n ON n.suspect_id = l.suspect_id
           WHERE l.suspect_id IS NOT NULL GROUP BY l.crime_id) s ON s.crime_id = c.crime_id
"""

CASE_VIEWS = {
    "detectives_view": DETECTIVES_VIEW,
    "current_suspects_view": CURRENT_SUSPECTS_VIEW,
    "case_files_view": CASE_FILES_VIEW,
}


def publish_case_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace the three shared views, and count the rows each one shows.

    A view stores its definition only, so it always shows what its tables hold.
    """
    apply_runtime_conf(spark)
    paths = {name: f"parquet.`{table_path(folder, name)}`" for name in CORE_TABLES}
    for name, query in CASE_VIEWS.items():
        publish_view(spark, name, query.format(**paths))
    return reduce(DataFrame.unionAll, [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                                       .select(F.lit(name).alias("view_name"), "row_count") for name in CASE_VIEWS])


PUBLISH_CASE_VIEWS_SQL = """
SELECT 'detectives_view' AS view_name, count(*) AS row_count FROM detective_roster
UNION ALL SELECT 'current_suspects_view', count(DISTINCT suspect_id) + max((suspect_id IS NULL)::INT) FROM suspect_records
UNION ALL SELECT 'case_files_view', count(*) FROM crime_reports c
LEFT JOIN crime_places p ON p.place_id = c.crime_place LEFT JOIN detective_roster d ON d.detective_id = c.detective
LEFT JOIN police_departments u ON u.department_id = d.department
"""


def drop_case_views(spark: SparkSession) -> None:
    """Drop the shared views, present or not; their tables stay."""
    for name in CASE_VIEWS:
        drop_stored_view(spark, name)
