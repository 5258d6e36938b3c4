"""Names and schemas of the case-records tables, and how to read them.

Tables are Parquet folders or files named ``<name>.parquet`` under one
folder. Only the needed columns are selected by each job, so Spark prunes
the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

CRIMES = StructType([
    StructField("crime_id", LongType()),
    StructField("crime_date", TimestampNTZType()),
    StructField("crime_place", LongType()),
    StructField("crime_type", StringType()),
    StructField("detective", LongType()),
])
PLACES = StructType([
    StructField("place_id", LongType()),
    StructField("latitude", DecimalType(10, 6)),
    StructField("longitude", DecimalType(10, 6)),
    StructField("place_type", StringType()),
    StructField("place_object", StringType()),
])
SUSPECTS = StructType([
    StructField("suspect_id", LongType()),
    StructField("full_name", StringType()),
    StructField("gender", StringType()),
    StructField("age", IntegerType()),
    StructField("home_town", StringType()),
    StructField("crimes_num", IntegerType()),
    StructField("registered_at", TimestampNTZType()),
])
DETECTIVES = StructType([
    StructField("detective_id", LongType()),
    StructField("full_name", StringType()),
    StructField("experience", IntegerType()),
    StructField("solved_crimes_num", IntegerType()),
    StructField("department", LongType()),
])
DEPARTMENTS = StructType([
    StructField("department_id", LongType()),
    StructField("address", StringType()),
    StructField("department_size", IntegerType()),
    StructField("phone_number", StringType()),
    StructField("email", StringType()),
])
LINKS = StructType([
    StructField("suspect_id", LongType()),
    StructField("crime_id", LongType()),
])
CHANGES = StructType([
    StructField("change_id", LongType()),
    StructField("crime_id", LongType()),
    StructField("op", StringType()),
    StructField("changed_at", TimestampNTZType()),
    *CRIMES.fields[1:],
])
ASSIGNMENTS = StructType([
    StructField("detective_id", LongType()),
    StructField("department", LongType()),
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
])
GRADES = StructType([
    StructField("detective_id", LongType()),
    StructField("grade", StringType()),
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
])
DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("doc_type", StringType()),
    StructField("doc", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])
PATCHES = StructType([
    StructField("patch_id", LongType()),
    StructField("doc_id", LongType()),
    StructField("patch", StringType()),
    StructField("issued_at", TimestampNTZType()),
])
RAW_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

# The six core tables in parent-before-child order, with their schemas.
CORE_TABLES = {
    "police_departments": DEPARTMENTS,
    "detective_roster": DETECTIVES,
    "crime_places": PLACES,
    "suspect_records": SUSPECTS,
    "crime_reports": CRIMES,
    "suspect_links": LINKS,
}

ALL_TABLES = {
    **CORE_TABLES,
    "crime_changes": CHANGES,
    "assignment_history": ASSIGNMENTS,
    "grade_history": GRADES,
    "case_documents": DOCUMENTS,
    "document_patches": PATCHES,
    "raw_crime_lines": RAW_LINES,
}

# Date that marks an open-ended version in the history tables.
OPEN_END = "5999-12-31"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))
