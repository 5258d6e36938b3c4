"""Stored aggregates and streaming jobs over the case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.plans.common import table, text_frame
from casebook.session import work_folder
from casebook.streaming.counts import CountStore, running_type_counts
from casebook.streaming.ingest import ingest_lines
from casebook.streaming.mirror import mirror_changes
from casebook.streaming.patches import patch_documents
from casebook.tables import table_path

# Types looked up by crime_type_count_lookup when none are given.
DEFAULT_LOOKUP_TYPES = ["Theft", "Robbery", "Arson", "Piracy", None]


def crime_type_counts_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Refresh the stored counts per crime type and serve the stored rows."""
    counts = CountStore(spark, store or work_folder(spark, "crime_type_counts"))
    return counts.refresh(table(spark, folder, "crime_reports"))


def crime_type_count_lookup(spark: SparkSession, folder: str, types=None,
                            store: str | None = None) -> DataFrame:
    """Stored counts for requested crime types, 0 for types without crimes.

    With no store given, one is built from the crime table first; reads
    then go to the stored aggregate only.
    """
    counts = CountStore(spark, store or work_folder(spark, "crime_type_counts"))
    if store is None:
        counts.refresh(table(spark, folder, "crime_reports"))
    requested = text_frame(spark, DEFAULT_LOOKUP_TYPES if types is None else types, "crime_type")
    return counts.lookup(requested)


def stream_crime_type_counts(spark: SparkSession, folder: str, root: str | None = None,
                             every: str | None = "5 seconds", timeout_s: float | None = None) -> DataFrame:
    """Running counts per crime type over the crime table read as a stream, refreshed every five seconds.

    Ends once all rows are counted, or after ``timeout_s``.
    """
    return running_type_counts(spark, table_path(folder, "crime_reports"),
                               root or work_folder(spark, "stream_crime_type_counts"), every, timeout_s)


def mirror_crime_changes(spark: SparkSession, folder: str, root: str | None = None,
                         every: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """The crime mirror after applying the whole change feed."""
    mirror, _ = mirror_changes(spark, table_path(folder, "crime_changes"),
                               root or work_folder(spark, "mirror_crime_changes"), every, timeout_s)
    return mirror


def stream_mirror_type_counts(spark: SparkSession, folder: str, root: str | None = None,
                              every: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Counts per crime type over the mirrored crimes, kept current by the feed."""
    _, counts = mirror_changes(spark, table_path(folder, "crime_changes"),
                               root or work_folder(spark, "stream_mirror_type_counts"), every, timeout_s)
    return counts


def stream_ingest_crime_files(spark: SparkSession, folder: str, root: str | None = None,
                              every: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Crime rows loaded continuously from delivered lines."""
    loaded, _ = ingest_lines(spark, table_path(folder, "raw_crime_lines"),
                             root or work_folder(spark, "stream_ingest_crime_files"), every, timeout_s)
    return loaded


def stream_document_patches(spark: SparkSession, folder: str, root: str | None = None,
                            every: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Documents kept current as patches stream in."""
    return patch_documents(spark, table(spark, folder, "case_documents"),
                           table_path(folder, "document_patches"),
                           root or work_folder(spark, "stream_document_patches"), every, timeout_s)


CRIME_TYPE_COUNTS_STORE_SQL = """
SELECT crime_type, count(*) AS crimes_num FROM crime_reports GROUP BY crime_type
"""

CRIME_TYPE_COUNT_LOOKUP_SQL = """
SELECT t.crime_type, coalesce(c.crimes_num, 0) AS crimes_num
FROM (VALUES ('Theft'), ('Robbery'), ('Arson'), ('Piracy'), (NULL)) t(crime_type)
LEFT JOIN (SELECT crime_type, count(*) AS crimes_num FROM crime_reports GROUP BY crime_type) c
ON t.crime_type IS NOT DISTINCT FROM c.crime_type
"""

STREAM_CRIME_TYPE_COUNTS_SQL = CRIME_TYPE_COUNTS_STORE_SQL

MIRROR_CRIME_CHANGES_SQL = """
SELECT crime_id, crime_date, crime_place, crime_type, detective, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY change_id DESC) AS rn
  FROM crime_changes) t
WHERE rn = 1 AND op <> 'D'
"""

STREAM_MIRROR_TYPE_COUNTS_SQL = """
SELECT crime_type, count(*) AS crimes_num FROM (""" + MIRROR_CRIME_CHANGES_SQL + """) m
GROUP BY crime_type
"""
