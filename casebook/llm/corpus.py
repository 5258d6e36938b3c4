"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle of this session makes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
