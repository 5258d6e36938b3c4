"""Shared helpers for the case-records jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casebook.session import apply_runtime_conf
from casebook.tables import read_table


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables by name, with the library's session settings."""
    apply_runtime_conf(spark)
    return [read_table(spark, folder, name) for name in names]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    return read_table(spark, folder, name)


def id_frame(spark: SparkSession, ids, name: str) -> DataFrame:
    """Requested ids as a one-column DataFrame, each id once.

    ``ids`` is a list of integers or a DataFrame whose first column holds
    them; a DataFrame keeps the request distributed however large it is.
    """
    if isinstance(ids, DataFrame):
        frame = ids.select(ids.columns[0]).toDF(name)
    else:
        frame = spark.createDataFrame([(int(i),) for i in ids if i is not None],
                                      StructType([StructField(name, LongType())]))
    return frame.select(F.col(name).cast("bigint")).distinct()


def text_frame(spark: SparkSession, values: Iterable, name: str) -> DataFrame:
    """Requested text values (null allowed) as a distinct one-column frame."""
    if isinstance(values, DataFrame):
        return values.select(values.columns[0]).toDF(name).distinct()
    rows = [(None if v is None else str(v),) for v in values]
    return spark.createDataFrame(rows, StructType([StructField(name, StringType())])).distinct()
