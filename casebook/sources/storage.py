"""Writing results as tables in the shared work folder.

A job never overwrites a path it is reading: every write goes to a new
folder, and the caller repoints to it. Jobs that change several tables
write all of them before returning any, so a failure leaves the old
tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.session import work_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def snapshot(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table and return the stored rows.

    The stored table is a snapshot: later changes to the inputs do not
    reach it, and its lineage is cut.
    """
    path = work_folder(spark, purpose)
    write_table(df, path)
    return spark.read.parquet(path)


def publish_all(spark: SparkSession, frames: dict[str, DataFrame],
                purpose: str) -> dict[str, DataFrame]:
    """Write several result tables, then return them all as stored.

    Nothing is returned until every table is written, so readers see
    either all new tables or none.
    """
    root = work_folder(spark, purpose)
    paths = {}
    for name, df in frames.items():
        paths[name] = write_table(df, f"{root}/{name}")
    return {name: spark.read.parquet(path) for name, path in paths.items()}
