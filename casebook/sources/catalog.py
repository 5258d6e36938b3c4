"""Catalog work: databases, idempotent table creation, column listings, sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.session import work_folder


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_table(spark: SparkSession, name: str, schema: StructType, bucket_by: str | None = None,
                 buckets: int | None = None) -> None:
    """Create a Parquet table if it is absent; an existing one is kept.

    With ``bucket_by``, rows are hashed into ``buckets`` files, by default
    as many as the session has shuffle partitions, by that column and sorted within each, so joins and aggregations on the column
    between tables bucketed alike need no shuffle. A new table is placed in
    a fresh folder below the shared work folder, so it never lands on files
    that an earlier session left behind.
    """
    if spark.catalog.tableExists(name.replace("`", "")):
        return
    location = work_folder(spark, "tables/" + name.replace("`", "").replace(".", "/"))
    buckets = buckets or default_buckets(spark)
    layout = (f" CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
              if bucket_by else "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet{layout} "
              f"LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str, views: list[str] = ()) -> None:
    """Drop dependent views, then the table; absent objects are not an error."""
    for view in views:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_rows(spark: SparkSession, name: str, df: DataFrame, bucket_by: str | None = None,
                 buckets: int | None = None) -> None:
    """Replace all rows of a catalog table with ``df``, matched by column name.

    With the table's bucketing given, each bucket is written by one task, as one file.
    """
    target = spark.table(name)
    if bucket_by:
        df = df.repartition(buckets or default_buckets(spark), bucket_by)
    df.select(*target.columns).write.insertInto(name, overwrite=True)


def column_listing(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, column_name, ordinal, data_type) of each registered name.

    Names that are not registered give no rows, which is how existence is
    tested. Only catalog metadata is read, never the data.
    """
    rows = []
    for name in names:
        if not spark.catalog.tableExists(name):
            continue
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


def stored_bytes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Bytes on disk of each stored table, from a listing of its files.

    Only the file lengths are selected, so file contents are not read.
    """
    parts = [spark.read.format("binaryFile").load(path)
             .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
             .select(F.lit(name).alias("table_name"), "bytes")
             for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Store ``query`` in the catalog as a view, replacing an older one of that name.

    Unlike a temporary view it outlives the session, if the catalog does, and
    it may read only stored tables and files.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")


def drop_stored_view(spark: SparkSession, name: str) -> None:
    """Drop a view, present or not; the tables it reads stay."""
    spark.sql(f"DROP VIEW IF EXISTS `{name}`")
