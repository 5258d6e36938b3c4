"""Reusable aggregate building blocks.

Each function is a DataFrame-to-DataFrame step that aggregates near the
data (partial aggregation before the shuffle), so a hot key costs one
partial row per task rather than one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import work_folder


def count_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per key combination; a null key value forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ratio_per_parent(parent: DataFrame, parent_key: str, child: DataFrame,
                     child_key: str, value: str, name: str) -> DataFrame:
    """For every parent row, sum(value) / count(rows) of its children.

    Null when a parent has no children; children whose key is null or
    unknown count nowhere. Children are aggregated before the join.
    """
    per_key = (child.where(F.col(child_key).isNotNull())
               .groupBy(F.col(child_key).alias(parent_key))
               .agg((F.sum(value).cast("double") / F.count(F.lit(1))).alias(name)))
    return parent.select(parent_key).join(per_key, parent_key, "left")


def best_positive(df: DataFrame, key: str, metric: str) -> DataFrame:
    """The one row with the highest positive metric, ties to the lowest key.

    Always one row; both columns are null when no metric is positive.
    """
    best = F.max_by(F.struct(F.col(key), F.col(metric)),
                    F.struct(F.col(metric), -F.col(key)))
    return (df.where(F.col(metric) > 0).agg(best.alias("best"))
            .select(F.col(f"best.{key}").alias(key), F.col(f"best.{metric}").alias(metric)))


def rows_at_group_max(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose value equals the maximum of their group, all ties kept.

    The maxima are a partial aggregate joined back on (group, value); rows
    with a null group or value never match.
    """
    maxima = (df.where(F.col(group).isNotNull())
              .groupBy(group).agg(F.max(value).alias(value)))
    return df.join(maxima, [group, value], "left_semi")


def positions(df: DataFrame, order: list[Column], name: str = "position",
              bounded: bool = False, partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Number rows 1.. in a total order, without gathering them in one task.

    ``kind`` is the type of the numbers: 'bigint' for more than two thousand million rows.

    ``bounded`` rows (for example the result of a ``limit``) are numbered by
    a plain window. Otherwise rows are range-partitioned by the sort keys,
    numbered within each partition and written once to the work folder
    (range bounds come from sampling, so they must not be recomputed);
    each partition then adds the row count of the partitions before it.
    Only the per-partition counts, one row per partition, are ordered
    globally.
    """
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(kind))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_folder(spark, "positions")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast(kind))
            .drop("_pid", "_local", "_off"))


def first_n_by_value_counts(df: DataFrame, value: str, limit: int,
                            name: str) -> DataFrame:
    """Counts per value among the ``limit`` rows with the smallest values.

    Equivalent to sorting by value (nulls last), keeping the first
    ``limit`` rows and counting per value; but it counts first, so only
    the distinct values are ordered, never the rows.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy(F.col(value).asc_nulls_last())
                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.least(F.col("_n"), F.greatest(F.lit(limit) - before, F.lit(0)))
    return (counts.withColumn(name, taken).where(F.col(name) > 0)
            .select(value, F.col(name).cast("bigint").alias(name)))


def share_of_total(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add 100 * count / total; the total is a scalar subquery."""
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(name, F.lit(100.0) * F.col(count_col) / total)
