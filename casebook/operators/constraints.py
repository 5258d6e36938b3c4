"""Declared constraints checked as jobs that return the violations.

Each check reads a table once: null counts and range counts are single
aggregates, over-long values are found with one filter over an array of
candidate columns, and key checks aggregate map-side before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, in one scan."""
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    sums = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).cast("bigint").alias("null_rows"))
                                  for c in columns]))
    return sums.select(stacked.alias("_s")).select(
        F.lit(table_name).alias("table_name"), "_s.column_name", "_s.null_rows")


def length_violations(df: DataFrame, table_name: str, key: str,
                      limits: dict[str, int]) -> DataFrame:
    """One row per offending row and column: value longer than its limit.

    Lengths count code points, spaces included; nulls pass.
    """
    candidates = F.array(*[
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                              F.col(c).alias("value"),
                                              F.char_length(c).cast("int").alias("char_length")))
        for c, n in limits.items()])
    hits = df.select(F.col(key).cast("bigint").alias("row_key"),
                     F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_h"))
    return hits.select(F.lit(table_name).alias("table_name"), "_h.column_name", "row_key",
                       "_h.value", "_h.char_length")


def breaks(rule: Column) -> Column:
    """True when a check condition is false; a null condition passes."""
    return ~F.coalesce(rule, F.lit(True))


def rule_offenders(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """The offending rows of each rule, tagged with rule and table, as JSON text."""
    names = F.array(*[F.when(breaks(cond), F.lit(n)) for n, cond in rules.items()])
    return df.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule_name"),
                     F.lit(table_name).alias("table_name"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values on two or more rows, plus the null key if present."""
    counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.where((F.col("occurrences") > 1) | F.col("key_value").isNull()) \
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Non-null foreign-key values without a parent row, with their row counts.

    The child is counted per value first, so a hot value is one row before
    it meets the parent keys.
    """
    counts = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_key"))
              .agg(F.count(F.lit(1)).alias("referencing_rows")))
    keys = parent.select(F.col(pk).alias("missing_key")).where(F.col("missing_key").isNotNull()).distinct()
    return counts.join(keys, "missing_key", "left_anti") \
        .select(F.lit(name).alias("fk_name"), F.col("missing_key").cast("bigint"), "referencing_rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
