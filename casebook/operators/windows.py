"""Per-group statistics and rankings shown beside every row.

Instead of a window over a whole group (one task per group, which a hot
group would overwhelm), statistics are aggregated map-side and joined back,
and dense ranks are computed over the distinct sort keys of each group.
Null group values form one group, matched with null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.relational import salted_join


def _null_safe_join(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    renamed = stats.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys])


def with_group_stats(df: DataFrame, group: str, aggs: dict[str, Column]) -> DataFrame:
    """Add per-group aggregates to every row (null groups form one group).

    The rows of a large group are spread over several tasks.
    """
    key = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("_group")
    stats = df.groupBy(group).agg(*[expr.alias(name) for name, expr in aggs.items()]).select(key, *aggs)
    return salted_join(df.select("*", key), stats, "_group", "left").drop("_group")


def dense_rank_in_group(df: DataFrame, group: str, order: list[tuple[str, bool]],
                        name: str) -> DataFrame:
    """Dense rank within each group by the given (column, descending) keys.

    Ranks are computed over the distinct key tuples of each group and
    joined back, so a large group with few distinct keys stays small; rows
    equal on every key share a rank and ranks have no gaps.
    """
    cols = [c for c, _ in order]
    keys = df.select(group, *cols).distinct()
    spec = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
            for c, desc in order]
    ranked = keys.withColumn(name, F.dense_rank().over(
        Window.partitionBy(group).orderBy(*spec)).cast("int"))
    return _null_safe_join(df, ranked, [group, *cols])
