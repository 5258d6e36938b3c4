"""Table changes as pure functions from the old table to the new one.

Conditions and subqueries always see the old table, every assignment is
applied in one projection, and a predicate that is unknown (null) changes
nothing. Writing the result is a separate step, done to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.relational import salted_join


def update_where(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``where`` is true; others are unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
         if c in assignments else F.col(c)) for c in df.columns])


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; keep rows where it is null."""
    return df.where(~F.coalesce(where, F.lit(False)))


def remap_keys(df: DataFrame, col: str, key_map: DataFrame, old: str = "old_id",
               new: str = "new_id") -> DataFrame:
    """Replace values of ``col`` found among the old keys by their new keys.

    All mappings apply at once, so swaps work; unmapped values and nulls
    stay. The map must hold at most one row per old key. The rows of a value
    that a large share of ``df`` holds are spread over several tasks.
    """
    m = key_map.select(F.col(old).alias(col), F.col(new).alias("_new"), F.lit(True).alias("_known"))
    return salted_join(df, m, col, "left").select(*[
        (F.when(F.col("_known"), F.col("_new")).otherwise(F.col(c)).alias(c)
         if c == col else F.col(c)) for c in df.columns])


def add_deltas(df: DataFrame, key: str, col: str, deltas: DataFrame, delta_key: str,
               delta: str) -> DataFrame:
    """Add per-key deltas to a column; deltas are summed per key first."""
    summed = deltas.groupBy(F.col(delta_key).alias("_k")).agg(F.sum(delta).alias("_d"))
    joined = df.join(summed, df[key] == summed["_k"], "left")
    return joined.select(*[
        ((F.col(c) + F.coalesce(F.col("_d"), F.lit(0))).cast(df.schema[c].dataType).alias(c)
         if c == col else F.col(c)) for c in df.columns])
