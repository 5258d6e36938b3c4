"""Relational building blocks: quantified comparisons and joins over hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greater_than_all(df: DataFrame, value: str, others: DataFrame, other_value: str) -> DataFrame:
    """Rows where ``value > ALL (others.other_value)`` is true.

    SQL rules: an empty set makes every row qualify, null values included;
    a null in the set, or a null value, prevents true. The set is reduced
    to three scalar subqueries (count, non-null count, max), which Spark
    computes once.
    """
    n = others.select(F.count(F.lit(1))).scalar()
    k = others.select(F.count(other_value)).scalar()
    m = others.select(F.max(other_value)).scalar()
    ok = (n == 0) | (F.col(value).isNotNull() & (k == n) & (F.col(value) > m))
    return df.where(ok)


def hot_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keys holding more than ``fraction`` of the rows of ``df`` that have a key, with their row counts.

    Counted map-side; the total is the sum of the per-key counts, so one
    shuffle serves both. At most 1 / fraction keys can qualify, so the
    result has a proven size bound whatever the data. Returns (key, _n).
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * F.lit(fraction)).select(key, "_n")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | None = None, fraction: float = 0.001, buckets: int | None = None,
                rows_per_salt: int = 2_000_000) -> DataFrame:
    """Equi-join where a few keys of ``big`` may hold a large share of its rows.

    Rows of a hot key are spread over that key's salts and the matching rows
    of ``small`` are replicated once per salt; other keys keep salt 0 and are
    not replicated. A hot key gets one salt per ``rows_per_salt`` of its rows
    (at least 2), or exactly ``buckets`` salts when
    given. The salt hashes the whole row together with its input partition,
    so exact copies of one row, however many, spread with the partitions
    they arrive in, and a retried task rebuilds the same salts. ``how`` is
    'inner' or 'left' (``big`` preserved); the result equals the plain join
    on ``key``. The hot keys may be passed in, for example found on the base
    table that ``big`` is derived from, so ``big`` is not computed twice;
    without a ``_n`` count column each gets 32 salts.
    """
    hot = hot_keys(big, key, fraction) if hot is None else hot
    if buckets is not None:
        salts = F.lit(buckets)
    elif "_n" in hot.columns:
        salts = F.greatest(F.lit(2), F.ceil(F.col("_n") / F.lit(rows_per_salt)))
    else:
        salts = F.lit(32)
    hot = F.broadcast(hot.select(key, salts.cast("int").alias("_nb")).groupBy(key)
                      .agg(F.max("_nb").alias("_nb")))
    tagged = big.join(hot, key, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns], F.spark_partition_id())
    salt = F.when(F.col("_nb").isNotNull(), F.pmod(row_hash, F.col("_nb").cast("bigint"))).otherwise(F.lit(0))
    left = tagged.withColumn("_salt", salt.cast("int")).drop("_nb")
    right = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_nb").isNotNull(), F.sequence(F.lit(0), F.col("_nb") - 1))
                           .otherwise(F.array(F.lit(0))))).drop("_nb")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def block_join(left: DataFrame, right: DataFrame, on: list[str], block_rows: int = 2000) -> DataFrame:
    """Inner equi-join where a key may have very many rows on both sides, so that its pairs fill many tasks.

    The rows of such a key are dealt into blocks of about ``block_rows`` on
    each side, and every pair of blocks is joined by itself. Keys with fewer
    rows on both sides are joined as they are. Equal rows share a block, so
    each side should hold a row once.
    """
    sizes = (left.groupBy(*on).agg(F.count(F.lit(1)).alias("_l"))
             .join(right.groupBy(*on).agg(F.count(F.lit(1)).alias("_r")), on)
             .where(F.greatest("_l", "_r") > block_rows)
             .select(*on, *[F.ceil(F.col(c) / block_rows).alias(c) for c in ("_l", "_r")]))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1)))
        others = F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)
        return rows.join(sizes, on, "left").select(*rows.columns, block.alias(f"{own}_block"), F.explode(others).alias(f"{other}_block"))

    return dealt(left, "_l", "_r").join(dealt(right, "_r", "_l"), [*on, "_l_block", "_r_block"]).drop("_l_block", "_r_block")
