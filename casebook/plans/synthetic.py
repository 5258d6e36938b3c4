"""Generation of synthetic case tables sized after the given ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import constraints as ck
from casebook.plans.common import table
from casebook.plans.quality import FOREIGN_KEYS, PRIMARY_KEYS
from casebook.session import work_folder
from casebook.sources.generate import case_tables
from casebook.tables import CORE_TABLES


def generate_case_data(spark: SparkSession, folder: str, scale: float = 1.0, seed: int = 7) -> DataFrame:
    """Generate the six core tables at ``scale`` times the given tables' sizes.

    The tables are written to the work folder and checked: the result has
    one row per table with its row count, duplicate primary keys and
    orphaned foreign-key rows (both 0 for generated data).
    """
    sizes = {name: max(int(table(spark, folder, name).count() * scale), 1) for name in CORE_TABLES}
    root = work_folder(spark, "generated")
    stored = {}
    for name, df in case_tables(spark, sizes, seed).items():
        df.write.parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    parts = []
    for name, df in stored.items():
        dups = (ck.duplicate_keys(df, name, PRIMARY_KEYS[name]).select(F.count(F.lit(1))).scalar()
                if name in PRIMARY_KEYS else F.lit(0))
        orphan_frames = [ck.orphan_keys(df, fk, stored[parent], pk, f"{name}.{fk}")
                         for child, fk, parent, pk in FOREIGN_KEYS if child == name]
        orphans = (reduce(DataFrame.unionByName, orphan_frames)
                   .select(F.coalesce(F.sum("referencing_rows"), F.lit(0))).scalar()
                   if orphan_frames else F.lit(0))
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"), df.select(F.count(F.lit(1))).scalar().alias("row_count"),
            dups.cast("bigint").alias("duplicate_keys"), orphans.cast("bigint").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)
