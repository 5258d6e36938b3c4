"""Parent assignment from a seniority ladder and depth of a forest.

Depth is found by pointer doubling: every unresolved node jumps to its
ancestor's ancestor each round, so a chain of depth d resolves in about
log2(d) rounds instead of d. Each round's state is written to the shared
work folder, so a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import work_folder


def ladder_parents(ranked: DataFrame, group: str, rank: str, node: str, parent: str) -> DataFrame:
    """Assign parents by rank within each group.

    Rank 1 has no parent; ranks 2 and 3 report to rank 1; rank r >= 4
    reports to rank r - 2. Of several nodes at the parent rank, the lowest
    id is the parent: the parent ranks are reduced to one row each first.
    """
    parent_rank = (F.when(F.col(rank).isin(2, 3), F.lit(1))
                   .when(F.col(rank) >= 4, F.col(rank) - 2))
    heads = (ranked.groupBy(F.col(group).alias("_g"), F.col(rank).alias("_pr"))
             .agg(F.min(node).alias(parent)))
    with_rank = ranked.withColumn("_pr", parent_rank)
    joined = with_rank.join(heads, (with_rank[group] == heads["_g"]) & (with_rank["_pr"] == heads["_pr"]),
                            "left")
    return joined.drop("_g", "_pr")


def forest_levels(edges: DataFrame, node: str, parent: str, roots: DataFrame | None = None) -> DataFrame:
    """Depth of every node reachable from a root, with the root it hangs from.

    ``edges`` has one row per node with its parent (null for a root).
    ``roots`` optionally restricts the start nodes (default: every node with
    a null parent). Nodes in cycles or below a missing parent are absent.
    Returns (node, level, root).

    Every round writes one table partition ``r=k`` in the shared work
    folder holding the nodes it resolved (with level and root) and the
    still unresolved nodes with their doubled pointers. The next round
    joins its unresolved nodes once against the resolved nodes of all
    rounds plus the latest pointers, read back from those files.
    """
    spark = edges.sparkSession
    state_dir = work_folder(spark, "forest_levels")
    base = edges.select(F.col(node).alias("_id"), F.col(parent).alias("_anc"))
    if roots is not None:
        starts = roots.select(F.col(roots.columns[0]).alias("_sid")).distinct()
        base = base.join(starts, base["_id"] == starts["_sid"], "left")
        is_start = F.col("_anc").isNull() & F.col("_sid").isNotNull()
    else:
        is_start = F.col("_anc").isNull()
    first = base.where(is_start | F.col("_anc").isNotNull()).select(
        "_id", "_anc", F.when(is_start, F.lit(0)).otherwise(F.lit(1)).alias("_d"),
        F.when(is_start, F.col("_id")).alias("_root"), is_start.alias("_done"))
    first.write.parquet(f"{state_dir}/r=0")
    for k in count(1):
        state = spark.read.parquet(state_dir)
        latest = F.col("r") == k - 1
        todo = state.where(latest & ~F.col("_done")).select("_id", "_anc", "_d")
        lookup = state.where(F.col("_done") | latest).select(
            F.col("_id").alias("_lid"), F.col("_anc").alias("_lanc"), F.col("_d").alias("_ld"),
            F.col("_root").alias("_lroot"), F.col("_done").alias("_ldone"))
        step = todo.join(lookup, todo["_anc"] == lookup["_lid"], "inner").select(
            "_id", F.when(F.col("_ldone"), F.lit(None)).otherwise(F.col("_lanc")).alias("_anc"),
            (F.col("_d") + F.col("_ld")).alias("_d"),
            F.when(F.col("_ldone"), F.col("_lroot")).alias("_root"), F.col("_ldone").alias("_done"))
        step.write.parquet(f"{state_dir}/r={k}")
        if spark.read.parquet(f"{state_dir}/r={k}").where(F.col("_done")).isEmpty():
            break
    done = spark.read.parquet(state_dir).where(F.col("_done"))
    return done.select(F.col("_id").alias(node), F.col("_d").cast("int").alias("level"),
                       F.col("_root").alias("root"))
