"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.relational import salted_join
from casebook.sources.storage import snapshot


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to by any path; takes ``a`` and ``b``.

    Only nodes with a link to another node are returned. Two steps alternate:
    every node hangs its larger neighbours under its smallest one, then its
    smaller neighbours and itself under the smallest of them. They end when
    the links are stars around the smallest node of each component, after a
    number of rounds that grows with the logarithm of the longest path.

    Only minima are gathered for a node, never its neighbours, and the rows of
    a node with very many links are spread over tasks. Every step is stored in
    the shared work folder.
    """
    spark = links.sparkSession

    def store(rows: DataFrame) -> DataFrame:
        return snapshot(spark, rows.filter("a != b").distinct(), "components")

    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct().toDF("node", "component"))
        before = state
        wide = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = wide.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        links = store(salted_join(larger, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = store(salted_join(links, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionAll(least.toDF("a", "b")))
