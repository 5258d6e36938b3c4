"""Tasks stay small when the tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from casebook.operators.temporal import interval_join
from casebook.session import apply_runtime_conf


def test_history_join_holds_no_whole_side_in_a_task(spark):
    days = "date'2020-01-01' as valid_from", "date'2020-12-31' as valid_to"
    left = spark.range(100).selectExpr("id as k", "id as a", *days)
    right = spark.range(50, 150).selectExpr("id as k", "id as b", *days)
    got = interval_join(left, right, "k", "valid_from", "valid_to", ["a"], ["b"])
    assert len(got.collect()) == 150
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_shuffled_ids_are_dealt_to_small_tasks(spark):
    apply_runtime_conf(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(12_000_000).select(F.xxhash64("id").alias("id")).repartition("id")
        assert rows.select(F.spark_partition_id()).distinct().count() >= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
