"""Document patches applied as they arrive.

The state store keeps, per (document, key), the value of the latest patch
by (issued_at, patch_id), and per document the number of patches applied,
so patches may arrive in any order and still apply in issue order. Each
trigger publishes only the entries it changed (update mode).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import json as js
from casebook.plans.documents import apply_patch_state
from casebook.streaming.runner import file_stream, merged_epochs, publish_each_epoch, run
from casebook.tables import PATCHES


def patch_documents(spark: SparkSession, docs: DataFrame, source: str, root: str,
                    every: str | None = None, timeout_s: float | None = None) -> DataFrame:
    """Apply the patch files under ``source`` to ``docs``.

    After the run the current documents are written as a table in a new
    folder and returned.
    """
    present = docs.select("doc_id").distinct()
    stream = file_stream(spark, source, PATCHES)
    parsed = stream.withColumn("_p", js.parse(F.col("patch")))
    is_valid = F.col("_p").isNotNull() & js.is_object(F.col("_p"))
    valid = (parsed.where(is_valid)
             .join(present, "doc_id", "left_semi"))
    entries = valid.select("doc_id", "issued_at", "patch_id",
                           F.explode(js.member_texts(F.when(is_valid, F.col("patch")))).alias("_k", "_val"))
    latest = entries.groupBy("doc_id", "_k").agg(
        F.max_by(F.struct("issued_at", "patch_id", "_val"), F.struct("issued_at", "patch_id")).alias("_e")) \
        .select("doc_id", "_k", "_e.*")
    counts = valid.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_applied"))
    run(latest.writeStream.outputMode("update").foreachBatch(publish_each_epoch(f"{root}/entries")),
        f"{root}/checkpoint/entries", every, timeout_s)
    run(counts.writeStream.outputMode("update").foreachBatch(publish_each_epoch(f"{root}/counts")),
        f"{root}/checkpoint/counts", every, timeout_s)
    path = f"{root}/documents/run={time.time_ns()}"
    current_documents(spark, docs, root).write.parquet(path)
    return spark.read.parquet(path)


def current_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every published patch entry applied.

    Entry deltas are reduced to the latest value per (document, key) by
    (issued_at, patch_id); count deltas only grow, so the largest is current.
    """
    def last_entries(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id", "_k").agg(
            F.max_by(F.struct("issued_at", "patch_id", "_val"), F.struct("issued_at", "patch_id")).alias("_e")).select("doc_id", "_k", "_e.*")

    latest = merged_epochs(spark, f"{root}/entries",
                           "doc_id bigint, _k string, issued_at timestamp_ntz, patch_id bigint, _val string", last_entries)
    merged = latest.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(
        F.struct("_k", "_val"))).alias("_patch"))
    applied = merged_epochs(spark, f"{root}/counts", "doc_id bigint, _applied bigint",
                            lambda rows: rows.groupBy("doc_id").agg(F.max("_applied").alias("_applied")))
    return apply_patch_state(docs, applied.join(merged, "doc_id", "left"))
