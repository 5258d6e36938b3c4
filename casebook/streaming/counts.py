"""Running crime counts per type over an append stream, and a served store."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.streaming.runner import file_stream, latest_epoch, publish_each_epoch, run
from casebook.tables import CRIMES

COUNT_SCHEMA = "crime_type string, crimes_num bigint"


def running_type_counts(spark: SparkSession, source: str, root: str, every: str | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Count crimes per type over the crime files under ``source``.

    The aggregate lives in the state store; each trigger publishes the full
    count table. There is no event-time window: late rows simply count.
    """
    stream = file_stream(spark, source, CRIMES)
    counts = stream.groupBy("crime_type").agg(F.count(F.lit(1)).alias("crimes_num"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_each_epoch(f"{root}/out"))
    run(writer, f"{root}/checkpoint", every, timeout_s)
    return latest_epoch(spark, f"{root}/out", COUNT_SCHEMA)


class CountStore:
    """Counts per crime type computed once, stored, and served until refreshed.

    Each refresh writes a new version folder; reads serve the newest stored
    version, never the live table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def refresh(self, crimes: DataFrame) -> DataFrame:
        counts = crimes.groupBy("crime_type").agg(F.count(F.lit(1)).alias("crimes_num"))
        counts.write.parquet(f"{self.root}/version={time.time_ns()}")
        return self.read()

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.root)
        return stored.where(F.col("version") == stored.select(F.max("version")).scalar()).drop("version")

    def lookup(self, requested: DataFrame) -> DataFrame:
        """Stored counts for requested types, 0 for a type without crimes.

        A null request matches the null group.
        """
        stored = self.read()
        joined = requested.join(stored.withColumnRenamed("crime_type", "_t"),
                                requested["crime_type"].eqNullSafe(F.col("_t")), "left")
        return joined.select("crime_type", F.coalesce("crimes_num", F.lit(0)).cast("bigint").alias("crimes_num"))
