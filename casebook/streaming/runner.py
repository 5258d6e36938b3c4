"""Running streaming queries to completion and reading their published state.

Queries read files as append streams and keep progress and state in a
checkpoint folder, so a restart with the same folder resumes where the
last run stopped: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None,
        timeout_s: float | None = None) -> None:
    """Start a query; drain what is available and stop, or poll ``every``.

    With ``every`` (for example '5 seconds') the query keeps refreshing
    until ``timeout_s`` passes, or without a timeout until it has caught up
    with its input; without ``every``, it processes the available input in as
    many batches as needed and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if every:
        if timeout_s is None:
            query.processAllAvailable()
        else:
            query.awaitTermination(timeout_s)
        query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def publish_each_epoch(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each epoch's full result table.

    A retried epoch rewrites only its own folder, so publishing is
    idempotent.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
    return write


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that hold a completely written table."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(root)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS"))]


def merged_epochs(spark: SparkSession, out: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All published epochs merged into one table, which is stored for the next call.

    A call reads the table that the last one stored and the epochs published
    since. ``merge`` reduces rows to those that count; it must keep the
    columns, and give the same whether rows are merged at once or in steps.
    """
    epochs = {int(name.partition("=")[2]): f"{out}/{name}" for name in _folders(spark, out)}
    # Named by the last epoch they hold and the time they were written.
    versions = sorted(_folders(spark, f"{out}-merged"), key=lambda name: tuple(map(int, name.split("-"))))
    held = int(versions[-1].split("-")[0]) if versions else -1
    newest = f"{out}-merged/{versions[-1]}" if versions else None
    new = [path for epoch, path in epochs.items() if epoch > held]
    if new:
        rows = spark.read.schema(schema).parquet(*new, *([newest] if newest else []))
        newest = f"{out}-merged/{max(epochs)}-{time.time_ns()}"
        merge(rows).write.parquet(newest)
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def latest_epoch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The most recently published epoch table (empty if none yet)."""
    try:
        stored = spark.read.parquet(out)
    except Exception as err:  # nothing published yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return stored.where(F.col("epoch") == stored.select(F.max("epoch")).scalar()).drop("epoch")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table as an append stream of its files.

    A table stored as one file is streamed from its folder, filtered to
    that file name; a table stored as a folder streams every file in it.
    """
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
