"""Continuous loading of delivered crime lines with a quarantine.

Two file-sink queries share the parsed stream: valid rows go to the crime
output, invalid lines with their reason to the quarantine. File sinks
commit each batch through their own log, so a restart from the checkpoint
loads every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.crime_lines import parse_lines, rejected_lines, valid_lines
from casebook.streaming.runner import file_stream, run
from casebook.tables import RAW_LINES

LINE_KEYS = ["line_id", "file_name", "line_no"]


def ingest_lines(spark: SparkSession, source: str, root: str, every: str | None = None,
                 timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the raw line files under ``source``; returns (loaded, quarantined)."""
    parsed = parse_lines(file_stream(spark, source, RAW_LINES))
    good = valid_lines(parsed, LINE_KEYS).writeStream.format("parquet") \
        .option("path", f"{root}/crimes")
    bad = rejected_lines(parsed, [*LINE_KEYS, "line"]).writeStream.format("parquet") \
        .option("path", f"{root}/quarantine")
    run(good, f"{root}/checkpoint/crimes", every, timeout_s)
    run(bad, f"{root}/checkpoint/quarantine", every, timeout_s)
    return spark.read.parquet(f"{root}/crimes"), spark.read.parquet(f"{root}/quarantine")
