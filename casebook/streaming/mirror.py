"""A keyed copy of crimes maintained from the change feed.

For every crime the change with the highest change_id decides, whatever
order changes arrive in: the state store keeps, per key, the latest change
including delete markers, so a late or replayed older change can never
revive a deleted crime or overwrite a newer image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.streaming.runner import file_stream, merged_epochs, publish_each_epoch, run
from casebook.tables import CHANGES

MIRROR_SCHEMA = ("crime_id bigint, crime_date timestamp_ntz, crime_place bigint, "
                 "crime_type string, detective bigint, change_id bigint")
IMAGE = ["crime_date", "crime_place", "crime_type", "detective"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per crime, the change with the highest change_id (op and row image)."""
    last = F.max_by(F.struct("change_id", "op", *IMAGE), F.col("change_id"))
    return changes.groupBy("crime_id").agg(last.alias("_c")).select("crime_id", "_c.*")


def present_rows(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("op") != "D").select("crime_id", *IMAGE, "change_id")


def type_counts(mirror: DataFrame) -> DataFrame:
    return mirror.groupBy("crime_type").agg(F.count(F.lit(1)).alias("crimes_num"))


DELTA_SCHEMA = ("crime_id bigint, change_id bigint, op string, crime_date timestamp_ntz, "
                "crime_place bigint, crime_type string, detective bigint")


def read_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The mirror: the deciding change of every key over all published deltas.

    Deltas hold, per epoch, the latest change of each key touched in that
    epoch. They are merged into the version that the last call stored, which
    keeps delete markers, so that no older change can come back.
    """
    return present_rows(merged_epochs(spark, f"{root}/deltas", DELTA_SCHEMA, latest_changes))


def mirror_changes(spark: SparkSession, source: str, root: str, every: str | None = None,
                   timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the change files under ``source`` to the mirror.

    The state store keeps each key's latest change, delete markers
    included; in update mode each trigger publishes only the keys it
    touched, so the work per trigger follows the changes, not the table.
    After the run they are merged into the stored mirror. Returns (mirror,
    counts per type).
    """
    stream = file_stream(spark, source, CHANGES)
    writer = latest_changes(stream).writeStream.outputMode("update") \
        .foreachBatch(publish_each_epoch(f"{root}/deltas"))
    run(writer, f"{root}/checkpoint", every, timeout_s)
    mirror = read_mirror(spark, root)
    return mirror, type_counts(mirror)
