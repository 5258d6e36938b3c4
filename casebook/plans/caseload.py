"""Crimes by place and by detective: series of repeated crimes, and new detectives for crimes that nobody handles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.text import plain_spaces
from casebook.operators.aggregates import positions
from casebook.operators.relational import salted_join
from casebook.plans.common import table, tables
from casebook.plans.lookups import CRIME_COLUMNS
from casebook.sources.storage import publish_all, snapshot

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def repeat_crime_series(spark: SparkSession, folder: str, gap_days: int = 28) -> DataFrame:
    """Series of one type of crime at one place, with at most ``gap_days`` (one at least) from each crime to the next.

    Time is cut into bins as long as the gap. Crimes of one bin always belong
    together, so only the first and last date of each bin are put in order: a
    place with any number of crimes has few rows there. Series of a single
    crime are left out.
    """
    gap = gap_days * DAY_MICROS
    at = F.unix_micros(F.col("crime_date").cast("timestamp"))
    crimes = table(spark, folder, "crime_reports").select(
        "crime_place", F.lower(plain_spaces(F.col("crime_type"))).alias("crime_type"), "crime_id", "crime_date",
        (at - F.pmod(at, F.lit(gap))).alias("bin")).dropna(subset=["crime_place", "crime_type", "crime_date"])
    same = ["crime_place", "crime_type"]
    bins = crimes.groupBy(*same, "bin").agg(F.min("crime_date").alias("first"), F.max("crime_date").alias("last"))
    order = Window.partitionBy(*same).orderBy("bin")
    pause = F.unix_micros(F.col("first").cast("timestamp")) - F.unix_micros(F.lag("last").over(order).cast("timestamp"))
    series = (bins.withColumn("begins", F.coalesce(pause > gap, F.lit(True)))
              .withColumn("series", F.count_if("begins").over(order)))
    # A crime may have rows in several bins of its series, so its ids are made distinct by series.
    ids = (crimes.select(*same, "bin", "crime_id").distinct().join(series.select(*same, "bin", "series"), [*same, "bin"])
           .select(*same, "series", "crime_id").distinct()
           .groupBy(*same, "series").agg(F.count("crime_id").alias("crimes_num")).where("crimes_num > 1"))
    spans = series.groupBy(*same, "series").agg(F.min("first").alias("first_crime"), F.max("last").alias("last_crime"))
    return spans.join(ids, [*same, "series"]).select(*same, "first_crime", "last_crime", "crimes_num")


REPEAT_CRIME_SERIES_SQL = """
SELECT crime_place, crime_type, min(crime_date) AS first_crime, max(crime_date) AS last_crime, count(DISTINCT crime_id) AS crimes_num
FROM (SELECT *, sum(begins) OVER (PARTITION BY crime_place, crime_type ORDER BY crime_date) AS series
      FROM (SELECT *, CASE WHEN crime_date - lag(crime_date) OVER (PARTITION BY crime_place, crime_type ORDER BY crime_date)
                                <= INTERVAL 28 DAY THEN 0 ELSE 1 END AS begins
            FROM (SELECT crime_id, crime_date, crime_place, lower(trim(regexp_replace(crime_type, '\\s+', ' ', 'g'))) AS crime_type
                  FROM crime_reports WHERE crime_place IS NOT NULL AND crime_type IS NOT NULL)))
GROUP BY crime_place, crime_type, series HAVING count(DISTINCT crime_id) > 1
"""


def even_slots(loads: DataFrame, wanted: int, chunk: int = 100_000) -> DataFrame:
    """Places for ``wanted`` pieces of new work: (worker, level), at least as many as are wanted.

    ``loads`` holds each ``worker`` once, with their ``load``. A slot's level is
    the load that its worker has before taking it, so loads stay as even as can
    be when slots are taken in order of level. How high the levels must go
    follows from the number of workers per load: the n workers up to some load,
    with S pieces of work between them, take n * T - S to reach level T.
    """
    order = Window.orderBy("load")
    # One row for each different load, which are far fewer than the workers.
    reached = (loads.groupBy("load").agg(F.count(F.lit(1)).alias("n"))
               .select(F.sum("n").over(order).alias("n"), F.sum(F.col("n") * F.col("load")).over(order).alias("held")))
    top = F.lit(reached.select(F.expr(f"min((held + n - 1 + {wanted}L) div n)")).first()[0]).cast("bigint")
    # Long ranges are cut, so that no single row has to hold all slots of a worker.
    chunks = loads.where(F.col("load") < top).select(
        "worker", F.explode(F.sequence(F.col("load"), top - 1, F.lit(chunk).cast("bigint"))).alias("start"))
    return chunks.select("worker", F.explode(F.sequence(F.col("start"), F.least(F.col("start") + chunk, top) - 1)).alias("level"))


def reassign_unhandled_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """A new detective for every crime that none in a department handles; the changed crime table is written, too.

    Crimes go to the detectives with the fewest. Whoever gets one has at most
    one more than any other in the end. Without detectives in a department the
    new detective is null.
    """
    crimes, roster = tables(spark, folder, "crime_reports", "detective_roster")
    serving = roster.where("department is not null").select(F.col("detective_id").alias("detective")).distinct()
    handled = salted_join(crimes.select("crime_id", "detective").distinct(), serving.withColumn("serves", F.lit(1)), "detective", "left")
    handled = snapshot(spark, handled, "handled_crimes")
    unhandled = handled.groupBy("crime_id").agg(F.max("serves").alias("serves")).where("serves is null").select("crime_id")
    numbered = positions(unhandled, [F.col("crime_id")], kind="bigint")
    held = handled.where("serves = 1").groupBy("detective").agg(F.count(F.lit(1)).alias("load"))
    loads = serving.join(held, "detective", "left").select(
        F.col("detective").alias("worker"), F.coalesce("load", F.lit(0).cast("bigint")).alias("load"))
    slots = positions(even_slots(loads, numbered.count()), [F.col("level"), F.col("worker")], kind="bigint")
    given = snapshot(spark, numbered.join(slots, "position", "left").select("crime_id", F.col("worker").alias("new_detective")),
                     "new_detectives")
    changed = salted_join(crimes.select(*CRIME_COLUMNS), given.withColumn("given", F.lit(True)), "crime_id", "left").withColumn(
        "detective", F.when(F.col("given"), F.col("new_detective")).otherwise(F.col("detective")))
    return publish_all(spark, {"crime_reports": changed.select(*CRIME_COLUMNS), "new_detectives": given},
                       "reassigned_crimes")["new_detectives"]
