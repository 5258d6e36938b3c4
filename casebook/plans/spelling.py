"""One standard spelling for text values that are written in several ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import plain_spaces
from casebook.operators.relational import salted_join
from casebook.plans.common import tables
from casebook.sources.storage import publish_all

STANDARDIZED = {"crime_reports": ["crime_type"], "suspect_records": ["home_town", "gender"]}


def standard_spellings(rows: DataFrame, column: str) -> DataFrame:
    """(stored_value, standard_value, row_count) for each distinct value of a text column.

    Spellings that differ in case or white space alone are one value. Its
    standard is the spelling on most rows, then the first by code point.
    """
    stored = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value"))
              .agg(F.count(F.lit(1)).alias("row_count")).withColumn("spelling", plain_spaces(F.col("stored_value")))
              .withColumn("folded", F.lower("spelling")))
    used = stored.groupBy("folded", "spelling").agg(F.sum("row_count").alias("n"))
    standard = used.groupBy("folded").agg(F.min_by("spelling", F.struct((-F.col("n")).alias("n"), "spelling")).alias("standard_value"))
    return stored.join(standard, "folded").select("stored_value", "standard_value", "row_count")


def standardize_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write crimes and suspects with standard spellings, and list every stored value with its standard."""
    written, listed = {}, []
    for name, rows in zip(STANDARDIZED, tables(spark, folder, *STANDARDIZED)):
        columns = rows.columns
        for column in STANDARDIZED[name]:
            spellings = standard_spellings(rows, column)
            listed.append(spellings.select(F.lit(f"{name}.{column}").alias("column_name"), "*"))
            rows = (salted_join(rows, spellings.select(F.col("stored_value").alias(column), "standard_value"), column, "left")
                    .drop(column).withColumnRenamed("standard_value", column).select(*columns))
        written[name] = rows
    stored = publish_all(spark, {**written, "spellings": reduce(DataFrame.unionAll, listed)}, "standard_spellings")
    return stored["spellings"]


_SPELLINGS_SQL = """
SELECT '{table}.{column}' AS column_name, s.stored_value, (
         SELECT trim(regexp_replace({column}, '\\s+', ' ', 'g')) AS spelling FROM {table}
         WHERE lower(trim(regexp_replace({column}, '\\s+', ' ', 'g'))) = s.folded
         GROUP BY spelling ORDER BY count(*) DESC, spelling LIMIT 1) AS standard_value, s.row_count
FROM (SELECT {column} AS stored_value, lower(trim(regexp_replace({column}, '\\s+', ' ', 'g'))) AS folded, count(*) AS row_count
      FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) s
"""
STANDARDIZE_TEXT_VALUES_SQL = " UNION ALL ".join(_SPELLINGS_SQL.format(table=table, column=column)
                                                 for table, columns in STANDARDIZED.items() for column in columns)
