"""Parsing headerless comma-separated crime lines by position.

A line loses one trailing carriage return and splits on commas. A field
wrapped in double quotes may hold commas and loses its quotes. Valid lines have five
fields: integer id, a real calendar time ``YYYY-MM-DD HH:MM:SS``, integer
place, non-empty type and integer detective. Every line gets either typed
values or the first rule it breaks, in one pass of column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field with the comma before it: wrapped in quotes, or all up to the next comma.
# Every match moves on, so the time is linear in the length of the line.
FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CRIME_FIELDS = ["crime_id", "crime_date", "crime_place", "crime_type", "detective"]


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def _integer(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast("bigint"))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the five typed crime fields and ``reason`` (null for a valid line)."""
    body = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD), F.lit(1)), _unquote)
    staged = lines.withColumn("_body", body).withColumn("_f", fields)
    f = [F.get(F.col("_f"), i) for i in range(5)]
    crime_id, place, detective = _integer(f[0]), _integer(f[2]), _integer(f[4])
    crime_date = F.when(f[1].rlike(TIME_TEXT),
                        F.try_to_timestamp(f[1], F.lit(TIME_FORMAT)).cast("timestamp_ntz"))
    reason = (F.when(F.col("_body") == "", "empty")
              .when(F.size("_f") != 5, "field_count")
              .when(crime_id.isNull(), "bad_crime_id")
              .when(crime_date.isNull(), "bad_crime_date")
              .when(place.isNull(), "bad_crime_place")
              .when(f[3] == "", "bad_crime_type")
              .when(detective.isNull(), "bad_detective"))
    out = staged.select("*", crime_id.alias("crime_id"), crime_date.alias("crime_date"),
                        place.alias("crime_place"), f[3].alias("crime_type"),
                        detective.alias("detective"), reason.alias("reason"))
    return out.drop("_body", "_f")


def valid_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *CRIME_FIELDS)


def rejected_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
