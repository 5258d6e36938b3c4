"""Numeric column helpers with SQL-standard rounding and division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column | str) -> Column:
    """Mean of an integer column as an exact decimal, nulls skipped.

    Summing as a decimal avoids the binary rounding of a double mean, so a
    later half-way rounding sees 15.5 and not 15.4999...
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,0)")) / F.count(c)


def round_half_away(value: Column, to_type: str = "int") -> Column:
    """Round to an integer, halves away from zero (15.5 -> 16, -2.5 -> -3)."""
    return F.round(value, 0).cast(to_type)


def int_div(num_sql: str, den_sql: str) -> Column:
    """Integer division truncating toward zero (SQL ``div``), null on 0.

    Both operands are SQL expressions, for example column names.
    """
    return F.expr(f"CASE WHEN ({den_sql}) <> 0 THEN ({num_sql}) div ({den_sql}) END")
