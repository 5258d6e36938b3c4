"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reverse_words(col: Column) -> Column:
    """Reverse the order of white-space separated words.

    Runs of spaces, tabs and line breaks separate words; empty pieces are
    dropped and the words are joined by single spaces. Null stays null and
    an all-space text becomes ''.
    """
    words = F.array_remove(F.split(col, r"\s+"), "")
    return F.array_join(F.reverse(words), " ")


def ends_with_exact(col: Column, suffix: str) -> Column:
    """True when the text ends with ``suffix``, case and spaces significant."""
    return F.endswith(col, F.lit(suffix))


def char_length(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


def plain_spaces(col: Column) -> Column:
    """The text without white space at its ends, each inner run of white space as one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))
