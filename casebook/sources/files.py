"""Lossless text round trips: headerless CSV, tab-separated dumps, JSON lines.

Writers keep padding spaces, write timestamps with microseconds and keep
null apart from the empty string; readers apply the declared schema by
position, so nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_TEXT_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "encoding": "UTF-8",
    "escape": '"',
}


# Backslashes and line breaks of texts as written, so that no text equals the
# null marker and no value spans lines.
_ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}
_NULL = "\\N"


def _replaced(column: str, pairs: list[tuple[str, str]]) -> Column:
    out = F.col(column)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out.alias(column)


def _texts(schema: StructType, pairs: list[tuple[str, str]]) -> list[Column]:
    return [_replaced(f.name, pairs) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    r"""Write headerless delimited text in column order, null as \N; no index column."""
    (df.select(*_texts(df.schema, list(_ESCAPES.items())))
     .write.options(**_TEXT_OPTIONS, sep=sep, nullValue=_NULL, emptyValue='""').csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read headerless delimited text by position with a declared schema.

    Malformed rows fail the read rather than turning silently into nulls.
    No value spans lines, so large files are read in parts.
    """
    rows = (spark.read.schema(schema)
            .options(**_TEXT_OPTIONS, sep=sep, nullValue=_NULL, emptyValue="", mode="FAILFAST").csv(path))
    return rows.select(*_texts(schema, [(new, old) for old, new in reversed(_ESCAPES.items())]))


def write_json_lines(docs: DataFrame, path: str) -> str:
    """Write one JSON text per line from a single string column."""
    docs.write.text(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stage raw lines, then extract and cast each field to its declared type."""
    raw = spark.read.text(path).select(F.try_parse_json("value").alias("_v"))
    return raw.select(*[
        F.try_variant_get("_v", f"$['{f.name}']", f.dataType.simpleString()).alias(f.name)
        for f in schema.fields])
