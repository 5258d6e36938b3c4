"""Build small case tables for tests: given rows, every other table empty."""

from __future__ import annotations

import tempfile

from casebook.tables import ALL_TABLES, table_path


def write_tables(spark, **rows) -> str:
    folder = tempfile.mkdtemp(prefix="cases-")
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder
