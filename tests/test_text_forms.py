"""Lines, documents and delimited texts that are easy to misread; all made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from casebook.functions import json as js
from casebook.functions.json import canonical_text
from casebook.sources.crime_lines import parse_lines
from casebook.sources.files import read_csv, write_csv


def test_crime_lines(spark):
    start, end = "7,2026-01-02 03:04:05,8,", ",9"
    rows = {
        start + "Theft" + end: (None, "Theft"), start + "Theft" + end + "\r": (None, "Theft"),
        start + "Theft" + end + "\r\r": ("bad_detective", "Theft"), start + 'Th"eft' + end: (None, 'Th"eft'),
        start + '"Theft, grand"' + end: (None, "Theft, grand"), start + '""' + end: ("bad_crime_type", ""),
        start + '"a" b,c' + end: ("field_count", '"a" b'), "\r": ("empty", None), "": ("empty", None),
        '"x",' * 50_000: ("field_count", "x"), "," * 200_000: ("field_count", ""), '"' * 99_999: ("field_count", None),
        start + "Theft" + end + "\n": ("bad_detective", "Theft"),
    }
    got = parse_lines(spark.createDataFrame([(line,) for line in rows], "line string")).collect()
    assert {r.line: (r.reason, r.crime_type) for r in got} == rows


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' [1, 2] ', True), ("null", True), ('{"a":1} xyz', False), ('{"a":1}}', False),
    ('{"a":1}{"b":2}', False), ("1,2", False), ("1],[2", False), ("", False), ('{"a":', False), ('"x"', True)])
def test_whole_text_is_one_value(spark, text, valid):
    df = spark.createDataFrame([(text,)], "doc string").select(js.parse(F.col("doc")).isNotNull())
    assert df.first()[0] is valid


@pytest.mark.parametrize("text,expected", [
    ("1e2", "100"), ("-0.0", "0"), ("1.50", "1.5"), ("0.00012", "0.00012"), ("1e400", "1e400"), ("12e-9", "1.2e-8"),
    ("9" * 42, "9" * 42), ('{"\\uff5e":1, "\\ud83d\\ude00":2}', '{"～":1,"😀":2}'), ('{"b":[1 ,{}],"a":null,"b":2}', '{"a":null,"b":2}'),
    ('"\\ud800"', '"\\ud800"'), ("123.456", "123.456"), ("-1200", "-1200")])
def test_canonical_text(text, expected):
    assert canonical_text(text) == expected == canonical_text(expected)
    if "e4" not in text:
        assert json.loads(text) == json.loads(expected)


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_text_is_lossless(spark, tmp_path, sep):
    texts = ["", None, "\\N", "\\n", "\\", "\\b", "a\nb\r\nc", '"', 'a"b,c\td', " pad ", '""', "#x"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    back = read_csv(spark, write_csv(df, str(tmp_path / "text"), sep), df.schema, sep)
    assert [r.t for r in back.orderBy("i").collect()] == texts
