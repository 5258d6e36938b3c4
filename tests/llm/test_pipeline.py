"""Every stage keeps its promises on the sample tables."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES
from pyspark.sql import functions as F

from casebook.llm.corpus import DOCUMENT_COLUMNS, documents
from casebook.sources.storage import snapshot


def test_stages(spark, sf001):
    docs = documents(spark, sf001)
    kept = [docs.count()]
    for name, stage in STAGES:
        before, docs = docs, snapshot(spark, stage(spark, docs, sf001), "stage")
        kept.append(docs.count())
        if name != STAGES[-1][0]:
            assert docs.columns == list(DOCUMENT_COLUMNS)
            assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] == kept[5] > kept[0] / 2
    stored = before.select("doc_id", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"))
    assert [r.doc_id for r in stored.orderBy("f", "i").collect()] == [r.doc_id for r in docs.orderBy("start").collect()]


def test_odd_documents(spark, sf001):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "some words here", None, None, 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES:
        docs = snapshot(spark, stage(spark, docs, sf001), "odd-stage")
    assert Counter(r.n_tokens for r in docs.collect()) == Counter([1, 4])
