"""The curve visits every cell by single steps; shards are even and whole."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from casebook.llm.hilbert_shards import document_shards, hilbert_index, hilbert_shards, text_rank


@pytest.mark.parametrize("dimensions,bits", [(2, 1), (2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_touch(spark, dimensions, bits):
    cells = [(list(c),) for c in product(range(1 << bits), repeat=dimensions)]
    df = spark.createDataFrame(cells, "cells array<int>")
    got = sorted((r.at, r.cells) for r in df.select("cells", hilbert_index("cells", dimensions, bits).alias("at")).collect())
    assert [at for at, _ in got] == list(range(len(cells)))
    for (_, a), (_, b) in zip(got, got[1:]):
        assert sum(abs(x - y) for x, y in zip(a, b)) == 1


def test_text_rank_keeps_order(spark):
    names = ["", "a", "ab", "b", "src1", "src10", "src2", "é"]
    df = spark.createDataFrame([(n,) for n in names], "t string").select("t", text_rank("t").alias("r"))
    assert [r.t for r in df.orderBy("r").collect()] == names


def test_shards_hold_all_rows(spark):
    rows = [(i % 40 if i % 3 else None, "x", i % 7) for i in range(203)] + [(1, "same", 1)] * 100
    docs = spark.createDataFrame(rows, "doc_id long, place string, size long").repartition(5)
    got = hilbert_shards(docs, [F.col("doc_id"), F.col("size")], 16, 3).collect()
    assert Counter((r.doc_id, r.place, r.size) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} == {18, 19}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert [(r.shard, r.slot) for r in hilbert_shards(docs, [F.col("a"), F.col("b")]).collect()] == [(0, 0)]
    assert hilbert_shards(docs.limit(0), [F.col("a"), F.col("b")]).count() == 0


def test_a_shard_spans_few_sources(spark, sf01):
    shards = document_shards(spark, sf01)
    spread = shards.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).first()[0]
    assert spread < .75 * shards.select("source").distinct().count()
