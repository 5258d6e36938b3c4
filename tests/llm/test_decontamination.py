"""Exact, edited and partial copies of test items, and texts that only share common phrases."""

from __future__ import annotations

import random

import numpy as np

from casebook.llm.decontamination import align, contaminated_passages, drop_contaminated


def plain_align(a, b):
    best = 0
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
            best = max(best, h[i][j])
    return best / (2 * len(a))


def test_alignment_matches_the_full_table():
    draw = np.random.default_rng(5)
    for _ in range(40):
        a, b = draw.integers(0, 5, draw.integers(1, 20)), draw.integers(0, 5, draw.integers(0, 30))
        assert align(a, b)[0] == plain_align(a.tolist(), b.tolist())


def test_finds_copies_and_leaves_others(spark):
    pick = random.Random(2)
    text = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    phrase = "this is a common phrase that all share".split()
    items = {i: text(25) + phrase + text(10) for i in range(6)}
    edited = list(items[2])
    for k in range(3, 40, 7):
        edited[k] = "changed"
    del edited[20]
    docs = [(0, text(400) + items[0] + text(90)), (1, items[1][:30]), (2, text(50) + edited), (3, items[3][:9] + text(60)),
            (4, items[4] + text(3000) + items[5]), (5, items[0]), (5, items[0])]
    docs += [(10 + i, text(30) + phrase + text(30)) for i in range(200)]
    rows = [(i, " ".join(w).capitalize() + ".", 1) for i, w in docs] + [(300, None, 1), (301, "", 1), (None, " ".join(items[1]), 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (90, None), (91, ""), (92, "w1 w2")],
                                  "item_id long, text string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.item_id) for r in contaminated_passages(table, bench).collect())
    assert got == [(-1, 1), (0, 0), (1, 1), (2, 2), (4, 4), (4, 5), (5, 0), (5, 0)]
    left = {r.doc_id for r in drop_contaminated(table, bench).collect()}
    assert left == {3, 300, 301, *range(10, 210)}
    assert contaminated_passages(table, bench.limit(0)).count() == contaminated_passages(table.limit(0), bench).count() == 0


def test_finds_an_edited_copy_however_often_it_occurs(spark):
    # Made up for the test: with every sixth word changed, most of the item's n-grams occur nowhere.
    item = [f"w{k}" for k in range(38)]
    edited = " ".join("changed" if k % 6 == 5 else w for k, w in enumerate(item))
    half = " ".join(item[:22])
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(i, f"before{i} {edited} after{i}") for i in range(300)] + [(1000 + i, f"before{i} {half} after{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in contaminated_passages(docs, bench).collect()}
    assert set(got) == {i for i, _ in rows}
    few = docs.filter("doc_id < 5 or doc_id >= 1000")
    assert all(got[r.doc_id] == r.score for r in contaminated_passages(few, bench).collect())


def test_finds_copies_with_every_third_or_fourth_word_changed(spark):
    # Made up for the test: no four words in a row are left of the item.
    item = [f"w{k}" for k in range(40)]
    texts = [" ".join(f"new{k}" if k % every == every - 1 else word for k, word in enumerate(item)) for every in (2, 3, 4)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"some text before {text} and after") for i, text in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in contaminated_passages(docs, bench).collect()) == [1, 2]
