"""Removal of repeated word windows against a plain reading of the rule."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm import repeated_windows
from casebook.llm.repeated_windows import drop_repeated_windows


def expected(rows, width):
    last = float("inf")
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [last if i is None else i for i, _ in rows]
    first = {}
    for i, ws in zip(ids, words):
        for k in range(len(ws) - width + 1):
            key = tuple(ws[k:k + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for (own, _), i, ws in zip(rows, ids, words):
        gone = set()
        for k in range(len(ws) - width + 1):
            if first[tuple(ws[k:k + width])] < i:
                gone.update(range(k, k + width))
        out.append((own, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(4)
    passages = [[f"w{pick.randrange(40)}" for _ in range(30)] for _ in range(6)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(pick.randrange(5)):
            words += pick.choice(passages)[pick.randrange(10):] if pick.random() < .5 else [f"é{pick.randrange(9)}"] * 7
        rows.append((i, pick.choice([" ", "\n", "\t\x0b "]).join(words)))
    same = rows[7][1] + " x" * 30
    return rows + [(7, same), (7, same), (None, rows[3][1]), (None, None), (900, None), (901, ""), (902, " \n"),
                   (903, "a b\x1fc " * 40), (904, "z" * 2000 + " q" * 20), (905, "z" * 2000 + " q" * 20)]


@pytest.mark.parametrize("bits", [10, 24])
def test_matches_brute_force(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, places int").repartition(3)
    got = drop_repeated_windows(docs, 5, bits)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 5)


def test_empty_table(spark):
    assert drop_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_are_compared_in_groups_of_bounded_size(monkeypatch):
    monkeypatch.setattr(repeated_windows, "_SECTION_BYTES", 400)
    monkeypatch.setattr(repeated_windows, "_GROUP_WINDOWS", 300)
    monkeypatch.setattr(repeated_windows, "_SENT_ROWS", 70)
    text = " ".join(f"w{i}" for i in range(100))
    batch = pa.record_batch({"doc_id": list(range(20)), "text": [text] * 20, "text_key": [5] * 20})
    every = np.full((2, 32), 255, np.uint8)
    sent = list(repeated_windows._send(batch, every, 5))
    assert max(part.num_rows for part in sent) <= 70
    rows = pa.Table.from_batches(sent).to_pylist()
    # Four documents of 96 windows make a group, which sends the first one's windows and the runs of three.
    assert sorted({r["doc_id"] for r in rows if r["runs"] is None}) == [0, 4, 8, 12, 16]
    assert sum(r["runs"] is None for r in rows) == 5 * 96
    assert sum(r["runs"] is not None for r in rows) == 15
