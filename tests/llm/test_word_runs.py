"""Periodic runs of words against a plain search for every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from casebook.llm.word_runs import collapse_runs, find_runs, run_digests


def expected_runs(words, least=12):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = period
        while i < n:
            if words[i] != words[i - period]:
                i += 1
                continue
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            if i - start >= max(least, 2 * period):
                found.setdefault((start, i), period)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    pick = random.Random(2)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(pick.randrange(6)):
            block = [pick.choice("abc") for _ in range(pick.randrange(1, 9))]
            words += block * pick.randrange(1, 9) + block[:pick.randrange(len(block))]
        texts.append(" ".join(words))
    return texts + ["a " * 3000, "", " \n", None, "é\x1fb\n" * 40, "only once " + " ".join(map(str, range(400)))]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_brute_force(least):
    rows = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in made_up_texts()]
    names = {word: i for i, word in enumerate(sorted({word for words in rows for word in words}))}
    words = np.array([names[word] for row in rows for word in row], np.uint64)
    before = np.cumsum([0] + [len(row) for row in rows])
    found = find_runs(words, before, least)
    assert [found.get(i, []) for i in range(len(rows))] == [expected_runs(row, least) for row in rows]


def test_texts_keep_one_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, []) for i, text in enumerate(texts)], "doc_id long, text string, runs array<int>")
    got = {row.doc_id: row for row in collapse_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].text == " ".join(word for k, word in enumerate(words) if k not in gone)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y"), (2, None), (None, "q " * 12)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted([
        (1, 1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x a b c y")),
        (2, 0, None, None, None, None, sha(""), sha("")),
        (None, 1, 0, 12, 1, 12000, sha("0,12,1\n"), sha("q"))], key=str)
    assert run_digests(docs.limit(0)).count() == 0
