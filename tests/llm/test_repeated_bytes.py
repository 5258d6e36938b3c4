"""Suffix ranks and removed bytes against plain readings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from casebook.llm.repeated_bytes import drop_repeated_bytes, repeated_places
from casebook.llm.suffix_array import suffix_ranks


@pytest.mark.parametrize("letters,depth", [(1, 20), (2, 8), (2, 31), (4, 200)])
def test_suffix_ranks(letters, depth):
    data = np.random.default_rng(depth).integers(97, 97 + letters, 700).astype(np.uint8)
    order, rank = suffix_ranks(data, depth)
    text = data.tobytes()
    cut = [text[i:i + depth] for i in range(len(text))]
    assert [cut[i] for i in order] == sorted(cut)
    assert len(set(zip(cut, rank.tolist()))) == len(set(cut)) == len(set(rank.tolist()))


def expected(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (i, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return sorted(out, key=str)


def made_up_rows(length):
    pick = random.Random(length)
    text = lambda n: "".join(pick.choice("abé \n") for _ in range(n))
    passages = [text(length * 2) for _ in range(5)]
    rows = []
    for i in range(70):
        parts = [pick.choice(passages)[pick.randrange(length):] if pick.random() < .5 else text(pick.randrange(length * 3))
                 for _ in range(pick.randrange(5))]
        rows.append((i, "".join(parts)))
    periods = [text(p) * (3 * length // p + 2) for p in (1, 3, length // 2, length // 2 + 1, length - 1)]
    rows += [(100 + k, p) for k, p in enumerate(periods)] + [(110 + k, p[:length + 1]) for k, p in enumerate(periods)]
    shared = text(length - 4)
    rows += [(200 + i, text(30) + shared + text(30)) for i in range(60)]
    return rows + [(300, None), (301, ""), (302, "x" * (length - 1)), (5, rows[5][1]), (None, rows[6][1]), (303, "\0" * length + "a"),
                   (304, "b" + "\0" * length)]


@pytest.mark.parametrize("length,bits,shard", [(16, 24, 1 << 21), (40, 8, 300), (200, 24, 2000)])
def test_matches_brute_force(spark, length, bits, shard):
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int").repartition(3)
    got = [(r.doc_id, bytes(r.kept), *r[2:]) for r in drop_repeated_bytes(docs, length, bits, shard).collect()]
    assert sorted(got, key=str) == expected(rows, length)


def test_empty_table(spark):
    assert drop_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_of_one_key_keep_to_scopes(spark):
    # Made up for the test: each text repeats a string of its own, next to a gram that all share.
    pick = random.Random(8)
    own = lambda n: "".join(pick.choice("abcdefghijklmnop") for _ in range(n))
    rows = []
    for i in range(60):
        string = own(10) + "shared gram" + own(10)
        rows.append((i, i, f"{own(20)}{string}{own(20)}{string}", i % 2))
    rows += [(90 + i, 90 + i, own(9) + "a string that two texts of one scope hold" + own(9), 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text_key long, text string, scope long")

    def places(shard_bytes):
        return {(r.doc_id, at) for r in repeated_places(docs, 20, 24, shard_bytes).collect() for part in r.runs
                for first, end in np.frombuffer(part, np.int64).reshape(2, -1).T for at in range(first, end)}

    assert places(20) == places(1 << 18) and {i for i, _ in places(20)} == {90, 91}
