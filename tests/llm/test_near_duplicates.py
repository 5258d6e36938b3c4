"""Signatures estimate similarity; groups match those of all pairs; odd rows are grouped as stated."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from casebook.llm.dart_minhash import signatures
from casebook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from casebook.operators.components import components


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    elements = draw.integers(0, 2**63, 400).astype(np.uint64)
    one, two = draw.uniform(.1, 3, 400), draw.uniform(.1, 3, 400)
    signature = signatures(np.tile(elements, 2), np.repeat([0, 1], 400), 2, 4000, np.concatenate([one, two]))
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < .04


def test_small_and_empty_sets():
    signature = signatures(np.array([5, 5, 9], np.uint64), np.array([0, 2, 2]), 3, 64)
    assert (signature[1] == np.uint64(2**64 - 1)).all() and (signature[[0, 2]] != np.uint64(2**64 - 1)).all()
    assert .2 < (signature[0] == signature[2]).mean() < .8


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)] + [(200, i) for i in range(201, 260)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 103), 100) | dict.fromkeys(range(200, 260), 200)
    assert got == expected


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected_groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= .8 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    members = {}
    for i, g in enumerate(group):
        members.setdefault(g, []).append(rows[i][0])
    return sorted((rows[i][0] or 0, min((m for m in members[g] if m is not None), default=0)) for i, g in enumerate(group))


def made_up_rows():
    pick = random.Random(9)
    rows = []
    for _ in range(25):
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.randrange(60, 300))]
        for _ in range(pick.choice([1, 1, 2, 6])):
            copy = list(words)
            for _ in range(pick.choice([0, 1, len(words) // 60])):
                copy[pick.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, "Two words"), (903, "two, words!"), (904, "words two"), (None, rows[0][1]),
                   (3, rows[3][1]), (905, "long " * 30_000), (906, "long " * 30_001)]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bands string").repartition(3)
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in got) == expected_groups(rows)
    left = sorted(r.doc_id for r in drop_near_duplicates(docs).collect())
    assert left == sorted({g for _, g in expected_groups(rows)})


def test_only_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string")
    assert [tuple(r)[:2] for r in near_duplicate_groups(docs).collect()] == [(None, None)] * 2
    assert drop_near_duplicates(docs).count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 23, 1 << 19])
def test_every_link_on_one_template(spark, block_bytes):
    # Made up for the test: most texts are 0.7 to 0.8 alike, so true pairs are scattered over the group.
    pick = random.Random(4)
    template = [f"w{k}" for k in range(150)]
    texts = []
    for i in range(400):
        words = list(pick.choice(texts) if i % 4 == 3 else template)
        for _ in range(1 if i % 4 == 3 else 3):
            words[pick.randrange(150)] = f"own{pick.randrange(300)}"
        texts.append(words)
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    sets = [shingles(t) for _, t in rows]
    links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= .8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc_id: r.links for r in got} == dict(enumerate(links))
    assert sorted((r.doc_id, r.group_id) for r in got) == expected_groups(rows)
