"""Every source stays within one block of its share, and no document is lost."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casebook.llm.source_mix import cycle_slots, mix_sources, schedule


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_less_than_one_block_from_the_share(slots):
    cycle = sum(slots)
    order = sorted((slot, i) for i, turns in enumerate(schedule(slots)) for slot in turns)
    assert [slot for slot, _ in order] == list(range(cycle))
    taken = Counter()
    for slot, i in order:
        taken[i] += 1
        for k, n in enumerate(slots):
            assert abs(taken[k] - n * (slot + 1) / cycle) < 1


@given(st.lists(st.floats(1e-6, 1e6), min_size=1, max_size=30))
def test_slots_fill_the_cycle(weights):
    slots = cycle_slots(weights, 64)
    assert sum(slots) == 64 and min(slots) >= 1


@pytest.mark.parametrize("weights,cycle", [(None, 64), (None, 3), ({"a": 3, "b": 1, "gone": 5, "no": 0}, 64), ({}, 8)])
def test_keeps_every_row(spark, weights, cycle):
    rows = [(i, "word " * (i % 9), "aaaab"[i % 5], 1) for i in range(400)]
    rows += [(1, None, None, 1), (None, "x", "c", 1), (7, "same", "d", 1), (7, "same", "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan_blocks int").repartition(3)
    got = mix_sources(docs, weights, block_bytes=100, cycle=cycle).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    assert all(r.mix_turn is not None for r in got)


def test_target_weights_hold_while_sources_last(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "ab"[i % 2]) for i in range(20_000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"a": 3, "b": 1}, block_bytes=1000, cycle=64)
    first = Counter(r.source for r in mixed.filter("mix_turn < 1024").collect())
    assert .72 < first["a"] / (first["a"] + first["b"]) < .78


def test_many_small_sources_leave_a_large_one_its_target(spark):
    slots = cycle_slots([3000.0] + [1.0] * 3000, 64 * 3001)
    assert abs(slots[0] / sum(slots) - .5) < .001 and set(slots[1:]) <= {31, 32, 33}
    docs = spark.createDataFrame([(i, "x" * 99, "large" if i % 2 else f"small {i % 3000}") for i in range(30_000)],
                                 "doc_id long, text string, source string")
    weights = {"large": 1500.0} | {f"small {i}": 1.0 for i in range(0, 3000, 2)}
    mixed = mix_sources(docs, weights, block_bytes=100)
    first = Counter(r.source for r in mixed.filter("mix_turn < 20000").collect())
    assert .47 < first["large"] / sum(first.values()) < .53


def test_columns_of_an_earlier_mix_are_replaced(spark):
    docs = spark.createDataFrame([(1, "x", "a", -5, "kept")], "doc_id long, text string, source string, mix_turn int, weight string")
    assert mix_sources(docs).collect() == [(1, "x", "a", "kept", 0, 0)]


def test_turns_match_blocks_dealt_one_by_one(spark):
    """Each document's turn is that of its block when all blocks are handed out slot by slot."""
    docs = spark.createDataFrame([(i, "x" * (i % 50), "aab"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    got = mix_sources(docs, {"a": 5, "b": 3}, block_bytes=500, cycle=8).collect()
    places = {"a": [], "b": []}
    served = {"a": 0, "b": 0}
    for slot in range(max(r.mix_turn for r in got) + 1):
        open_blocks = [(-(-(served[s] + 1) * 8 // w), s) for s, w in (("a", 5), ("b", 3)) if served[s] * 8 // w <= slot]
        source = min(open_blocks)[1]
        places[source].append(slot)
        served[source] += 1
    assert all(places[r.source][r.mix_block] == r.mix_turn for r in got)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
