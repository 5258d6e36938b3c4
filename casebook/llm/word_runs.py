"""Runs of words that repeat with a period, and texts with each run cut to one period.

A run of period ``q`` shows as a maximal pair: two places ``q`` words apart
that go on alike for at least ``q`` words, with different words before them
and after what they share. Its first place starts the run, and what both
share ends it, so nothing has to be extended.

All pairs come from a suffix array over the words of many documents. Its
longest common prefixes form a tree of intervals, walked from the deepest up.
An interval lists its places by class, the class being the word before.
Where intervals of different classes join, a place is paired with its nearest
neighbours only: of a place and the next start of its period, no other place
of the interval can lie between, as it would give a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.llm.arrays import covered, text_bytes, windows, word_hashes

# Words that are sorted together; one longer document is sorted alone.
_WORDS = 1 << 17
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of the words that follow, and how many words each shares with the next place.

    Sorted by one word, then by two, four and so on. The last word is unique.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks, step = [rank.astype(np.int32)], 1
    while rank.max() < n - 1:
        follows = np.zeros(n, np.int64)
        follows[:-step] = rank[step:] + 1
        key = rank * (n + 1) + follows
        # Places that stand alone already keep their order.
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        ranks.append(rank.astype(np.int32))
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][left] == ranks[level][right]
        moved = same.astype(np.int64) << level
        shared[:-1] += moved
        left += moved
        right += moved
    return order, shared


class _Places:
    """Places of an interval; sorted once they are of several classes."""

    __slots__ = ("at", "kind")

    def __init__(self, place: int, kind: int):
        self.at, self.kind = [place], kind


def _pairs(order: list[int], shared: list[int], before: list[int], least: int) -> dict[tuple[int, int], int]:
    """The smallest period of every run, by its start and end; ``least`` is the shortest prefix to look at."""
    found: dict[tuple[int, int], int] = {}

    def join(a: _Places, b: _Places, depth: int) -> _Places:
        if len(a.at) < len(b.at):
            a, b = b, a
        if a.kind == b.kind != -1:
            a.at += b.at
            return a
        if a.kind != -1:
            a.at.sort()
            a.kind = -1
        large = a.at
        for place in b.at:
            k = bisect_left(large, place)
            for other in large[max(k - 1, 0):k + 1]:
                first, period = (place, other - place) if place < other else (other, place - other)
                if period <= depth and before[place] != before[other]:
                    run = first, first + period + depth
                    if found.get(run, period) >= period:
                        found[run] = period
        if len(b.at) < 8:
            for place in b.at:
                insort(large, place)
        else:
            large += b.at
            large.sort()
        return a

    opened: list[tuple[int, _Places]] = []
    for place, depth in zip(order, shared):
        group = _Places(place, before[place])
        while opened and opened[-1][0] > depth:
            deeper, places = opened.pop()
            group = join(places, group, deeper)
        if depth < least:
            opened.clear()
        elif opened and opened[-1][0] == depth:
            opened[-1] = depth, join(opened[-1][1], group, depth)
        else:
            opened.append((depth, group))
    return found


def find_runs(words: np.ndarray, before: np.ndarray, least: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of at least ``least`` words and two periods, by row: start, length and period, in order.

    Takes one integer for each word, and the number of words before each row.
    """
    # Of a run, at least half its words follow at two places.
    half = max((least + 1) // 2, 1)
    key, _, at = windows(words, before, half)
    row = np.searchsorted(before, at, side="right") - 1
    order = np.lexsort((key, row))
    again = (key[order][1:] == key[order][:-1]) & (row[order][1:] == row[order][:-1])
    rows = np.unique(row[order[1:][again]])
    out: dict[int, list[tuple[int, int, int]]] = {}
    sizes = np.diff(before)[rows]
    first = 0
    while first < len(rows):
        last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), _WORDS, side="right")))
        own, size = rows[first:last], sizes[first:last]
        # A word of its own ends each row, so nothing is shared across rows.
        start = np.cumsum(size + 1) - size - 1
        n = int(size.sum() + len(own))
        ends = np.zeros(n, bool)
        ends[start + size] = True
        text = np.empty(n, np.int64)
        text[~ends] = np.unique(np.concatenate([words[before[r]:before[r + 1]] for r in own]), return_inverse=True)[1]
        text[ends] = n + np.arange(len(own))
        places, shared = _suffixes(text)
        keep = shared >= half
        keep[1:] |= keep[:-1].copy()
        left = np.concatenate([text[-1:], text[:-1]])
        found = _pairs(places[keep].tolist(), shared[keep].tolist(), left.tolist(), half)
        for (begin, end), period in found.items():
            if end - begin >= least:
                k = int(np.searchsorted(start, begin, side="right")) - 1
                out.setdefault(int(own[k]), []).append((begin - int(start[k]), end - begin, period))
        first = last
    return {row: sorted(found, key=lambda run: (run[0], run[2])) for row, found in out.items()}


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Each document with its runs of repeated words, and its text with one period left of each.

    Takes ``doc_id`` and ``text``; returns ``doc_id, runs, text``. Words are
    separated by ASCII white space and compared as they are. A run is a
    stretch of at least ``least`` words and two periods that no word beside
    it extends; ``runs`` lists start (a word number from 0), length and
    smallest period. Words that follow the first period of any run go, and
    the others are joined by one space. A null or empty text has neither runs
    nor words. Every row is handled alone, so repeated rows and ids don't
    matter, and other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            hashes, before = word_hashes(data, offsets)
            found = find_runs(hashes, before, least)
            kept = []
            for i in range(batch.num_rows):
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                if i in found:
                    start, length, period = np.array(found[i]).T
                    gone = covered(len(words), start + period, start + length)
                    words = [word for word, drop in zip(words, gone.tolist()) if not drop]
                kept.append(b" ".join(words))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, ())]
                    for i in range(batch.num_rows)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id long, runs {_RUNS}, text string")


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """Number of runs of each document, its longest run, and SHA-256 sums of all its runs and of the text left.

    Of equally long runs the first counts, then the one of the smallest period.
    """
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))"
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return (collapse_runs(docs, least)
            .selectExpr("doc_id", "cast(size(runs) as long) n_runs", f"{longest} best", f"sha2({lines}, 256) runs_sha256",
                        "sha2(cast(text as binary), 256) collapsed_sha256")
            .selectExpr("doc_id", "n_runs", "-best.start start", "best.length length", "-best.period period",
                        "1000 * best.length div -best.period exponent_milli", "runs_sha256", "collapsed_sha256"))
