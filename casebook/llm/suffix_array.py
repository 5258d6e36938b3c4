"""Suffix arrays of byte strings, in numpy, sorted as deep as a match is long."""

from __future__ import annotations

import numpy as np


def suffix_ranks(data: np.ndarray, depth: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts``, or all, in order of their first ``depth`` bytes, and the rank of each place.

    Two of these suffixes share their first ``depth`` bytes exactly if their
    ranks are equal; a rank is the place of the group's first suffix, from 1.
    Larsson and Sadakane's refinement: suffixes are sorted by eight bytes, and
    then each group of equal ones by the ranks of what follows, so that the
    sorted depth doubles and suffixes that stand alone are not sorted again.
    Suffixes that no later round looks at are left behind. ``depth`` is 8 at
    least; the data count as ending in zeros.
    """
    n = len(data)
    steps = []
    reached = 8
    while reached < depth:
        steps.append(min(reached, depth - reached))
        reached += steps[-1]
    needed = np.ones(n, bool)
    if starts is not None:
        needed[:] = False
        needed[starts] = True
    rounds = [needed]
    for step in reversed(steps):
        needed = needed.copy()
        needed[step:] |= rounds[-1][:-step]
        rounds.append(needed)
    wide = np.zeros(n + 8, np.uint8)
    wide[:n] = data
    order = np.flatnonzero(rounds.pop())
    first = np.lib.stride_tricks.sliding_window_view(wide, 8)[order].view(">u8").ravel().astype(np.uint64)
    by = np.argsort(first)
    order, first = order[by], first[by]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    # 0 stands for the end of the data.
    rank = np.zeros(n + depth, np.int64)
    rank[order] = _group_places(new)
    for step in steps:
        keep = rounds.pop()[order]
        follows = rank[order[keep] + step]
        order = order[keep]
        own = rank[order]
        new = np.ones(len(order), bool)
        new[1:] = own[1:] != own[:-1]
        places = np.flatnonzero(~(new & np.append(new[1:], True)))
        key = own[places] * (n + 1) + follows[places]
        by = np.argsort(key)
        order[places], key = order[places][by], key[by]
        new[places[1:]] |= key[1:] != key[:-1]
        rank[order] = _group_places(new)
    return order, rank[:n]


def _group_places(new: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(new, np.arange(1, len(new) + 1), 0))


def held_in(ordered: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Which of ``strings`` occur in the sorted ones, by binary search; both of one fixed length."""
    if not len(ordered):
        return np.zeros(len(strings), bool)
    at = np.minimum(np.searchsorted(ordered, strings), len(ordered) - 1)
    return ordered[at] == strings
