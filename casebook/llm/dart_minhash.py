"""Weighted MinHash signatures from hashed darts.

An element of weight w owns a region as wide as w. Hashing throws one dart
into every cell of width 1 and height 1 above the axis; a dart counts if it
falls inside the element's width. Each dart belongs to one of the signature's
coordinates and has a rank, its height. A coordinate keeps its lowest dart.

Darts depend on nothing but the element and the cell, so two sets agree in a
coordinate with the probability of their weighted Jaccard similarity. The
work is about one hash for each element plus those that fill the signature,
not one for each element and coordinate.
"""

from __future__ import annotations

import numpy as np

from casebook.llm.arrays import mix

_NONE = np.uint64(2**64 - 1)
_CELL = np.uint64(0x9FB21C651E98DF25)
_ROW = np.uint64(0xD1342543DE82EF95)


def signatures(elements: np.ndarray, sets: np.ndarray, n_sets: int, coordinates: int,
               weights: np.ndarray | None = None) -> np.ndarray:
    """One signature for each set; ``sets`` gives each element's set in ascending order.

    Weights are positive and 1 by default. An element may be listed once a
    set. The signature of an empty set is all ones in every bit.
    """
    out = np.full(n_sets * coordinates, _NONE)
    room = None
    if weights is not None:
        cells = np.ceil(weights).astype(np.int64)
        at = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        room = np.repeat(weights, cells) - at
        elements = np.repeat(elements, cells) ^ at.astype(np.uint64) * _CELL
        sets = np.repeat(sets, cells)
    height, rows = 0, 1
    while len(elements):
        level = np.arange(height, height + rows, dtype=np.uint64)
        dart = mix(mix(elements)[:, None] + level * _ROW).ravel()
        # The low bits choose the coordinate, the high ones the rank within the row.
        coordinate = ((dart & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        value = np.tile(level << np.uint64(48), len(elements)) | dart >> np.uint64(16)
        to = np.repeat(sets * coordinates, rows) + coordinate
        if room is not None:
            across = (mix(dart) >> np.uint64(11)).astype(np.float64) / (1 << 53)
            inside = across < np.repeat(room, rows)
            to, value = to[inside], value[inside]
        np.minimum.at(out, to, value)
        height += rows
        rows = min(height, 64)
        open_sets = (out.reshape(n_sets, coordinates) == _NONE).any(axis=1)
        left = open_sets[sets]
        elements, sets = elements[left], sets[left]
        room = room[left] if room is not None else None
    return out.reshape(n_sets, coordinates)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A key for every band of each signature; the keys of different bands differ."""
    n, coordinates = signature.shape
    parts = signature.reshape(n, bands, coordinates // bands)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _CELL, (n, 1))
    for k in range(parts.shape[2]):
        keys = mix(keys * _ROW + parts[:, :, k])
    return keys
