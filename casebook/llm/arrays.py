"""Numpy views of Arrow text columns, and hashes of words and word windows.

Text is read from the Arrow buffers as UTF-8 bytes, so no Python string is
made for it. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# White space that separates words: the space and the bytes 0x09 to 0x0D.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

# Lower case, with ASCII marks and control bytes as spaces.
FOLD = np.frombuffer(bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower(), np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_CHUNK = 1 << 20
# Words longer than this are hashed by a cryptographic digest, because a
# polynomial modulo a power of two has structured collisions on long inputs.
_LONG_WORD = 512


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_runs(offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most ``most`` bytes together, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row."""
    white = WHITE[data]
    begins, ends = ~white, ~white
    begins[1:] &= white[:-1]
    ends[:-1] &= white[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = ~white[first]
    ends[last] = ~white[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each row."""
    hashes, before = [], [np.zeros(1, np.int64)]
    total = 0
    for i, j in row_runs(offsets):
        part = data[offsets[i]:offsets[j]]
        start, end, words = word_bounds(part, offsets[i:j + 1] - offsets[i])
        n = len(part)
        up = _UP if n <= _CHUNK else _powers(_BASE, n)
        down = _DOWN if n <= _CHUNK else _powers(pow(_BASE, -1, 1 << 64), n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:n], out=sums[1:])
        h = (sums[end] - sums[start]) * down[start]
        h = mix(h + (end - start).astype(np.uint64) * _ODD)
        for k in np.flatnonzero(end - start > _LONG_WORD):
            digest = blake2b(part[start[k]:end[k]].tobytes(), digest_size=8).digest()
            h[k] = int.from_bytes(digest, "little")
        hashes.append(h)
        before.append(words[1:] + total)
        total += len(h)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(before)


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes; equal runs have equal hashes."""
    n = len(data)
    up = _UP if n <= _CHUNK else _powers(_BASE, n)
    down = _DOWN if n <= _CHUNK else _powers(pow(_BASE, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:max(n - width + 1, 0)])


def windows(words: np.ndarray, before: np.ndarray, width: int,
            places: Sequence[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every run of ``width`` words within a row, and its first word.

    The two hashes together hold 128 bits. With ``places``, only the words at
    these places of a run count.
    """
    n = len(words) - width + 1
    if n <= 0:
        none = np.zeros(0, np.uint64)
        return none, none, np.zeros(0, np.int64)
    a, b = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(width) if places is None else places:
        part = words[k:k + n]
        a *= np.uint64(0xA0761D6478BD642F)
        a += part
        b *= np.uint64(0xE7037ED1A0B428DB)
        b += part
    left = np.repeat(before[1:], np.diff(before))[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mix(a[at]), mix(b[at] ^ _ODD), at


def covered(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges from ``first`` up to, not with, ``last``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true places."""
    edge = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
