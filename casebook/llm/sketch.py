"""Count-min sketch of 64-bit keys, merged from partitions, that tells repeated keys.

Each row of the sketch holds two-bit counters that stop at "twice or more".
A counter is never below the true count of its keys, so a key counted once
in any row occurs once. Partitions send the counters that they use, compressed
and cut into slices that merge in parallel. The merged sketch has a
fixed size, whatever the input, and is the only thing that is broadcast.
With more keys it takes more single keys for repeated ones; it never takes
a repeated key for a single one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from casebook.llm.arrays import mix

DEPTH = 2
_SLICE_BITS = 22
_SEEDS = np.array([0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _slots(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys ^ _SEEDS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def _gaps(slots: np.ndarray) -> bytes:
    """Ascending slots as their differences, low and high bytes apart, which compress best."""
    gaps = np.diff(slots, prepend=0).astype("<u4")
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 4).T).tobytes()


def _plane(gaps: bytes, width: int) -> np.ndarray:
    """One bit for each slot."""
    held = np.zeros(width, bool)
    held[np.ascontiguousarray(np.frombuffer(gaps, np.uint8).reshape(4, -1).T).view("<u4").ravel().cumsum()] = True
    return np.packbits(held)


def repeated_keys(frame: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray],
                  bits: int = 28) -> Broadcast:
    """Count the keys of every batch of ``frame`` and broadcast which slots hold two or more.

    ``2 ** bits`` counters a row give a merged sketch of ``2 ** bits / 4`` bytes.
    """
    cut = min(bits, _SLICE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            keys = keys_of(batch)
            out: tuple[list, list, list] = ([], [], [])
            for row in range(DEPTH if len(keys) else 0):
                slots = np.sort(_slots(keys, row, bits))
                edges = np.searchsorted(slots, np.arange(0, (1 << bits) + 1, 1 << cut))
                for part in np.flatnonzero(np.diff(edges)):
                    own = slots[edges[part]:edges[part + 1]] - (int(part) << cut)
                    again = np.append(False, own[1:] == own[:-1])
                    out[0].append((row << (bits - cut)) + int(part))
                    out[1].append(pack.compress(_gaps(own[~again])))
                    out[2].append(pack.compress(_gaps(own[again])))
            yield pa.record_batch([pa.array(out[0], pa.int32()), pa.array(out[1], pa.binary()),
                                   pa.array(out[2], pa.binary())], ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        now, once, twice = None, None, None

        def merged() -> pa.RecordBatch:
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([twice.tobytes()], pa.binary())],
                                   ["slice", "twice"])

        for batch in batches:
            for part, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now:
                    if now is not None:
                        yield merged()
                    now = part
                    once = np.zeros((1 << cut) + 7 >> 3, np.uint8)
                    twice = once.copy()
                one = _plane(unpack.decompress(one), 1 << cut)
                twice |= _plane(unpack.decompress(two), 1 << cut) | (once & one)
                once |= one
        if now is not None:
            yield merged()

    slices = (frame.mapInArrow(count, "slice int, once binary, twice binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, "slice int, twice binary"))
    size = (1 << cut) + 7 >> 3
    sketch = np.zeros(size * (DEPTH << (bits - cut)), np.uint8)
    for row in slices.toLocalIterator():
        sketch[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return frame.sparkSession.sparkContext.broadcast(sketch.reshape(DEPTH, -1))


def maybe_repeated(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys every row of the sketch counts twice or more."""
    bits = int(sketch.shape[1] * 8).bit_length() - 1
    found = np.ones(len(keys), bool)
    for row in range(DEPTH):
        slot = _slots(keys, row, bits)
        found &= (sketch[row][slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
    return found
