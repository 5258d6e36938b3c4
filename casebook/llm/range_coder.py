"""Adaptive range coder for token ids, with mixed order-0 to order-2 predictions.

Ids are cut into blocks of equal length. Every block starts from the same
model and carries its own CRC-32, so a damaged block doesn't touch others.

Within a block the two last ids (order 2) and the last id (order 1) each
predict the id that followed them before. How often such predictions hold,
by how often in a row both have held and whether they agree, mixes them with
order 0, the frequencies of the single ids. A segment's head lists both
kinds of frequencies, so that no block has to learn them again. The mixture
drives a 62-bit range coder that writes 32-bit words.

All arithmetic is on integers, so every machine decodes alike. The blocks of
a segment are coded side by side, one numpy lane each.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import zstandard

BLOCK = 1024
_MAGIC = b"CMR3"
# Magic, length of a block, different ids, ids in all, and bytes of the packed lists.
_HEADER = struct.Struct("<4sIIII")
_ONE = 1 << 16
# The least share of order 0 keeps the range wide enough for its frequencies.
_LEAST_REST = 1 << 10
_MOST_DIFFERENT = 1 << 23
_SCALE = 1 << 18
_LEAST_RANGE = 1 << 30
_CELLS = 32
_COMMON = 256


class BadBlock(ValueError):
    """A block doesn't decode to the ids that its checksum was made of."""


def _contexts(before: np.ndarray, last: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that orders 2 and 1 keep for what follows these numbers; ``places`` is a power of two."""
    one = last * 0x1E3779B1
    return one + before * 0x45EBCA6B >> 16 & places - 1, one >> 16 & places - 1


def _likely(numbers: np.ndarray, places: int) -> np.ndarray:
    """Which of the most frequent numbers follows most often in each place of orders 2 and 1."""
    following = numbers[2:]
    common = np.flatnonzero(following < _COMMON)
    return np.stack([
        np.bincount(at[common] * _COMMON + following[common], minlength=places * _COMMON).reshape(places, -1).argmax(1)
        for at in _contexts(numbers[:-2], numbers[1:-1], places)])


class _Predictions:
    """What orders 2 and 1 predict in every lane; ``predict`` and then ``update`` for every place.

    An entry is four times the predicted number plus how often in a row it has held, at most 3.
    """

    _held = np.array([1, 2, 3, 3, 1], np.int32)

    def __init__(self, lanes: int, likely: np.ndarray):
        self.places = likely.shape[1]
        self.lane = np.arange(lanes) * self.places
        self.two, self.one = (np.tile(numbers.astype(np.int32) << 2, lanes) for numbers in likely)
        self.at_two = self.at_one = self.lane
        self.last = np.zeros(lanes, np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of both orders, and the cell of the mixture that they belong to."""
        self.said_two, self.said_one = self.two.take(self.at_two), self.one.take(self.at_one)
        agree = (self.said_two ^ self.said_one) < 4
        return self.said_two, self.said_one, (agree * np.int32(16)) + ((self.said_two & 3) << 2) + (self.said_one & 3)

    def update(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Learn the true numbers; tells where order 2 and order 1 were right."""
        entry = numbers << 2
        off_two, off_one = self.said_two ^ entry, self.said_one ^ entry
        self.two[self.at_two] = entry + self._held.take(np.minimum(off_two, 4))
        self.one[self.at_one] = entry + self._held.take(np.minimum(off_one, 4))
        at_two, at_one = _contexts(self.last, numbers, self.places)
        self.at_two, self.at_one = at_two + self.lane, at_one + self.lane
        self.last = numbers
        return off_two < 4, off_one < 4


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids, most frequent first; their scaled frequencies; and each id's number among them."""
    if int(ids.max(initial=0)) < _MOST_DIFFERENT:
        times, at = np.bincount(ids), ids
        found = np.flatnonzero(times)
        times = times[found]
    else:
        found, at, times = np.unique(ids, return_inverse=True, return_counts=True)
    share = np.maximum(times * _SCALE // max(len(ids), 1), 1)
    # Among equally frequent ids the order ascends, so that their differences are small.
    order = np.argsort(-share, kind="stable")
    number = np.empty(int(at.max(initial=0)) + 1, np.int32)
    number[found[order] if at is ids else order] = np.arange(len(found), dtype=np.int32)
    return found[order], share[order], number[at]


def _mixture(seen: np.ndarray) -> np.ndarray:
    """Where the shares of order 2, order 1 and order 0 end in each cell, from how often each was right."""
    share = seen * (_ONE - _LEAST_REST - 2) // np.maximum(seen.sum(axis=1, keepdims=True), 1)
    two = share[:, 0] + 1
    return np.stack([two, two + share[:, 1] + 1], axis=1)


def _shares(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and width of each order's share, three to a cell."""
    edges = np.pad(ends.astype(np.int64), ((0, 0), (1, 1)))
    edges[:, 3] = _ONE
    return edges[:, :3].ravel(), np.diff(edges, axis=1).ravel()


def _frequencies(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """First place and width of each number in order 0, and the sum; one more entry is for ids of other orders."""
    ends = np.cumsum(share, dtype=np.int64)
    return np.append(ends - share, 0), np.append(share, 0).astype(np.int64), int(ends[-1])


def _pack(*lists: np.ndarray) -> bytes:
    numbers = np.concatenate([part.astype("<u4") for part in lists])
    return zstandard.ZstdCompressor(6, write_checksum=True).compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """The bytes of one segment: a header, packed lists, then the checksums and words of all blocks."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if len(ids) and int(ids.max()) >= 1 << 31:
        raise ValueError("ids must be below 2**31")
    if not len(ids):
        return _HEADER.pack(_MAGIC, block, 0, 0, 0)
    names, share, numbers = _counted(ids)
    if len(names) > _MOST_DIFFERENT:
        raise ValueError(f"a segment can't hold more than {_MOST_DIFFERENT} different ids")
    lanes = -(-len(ids) // block)
    block = -(-len(ids) // lanes)
    rows = np.zeros((lanes, block), np.int32)
    rows.ravel()[:len(ids)] = numbers
    columns = np.ascontiguousarray(rows.T)

    # Which order gives each id, three to a cell of the mixture.
    chosen = np.empty((block, lanes), np.uint8)
    likely = _likely(numbers, 1 << max(block - 1, 1).bit_length())
    model = _Predictions(lanes, likely)
    for k in range(block):
        cell = model.predict()[2]
        two, one = model.update(columns[k])
        chosen[k] = cell * 3 + np.where(two, 0, 2 - one)
    ends = _mixture(np.bincount(chosen.ravel(), minlength=3 * _CELLS).reshape(-1, 3))
    first, wide = _shares(ends)
    first_id, wide_id, total = _frequencies(share)
    by_rest = np.arange(3 * _CELLS) % 3 == 2

    low, width = np.zeros(lanes, np.int64), np.full(lanes, 1 << 62)
    # An id takes at most one word. A carry stays in bit 32 of the word until the end.
    words = np.zeros((lanes, block + 1), np.int64)
    flat, start = words.ravel(), np.arange(lanes) * (block + 1)
    at = start.copy()
    for k in range(block):
        choice = chosen[k].astype(np.int64)
        unit = width >> 16
        low += unit * first.take(choice)
        width = unit * wide.take(choice)
        unit = width // total
        rest = by_rest.take(choice)
        number = np.where(rest, columns[k], np.int64(len(names)))
        low += unit * first_id.take(number)
        width = np.where(rest, unit * wide_id.take(number), width)
        short = np.flatnonzero(width < _LEAST_RANGE)
        now, to = low[short], at[short]
        flat[to] = now >> 30
        at[short] = to + 1
        low[short] = (now & _LEAST_RANGE - 1) << 32
        width[short] <<= 32
    # The range holds a number whose last 30 bits are zero, so one word ends a block.
    flat[at] = low + _LEAST_RANGE - 1 >> 30
    n = at - start + 1
    for k in range(int(n.max()) - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> 32
    held = words[np.arange(block + 1) < n[:, None]]
    sums = np.array([crc32(ids[k:k + block]) for k in range(0, lanes * block, block)], "<u4")
    lists = _pack(ends.ravel(), likely.ravel(), n, np.diff(share, prepend=0), np.diff(names.astype(np.int64), prepend=0))
    return b"".join([_HEADER.pack(_MAGIC, block, len(names), len(ids), len(lists)), lists,
                     sums.tobytes(), held.astype("<u4").tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ``BadBlock`` if a block doesn't match its checksum."""
    magic, block, different, total_ids, listed = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise BadBlock("not a segment of coded ids")
    if not total_ids:
        return np.zeros(0, np.uint32)
    lanes = -(-total_ids // block)
    at = _HEADER.size + listed
    try:
        planes = np.frombuffer(zstandard.decompress(data[_HEADER.size:at]), np.uint8)
    except zstandard.ZstdError as damage:
        raise BadBlock("the list of ids is damaged") from damage
    lists = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
    places = 1 << max(block - 1, 1).bit_length()
    ends, likely, n, share, names = np.split(lists, np.cumsum([2 * _CELLS, 2 * places, lanes, different]))
    ends, n = ends.reshape(-1, 2).astype(np.int64), n.astype(np.int64)
    share, names = share.cumsum(dtype=np.uint32), names.cumsum(dtype=np.uint32)
    sums = np.frombuffer(data, "<u4", lanes, at)
    # Two zero words stand behind each block's own, as the coder reads ahead.
    held = np.frombuffer(data, "<u4", int(n.sum()), at + 4 * lanes)
    words = np.zeros(len(held) + 2 * lanes, np.int64)
    start = np.cumsum(n + 2) - n - 2
    words[np.arange(len(held)) + np.repeat(2 * np.arange(lanes), n)] = held

    (first, wide), (first_id, wide_id, total) = _shares(ends), _frequencies(share)
    end_two, end_one = (np.ascontiguousarray(column) for column in ends.T)
    number_at = np.repeat(np.arange(different, dtype=np.int32), share)
    model = _Predictions(lanes, likely.reshape(2, -1))
    # The code has 62 bits: one word and the upper 30 bits of the next; two bits wait for the next word.
    code, width = (words[start] << 30) + (words[start + 1] >> 2), np.full(lanes, 1 << 62)
    at = start + 1
    columns = np.empty((block, lanes), np.int32)
    for k in range(block):
        said_two, said_one, cell = model.predict()
        cell = cell.astype(np.int64)
        unit = width >> 16
        place = code // unit
        order = (place >= end_two.take(cell)).view(np.int8) + (place >= end_one.take(cell)).view(np.int8)
        choice = cell * 3 + order
        code -= unit * first.take(choice)
        width = unit * wide.take(choice)
        unit = width // total
        rest = order == 2
        number = number_at.take(code // np.maximum(unit, 1), mode="clip")
        slot = np.where(rest, number, np.int64(different))
        code -= unit * first_id.take(slot)
        width = np.where(rest, unit * wide_id.take(slot), width)
        now = np.where(rest, number, np.where(order == 0, said_two, said_one) >> 2)
        short = np.flatnonzero(width < _LEAST_RANGE)
        of = at[short]
        code[short] = (code[short] << 32) + ((words.take(of, mode="clip") & 3) << 30) + (words.take(of + 1, mode="clip") >> 2)
        at[short] = of + 1
        width[short] <<= 32
        model.update(now)
        columns[k] = now
    ids = names.take(np.ascontiguousarray(columns.T).ravel()[:total_ids], mode="clip")
    for k in range(lanes):
        if crc32(ids[k * block:(k + 1) * block]) != sums[k]:
            raise BadBlock(f"block {k} is damaged")
    return ids
