"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of a given length that also starts anywhere
else goes, in all places where the string stands.

1. The least hash among the shorter grams of a string is its key. Equal
   strings have equal keys, and neighbouring strings mostly share one, so a
   run of them travels as a single passage. A sketch of fixed size drops
   keys that occur once.
2. Passages are dealt into shards by key. Suffix arrays of the shards show
   which strings repeat. A key with more passages than a shard holds fills
   several; these are compared by binary search in each other's arrays.
3. The places found return to their documents, which are then cut.

Passages that are equal within an Arrow batch are decided there, and one of
them is sent on, so that a text copied many times stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.arrays import covered, gram_hashes, mix, row_runs, runs, text_bytes
from casebook.llm.corpus import documents
from casebook.llm.sketch import maybe_repeated, repeated_keys
from casebook.llm.suffix_array import held_in, suffix_ranks

LENGTH = 200
# Suffix arrays of this size stay in a processor's cache. One key may fill a larger one,
# as shards of the same key have to be compared.
_SHARD_BYTES = 1 << 18
_KEY_SHARDS = 2
_LOW = np.uint64(255)
_LAST = 2**63 - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _passages(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one key: key, first string, number of strings, row, and if one may repeat within.

    Longer grams recur less by chance, shorter ones are shared by more neighbours.
    A string spans fewer than 256 grams, so the low byte tells their places apart.
    """
    gram = max(length * 3 // 10, length - 254)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none, none.astype(bool)
    h = gram_hashes(data, gram) & ~_LOW
    place = np.arange(len(h), dtype=np.uint64) & _LOW
    width = length - gram + 1
    least, greatest = _least(h | place, width), _least(h | (_LOW - place), width)
    key = least & ~_LOW
    several = (least & _LOW) != _LOW - (greatest & _LOW)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)[:len(key)]
    inside = np.arange(len(key)) + length <= offsets[row + 1]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    new |= ~inside
    first = np.flatnonzero(new & inside)
    if not len(first):
        return none.astype(np.uint64), none, none, none, none.astype(bool)
    begins = np.flatnonzero(new)
    count = np.diff(np.append(begins, len(key)))[np.searchsorted(begins, first)]
    within = np.add.reduceat(several, begins)[np.searchsorted(begins, first)] > 0
    # A gram can recur at a distance that no single string spans; then the run is longer than one gram allows.
    return key[first], first, count, row[first], within | (count > width)


def _keys(batch: pa.RecordBatch, length: int) -> np.ndarray:
    data, offsets = text_bytes(batch.column("text"))
    out = [np.zeros(0, np.uint64)]
    for i, j in row_runs(offsets):
        key, *_, within = _passages(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length)
        out += [key, key[within]]
    return np.concatenate(out)


_SENT = "key long, doc_id long, text_key long, first long, strings long, passage binary"


def _sender(sketch, length: int, scoped: bool):
    """Passages that may repeat. Without a document: one that is known to. Without a passage: strings to remove."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text_key"))
            scopes = mix(batch.column("scope").to_numpy().view(np.uint64)).view(np.int64)
            met: dict[tuple[int, bytes], list[tuple]] = {}
            for i, j in row_runs(offsets):
                key, first, count, row, _ = _passages(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length)
                keep = maybe_repeated(sketch.value, key)
                start = first - (offsets[i:j] - offsets[i])[row]
                at = first + offsets[i]
                own = key.view(np.int64) ^ scopes[i:j][row]
                for k, f, s, n, r in zip(*(x[keep].tolist() for x in (own, at, start, count, row))):
                    met.setdefault((k, data[f:f + n + length - 1].tobytes()), []).append((k, ids[i + r], texts[i + r], s, n))
            rows = []
            for (_, passage), places in met.items():
                if len(places) == 1 or scoped and len({place[1:3] for place in places}) == 1:
                    rows += [(*place, passage) for place in places]
                else:
                    rows.append((places[0][0], None, None, None, places[0][4], passage))
                    rows += [(text, doc, text, s, n, None) for _, doc, text, s, n in places]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                                  ["key", "doc_id", "text_key", "first", "strings", "passage"])
    return send


def _repeats(rows: list[tuple], length: int, scoped: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """For each passage which of its strings repeat in the shard, and the sorted distinct strings."""
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    sizes = np.array([len(r[4]) for r in rows])
    counts = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    at = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    order, rank = suffix_ranks(data, length, at)
    own = rank[at]
    starts = order[np.unique(own) - 1]
    if scoped:
        # Equal strings under different keys are of different scopes.
        keys = np.unique([r[0] for r in rows], return_inverse=True)[1]
        own = np.unique(own * len(rows) + np.repeat(keys, counts), return_inverse=True)[1]
        places: dict[tuple, int] = {}
        texts = np.repeat([places.setdefault(r[1:3], len(places)) for r in rows], counts)
        times = np.bincount(np.unique(np.stack([own, texts]), axis=1)[0])
    else:
        times = np.bincount(own)
    known = np.repeat([r[1] is None for r in rows], counts)
    times[own[known]] += 1
    return np.split(times[own] > 1, np.cumsum(counts)[:-1]), starts


def _strings(rows: list[tuple], starts: np.ndarray, length: int) -> np.ndarray:
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view(data, length)
    return np.ascontiguousarray(view[starts]).view(f"S{length}").ravel()


def _merge(shards: list[list[tuple]], length: int, scoped: bool) -> Iterator[tuple[list[tuple], list[np.ndarray]]]:
    """Repeats within every shard, and between shards if there are several of one key."""
    if len(shards) == 1:
        yield shards[0], _repeats(shards[0], length, scoped)[0]
        return
    found = [_repeats(rows, length, scoped) for rows in shards]
    for i, rows in enumerate(shards):
        masks = found[i][0]
        counts = np.array([len(m) for m in masks])
        sizes = counts + length - 1
        at = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        own, mask = _strings(rows, at, length), np.concatenate(masks)
        for j, other in enumerate(shards):
            if j != i:
                mask |= held_in(_strings(other, found[j][1], length), own)
        yield rows, np.split(mask, np.cumsum(counts)[:-1])


def _finder(length: int, shard_bytes: int, scoped: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(shards: list[list[tuple]]) -> pa.RecordBatch:
            out: tuple[list, ...] = ([], [], [])
            for rows, masks in _merge([s for s in shards if s], length, scoped):
                for (_, doc, text, first, _), mask in zip(rows, masks):
                    if doc is not None and mask.any():
                        out[0].append(doc)
                        out[1].append(text)
                        out[2].append((np.stack(runs(mask)) + first).astype(np.int64).tobytes())
            return pa.record_batch([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary())],
                                   ["doc_id", "text_key", "runs"])

        # ``done`` holds whole keys, ``now`` the shards of the key that is being read.
        done: list[tuple] = []
        now: list[list[tuple]] = [[]]
        done_size = size = 0
        last = None
        for batch in batches:
            decided: tuple[list, ...] = ([], [], [])
            for key, doc, text, first, strings, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if passage is None:
                    for column, value in zip(decided, (doc, text, np.array([first, first + strings]).tobytes())):
                        column.append(value)
                    continue
                if key != last:
                    if len(now) > 1:
                        yield results(now)
                    else:
                        done += now[0]
                        done_size += size
                    if done_size > shard_bytes:
                        yield results([done])
                        done, done_size = [], 0
                    now, size, last = [[]], 0, key
                elif size > _KEY_SHARDS * shard_bytes and (doc, text) != now[-1][-1][1:3]:
                    now.append([])
                    size = 0
                now[-1].append((key, doc, text, first, passage))
                size += len(passage)
            yield pa.record_batch([pa.array(decided[0], pa.int64()), pa.array(decided[1], pa.int64()),
                                   pa.array(decided[2], pa.binary())], ["doc_id", "text_key", "runs"])
        if len(now) > 1:
            yield results(now)
        else:
            done += now[0]
        if done:
            yield results([done])
    return find


def repeated_places(docs: DataFrame, length: int, sketch_bits: int = 27, shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """Where strings of ``length`` bytes start that occur more than once: ``doc_id, text_key, runs``.

    Takes ``doc_id, text_key, text``, without nulls, and optionally ``scope``,
    an integer: then a string counts if several texts of one scope hold it. ``runs``
    lists pairs of arrays, the first and the end of each run of starts.
    """
    scoped = "scope" in docs.columns
    scope = F.col("scope") if scoped else F.lit(0).cast("long").alias("scope")
    sketch = repeated_keys(docs.select("text"), lambda batch: _keys(batch, length), sketch_bits)
    return (docs.select("doc_id", "text_key", "text", scope).mapInArrow(_sender(sketch, length, scoped), _SENT)
            .repartition("key").sortWithinPartitions("key", "doc_id", "text_key")
            .mapInArrow(_finder(length, shard_bytes, scoped), "doc_id long, text_key long, runs binary")
            .groupBy("doc_id", "text_key").agg(F.collect_list("runs").alias("runs")))


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, sketch_bits: int = 27,
                        shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """Each document without the bytes of strings of ``length`` bytes that occur more than once.

    Takes ``doc_id`` and ``text``; returns ``doc_id, kept, n_bytes,
    n_removed, n_spans``: the remaining UTF-8 bytes, the bytes before, those
    removed, and the number of runs they formed. Strings may overlap and lie
    in one document, but never reach across two. Null texts are empty.
    Repeated rows are copies of each other. ``length`` is 8 at least.
    """
    keyed = docs.select(F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    places = repeated_places(keyed, length, sketch_bits, shard_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out: tuple[list, ...] = ([], [], [], [])
            for i, found in enumerate(batch.column("runs").to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                gone = np.zeros(len(own), bool)
                if found:
                    pairs = np.concatenate([np.frombuffer(x, np.int64).reshape(2, -1) for x in found], axis=1)
                    gone = covered(len(own), pairs[0], pairs[1] + length - 1)
                for column, value in zip(out, (own[~gone].tobytes(), len(own), int(gone.sum()), len(runs(gone)[0]))):
                    column.append(value)
            yield pa.record_batch([batch.column("own_id"), pa.array(out[0], pa.binary()), *(pa.array(c, pa.int64()) for c in out[1:])],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (keyed.join(places, ["doc_id", "text_key"], "left").select("own_id", "text", "runs")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document, and the SHA-256 of those left, strings of 200 bytes."""
    return drop_repeated_bytes(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
