"""Removal of word windows that an earlier document already holds.

A window is a fixed number of consecutive words of one document. Every word
covered by a window that also starts in a document with a smaller id goes.

1. Every partition counts its windows in a count-min sketch; the sketches
   merge into one of fixed size (see ``casebook.llm.sketch``).
2. Only windows that the sketch holds for repeated are grouped exactly, by a
   96-bit hash. Among the documents read together only the smallest one of a
   window is sent; the others are already decided. A window that a third of
   all documents share therefore sends few documents.
3. The places to remove return to their documents, which are then cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.arrays import covered, row_runs, text_bytes, windows, word_hashes
from casebook.llm.corpus import documents
from casebook.llm.sketch import maybe_repeated, repeated_keys

# Documents without an id come after all others.
_LAST = 2**63 - 1
# Text hashed at once, windows compared at once, and rows sent at once. They bound
# the memory of a task, however long the documents of an Arrow batch are.
_SECTION_BYTES = 1 << 21
_GROUP_WINDOWS = 1 << 21
_SENT_ROWS = 1 << 17


def _section_windows(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Two hashes of every window, its row and its first word, for a few megabytes of text at a time."""
    data, offsets = text_bytes(batch.column("text"))
    for i, j in row_runs(offsets, _SECTION_BYTES):
        words, before = word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        a, b, at = windows(words, before, width)
        row = np.searchsorted(before, at, side="right") - 1
        yield a, b, (row + i).astype(np.int32), (at - before[row]).astype(np.int32)


def _window_keys(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(a for a, *_ in _section_windows(batch, width))])


def _repeated_windows(batch: pa.RecordBatch, sketch: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows that the sketch holds for repeated, in groups of bounded size that never part a document."""
    parts, size = [], 0
    for a, b, row, at in _section_windows(batch, width):
        keep = maybe_repeated(sketch, a)
        parts.append((a[keep], (b[keep] >> np.uint64(32)).astype(np.uint32), row[keep], at[keep]))
        size += len(parts[-1][0])
        if size >= _GROUP_WINDOWS:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts)))


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also stand in a document with a smaller id."""
    order = np.argsort(keys)
    head = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    docs = docs[order]
    later = np.zeros(len(keys), bool)
    later[order] = docs > np.repeat(np.minimum.reduceat(docs, head), np.diff(np.append(head, len(keys))))
    return later


def _send(batch: pa.RecordBatch, sketch: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of its smallest document here, and one with the runs decided here."""
    ids, texts = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
    for a, b, row, at in _repeated_windows(batch, sketch, width):
        later = _later(a, ids[row])
        decided = []
        gone, gone_row = at[later], row[later]
        edges = np.searchsorted(gone_row, np.arange(batch.num_rows + 1))
        rows = np.flatnonzero(np.diff(edges))
        for r in rows:
            first = gone[edges[r]:edges[r + 1]]
            breaks = np.flatnonzero(np.diff(first) > 1)
            begin, end = first[np.append(0, breaks + 1)], first[np.append(breaks, len(first) - 1)] + 1
            decided.append(np.stack([begin, end]).astype(np.int32).tobytes())
        names = ["key_a", "key_b", "doc_id", "text_key", "at", "runs"]
        # Rows stay in the order of the text, so that equal ids follow each other and compress well.
        sent = np.flatnonzero(~later)
        for i in range(0, len(sent), _SENT_ROWS):
            part = sent[i:i + _SENT_ROWS]
            yield pa.record_batch([*map(pa.array, (a[part].view(np.int64), b[part].astype(np.int64), ids[row[part]], texts[row[part]],
                                                   at[part])), pa.nulls(len(part), pa.binary())], names)
        # Runs travel with their document's key in place of a window's.
        yield pa.record_batch([*map(pa.array, (texts[rows], ids[rows], ids[rows], texts[rows], np.full(len(rows), -1, np.int32))),
                               pa.array(decided, pa.binary())], names)


def _removed_places(docs: DataFrame, width: int, sketch_bits: int) -> DataFrame:
    """For each document that loses words: first words of its windows, single and in runs."""
    sketch = repeated_keys(docs.select("text"), lambda batch: _window_keys(batch, width), sketch_bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _send(batch, sketch.value, width)

    sent = docs.mapInArrow(send, "key_a long, key_b long, doc_id long, text_key long, at int, runs binary")
    first = F.min("doc_id").over(Window.partitionBy("key_a", "key_b"))
    return (sent.withColumn("first", F.when(F.col("runs").isNull(), first))
            .filter("runs is not null or doc_id > first")
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.when(F.col("at") >= 0, F.col("at"))).alias("places"),
                                               F.collect_list("runs").alias("runs")))


def drop_repeated_windows(docs: DataFrame, width: int = 13, sketch_bits: int = 28) -> DataFrame:
    """Each document with the words left after earlier documents' windows are removed.

    Takes ``doc_id`` and ``text``; returns ``doc_id, text, n_words, n_removed``,
    where ``text`` is the kept words joined by one space and ``n_words``
    counts the words before removal. Null and empty texts have no words.
    Documents that share an id don't remove each other's words; a null id
    counts as later than every other. Windows are judged on the input.
    """
    # The text's short hash only tells rows of one id apart.
    keyed = docs.select(
        F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.hash("text").cast("long"))
    places = _removed_places(keyed.select("doc_id", "text", "text_key"), width, sketch_bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            data, offsets = text_bytes(batch.column("text"))
            places, runs_of = batch.column("places"), batch.column("runs")
            for i in range(batch.num_rows):
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                counts.append(len(words))
                if places[i].is_valid:
                    single = places[i].values.to_numpy()
                    pairs = [np.frombuffer(x, np.int32).reshape(2, -1) for x in runs_of[i].as_py()]
                    begin = np.concatenate([single, *(p[0] for p in pairs)])
                    end = np.concatenate([single + 1, *(p[1] for p in pairs)])
                    words = list(compress(words, ~covered(len(words), begin, end + width - 1)))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch(
                [batch.column("own_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return (keyed.join(places, ["doc_id", "text_key"], "left").select("own_id", "text", "places", "runs")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))


def repeated_window_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the SHA-256 of what each document keeps, windows of 13 words."""
    return drop_repeated_windows(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
