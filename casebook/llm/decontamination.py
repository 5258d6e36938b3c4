"""Documents that hold passages of test items, exact or edited.

Word n-grams of the items, the seeds, are looked up in every document. Some
leave out a word, so that a copy with every third word changed is met as well.
Around its seeds a document is aligned with the item by the Smith-Waterman
method on words, which tolerates changed, added and missing words. The score
is the share of the best possible alignment. It depends on the document and
the item alone, so a leak is found however often it is copied. Passages that
share only a common phrase lack most of the item's words and are not aligned.

Test items are read in blocks, and only one block's n-grams are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.arrays import FOLD, row_runs, text_bytes, windows, word_hashes
from casebook.llm.corpus import documents
from casebook.tables import read_table

# Places of the words that make a seed: four in a row, or four of five.
SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
LEAST_SCORE = 0.5
_BLOCK_BYTES = 1 << 24
_MATCH, _CHANGE, _GAP = 2, -1, -1


@dataclass
class _Items:
    """A block of test items; ``seeds`` is sorted and may hold a key for several items."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    of: np.ndarray


def _seeds(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key and first word of every seed within a row."""
    found = [windows(words, before, places[-1] + 1, places) for places in SEEDS]
    return np.concatenate([key for key, *_ in found]), np.concatenate([at for *_, at in found])


def _read_items(texts: list[str], ids: list) -> _Items:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    hashes, before = word_hashes(FOLD[data], offsets)
    words = [hashes[i:j] for i, j in zip(before, before[1:])]
    seeds, of = [], []
    for k, own in enumerate(words):
        # An item shorter than a seed can't be found.
        keys = np.unique(_seeds(own, np.array([0, len(own)]))[0])
        seeds.append(keys)
        of.append(np.full(len(keys), k))
    seeds, of = np.concatenate(seeds), np.concatenate(of)
    order = np.argsort(seeds, kind="stable")
    return _Items(ids, words, seeds[order], of[order])


def _blocks(benchmark: DataFrame) -> Iterator[_Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > _BLOCK_BYTES:
            yield _read_items(texts, ids)
            ids, texts, size = [], [], 0
    if ids:
        yield _read_items(texts, ids)


def _hits(batch: pa.RecordBatch, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, word hashes, words before each row, and places that hold a seed and its number."""
    data, offsets = text_bytes(batch.column("text"))
    for first, last in row_runs(offsets):
        words, before = word_hashes(FOLD[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first])
        keys, at = _seeds(words, before)
        place = np.minimum(np.searchsorted(seeds, keys), max(len(seeds) - 1, 0))
        found = np.flatnonzero(seeds[place] == keys) if len(seeds) else np.zeros(0, np.int64)
        yield first, words, before, at[found], place[found]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of two word sequences, as a share of the item's best, and where it ends in the passage."""
    steps = np.arange(len(passage) + 1) * -_GAP
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        now = np.maximum(above + _GAP, 0)
        np.maximum(now[1:], above[:-1] + np.where(passage == word, _MATCH, _CHANGE), out=now[1:])
        # A gap along the passage costs the same for each word, so a running maximum finds the best one.
        now = np.maximum.accumulate(now + steps) - steps
        k = int(now.argmax())
        if now[k] > best:
            best, end = int(now[k]), k
        above = now
    return best / (_MATCH * len(item)), end


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a test item's text, with the best ``score`` for each item.

    Takes ``doc_id, text`` and ``item_id, text``; returns ``doc_id, text_key,
    item_id, score, end_word``: the share of the best possible alignment, and
    the number of the document's words up to the passage's end. Case and marks
    don't count. Null and empty texts match nothing; nor do items of fewer
    than four words. A repeated row gives a repeated result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, text_key long, item_id long, score double, end_word long"
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    out = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)
        out = out.unionAll(keyed.mapInArrow(_aligner(shared, least_score), schema))
    return out


def _aligner(shared, least_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            rows: tuple[list, ...] = ([], [], [], [], [])
            for first, words, before, at, seed in _hits(batch, items.seeds):
                if not len(at):
                    continue
                # A key found once stands for all items that share it.
                copies = np.searchsorted(items.seeds, items.seeds[seed], side="right") - seed
                item = items.of[np.repeat(seed, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)]
                place = np.repeat(at, copies)
                row = np.searchsorted(before, place, side="right") - 1
                order = np.lexsort((place, item, row))
                row, item, place = row[order], item[order], place[order]
                length = np.array([len(w) for w in items.words])[item]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(place) > 2 * length[1:])
                starts = np.flatnonzero(new)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for i, j in zip(starts, np.append(starts[1:], len(row))):
                    r, k = int(row[i]), int(item[i])
                    reach = int(length[i]) * 3 // 2
                    low, high = max(before[r], place[i] - reach), min(before[r + 1], place[j - 1] + reach)
                    # No score exceeds the share of the item's words that the passage holds.
                    if np.isin(items.words[k], words[low:high]).mean() < least_score:
                        continue
                    score, end = align(items.words[k], words[low:high])
                    if score >= least_score and (r, k) not in best or score > best.get((r, k), (2.0, 0))[0]:
                        best[r, k] = score, int(low + end - before[r])
                for (r, k), (score, end) in best.items():
                    for column, value in zip(rows, (ids[first + r].as_py(), keys[first + r].as_py(), items.ids[k], score, end)):
                        column.append(value)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                  ["doc_id", "text_key", "item_id", "score", "end_word"])
    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` that hold no test item's text."""
    found = contaminated_passages(docs, benchmark, least_score).select(F.col("text_key").alias("found_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("found_key"))
    return rows.join(found, "found_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold text of ``benchmark`` items, exact or edited."""
    return contaminated_passages(documents(spark, folder), read_table(spark, folder, "benchmark")).drop("text_key")
