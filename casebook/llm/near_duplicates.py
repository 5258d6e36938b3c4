"""Groups of documents whose word shingles are alike, found by banded MinHash.

1. Dart MinHash signatures are cut into bands. A sketch of fixed size tells
   which band keys may occur twice; documents without one have no near copy.
2. Equal texts count as one text from here on. Texts that share a band key are
   compared, all with all. Where few do, their pairs are listed.
3. Texts joined by keys that many share form a crowd. A crowd is cut into
   blocks, and each two blocks are compared in a task of their own, which
   returns numbers of links and a tree for each linked group, not the pairs.
4. Similarity is the exact Jaccard similarity of all shingles, and linked texts
   are joined to groups.

The work on a crowd grows with the square of its size, as every text's links
are counted; its tasks do not grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.arrays import FOLD, row_runs, text_bytes, windows, word_hashes
from casebook.llm.corpus import documents
from casebook.llm.dart_minhash import band_keys, signatures
from casebook.llm.sketch import maybe_repeated, repeated_keys
from casebook.operators.components import components
from casebook.sources.storage import snapshot

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair misses all bands once in 14,000 times.
BANDS, ROWS = 24, 5
# Pairs are listed for band keys of so many texts at most.
_FEW = 8
# Shingles in a block of a crowd; a text counts as ``_TEXT_BYTES`` more.
_BLOCK_BYTES = 1 << 23
_TEXT_BYTES = 1 << 12
_COLUMNS = 1 << 10
# Documents without an id come after all others.
_LAST = 2**63 - 1


def _shingles(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their distinct shingles, sorted within each row, and each shingle's row."""
    data, offsets = text_bytes(column)
    for first, last in row_runs(offsets):
        words, before = word_hashes(FOLD[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first])
        keys, _, at = windows(words, before, width)
        row = np.searchsorted(before, at, side="right") - 1
        # A text of fewer words is one shingle; one without words has the shingle 0.
        count = np.diff(before)
        for k in np.flatnonzero(count < width):
            keys = np.append(keys, np.bitwise_xor.reduce(
                words[before[k]:before[k + 1]] * np.arange(3, 3 + 2 * count[k], 2, dtype=np.uint64)))
            row = np.append(row, k)
        order = np.lexsort((keys, row))
        keys, row = keys[order], row[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
        yield first, last, keys[new], row[new]


def _bands(column: pa.Array, width: int) -> np.ndarray:
    parts = [band_keys(signatures(keys, row, last - first, BANDS * ROWS), BANDS)
             for first, last, keys, row in _shingles(column, width)]
    return np.concatenate(parts) if parts else np.zeros((0, BANDS), np.uint64)


def _candidates(docs: DataFrame, width: int) -> DataFrame:
    """Every document's text key; for those that may have a near copy also their bands and shingles."""
    sketch = repeated_keys(docs.select("text"), lambda batch: _bands(batch.column("text"), width).ravel(), 26)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, keys, row in _shingles(batch.column("text"), width):
                bands = band_keys(signatures(keys, row, last - first, BANDS * ROWS), BANDS)
                shared = maybe_repeated(sketch.value, bands.ravel()).reshape(bands.shape)
                edges = np.searchsorted(row, np.arange(last - first + 1))
                held = [b[s].view(np.int64) if s.any() else None for b, s in zip(bands, shared)]
                sets = [keys[edges[k]:edges[k + 1]].tobytes() if s is not None else None for k, s in enumerate(held)]
                part = batch.slice(first, last - first)
                yield pa.record_batch([part.column("doc_id"), part.column("text_key"),
                                       pa.array(held, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                                      ["doc_id", "text_key", "bands", "shingles"])

    return docs.mapInArrow(describe, "doc_id long, text_key long, bands array<long>, shingles binary")


def _shared_bands(texts: DataFrame) -> DataFrame:
    """Every text's band keys that others share, with the key's first text and number of texts."""
    members = texts.select(F.explode("bands").alias("band"), "text_key").distinct()
    first = members.groupBy("band").agg(F.min("text_key").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return members.join(first, "band")


def _pairs(shared: DataFrame, crowds: DataFrame) -> DataFrame:
    """All pairs of texts that share a band key of few texts, without those within a crowd."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([tail, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            old = tail.shape[1]
            for step in range(1, _FEW):
                to = np.arange(max(old, step), rows.shape[1])
                to = to[(rows[0, to] == rows[0, to - step]) & (rows[2, to] != rows[2, to - step])]
                yield pa.record_batch([pa.array(rows[1, to - step]), pa.array(rows[1, to])], ["a", "b"])
            tail = rows[:, 1 - _FEW:]

    return (shared.filter(F.col("n") <= _FEW).join(crowds, "text_key", "left")
            .select("band", "text_key", F.coalesce("crowd", "text_key").alias("crowd"))
            .repartition("band").sortWithinPartitions("band", "text_key").mapInArrow(follow, "a long, b long").distinct())


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``two``."""
    _, column = np.unique(np.concatenate(one + two), return_inverse=True)
    edges = np.cumsum([0, *map(len, one)])
    x, y = column[:edges[-1]], column[edges[-1]:]
    of_x, of_y = (np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (one, two))
    in_x, in_y = (np.bincount(c, minlength=len(column)) for c in (x, y))
    out = np.zeros((len(one), len(two)), np.int32)
    # Shingles of many texts are counted by matrix products, the others by lists of their texts.
    often = in_x * in_y * 64 > out.size
    place = np.where(often, np.cumsum(often) - 1, -1)
    for first in range(0, int(often.sum()), _COLUMNS):
        part = []
        for sets, c, of in ((one, x, of_x), (two, y, of_y)):
            at = place[c] - first
            held = (at >= 0) & (at < _COLUMNS) & often[c]
            part.append(np.zeros((len(sets), _COLUMNS), np.float32))
            part[-1][of[held], at[held]] = 1
        out += (part[0] @ part[1].T).astype(np.int32)
    holders = of_y[np.argsort(y, kind="stable")]
    begin = np.cumsum(in_y) - in_y
    for k in range(len(one)):
        own = x[edges[k]:edges[k + 1]]
        own = own[~often[own] & (in_y[own] > 0)]
        n = in_y[own]
        at = np.arange(n.sum()) + np.repeat(begin[own] - (np.cumsum(n) - n), n)
        out[k] += np.bincount(holders[at], minlength=len(two)).astype(np.int32)
    return out


def _tree(linked: np.ndarray) -> np.ndarray:
    """For each node of a graph one that it is linked to, or itself, so that these links alone join the same groups."""
    parent = np.arange(len(linked))
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            node = reached.pop()
            near = np.flatnonzero(linked[node] & left)
            left[near] = False
            parent[near] = node
            reached += near.tolist()
    return parent


def _crowd_links(texts: DataFrame, similarity: float, block_bytes: int) -> DataFrame:
    """Links within crowds: ``links`` counts those of text ``a`` in two blocks, ``b`` is one of them or ``a``."""
    def compare(table: pa.Table) -> pa.Table:
        own, keys = (table.column(c).to_numpy() for c in ("own", "text_key"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        one, two = np.flatnonzero(own == low), np.flatnonzero(own == high)
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(one) and len(two):
            size = np.array([len(s) for s in sets])
            common = _common([sets[k] for k in one], [sets[k] for k in two])
            linked[np.ix_(one, two)] = common >= similarity * (size[one][:, None] + size[two] - common)
            linked |= linked.T
            np.fill_diagonal(linked, False)
        links = linked.sum(axis=1)
        held = links > 0
        return pa.table({"a": keys[held], "b": keys[_tree(linked)][held], "links": links[held]})

    size = F.sum(F.octet_length("shingles") + _TEXT_BYTES)
    # Only crowds of several blocks are listed, so the list stays far smaller than the texts.
    blocks = texts.groupBy("crowd").agg(F.ceil(size / block_bytes).alias("blocks")).filter("blocks > 1")
    count = F.coalesce("blocks", F.lit(1))
    return (texts.join(F.broadcast(blocks), "crowd", "left")
            .select("crowd", "text_key", "shingles", F.pmod("text_key", count).alias("own"),
                    F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("other"))
            .select("crowd", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "text_key", "shingles")
            .groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long, links long"))


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingles are alike enough, both ways, as one link each."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common >= similarity * (len(x) + len(y) - common))
            a, b = (batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b"))
            for pair in ((a, b), (b, a)):
                yield pa.record_batch([*pair, pa.array(np.ones(len(a), np.int64))], ["a", "b", "links"])

    one = texts.select(F.col("text_key").alias("a"), F.col("shingles").alias("one"))
    two = texts.select(F.col("text_key").alias("b"), F.col("shingles").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(check, "a long, b long, links long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE, similarity: float = SIMILARITY,
                          block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """For each document its group, ``group_id``, and how many other texts it is linked to, ``links``.

    Takes ``doc_id`` and ``text``; returns one row for each row, with
    ``text_key`` and ``is_first`` besides. A group's id is its smallest document id. Words are
    compared in lower case and without marks. Null and empty texts are equal
    texts; texts of fewer than ``width`` words are alike only if their words
    are equal. Texts are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    found = snapshot(spark, _candidates(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")),
                                        width), "near-duplicates")
    described = found.filter("bands is not null").select("text_key", "bands", "shingles")
    texts = described.dropDuplicates(["text_key"])
    shared = _shared_bands(described)
    crowds = components(shared.filter(F.col("n") > _FEW).select(F.col("first").alias("a"), F.col("text_key").alias("b"))).toDF(
        "text_key", "crowd")
    crowded = described.select("text_key", "shingles").join(crowds, "text_key").dropDuplicates(["text_key"])
    links = snapshot(spark, _linked(_pairs(shared, crowds), texts.select("text_key", "shingles"), similarity)
                     .unionAll(_crowd_links(crowded, similarity, block_bytes)), "near-duplicate-links")
    degree = links.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    groups = components(links).withColumnRenamed("node", "text_key").join(degree, "text_key")
    rows = found.select("doc_id", "text_key").join(groups, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("component", "text_key").alias("component"),
        F.coalesce("links", F.lit(0)).alias("links"))
    order = F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), F.col("text_key").alias("key"))
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first, "component").select(
        "doc_id", F.when(F.col("first.id") != _LAST, F.col("first.id")).alias("group_id"), "links", "text_key",
        (order == F.col("first")).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept: the one with the smallest id.

    Of exactly repeated rows one stays, too.
    """
    spark = docs.sparkSession
    key = [F.coalesce("doc_id", F.lit(_LAST)).alias("kept_id"), F.col("text_key").alias("kept_key")]
    groups = snapshot(spark, near_duplicate_groups(docs, width, similarity).select(*key, "is_first"), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(_LAST)).alias("kept_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("kept_key"))
    both = ["kept_id", "kept_key"]
    stay = rows.join(groups.filter("not is_first").select(*both).distinct(), both, "left_anti")
    repeated = groups.filter("is_first").groupBy(*both).count().filter("count > 1").select(*both)
    if repeated.isEmpty():
        return stay.select("row.*")
    return (stay.join(repeated, both, "left_anti")
            .unionAll(stay.join(repeated, both, "left_semi").dropDuplicates(both)).select("row.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, shingles of five words, similarity 0.8."""
    return near_duplicate_groups(documents(spark, folder)).select("doc_id", "group_id", "links")
