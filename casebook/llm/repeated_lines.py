"""Removal of lines that many documents hold, by levelled runs of line hashes.

1. Every line long enough to count becomes a row: its 96-bit hash, document
   and place. The rows are stored in batches, each with whole documents.
2. A batch is reduced to one row for each hash, with the number of documents
   and the last of them. A merge anti-join with the earlier runs leaves out
   what they have settled; the rest is stored as a sorted run of its own.
   Once a level holds ``fanout`` runs, they are merged into one of the next.
3. The runs tell which lines go. Their places return to the documents, which
   are then cut.

Only DataFrame functions are used, so all of it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.corpus import documents
from casebook.session import work_folder
from casebook.sources.storage import snapshot

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Stands for a null id, which counts as smaller than every other.
_FIRST = -2**63
_PLACES = "doc_id long, text_key long, place int, key_a long, key_b int, batch int"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, and with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _UPPER.lower())


class LineRuns:
    """Sorted runs of line hashes in levels: ``key_a, key_b, docs, last``.

    ``docs`` is the number of documents that hold the line, ``last`` the
    largest id among them. A document's lines belong in one batch. Batches may
    come in any order.
    """

    def __init__(self, spark: SparkSession, least_docs: int, fanout: int = 4):
        self.spark, self.least_docs, self.fanout = spark, least_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key_a", "key_b")
                .agg(F.sum("docs").alias("docs"), F.max("last").alias("last")))

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        run = run.select("key_a", "key_b", "docs", "last").sortWithinPartitions("key_a", "key_b")
        self.levels[level].append(snapshot(self.spark, run, "line_runs"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of rows ``key_a, key_b, doc_id``; a document may repeat a line."""
        # Two steps, so that a line of very many documents is counted before it meets its other rows.
        new = (lines.groupBy("key_a", "key_b", "doc_id").agg(F.lit(1).alias("one"))
               .groupBy("key_a", "key_b").agg(F.count("one").alias("docs"), F.max("doc_id").alias("last")))
        runs = [run for level in self.levels for run in level]
        if runs:
            # A settled line with a later document changes nothing any more.
            settled = reduce(DataFrame.unionByName, runs).filter(F.col("docs") >= self.least_docs)
            old = settled.groupBy("key_a", "key_b").agg(F.max("last").alias("old"))
            new = new.join(old, (new.key_a == old.key_a) & (new.key_b == old.key_b) & (old.old >= new["last"]), "left_anti")
        self._store(new, 0)

    def repeated(self) -> DataFrame:
        """``key_a, key_b, last`` of every line that ``least_docs`` documents hold.

        Stored, so that a join reads it straight from its shuffle and Spark can split the rows of a common line.
        """
        runs = [run for level in self.levels for run in level]
        return snapshot(self.spark, self._merged(runs).filter(F.col("docs") >= self.least_docs).drop("docs"), "line_runs")


def _stored_lines(docs: DataFrame, least_chars: int, batches: int) -> DataFrame:
    """The hash and place of every line of at least ``least_chars`` code points, stored by batch."""
    key = line_key(F.col("line"))
    lines = (docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("doc_id", "text_key", "place", key.alias("key")).filter(F.char_length("key") >= least_chars)
             .select("doc_id", "text_key", "place", F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b"),
                     F.pmod(F.hash("doc_id"), F.lit(batches)).alias("batch")))
    path = work_folder(docs.sparkSession, "lines")
    lines.write.partitionBy("batch").parquet(path)
    return docs.sparkSession.read.schema(_PLACES).parquet(path)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 4,
                        fanout: int = 4) -> DataFrame:
    """Each document without the lines that ``least_docs`` documents hold, but for the last of these.

    Takes ``doc_id`` and ``text``; returns ``doc_id, text, n_lines,
    n_dropped``: the lines left, joined by a line feed, the number of lines
    before, and of those dropped. Lines are compared by ``line_key``; those
    whose key has fewer than ``least_chars`` code points stay. Of a line that
    counts, all copies in the document with the largest id stay. A null or
    empty text is one empty line. Rows that share an id are one document; a
    null id is smaller than every other. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.lit(_FIRST)).alias("doc_id"),
                        text.alias("text"), F.xxhash64(text).alias("text_key"))
    lines = _stored_lines(keyed.select("doc_id", "text_key", "text"), least_chars, batches)
    runs = LineRuns(docs.sparkSession, least_docs, fanout)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))
    places = (lines.join(runs.repeated(), ["key_a", "key_b"]).filter("doc_id < last")
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("place")).alias("places")))
    # One flag for each line up to the last that goes; looked up by place, so long texts take linear time.
    flags = places.select("doc_id", "text_key", F.size("places").alias("n_dropped"), F.expr(
        "flatten(transform(places, (p, i) -> array_append("
        "array_repeat(false, p - if(i > 0, get(places, i - 1), -1) - 1), true)))").alias("gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "\n")
    return keyed.join(flags, ["doc_id", "text_key"], "left").select(
        F.col("own_id").alias("doc_id"), F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def repeated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the SHA-256 of what each document keeps, for lines of 20 characters in 3 documents."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
