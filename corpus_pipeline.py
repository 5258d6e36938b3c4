"""From raw documents to token files for training, in five stages.

``run(spark, folder)`` applies the stages to the ``documents`` table of a
folder. Each stage takes all documents that the one before kept, stored as
Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import decontamination, near_duplicates, source_mix, token_files, toxicity
from casebook.llm.corpus import DOCUMENT_COLUMNS, documents, partitions
from casebook.sources.storage import snapshot
from casebook.tables import read_table

MIX_BLOCK_BYTES = 1 << 16


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, doesn't find toxic."""
    model = toxicity.train(*toxicity.labelled_sample(docs, read_table(spark, folder, "labels")))
    scored = toxicity.score_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
    return scored.filter("toxicity < 0.5").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, stored in the order in which training reads the mixed sources."""
    mixed = source_mix.mix_sources(docs.select(*DOCUMENT_COLUMNS), block_bytes=MIX_BLOCK_BYTES)
    order = ["mix_turn", F.xxhash64("doc_id", "text")]
    return (mixed.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
            .select(*DOCUMENT_COLUMNS))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in the stored order of ``docs``, and where each document lies in them."""
    name = F.col("_metadata.file_name")
    # Names are padded to five digits, so beyond 100,000 files their order as text is not that of their numbers.
    number = F.regexp_extract(name, r"part-(\d+)", 1).cast("long")
    return token_files.token_digests(docs, order=(number, name, F.col("_metadata.row_index")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the documents of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = snapshot(spark, stage(spark, docs, folder), "pipeline")
    return docs
