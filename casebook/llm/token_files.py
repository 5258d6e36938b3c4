"""Corpora as files of token ids.

Documents are put into order by a range shuffle, tokenized, and written as a
table of segments. A segment holds whole documents that follow each other,
their lengths, and their ids in the format of ``casebook.llm.range_coder``.
Spark commits the table, so a lost executor leaves no part of it behind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm.corpus import documents, partitions
from casebook.llm.range_coder import decode, encode
from casebook.session import work_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
_SEGMENT_IDS = 1 << 21
_BATCH_BYTES = 1 << 23
# How many words are tokenized as one text, and how many such texts at once.
_LINES = 64
# The characters by which byte-level vocabularies write the bytes.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHARACTERS = {byte: chr(byte) for byte in _PLAIN} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted({*range(256)}.difference(_PLAIN)))}
# Bytes that can't start white space: not ASCII's, nor those that start U+0085, U+00A0, U+1680, U+2000 to U+205F or U+3000.
_NO_SPACE = np.isin(np.arange(256), [*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3], invert=True)
_SEGMENT = ("part int, before long, doc_ids array<long>, lengths array<long>, ids binary")


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 text at which byte-level splitting starts a token, whatever stands before and after.

    These are a space before anything but white space, and what follows a word and is no letter.
    Not all such places are marked: bytes that could belong to white space or letters beyond ASCII are left out.
    """
    starts = np.zeros(len(data) + 1, bool)
    letter = (data | 32) - np.uint8(97) < 26
    after = letter.copy()
    # U+00C0 to U+024F are letters, but for the signs of multiplication and division.
    after[1:] |= (data[:-1] - np.uint8(0xC3) < 7) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts[1:-1] = after[:-1] & ~letter[1:] & (data[1:] < 128)
    starts[:-2] |= (data[:-1] == 32) & _NO_SPACE[data[1:]]
    return starts[:-1]


class _Encoder:
    """Ids of texts as little-endian 32-bit integers; keeps those of words it has met."""

    most_kept = 500_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        form = json.loads(definition)
        split = form.get("pre_tokenizer") or {}
        self.by_unit = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not form.get("normalizer"))
        self.added = [token["content"] for token in form["added_tokens"]]
        # Words are given to the same model with their bytes already written as its characters, a line each.
        form["pre_tokenizer"] = {"type": "Split", "pattern": {"String": _CHARACTERS[10]}, "behavior": "Isolated",
                                 "invert": False}
        self.words = Tokenizer.from_str(json.dumps(form)) if self.by_unit else None
        self.line_end = self.tokenizer.token_to_id(_CHARACTERS[10])
        self._forget()

    def _forget(self) -> None:
        self.kept: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: list[str]) -> None:
        """Keep the ids of new units. Words, which are never split further, are tokenized many at a time."""
        words = [unit for unit in units if unit.removeprefix(" ").isalpha()]
        others = [unit for unit in units if not unit.removeprefix(" ").isalpha()]
        found = [np.zeros(0, "<u4")]
        for k in range(0, len(words), _LINES * _LINES):
            texts = ["\n".join([*words[i:i + _LINES], ""]).encode().decode("latin-1").translate(_CHARACTERS)
                     for i in range(k, min(k + _LINES * _LINES, len(words)), _LINES)]
            found += [np.array(e.ids, "<u4") for e in self.words.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        is_end = ids == self.line_end
        ends = np.flatnonzero(is_end) - np.arange(len(words))
        rest = self._encode(others)
        lengths = np.concatenate([np.diff(ends, prepend=0), np.array([len(r) for r in rest], np.int64)])
        self.kept.update(zip(words + others, range(len(self.kept), len(self.kept) + len(units))))
        self.ids = np.concatenate([self.ids, ids[~is_end], *rest])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_unit or any(token in text for token in self.added for text in texts):
            return [ids.tobytes() for ids in self._encode(texts)]
        if len(self.kept) > self.most_kept:
            self._forget()
        column = pa.array(texts, pa.large_string())
        edges = np.frombuffer(column.buffers()[1], np.int64, len(texts) + 1)
        if not edges[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(column.buffers()[2], np.uint8, edges[-1])
        marked = _unit_starts(data)
        marked[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.flatnonzero(marked)
        units = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, edges[-1])), column.buffers()[2]).dictionary_encode()
        different = units.dictionary.to_pylist()
        new = [unit for unit in different if unit not in self.kept]
        if new:
            self._learn(new)
        unit = np.array([self.kept[unit] for unit in different])[units.indices.to_numpy()]
        first = self.ends[unit]
        lengths = self.ends[unit + 1] - first
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[np.searchsorted(starts, edges)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def tokenizer_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Documents in runs of a few megabytes."""
    for batch in batches:
        sizes = np.cumsum(batch.column("n_bytes").to_numpy())
        first = 0
        while first < batch.num_rows:
            least = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, least + _BATCH_BYTES, side="right")))
            part = batch.slice(first, last - first)
            yield part.column("doc_id").to_pylist(), part.column("text").to_pylist()
            first = last


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID,
                      order: Sequence[str | Column] = ("doc_id",)) -> str:
    """Write the ids of all texts, each followed by ``end_id``, in the given order.

    Takes ``doc_id`` and ``text``. Null texts are empty, so they give the end
    id alone; documents that tie in ``order`` follow by text. Null ids come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        before, names, coded, n = 0, [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in coded]
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([before]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([encode(np.frombuffer(b"".join(coded), "<u4"))], pa.binary())],
                ["part", "before", "doc_ids", "lengths", "ids"])

        for ids, texts in _text_batches(batches):
            for name, found in zip(ids, encoder(texts)):
                if coded and n + len(found) // 4 >= _SEGMENT_IDS:
                    yield segment()
                    before, names, coded, n = before + n, [], [], 0
                names.append(name)
                coded.append(found + end)
                n += len(coded[-1]) // 4
        if coded:
            yield segment()

    text = F.coalesce("text", F.lit(""))
    keys = [F.col(key).alias(f"key_{i}") if isinstance(key, str) else key.alias(f"key_{i}")
            for i, key in enumerate(order)]
    names = [f"key_{i}" for i in range(len(keys))]
    (docs.select("doc_id", text.alias("text"), F.octet_length(text).alias("n_bytes"),
                 F.xxhash64(text).alias("tie"), *keys)
     .repartitionByRange(partitions(spark), *names, "tie").sortWithinPartitions(*names, "tie")
     .select("doc_id", "text", "n_bytes").mapInArrow(tokenize, _SEGMENT)
     .write.option("compression", "none").parquet(path))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of written token files, read back from the coded ids.

    Returns ``doc_id``; ``start``, the number of ids before the document in
    the whole corpus; ``n_tokens``, with the end id; and ``ids``, little-endian
    unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    parts = (segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")))
    # One row for each written partition.
    bases = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, lengths = (batch.column(c)[row].values for c in ("doc_ids", "lengths"))
                ids = decode(batch.column("ids")[row].as_py()).astype("<u4").tobytes()
                n = lengths.to_numpy()
                ends = np.cumsum(n)
                start = batch.column("base")[row].as_py() + batch.column("before")[row].as_py() + ends - n
                yield pa.record_batch(
                    [names, pa.array(start), pa.array(n),
                     pa.array([ids[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), n.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(bases, "part").select("base", "before", "doc_ids", "lengths", "ids")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_digests(docs: DataFrame, tokenizer_folder: str | None = None,
                  order: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Write token files of ``docs`` to the shared work folder and describe each document read back."""
    spark = docs.sparkSession
    path = write_token_files(docs, work_folder(spark, "tokens"), tokenizer_definition(tokenizer_folder), order=order)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of ``documents``."""
    return token_digests(documents(spark, folder))
