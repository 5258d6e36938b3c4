"""Which tokens of two vocabularies stand for the same stretches of text.

Texts are encoded by a byte-level vocabulary (A) and by one of pieces (B).
Where tokens of both end at the same byte, they are linked, and the text is
cut into groups there.

1. Texts fall into pieces where both vocabularies must start a token, and
   every distinct piece is encoded once. All new pieces of a batch are merged
   in lockstep: one vector holds how far each has come in A and in B.
2. The links of about two megabytes of text are stored as a chunk: the distinct
   id pairs with their numbers, and which of them each document uses. Pairs
   are thus added up before they are shuffled.
3. The totals of its pairs return to every chunk, and its documents add them up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casebook.llm.arrays import row_runs
from casebook.llm.corpus import documents
from casebook.sources.storage import snapshot

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
_CHUNK_BYTES = 1 << 21
_MOST_KEPT = 300_000
# How byte-level vocabularies of this family split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both vocabularies start a token at a space between two other characters.
_PIECE = re.compile(r"(?<=\S)(?= \S)")
# The first document of a chunk carries the chunk's pairs.
_CHUNKED = ("chunk long, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary, "
            "pairs array<struct<a:int,b:int,n:long>>")
_ADDED = "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups_sha256 string"



def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_in_step(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token pairs that end together, for many texts at once, in order.

    ``ends_a`` holds the byte at which each token ends in its text, text after
    text, and ``first_a`` the first token of each text and the total; the same
    for B. Both token sequences of a text are as long in bytes, no token is
    empty, and texts without tokens are allowed.
    """
    at_a, stop = first_a[:-1].copy(), first_a[1:]
    at_b = first_b[:-1].copy()
    active = np.flatnonzero(at_a < stop)
    at_a, at_b, stop = at_a[active], at_b[active], stop[active]
    cuts_a, cuts_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at_a):
        a, b = ends_a[at_a], ends_b[at_b]
        level = a == b
        cuts_a.append(at_a[level])
        cuts_b.append(at_b[level])
        at_a = at_a + (a <= b)
        at_b = at_b + (b <= a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    a, b = np.concatenate(cuts_a), np.concatenate(cuts_b)
    order = np.argsort(a)
    return a[order], b[order]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(first[-1])), first


class Aligner:
    """Merges texts encoded by two vocabularies, and keeps what it has found for the pieces it met."""

    def __init__(self, definition: str, model: bytes):
        form = json.loads(definition)
        letters = _byte_letters()
        special = {token["content"] for token in form["added_tokens"]}
        entries = {bytes(map(letters.__getitem__, token)): i for token, i in form["model"]["vocab"].items() if token not in special}
        ids = [form["model"]["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
               for pair in form["model"]["merges"]]
        if form["pre_tokenizer"].get("type") != "ByteLevel" or form.get("normalizer") or ids != sorted(ids):
            raise ValueError("vocabulary A must be byte-level, with ids in the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=entries, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for token, i in entries.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.size_a, self.size_b = (np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b))
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str | None] = []
        # Tokens of A and of B, first link and number of links of each piece.
        self.table = np.zeros((4, 0), np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, pieces: Sequence[str]) -> None:
        """Encode and merge new pieces, each with a space in front that B adds by itself."""
        a = [self.a.encode_ordinary(piece) for piece in pieces]
        b = self.b.encode([piece[1:] for piece in pieces], num_threads=1)
        for table, ids in ((self.bytes_a, a), (self.bytes_b, b)):
            if "".join(pieces).encode() != b"".join(map(table.__getitem__, chain.from_iterable(ids))):
                for i, piece in enumerate(pieces):
                    if b"".join(map(table.__getitem__, ids[i])) != piece.encode():
                        a[i] = b[i] = []
        (ids_a, first_a), (ids_b, first_b) = _flat(a), _flat(b)
        ends = []
        for ids, first, size in ((ids_a, first_a, self.size_a), (ids_b, first_b, self.size_b)):
            total = np.concatenate([[0], np.cumsum(size[ids])])
            ends.append(total[1:] - np.repeat(total[first[:-1]], np.diff(first)))
        cut_a, cut_b = merge_in_step(ends[0], first_a, ends[1], first_b)
        first = np.searchsorted(cut_a, first_a)
        stops = list(zip((cut_a + 1).tolist(), (cut_b + 1).tolist()))
        for own_a, own_b, x, y, i, j in zip(a, b, first_a.tolist(), first_b.tolist(), first[:-1].tolist(), first[1:].tolist()):
            groups, from_a, from_b = [], 0, 0
            for to_a, to_b in stops[i:j]:
                to_a -= x
                to_b -= y
                if to_a - from_a == to_b - from_b == 1:
                    groups.append(f"{own_a[from_a]}|{own_b[from_b]}")
                else:
                    groups.append(f"{','.join(map(str, own_a[from_a:to_a]))}|{','.join(map(str, own_b[from_b:to_b]))}")
                from_a, from_b = to_a, to_b
            self.groups.append(";".join(groups) if groups else None)
        self.index.update(zip(pieces, range(len(self.index), len(self.groups))))
        self.table = np.hstack([self.table, [np.diff(first_a), np.diff(first_b), first[:-1] + len(self.links), np.diff(first)]])
        self.links = np.concatenate([self.links, ids_a[cut_a] << 32 | ids_b[cut_b]])

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts of tokens in A, in B and of links for each text, checksums of its groups, and all links.

        A link is the id in A times 2^32 plus the id in B.
        """
        pieces = [_PIECE.split(" " + text) if text else [] for text in texts]
        if len(self.index) > _MOST_KEPT:
            self.clear()
        new = set().union(*pieces).difference(self.index)
        if new:
            self.learn(list(new))
        found = [list(map(self.index.__getitem__, own)) for own in pieces]
        sums = []
        for i, own in enumerate(found):
            groups = list(map(self.groups.__getitem__, own))
            if None in groups:
                found[i] = groups = []
            sums.append(sha256(";".join(groups).encode()).hexdigest() if groups else "")
        at, first = _flat(found)
        n_a, n_b, start, n = self.table[:, at]
        before = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum([n_a, n_b, n], axis=1)], axis=1)
        places = np.repeat(start - before[2, :-1], n) + np.arange(before[2, -1])
        return np.diff(before[:, first], axis=1), sums, self.links[places]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _stored_chunks(docs: DataFrame, definition: str, model: bytes, chunk_bytes: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*shared.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets = np.concatenate([[0], np.cumsum(batch.column("n_bytes").to_numpy())])
            for i, j in row_runs(offsets, chunk_bytes):
                part = batch.slice(i, j - i)
                counts, sums, links = align(part.column("text").to_pylist())
                pairs, at, n = np.unique(links, return_inverse=True, return_counts=True)
                stops = np.cumsum(counts[2])
                at = at.astype("<u4")
                listed = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)),
                                                     pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], ["a", "b", "n"])
                ends = np.full(len(part) + 1, len(listed), np.int32)
                ends[0] = 0
                yield pa.record_batch([
                    pa.array(np.full(len(part), chunk)), part.column("doc_id"), *map(pa.array, counts), pa.array(sums, pa.string()),
                    pa.array([at[stop - size:stop].tobytes() for stop, size in zip(stops, counts[2])], pa.binary()),
                    pa.ListArray.from_arrays(ends, listed)],
                    ["chunk", "doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links", "pairs"])
                chunk += 1

    text = F.coalesce("text", F.lit(""))
    return snapshot(docs.sparkSession, docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
                    .mapInArrow(merge, _CHUNKED), "vocabulary_links")


def _add_up(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums over the links of one chunk's documents, given the totals of its pairs."""
    links = np.frombuffer(b"".join(docs["links"].to_pylist()), "<u4")
    before = np.concatenate([[0], np.cumsum(docs["n_links"].to_numpy())])
    for name, total in (("n_best", "best"), ("count_sum", "count")):
        value = np.zeros(len(totals), np.int64)
        value[totals["at"].to_numpy()] = totals[total].to_numpy()
        docs = docs.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(value[links])])[before])))
    return docs.select(["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups_sha256"])


def link_vocabularies(docs: DataFrame, definition: str, model: bytes, chunk_bytes: int = _CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """How each document's tokens in two vocabularies meet, and how often each id pair is linked.

    Takes ``doc_id`` and ``text``; ``definition`` is a byte-level vocabulary
    (A), ``model`` one of pieces (B). A encodes a space and the text, as B
    adds this space by itself; names of special tokens are plain text.

    The first table holds ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``
    and ``n_links``, equal as each group ends in one link; ``n_best``, the
    links whose pair no other id of A exceeds for the same id of B;
    ``count_sum``, how often its links' pairs are linked in all documents, added
    up; and ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``. Null and empty texts,
    and those that a vocabulary cannot give back byte for byte, have no tokens:
    all counts are 0 and the checksum is ''. Repeated rows count again.

    The second table holds ``a, b, count, best`` for each linked id pair.
    """
    chunks = _stored_chunks(docs, definition, model, chunk_bytes)
    pairs = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).select("chunk", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # An id of B meets at most the whole vocabulary of A.
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    totals = snapshot(docs.sparkSession, counts.join(most, "b").select(
        "a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best")), "pair_counts")
    back = pairs.join(totals, ["a", "b"]).select(F.col("chunk").alias("used_in"), "at", "count", "best")
    added = chunks.drop("pairs").groupBy("chunk").cogroup(back.groupBy("used_in")).applyInArrow(_add_up, _ADDED)
    return added.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        "groups_sha256"), totals


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files; ``folder`` defaults to the variable ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, groups and links of every document in the byte-level and the piece vocabulary."""
    return link_vocabularies(documents(spark, folder), *read_vocabularies())[0]
