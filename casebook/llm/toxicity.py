"""Toxic text found by how well two trained Zstandard dictionaries compress it.

One dictionary is trained on ordinary documents, the other on toxic ones. It
shares the ordinary one's common words, so that ordinary text compresses
alike under both, and adds the words and word beginnings that set toxic
documents apart; beginnings also catch inflected forms. A text is cut into
windows of words. A window that the toxic dictionary makes shorter holds
toxic wording; how much shorter, in bytes, is its gain.
Thresholds and weights that turn a text's gains into a score are calibrated
on labelled documents that the dictionaries were not trained on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.arrays import FOLD
from casebook.llm.corpus import documents
from casebook.tables import read_table

WINDOW = 24
_GAP = b"  "
_COMMON_WORDS = 3000
# Least evidence, in standard errors, for a sign in the toxic dictionary; calibration picks one.
_EVIDENCE = (5.0, 8.0, 12.0, 18.0)
_FOLD = FOLD.tobytes()
_BEGINNINGS = range(4, 13)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _signs(text: str) -> set[bytes]:
    """The words of a text, each closed by a gap, and their beginnings."""
    out = set()
    for word in set(_words(text)):
        out.add(word + _GAP)
        out.update(word[:n] for n in _BEGINNINGS if n < len(word))
    return out


def _apart(found: list[tuple[float, bytes]]) -> list[bytes]:
    """Signs from the weakest to the strongest, without those that begin or continue a stronger one."""
    kept: dict[bytes, None] = {}
    begun: set[bytes] = set()
    for _, sign in sorted(found, reverse=True):
        beginnings = {sign[:n] for n in range(1, len(sign))}
        if sign not in begun and kept.keys().isdisjoint(beginnings):
            kept[sign] = None
            begun |= beginnings
    return list(kept)[::-1]


@dataclass(frozen=True)
class Model:
    """Both dictionaries, the least gain that counts, and the weights of a text's features."""

    ordinary: bytes
    toxic: bytes
    least_gain: int = 2
    weights: tuple[float, ...] = (-20.0, 0.0, 0.0, 0.0)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            form = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=WINDOW * 8, dict_size=len(content), min_match=6, write_content_size=False,
                write_dict_id=False, write_checksum=False)
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            out.append(zstandard.ZstdCompressor(dict_data=held, compression_params=form))
        return out

    def gains(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of the whole text."""
        words = _words(text)
        plain, toxic = self._compressors
        parts = [_GAP + _GAP.join(words[i:i + WINDOW]) + _GAP for i in range(0, len(words), WINDOW)]
        return np.array([len(plain.compress(p)) - len(toxic.compress(p)) for p in parts], np.int64)

    def features(self, gains: np.ndarray) -> list[float]:
        over = np.maximum(gains - self.least_gain + 1, 0)
        return [1.0, np.log1p(over.sum()), np.log1p(over.max(initial=0)), np.log1p(len(gains)) / 4]

    def score(self, text: str) -> float:
        return float(_chance(np.dot(self.features(self.gains(text)), self.weights)))


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = _chance(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit dictionaries on three fifths of the examples and calibrate on the others.

    Without examples of both labels every text scores near 0.
    """
    y = np.array(toxic, np.int64)
    fold = np.zeros(len(y), bool)
    for label in (0, 1):
        at = np.flatnonzero(y == label)
        fold[at[np.arange(len(at)) % 5 < 2]] = True
    counts, words = [Counter(), Counter()], Counter()
    for text, label in zip((t for t, f in zip(texts, fold) if not f), y[~fold]):
        counts[label].update(_signs(text))
        if not label:
            words.update(set(_words(text)))
    n0, n1 = int((y[~fold] == 0).sum()), int((y[~fold] == 1).sum())
    common = _GAP.join(w for w, _ in reversed(words.most_common(_COMMON_WORDS))) + _GAP
    if not n0 or not n1 or len(set(y[fold])) < 2:
        return Model(common, common)

    def evidence(sign: bytes) -> float:
        a, b = counts[1][sign], counts[0][sign]
        return (a / n1 - b / n0) / np.sqrt((a + b + 1) / (n0 + n1) * (1 / n0 + 1 / n1))

    found = [(evidence(sign), sign) for sign, n in counts[1].items() if n > 2]
    held = [t for t, f in zip(texts, fold) if f]
    best, least = None, np.inf
    for bound in _EVIDENCE:
        signs = _apart([x for x in found if x[0] >= bound])
        if not signs:
            continue
        model = Model(common, b"".join(_GAP + sign for sign in signs) + _GAP + common)
        gains = [model.gains(t) for t in held]
        for gain in (1, 2, 3):
            model = Model(common, model.toxic, gain)
            x = np.array([model.features(g) for g in gains])
            w = _fit(x, y[fold])
            p = np.clip(_chance(x @ w), 1e-6, 1 - 1e-6)
            loss = -np.mean(np.where(y[fold] == 1, np.log(p), np.log(1 - p)))
            if loss < least:
                best, least = Model(common, model.toxic, gain, tuple(w)), loss
    return best or Model(common, common)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_examples: int = 2000,
                    most_bytes: int = 50_000) -> tuple[list[str], list[int]]:
    """Up to ``most_examples`` documents of either label, picked by a hash of their id.

    Only texts of at most ``most_bytes`` are taken for training; scoring
    reads all texts whole. Repeated labels of a document count as toxic if any is.
    """
    marked = (labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.filter(F.octet_length("text").between(1, most_bytes)).select("doc_id").distinct(), "doc_id"))
    texts, toxic = [], []
    for label in (0, 1):
        # At most ``most_examples`` ids.
        picked = marked.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
        for row in (docs.filter(F.octet_length("text").between(1, most_bytes)).select("doc_id", "text")
                    .join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(most_examples).collect()):
            texts.append(row.text)
            toxic.append(label)
    return texts, toxic


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, from 0 to 1; null and empty texts score as clean."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.ordinary, model.toxic, model.least_gain, model.weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Model(*shared.value)
        for texts in batches:
            yield texts.map(own.score).astype("float64")

    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = train(*labelled_sample(docs.filter(~held_out), labels))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
