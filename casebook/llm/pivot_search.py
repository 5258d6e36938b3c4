"""Exact nearest vectors by inner product, with distances to pivots as bounds.

Distances from every vector to a few pivots are worked out beforehand. By the
triangle inequality, two vectors are at least as far apart as their distances
to any pivot differ; the largest difference over all pivots bounds the
distance from below and so the inner product from above. Candidates with
the highest bounds are scored first, and then only those whose bound
reaches the k-th best score.

Vectors are dealt into blocks of bounded size, each held by one task. Every
query visits all blocks in small batches, and the best of each are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.tables import read_table

# Small tables are cut into blocks of so many vectors, large ones into blocks of so many bytes,
# since each block costs a copy of the queries.
_CANDIDATES, _MOST_SMALL = 8192, 64
_BLOCK_BYTES = 1 << 24
_QUERIES = 1024
_STEP = 256


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best vectors, without those of its own id."""
    # One row for each pivot, so that the largest difference is taken over long rows.
    to_pivots, norms = np.ascontiguousarray(_distances(vectors, pivots).T), (vectors * vectors).sum(1)
    query_pivots, query_norms = _distances(queries, pivots), (queries * queries).sum(1)
    for q, own in enumerate(query_ids):
        apart = np.abs(to_pivots - query_pivots[q][:, None]).max(axis=0, initial=0)
        # Slack for rounding: the components are whole numbers, so scores are exact and these bounds are not.
        bound = (query_norms[q] + norms - apart * apart) / 2
        bound += 1e-6 * (query_norms[q] + norms) + 1e-3
        bound[ids == own] = -np.inf
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # The most promising vectors first; their scores then rule out others by their bounds.
        for most in (_STEP, len(ids)):
            least = best[-1] if len(best) == k else np.finfo(float).min
            part = np.flatnonzero(bound >= least)
            if len(part) > most:
                part = part[np.argpartition(-bound[part], most)[:most]]
            # Copying many rows takes longer than scoring them all.
            scores = vectors[part] @ queries[q] if len(part) * 8 < len(ids) else (vectors @ queries[q])[part]
            good = scores >= least - 0.5
            best_ids = np.concatenate([best_ids, ids[part[good]]])
            best = np.concatenate([best, np.rint(scores[good]).astype(np.int64)])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            bound[part] = -np.inf
        yield int(own), best_ids, best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16) -> DataFrame:
    """The ``k`` vectors of the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` and ``vector``, an array of whole numbers. A
    vector is no candidate for a query of its own id; ties go to the smaller
    id. Rows that repeat another count once; rows without an id or a vector
    take no part, and a shorter vector counts as ending in zeros.
    """
    spark = vectors.sparkSession
    whole = "id is not null and vector is not null"
    vectors, queries = (t.select("id", "vector").filter(whole) for t in (vectors, queries))
    # Pivots are a sample of fixed size, the same in every run.
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    sizes = vectors.select(F.lit(1).alias("n"), F.size("vector").alias("width")).unionAll(queries.select(F.lit(0), F.size("vector")))
    rows, width = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("width"), F.lit(0))).first()
    points = np.zeros((len(sample), width))
    for row, vector in zip(points, sample):
        row[:len(vector)] = vector
    shared = spark.sparkContext.broadcast(points)
    n = max(1, min(_MOST_SMALL, -(-rows // _CANDIDATES)), -(-rows * width * 8 // _BLOCK_BYTES))
    own_block = F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    held = vectors.distinct().select(own_block.alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.distinct().select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block"), F.lit(True).alias("asks"), "id", "vector")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors of a block, then search them for each of the queries that follow."""
        block, parts = None, []
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(blocks) != 0) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(blocks)]):
                if first == last:
                    continue
                if blocks[first] != block:
                    block, parts = blocks[first], []
                for at in range(first, last, _QUERIES):
                    rows = batch.slice(at, min(_QUERIES, last - at))
                    ids, matrix = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width)
                    if not asks[first]:
                        parts.append((ids, matrix))
                    elif parts:
                        if len(parts) > 1:
                            parts = [tuple(map(np.concatenate, zip(*parts)))]
                        out = list(search(matrix, ids, parts[0][1], parts[0][0], shared.value, k))
                        yield pa.record_batch(
                            [pa.array(np.repeat([o[0] for o in out], [len(o[1]) for o in out]).astype(np.int64)),
                             pa.array(np.concatenate([o[1] for o in out])), pa.array(np.concatenate([o[2] for o in out]))],
                            ["query_id", "vec_id", "score"])

    found = (held.unionAll(asked).repartition(n, "block").sortWithinPartitions("block", "asks")
             .mapInArrow(meet, "query_id long, vec_id long, score long"))
    # At most k rows for each block of candidates.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding, components in steps of 1/256."""
    table = read_table(spark, folder, "embeddings").filter(usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = table.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return nearest_vectors(vectors, vectors.filter("id % 50 = 0"))
