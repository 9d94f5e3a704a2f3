"""Approximate nearest neighbours by stable projections in kd-trees.

A projection on a few random normal directions keeps distances in this sense: the squared
projected distance over the squared true distance follows the chi-square distribution. Each
task holds one shard of vectors and a kd-tree of their projections. A query visits the
leaves nearest to its own projection first, and checks their vectors exactly. It stops when
a vector that is nearer than the k-th found so far would, by the chi-square distribution,
have turned up already with probability `certainty`.

Queries are sent to the shards in blocks of a bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from topicflow.llm.texts import checkpointed

_LEAF = 64


def usable_vector(vector: Column) -> Column:
    """Not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def chi_square_quantile(p: float, degrees: int) -> float:
    """Where the chi-square distribution with an even number of degrees reaches p."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


class ProjectedTree:
    """A kd-tree's leaves over the projections of one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int = 8, seed: int = 5):
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], dimensions))
        points, leaves, todo = vectors @ self.directions, [], [np.arange(len(ids))]
        while todo:
            part = todo.pop()
            if len(part) <= _LEAF:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            todo += [part[:len(part) // 2], part[len(part) // 2:]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.append(0, np.cumsum([len(x) for x in leaves]))
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, own: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found; `limit` is the chi-square quantile to stop at."""
        point = query @ self.directions
        gaps = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        order, slack = np.argsort(gaps), 1e-9 * (1 + (point ** 2).sum())
        ids, scores, at, step = self.ids[:0], np.zeros(0), 0, 4
        while at < len(order):
            if len(ids) == k and gaps[order[at]] > limit * scores[-1] ** 2 + slack:
                break
            rows = np.concatenate([np.arange(self.ends[i], self.ends[i + 1]) for i in order[at:at + step]])
            rows = rows[self.ids[rows] != own]
            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1)))
            best = np.lexsort((ids, scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, 2 * step
        return ids, scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", certainty: float = 0.97, shard_rows: int = 20_000,
                       block_rows: int = 20_000) -> DataFrame:
    """Columns query_id, rank (from 1), id, score: for each query the k nearest found, by Euclidean distance.

    Ties go to the smaller id, and a vector is never its own neighbour (vectors with one id
    are the same vector). Rows whose id is null, or whose vector is null, zero, or has null
    or non-finite components, take no part; vectors of different lengths never meet. Other
    columns are ignored. Empty tables give an empty result.
    """
    def clean(df):
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
                         ).where(F.col("id").isNotNull() & usable_vector(F.col("vector")))

    spark = vectors.sparkSession
    limit = chi_square_quantile(certainty, 8)
    base, asked = clean(vectors), clean(queries)
    shards = max(1, math.ceil(base.count() / shard_rows), spark.sparkContext.defaultParallelism)
    base = checkpointed(base.repartition(shards, "id"))
    blocks = max(1, math.ceil(asked.count() / block_rows))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()  # about block_rows
        sent = spark.sparkContext.broadcast([(r.id, np.array(r.vector)) for r in rows])

        def search(batches, sent=sent):
            table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
            if table is None or not len(table):
                return
            ids, column = table["id"].to_numpy(), table["vector"].combine_chunks()
            lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
            first = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                tree = ProjectedTree(ids[rows], values[first[rows][:, None] + np.arange(length)])
                out = [(own, *tree.search(own, query, k, limit)) for own, query in sent.value if len(query) == length]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out]), pa.int64()),
                         pa.array(np.concatenate([i for _, i, _ in out]), pa.int64()),
                         pa.array(np.concatenate([s for _, _, s in out]), pa.float64())], ["query_id", "id", "score"])

        part = base.mapInArrow(search, "query_id bigint, id bigint, score double")
        found = part if found is None else found.union(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
