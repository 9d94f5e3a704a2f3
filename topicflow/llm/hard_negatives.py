"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

A score is an inner product. If the scores of one anchor are known, those of an anchor nearby can
differ by the distance between the two times the length of the other vector at most. So anchors
are joined by a minimum spanning tree. A task walks it from anchor to anchor and keeps bounds of
all scores; only rows whose bounds reach into the wanted window are scored again.

Rows are dealt to shards. Anchors come to every shard in blocks of similar ones, so a task holds
one shard and one block at a time. Tasks return the best of their shard, which Spark merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from topicflow.llm.texts import stored

_BLOCK = 1000
_LARGEST = 2.0 ** 62


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimum spanning tree from the first point: an order to visit all, parents, and distances to them.

    Parents come before their children, and of each point's branches the largest comes last, so that a walk has
    to remember few points at a time.
    """
    n = len(points)
    parent, nearest, near = np.full(n, -1), np.full(n, np.inf), np.zeros(n, np.int64)
    todo, found, at = np.ones(n, bool), [0], 0
    todo[0] = False
    for _ in range(n - 1):
        far = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = todo & (far < nearest)
        nearest[closer], near[closer] = far[closer], at
        at = int(np.where(todo, nearest, np.inf).argmin())
        if not todo[at]:  # what is left is infinitely far
            at = int(np.flatnonzero(todo)[0])
        parent[at], todo[at] = near[at], False
        found.append(at)
    weight, branches = np.ones(n, np.int64), [[] for _ in range(n)]
    for i in reversed(found[1:]):
        weight[parent[i]] += weight[i]
        branches[parent[i]].append(i)
    order, stack = [], [0]
    while stack:
        order.append(i := stack.pop())
        stack += sorted(branches[i], key=lambda j: -weight[j])
    return order, parent, np.where(parent < 0, 0.0, nearest)


class Shard:
    """Rows of one shard as arrays. `visit` gives each anchor's score bounds, `score` exact scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.scored = 0

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products: all partial sums are whole numbers below the product of the lengths."""
        self.scored += len(rows)
        if len(rows) and self.norms[rows].max() * np.sqrt((anchor.astype(np.float64) ** 2).sum()) < 2.0 ** 52:
            return (self.vectors[rows].astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
        return (self.vectors[rows] * anchor).sum(axis=1)

    def visit(self, anchors: np.ndarray, window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor: its number, the rows that `window(number, low, high)` chose by their bounds, their exact scores."""
        order, parents, edges = spanning_tree(anchors.astype(np.float64))
        children = np.bincount(parents[parents >= 0], minlength=len(anchors))
        kept = {}
        for i in order:
            parent = parents[i]
            if parent < 0:
                low, high = np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf)
            else:
                low, high = kept[parent]
                slack = edges[i] * self.norms * (1 + 1e-9) + 1e-9 * (np.abs(low) + np.abs(high)) + 1e-3
                low, high = low - slack, high + slack
                children[parent] -= 1
                if not children[parent]:
                    del kept[parent]
            rows = np.arange(len(self.ids)) if parent < 0 else np.flatnonzero(window(i, low, high))
            scores = self.score(rows, anchors[i])
            low[rows] = high[rows] = scores
            if children[i]:
                kept[i] = low, high
            chosen = window(i, low, high)[rows]
            yield i, rows[chosen], scores[chosen]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by the smaller id."""
    if len(ids) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        few = np.flatnonzero(scores >= least)
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def find_positives(shard: Shard, anchors: dict[str, np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its number, and ids and scores of the k best other rows of its label in a shard."""
    def window(i, low, high):
        fit = (shard.labels == anchors["label"][i]) & (shard.ids != anchors["id"][i])
        own = low[fit]
        # At least k rows score no less than the k-th highest lower bound.
        return fit & (high >= (np.partition(own, len(own) - k)[len(own) - k] if len(own) > k else -np.inf))

    for i, rows, scores in shard.visit(anchors["vector"], window):
        best = _best(shard.ids[rows], scores, k)
        yield i, shard.ids[rows][best], scores[best]


def find_negatives(shard: Shard, anchors: dict[str, np.ndarray], k: int, low_percent: int, high_percent: int
                   ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its positive scores: ids and scores of the k best rows of other labels in the window."""
    positives = anchors["scores"]
    edges = [[(-(-low_percent * int(p) // 100), high_percent * int(p) // 100) for p in own] for own in positives]

    def window(i, low, high):
        fit = np.zeros(len(low), bool)
        least, most = min((a for a, b in edges[i] if a <= b), default=1), max((b for a, b in edges[i] if a <= b), default=0)
        if least <= most:
            fit = (shard.labels != anchors["label"][i]) & (high >= least) & (low <= most)
        return fit

    for i, rows, scores in shard.visit(anchors["vector"], window):
        ids = shard.ids[rows]
        for place, (least, most) in enumerate(edges[i]):
            fit = np.flatnonzero((scores >= least) & (scores <= most))
            best = fit[_best(ids[fit], scores[fit], k)]
            yield i, place, ids[best], scores[best]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and where each row's start."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int64)


def _in_shards(rows: DataFrame, anchors: DataFrame, shards: int, work, schema: str) -> DataFrame:
    """Run `work(shard, anchors)` on every shard with every block of anchors."""
    def run(batches):
        number, held, shard, waiting = None, [], None, []

        def search():
            part = {"id": np.concatenate([x[0] for x in waiting]), "label": np.concatenate([x[1] for x in waiting]),
                    "vector": np.concatenate([x[2] for x in waiting]), "scores": [s for x in waiting for s in x[3]]}
            waiting.clear()
            yield from work(shard, part)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            numbers, kinds = table["shard"].to_numpy(), table["kind"].to_numpy()
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if a == b:
                    continue
                if numbers[a] != number:
                    if waiting:
                        yield from search()
                    number, held, shard = numbers[a], [], None
                part = table.slice(a, b - a)
                values, _ = _lists(part["vector"])
                vectors = values.reshape(b - a, -1).astype(np.int64)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                if kinds[a] == 0:
                    held.append((ids, labels, vectors))
                    continue
                if shard is None and held:
                    shard, held = Shard(*map(np.concatenate, zip(*held))), []
                if shard is None:
                    continue
                scores, ends = _lists(part["scores"])
                scores = [scores[x:y] for x, y in zip(ends[:-1], ends[1:])]
                for x in range(0, b - a, _BLOCK):
                    y = min(x + _BLOCK, b - a)
                    waiting.append((ids[x:y], labels[x:y], vectors[x:y], scores[x:y]))
                    if sum(len(w[0]) for w in waiting) >= _BLOCK:
                        yield from search()
        if waiting:
            yield from search()

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("place"),
                        "id", "label", "vector", F.array().cast("array<bigint>").alias("scores"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), F.lit(1).alias("kind"), "place",
                           "id", "label", "vector", "scores")
    return dealt.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "kind", "place").mapInArrow(run, schema)


def _similar_order(vector: Column, dimensions: int, seed: int = 3) -> Column:
    """A number that similar vectors tend to share: on which side of some random planes they lie."""
    planes = np.random.default_rng(seed).standard_normal((12, dimensions))
    place = F.lit(0).cast("bigint")
    for bit, plane in enumerate(planes):
        weights = F.array(*[F.lit(float(x)) for x in plane])
        side = F.aggregate(F.zip_with(vector, weights, lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x) > 0
        place = place + F.when(side, F.lit(1 << bit)).otherwise(F.lit(0))
    return place


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        high_percent: int = 100, id_col: str = "id", label_col: str = "label", vector_col: str = "vector",
                        shard_rows: int = 100_000) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Ids and labels are whole numbers, vectors are arrays of them. An anchor's positives are the best of the other rows
    with its label. For each, the result has the best rows of other labels that score between `low_percent` and
    `high_percent` of what the positive scores. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component take no part, nor do those whose vector is longer than 2^31, as scores
    could pass 64 bits. Vectors of different lengths never meet. Rows that share an id count once: the one with the smallest
    label, then vector. Other columns are ignored. Empty tables give an empty result.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    clean = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                        F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    clean = clean.where("id is not null and label is not null and vector is not null and size(vector) > 0")
    clean = clean.where(~F.exists("vector", lambda x: x.isNull())).where(length < _LARGEST)
    clean = stored(clean.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    found = None
    for dimensions, n in clean.groupBy(F.size("vector")).count().collect():  # one row for each length of vectors
        part = _mine(clean.where(F.size("vector") == dimensions), dimensions, max(1, math.ceil(n / shard_rows)),
                     positives, negatives, low_percent, high_percent)
        found = part if found is None else found.union(part)
    return found if found is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")


def _mine(rows: DataFrame, dimensions: int, shards: int, positives: int, negatives: int, low_percent: int, high_percent: int) -> DataFrame:
    shards = max(shards, rows.sparkSession.sparkContext.defaultParallelism)
    anchors = rows.where("anchor").withColumn("place", _similar_order(F.col("vector"), dimensions))

    def best_positives(shard, part):
        for i, ids, scores in find_positives(shard, part, positives):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part["id"][i])), pa.array(ids), pa.array(scores)], ["anchor_id", "id", "score"])

    def best_negatives(shard, part):
        for i, place, ids, scores in find_negatives(shard, part, negatives, low_percent, high_percent):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part["id"][i])), pa.array(np.full(len(ids), place, np.int32)), pa.array(ids), pa.array(scores)],
                ["anchor_id", "place", "id", "score"])

    near = _in_shards(rows, anchors.withColumn("scores", F.array().cast("array<bigint>")), shards, best_positives,
                      "anchor_id bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives)
    # At most `positives` rows an anchor; equal places in the list and in `place`.
    near = stored(near)
    lists = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("found"))
    asked = anchors.join(lists, anchors.id == lists.anchor_id).withColumn("scores", F.col("found.score"))
    hard = _in_shards(rows, asked, shards, best_negatives, "anchor_id bigint, place int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    named = near.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
