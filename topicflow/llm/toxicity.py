"""Toxic passages as maximal-scoring segments of word log-odds.

- Words are counted in toxic and clean training documents. Their log-odds have a Dirichlet
  prior from the counts of both, so that rare words stay near zero.
- A linear-time scan finds every maximal-scoring segment of a text. Only words with a
  positive score can start or end one, so the scan looks at these alone.
- Under the clean documents' word frequencies, the best segment of n words exceeds a score s
  with an expected count K n exp(-lambda s). That extreme-value law turns segment scores
  into evidence which is comparable for short and long texts. A document's evidence is the
  sum over its significant segments, mapped to a probability by logistic regression.

Words are hashed into a fixed number of buckets, so the broadcast model has a fixed size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.logistic import fit_logistic, sigmoid
from topicflow.llm.samples import sample_by_label
from topicflow.llm.texts import ALPHANUMERIC, checkpointed, find_words, map_batches, text_slices

BUCKETS = 1 << 20


class ToxicityModel(NamedTuple):
    """Word scores by bucket, the extreme-value parameters and the final logistic curve."""

    scores: np.ndarray
    decay: float
    scale: float
    intercept: float
    slope: float


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def maximal_segments(at: list[int], before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, end, score), in linear time.

    The arguments describe the words with positive scores: their positions and the running
    sum of all scores before and after each.
    """
    # Each entry also knows the nearest one before it whose sum starts lower, so no search passes an entry twice.
    stack: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(at, before, after):
        start, end, lower = i, i + 1, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower][2] >= low:
                lower = stack[lower][4]
            if lower < 0 or stack[lower][3] >= high:
                break
            start, low = stack[lower][0], stack[lower][2]
            del stack[lower:]
            lower -= 1
        stack.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def toxic_segments(column: pa.Array, model: ToxicityModel):
    """Yield (row, words in the text, [(first word, end, evidence)]) for every text."""
    for first, data, bounds in text_slices(column):
        words = find_words(data, bounds, ALPHANUMERIC)
        n = np.bincount(words.row, minlength=len(bounds) - 1)
        scores = model.scores[_buckets(words.hash)].astype(np.float64)
        sums = np.append(0.0, np.cumsum(scores))
        positive = np.flatnonzero(scores > 0)
        cuts = np.searchsorted(positive, np.append(0, np.cumsum(n)))
        starts = np.cumsum(n) - n
        for row in range(len(n)):
            found = []
            if cuts[row] < cuts[row + 1]:
                at = positive[cuts[row]:cuts[row + 1]]
                base = np.log(model.scale * n[row])
                for start, end, score in maximal_segments(at.tolist(), sums[at].tolist(), sums[at + 1].tolist()):
                    evidence = model.decay * score - base
                    if evidence > 0:
                        found.append((start - starts[row], end - starts[row], evidence))
            yield first + row, int(n[row]), found


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive solution x of: mean of exp(x * score) = 1. Scores are negative on average."""
    low, high = 0.0, 1.0
    value = lambda x: float((weights * np.exp(np.minimum(x * scores, 700))).sum() / weights.sum())
    while value(high) < 1 and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return high


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_label: int = 8_000, prior: float = 0.05, cost: float = 1.0) -> ToxicityModel:
    """Fit on about `per_label` labelled documents of each kind.

    `prior` is the prior's weight as a share of all counted words, and `cost` is taken from every word's score,
    so that scores are negative on average. Rows without an id or a label are not used.
    """
    spark = docs.sparkSession
    known = labels.groupBy(id_col).agg(F.max(label_col).alias("label")).where("label is not null")
    chosen = sample_by_label(known, id_col, "label", per_label)
    sample = checkpointed(docs.select(F.col(id_col), F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
                          .select("text", "label"))

    def count(batch):
        labels = batch.column("label").to_numpy()
        for first, data, bounds in text_slices(batch.column("text")):
            words = find_words(data, bounds, ALPHANUMERIC)
            at, which = np.unique(_buckets(words.hash), return_inverse=True)
            toxic = np.bincount(which, labels[first + words.row] > 0, len(at)).astype(np.int64)
            yield {"bucket": at, "toxic": toxic, "clean": np.bincount(which, minlength=len(at)) - toxic}

    sums = map_batches(sample, count,
                       "bucket bigint, toxic bigint, clean bigint").groupBy("bucket").agg(F.sum("toxic"), F.sum("clean"))
    table = sums.toArrow()  # at most one row per bucket
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[table[0].to_numpy()], clean[table[0].to_numpy()] = table[1].to_numpy(), table[2].to_numpy()
    # Each class gets `prior` times its own size as pseudo-counts, dealt by the frequencies in both together.
    share = (toxic + clean + 1e-3) / (toxic + clean + 1e-3).sum()

    def log_odds(n):
        n = n + prior * max(n.sum(), 1.0) * share
        return np.log(n / (n.sum() - n)), 1 / n

    (of_toxic, spread_toxic), (of_clean, spread_clean) = log_odds(toxic), log_odds(clean)
    odds, spread = of_toxic - of_clean, np.sqrt(spread_toxic + spread_clean)
    # Only what exceeds the standard error counts, so rare words stay near zero.
    scores = (np.sign(odds) * np.maximum(0, np.abs(odds) - spread) - cost).astype(np.float32)
    decay = _decay(scores.astype(np.float64), clean + 1e-9) if (scores > 0).any() else 1.0
    model = ToxicityModel(scores, decay, 1.0, 0.0, 1.0)

    sent = spark.sparkContext.broadcast(model)

    def measure(batch):
        rows = [(n, sum(e for _, _, e in s), max([e for _, _, e in s], default=0.0))
                for _, n, s in toxic_segments(batch.column("text"), sent.value)]
        n, total, best = np.array(rows, np.float64).reshape(-1, 3).T
        yield {"label": batch.column("label").cast(pa.int32()), "n": n.copy(), "total": total.copy(), "best": best.copy()}

    rows = map_batches(sample, measure,
                       "label int, n double, total double, best double").toPandas()  # as many rows as the sample has
    if rows.label.nunique() < 2:
        return model._replace(intercept=-5.0 if not (rows.label > 0).any() else 0.0)
    # K n exp(-lambda * best) has a mean of 1 over clean documents under the extreme-value law.
    calm = rows[rows.label == 0]
    scale = float(np.clip(1 / max(np.exp(-calm.best).mean(), 1e-9), 1e-6, 1e6))
    total = np.maximum(0, rows.total - np.log(scale) * (rows.total > 0))
    x = np.column_stack([np.ones(len(rows)), np.log1p(total)])
    weights = fit_logistic(x, (rows.label > 0).to_numpy(float))
    return model._replace(scale=scale, intercept=float(weights[0]), slope=float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with a struct column: score from 0 to 1, and the toxic passages (first word, end, evidence).

    Null and empty texts have no passages and get the score of a text without evidence. A
    column called `name` is replaced; all others pass through.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, evidence: double>>>")
    def score(texts: pa.Array) -> pa.Array:
        known, spans, ends, totals = sent.value, [], [0], []
        for _, _, found in toxic_segments(texts, known):
            spans += found
            ends.append(len(spans))
            totals.append(sum(e for _, _, e in found))
        start, end, evidence = np.array(spans, np.float64).reshape(-1, 3).T
        passages = pa.StructArray.from_arrays(
            [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(evidence.copy())],
            ["start", "end", "evidence"])
        scores = sigmoid(known.intercept + known.slope * np.log1p(np.array(totals, np.float64)))
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), passages)], ["score", "passages"])

    return docs.withColumn(name, score(F.col(text_col)))
