"""Hard negatives against scores of all pairs, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import hard_negatives


def all_pairs(rows, k=5, low=80, high=100):
    out = set()
    for own, label, vector, anchor in rows:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v, _ in rows if i != own and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:k]
            out |= {(own, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)}
    return out


def made_up_vectors(n=900, dimensions=8, scale=40):
    r = np.random.default_rng(7)
    centres = r.normal(0, 3 * scale, (12, dimensions))
    vectors = np.floor(centres[r.integers(0, 12, n)] + r.normal(0, scale, (n, dimensions))).astype(int)
    vectors[50:80] = vectors[0]
    vectors[80] = 0
    return [(i, int(r.integers(0, 4)), v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]


SCHEMA = "id bigint, label int, vector array<bigint>, anchor boolean"


@pytest.mark.parametrize("block", [1000, 7])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "_BLOCK", block)
    rows = made_up_vectors() + [(2000 + i, i % 2, [i, 3], True) for i in range(9)] + [(3000, 1, [5], True)]
    odd = [(5000, None, [1] * 8, True), (5001, 1, None, True), (5002, 1, [None] * 8, True), (None, 1, [1] * 8, True), (5003, 1, [], True),
           (5004, 1, [2**40] * 8, True), rows[3], rows[10], (10, 9, [1] * 8, True)]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("clash")).withColumn("place", F.lit(1))
    got = hard_negatives.mine_hard_negatives(df, F.col("anchor")).collect()
    want = all_pairs(rows)
    assert len(want) > 500
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("anchor")).collect() == []


def test_bounds_spare_most_scores():
    rows = made_up_vectors(4000, scale=10)
    ids, labels, vectors, anchor = map(np.array, zip(*rows))
    shard = hard_negatives.Shard(ids, labels, vectors)
    part = {"id": ids[anchor], "label": labels[anchor], "vector": vectors[anchor]}
    found = list(hard_negatives.find_positives(shard, part, 5))
    assert len(found) == 400
    assert shard.scored < 0.3 * 400 * 4000


def test_large_scores_are_exact():
    vectors = np.array([[2**30 - 1, 3], [2**30 - 3, 7], [-2**30 + 5, 1]])
    shard = hard_negatives.Shard(np.arange(3), np.zeros(3, int), vectors)
    want = [sum(int(a) * int(b) for a, b in zip(v, vectors[0])) for v in vectors]
    assert shard.score(np.arange(3), vectors[0]).tolist() == want
