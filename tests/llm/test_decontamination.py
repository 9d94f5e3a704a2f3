"""Longest matches of document words with benchmark items, among them words repeated very often."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import decontamination


def _length(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def test_longest_matches_at_every_place():
    draw = random.Random(3)
    for words in [1, 2, 3, 6] * 25:
        text = [draw.choice([*range(1, words + 1), -9]) for _ in range(draw.randint(1, 40))]
        text = [-i - 1 if w < 0 else w for i, w in enumerate(text)]  # each of these numbers occurs once
        item = [draw.randint(1, words) for _ in range(draw.randint(1, 30))]
        length, start = decontamination.longest_matches(np.array(text), np.array(item))
        for i, (n, at) in enumerate(zip(length, start)):
            assert n == max(_length(text[i:], item[j:]) for j in range(len(item)))
            assert text[i:i + n] == item[at:at + n]


def test_repeated_words_are_not_paired():
    item, text = "0 " * 2000, "a b " + "0 " * 40_000 + "c"
    index = decontamination.BenchmarkIndex([("zeros", item)])
    words = next(decontamination.text_slices(decontamination.pa.array([text])))
    found = decontamination.find_words(words[1], words[2], decontamination.ALPHANUMERIC)
    tracemalloc.start()
    hits = index.search(found.hash, found.row)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6 and len(hits) <= 40_000
    assert hits[0].tolist()[2] == 2 and (hits[:, 2] + hits[:, 4]).max() == 40_002 and hits[:, 4].max() == 2000


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_matches_are_whole_passages(spark, block_bytes):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, "x " + " ".join(words[20:50]) + " y", "clash"), (2, None, None)], "doc_id long, text string, _more string")
    items = spark.createDataFrame([("a", " ".join(words[:35])), ("b", " ".join(words[30:]))], "item_id string, text string")
    found = decontamination.find_benchmark_passages(docs, items, block_bytes=block_bytes)
    rows = {r.doc_id: (r._more, sorted(tuple(m) for m in r.benchmark.matches)) for r in found.withColumn("text", F.lit("")).collect()}
    assert rows == {1: ("clash", [("a", 1, 20, 15), ("b", 11, 0, 20)]), 2: (None, [])}
