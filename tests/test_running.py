"""Values of earlier rows, missing offsets and commit delays across block borders, on rows made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from topicflow.operators.running import with_earlier_max
from topicflow.plans import offsets

TIME = dt.datetime(2026, 11, 2)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_earlier_max_matches_a_plain_search(spark, block):
    r = random.Random(block)
    rows = [(r.choice(["a", "b", None]), r.randrange(60), r.choice([None, r.randrange(99)]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, at bigint, v int, id int").repartition(4)
    got = {x.id: x.most for x in with_earlier_max(df, ["k"], "at", F.col("v"), "most", block).collect()}
    want = {i: max((v for k2, at2, v, _ in rows if k2 == k and at2 < at and v is not None), default=None) for k, at, _, i in rows}
    assert got == want


@pytest.mark.parametrize("block", [2, 7, 1000])
def test_gaps_and_delays_do_not_depend_on_blocks(spark, block):
    kept = [0, 1, 2, 5, 6, 20, 21, 23]
    rows = [("t", 0, i, TIME + dt.timedelta(seconds=i)) for i in kept + [5, 20]] + [("t", 1, 7, TIME)]
    positions = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    gaps = sorted((r.partition, r.first_missing, r.last_missing) for r in offsets.missing_offsets(positions, block).collect())
    assert gaps == [(0, 3, 4), (0, 7, 19), (0, 22, 22)]

    commits = [("g", "t", 0, c, TIME) for c in (0, 1, 5, 19, 20, 24, 25, 24)] + [("g", "t", 1, 7, TIME), ("g", "t", 2, 1, TIME)]
    asked = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp")
    got = {(r.partition, r.committed_offset): (r.last_offset, r.delay_us) for r in offsets.delay_of_commits(positions, asked, block).collect()}
    assert got == {(0, 0): (None, None), (0, 1): (0, 0), (0, 5): (2, -2_000_000), (0, 19): (6, -6_000_000), (0, 20): (6, -6_000_000),
                   (0, 24): (23, -23_000_000), (0, 25): (None, None), (1, 7): (None, None), (2, 1): (None, None)}
