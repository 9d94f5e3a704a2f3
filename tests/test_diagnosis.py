"""Stack traces by place, and shifts of outcomes, against plain Python."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from topicflow.plans import diagnosis, reports
from topicflow.sources.topic import read_topic_dump


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_groups_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    n_spark, n_duck, missing, extra = compare(diagnosis.error_groups(spark, data_dir), data_dir, diagnosis.ERROR_GROUPS_SQL)
    assert n_duck > 0 and not missing and not extra, (n_spark, n_duck, list(missing)[:3], list(extra)[:3])


def test_error_groups_of_odd_traces(spark):
    # Messages made up for the test.
    messages = [
        "\U0001f600 AError: BException: x cid:7\n\t at a.b(c:1)\nCException:\n at d(", "BException: cid:7\n at a.b(c:2)",
        "at top(1)", "look at this (no frame)", "no\n at bracket", None, "CError:\r\n  at (", "cid:0 BException:\n at a.b(",
    ]
    rows = [("t", 0, i, None, 0, None, json.dumps({"message": m})) for i, m in enumerate(messages)]
    records = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, timestamp timestamp, "
                                    "timestamp_type int, key string, value string")
    got = {(r.exception, r.frame): (r.records, r.clients) for r in diagnosis.errors_by_place(records).collect()}
    assert got == {("BException", "a.b"): (3, 1), (None, "top"): (1, 0), ("CError", ""): (1, 0)}


def _score(n, x, hours):
    return sum(k * math.log(k / n) for k in (x, n - x) if k) - math.log(hours)


def _best(n, x):
    """The best total score, by trying every last segment."""
    best = [0.0]
    for end in range(1, len(n) + 1):
        best.append(max(best[s] + _score(sum(n[s:end]), sum(x[s:end]), len(n)) for s in range(end)))
    return best[-1]


def test_segments_have_the_best_score():
    draw = random.Random(5)
    for hours in [1, 2, 3, 40, 41, 42, 43]:
        n = [draw.randint(1, 30) for _ in range(hours)]
        x = [sum(draw.random() < (0.1 if h < hours / 2 else 0.6) for _ in range(k)) for h, k in enumerate(n)]
        found = diagnosis.best_segments(np.array(n), np.array(x))
        assert [s for s, _ in found] == [0, *[e for _, e in found[:-1]]] and found[-1][1] == hours
        assert math.isclose(sum(_score(sum(n[s:e]), sum(x[s:e]), hours) for s, e in found), _best(n, x), abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcome_changes_cover_every_decoded_record(spark, data_root, folder):
    rows = diagnosis.outcome_changes(spark, f"{data_root}/{folder}").collect()
    hourly = reports.hourly_log_outcomes(spark, f"{data_root}/{folder}").agg(
        *[F.sum(c).alias(c) for c in ("records", "bad", "blank", "no_client")]).first()
    for outcome in ("blank", "no_client"):
        mine = [r for r in rows if r.outcome == outcome]
        assert sum(r.records for r in mine) == hourly.records - hourly.bad
        assert round(sum(r.records * r.share for r in mine)) == hourly[outcome]
    assert len({(r.namespace, r.outcome, r.start_hour) for r in rows}) == len(rows)


def test_no_records_give_no_rows(spark, data_root):
    none = read_topic_dump(spark, f"{data_root}/odd/log_records.parquet").limit(0)
    assert diagnosis.errors_by_place(none).isEmpty() and diagnosis.outcome_shifts(none).isEmpty()
