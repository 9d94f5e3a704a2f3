"""Answers from stored summaries against exact ones in plain Python, over whole tables."""

import bisect
import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from topicflow.plans import logs, summaries

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    times = {tuple(r[:3]): r[3] for r in spark.read.parquet(f"{folder}/log_records.parquet").select(
        "topic", "partition", "offset", "timestamp").collect()}
    return folder, times


def test_rolling_clients(spark, case):
    folder, times = case
    days = defaultdict(set)
    for r in logs.valid_cid_logs(spark, folder).collect():
        days[times[r.topic, r.partition, r.offset].date()].add(r.cid)
    want = {d: len(set().union(*(days.get(d - dt.timedelta(days=i), set()) for i in range(7)))) for d in days}
    got = summaries.rolling_clients(spark, folder).collect()
    assert {r.day: r.exact_clients for r in got} == want and len(got) == len(want)
    assert all(abs(r.clients - r.exact_clients) <= 0.03 * r.exact_clients for r in got)


def test_clients_of_days_far_apart(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), c) for n, c in [(0, "a"), (0, "b"), (3, "a"), (6, "c"), (7, "d"), (20, "a"), (26, "a"), (27, "b")]]
    daily = spark.createDataFrame(rows, "day date, cid string")
    got = {r.day: r.exact_clients for r in summaries.count_clients(daily).collect()}
    assert got == {day(0): 2, day(3): 2, day(6): 3, day(7): 3, day(20): 1, day(26): 1, day(27): 2}
    estimated = {r.day: round(r.clients) for r in summaries.estimate_clients(summaries.client_summaries(daily)).collect()}
    assert estimated == got


def test_duration_quantiles(spark, case):
    folder, times = case
    kinds = {(r.topic, r.partition, r.offset): r.log_type for r in logs.decode_log_records(spark, folder).collect()}
    known = defaultdict(list)
    for r in logs.message_kv_pairs(spark, folder).where("key = 'took'").collect():
        if re.fullmatch("[0-9]{1,9}ms", r.value):
            at = (r.topic, r.partition, r.offset)
            known[kinds[at], times[at].replace(minute=0, second=0, microsecond=0)].append(int(r.value[:-2]))
    got = summaries.duration_quantiles(spark, folder).collect()
    assert len(got) == len(known) > 100
    for r in got:
        covered = sorted(x for i in range(24) for x in known.get((r.log_type, r.hour - i * HOUR), []))
        assert known[r.log_type, r.hour] and r.durations == len(covered) and r.p50 <= r.p99
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            assert value in covered
            assert bisect.bisect_left(covered, value) <= (q + 0.005) * len(covered)
            assert bisect.bisect_right(covered, value) >= (q - 0.005) * len(covered)


@pytest.mark.parametrize("buckets", [1 << 18, 50])
def test_frequent_fields(spark, case, buckets):
    folder, _ = case
    count = Counter((r.key, r.value) for r in logs.message_kv_pairs(spark, folder).collect())
    want = sorted(((-n, *field) for field, n in count.items()))[:100]
    got = summaries.most_frequent_fields(summaries._records(spark, folder), buckets=buckets).collect()
    assert [(-r.records, r.key, r.value) for r in got] == want


def test_fewer_fields_than_asked_for(spark):
    from topicflow.schemas import ENVELOPE

    rows = [("t", 0, i, None, 0, None, '{"message": "a:1 b:%d"}' % (i % 2)) for i in (0, 1, 2, 2)]
    got = summaries.most_frequent_fields(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert [tuple(r) for r in got] == [("a", "1", 3), ("b", "0", 2), ("b", "1", 1)]


def test_copies_and_overruled_fields_do_not_count(spark):
    from topicflow.schemas import ENVELOPE

    # Made up: every third record comes three times, and the first of two equal keys is overruled.
    rows = [("t", i % 2, i, None, 0, None, '{"message": "a:1 a:\'%d\' b:x%d"}' % (2 + i % 2, i)) for i in range(300)]
    rows += [r for r in rows if r[2] % 3 == 0] * 2
    got = summaries.most_frequent_fields(spark.createDataFrame(rows, ENVELOPE).repartition(5), top=3).collect()
    assert [tuple(r) for r in got] == [("a", "2", 150), ("a", "3", 150), ("b", "x0", 1)]
