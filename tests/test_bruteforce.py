"""Queries without DuckDB SQL, checked against plain-Python versions over whole tables."""

import hashlib
import json
import re
from collections import Counter

import pytest

from tests import model
from topicflow.plans import logs

LOG_FIELDS = ["hostname", "namespace", "log_type", "message", "@timestamp"]
INT_TEXT = re.compile(r"^[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*$")


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _object(value):
    """The payload as a dict, or None when it is not exactly one JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _strict_int(v):
    if v is None:
        return None, True
    if isinstance(v, bool) or isinstance(v, float) or isinstance(v, (dict, list)):
        return None, False
    text = str(v)
    m = INT_TEXT.match(text)
    if not m:
        return None, False
    n = int(m.group(1))
    return (n, True) if -(2**31) <= n < 2**31 else (None, False)


def _distinct(spark, data_dir, table):
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet").select("topic", "partition", "offset", "value").collect()
    return {(r.topic, r.partition, r.offset): r.value for r in rows}


def _draw(topic, partition, offset, seed=42):
    return int(hashlib.md5(f"{seed}:{topic}:{partition}:{offset}".encode()).hexdigest()[:8], 16) % 100


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    decoded = {}
    for pos, value in _distinct(spark, data_dir, "log_records").items():
        obj = _object(value)
        decoded[pos] = (value, None if obj is None else {f: _as_text(obj.get(f)) for f in LOG_FIELDS})
    return data_dir, decoded


def test_decode_logs(spark, log_case):
    data_dir, decoded = log_case
    got = {(r.topic, r.partition, r.offset): r for r in logs.decode_log_records(spark, data_dir).collect()}
    assert set(got) == set(decoded)
    for pos, (_, obj) in decoded.items():
        r = got[pos]
        assert r.bad is (obj is None), pos
        if obj is not None:
            assert (r.hostname, r.namespace, r.log_type, r.message, r.at_timestamp) == tuple(
                obj[f] for f in LOG_FIELDS), pos


def test_quarantine_bad_logs(spark, log_case):
    data_dir, decoded = log_case
    got = Counter((r.topic, r.partition, r.offset, r.value) for r in logs.quarantine_bad_logs(spark, data_dir).collect())
    want = Counter((*pos, value) for pos, (value, obj) in decoded.items() if obj is None)
    assert got == want


def test_kv_pairs(spark, log_case):
    data_dir, decoded = log_case
    got = Counter(tuple(r) for r in logs.message_kv_pairs(spark, data_dir).collect())
    want = Counter()
    for pos, (_, obj) in decoded.items():
        if obj is not None and obj["message"] is not None:
            for k, v in model.kv_pairs(obj["message"]).items():
                want[(*pos, k, v)] += 1
    assert got == want


def test_index_documents(spark, log_case):
    data_dir, decoded = log_case
    got = {r.doc_id: json.loads(r.source) for r in logs.indexed_documents(spark, data_dir).collect()}
    want = {
        ":".join(map(str, pos)): {f: v for f, v in obj.items() if v is not None}
        for pos, (_, obj) in decoded.items() if obj is not None
    }
    assert got == want


def test_fan_out_messages(spark, log_case):
    data_dir, decoded = log_case
    got = {(r.source_topic, r.source_partition, r.source_offset): json.loads(r.value)
           for r in logs.fan_out_topic_messages(spark, data_dir).collect()}
    want = {}
    for pos, (_, obj) in decoded.items():
        if obj is None or model.is_blank(obj["message"]):
            continue
        cid = model.lookup(obj["message"], "cid", "0")
        num = _draw(*pos)
        if model.is_blank(cid) or cid in ("0", "null") or num <= 95:
            continue
        msg = {**{f: obj[f] for f in LOG_FIELDS}, "cid": cid, "num": num}
        want[pos] = {k: v for k, v in msg.items() if v is not None}
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def user_case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    decoded = {}
    for pos, value in _distinct(spark, data_dir, "user_records").items():
        obj = _object(value)
        if obj is None:
            decoded[pos] = (value, "payload", None)
            continue
        age, age_ok = _strict_int(obj.get("age"))
        gender, gender_ok = _strict_int(obj.get("gender"))
        reason = None if age_ok and gender_ok else ("age" if not age_ok else "gender")
        fields = (_as_text(obj.get("name")), age, gender, _as_text(obj.get("address")))
        decoded[pos] = (value, reason, None if reason else fields)
    return data_dir, decoded


def _within(count, n, p):
    return abs(count - p * n) <= 4 * (p * (1 - p) * n) ** 0.5


def test_unseeded_samples_are_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    population = logs.valid_cid_logs(spark, data_dir)
    n = population.count()
    sample = logs.sample_valid_logs(spark, data_dir).collect()
    assert _within(len(sample), n, 0.09)
    keys = {(r.topic, r.partition, r.offset): tuple(r) for r in population.collect()}
    assert len({(r.topic, r.partition, r.offset) for r in sample}) == len(sample)
    assert all(keys[(r.topic, r.partition, r.offset)] == tuple(r) for r in sample)

    fan = logs.logs_fan_out_unseeded(spark, data_dir).collect()
    assert _within(len(fan), n, 0.04)
    assert {r.num for r in fan} <= {96, 97, 98, 99}
    for v in (96, 97, 98, 99):
        assert _within(sum(1 for r in fan if r.num == v), n, 0.01)
