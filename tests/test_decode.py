"""Decoding log and user payloads, with bad-record policies."""

import pytest
from pyspark.sql import functions as F

from topicflow.operators.decode import decode_logs, decode_users


def _records(spark, values):
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value string")


# Payloads below are made up for the test, including the deliberately broken ones.
LOG_CASES = [
    (None, True, None),
    ("", True, None),
    ("  ", True, None),
    ("{bad", True, None),
    ('{"hostname": "a", "message": "x"', True, None),
    ('[{"hostname":"a"}]', True, None),
    ('"text"', True, None),
    ("12", True, None),
    ("null", True, None),
    ("{'hostname': 'a'}", True, None),
    ("{}", False, (None, None, None, None, None)),
    ('{"hostname": 12, "namespace": null, "log_type": "gc", "message": "m", "@timestamp": "t", "cid": "9"}',
     False, ("12", None, "gc", "m", "t")),
    ('{"message": "\\u00fc", "hostname": "ü", "HOSTNAME": "x"}', False, ("ü", None, None, "ü", None)),
]


def test_decode_logs_flags_bad_payloads(spark):
    got = decode_logs(_records(spark, [c[0] for c in LOG_CASES]), on_bad="flag").orderBy("offset").collect()
    for (value, bad, fields), r in zip(LOG_CASES, got):
        assert r.bad is bad, value
        if fields is not None:
            assert (r.hostname, r.namespace, r.log_type, r.message, r.at_timestamp) == fields
        else:
            assert r.hostname is None and r.message is None


def test_fail_policy_stops_the_job(spark):
    with pytest.raises(Exception, match="undecodable record: t:0:1"):
        decode_logs(_records(spark, ["{}", "{bad"])).collect()  # fail is the default
    with pytest.raises(Exception, match="undecodable record: t:0:0"):
        decode_users(_records(spark, ['{"age": "x"}'])).collect()
    assert decode_logs(_records(spark, ["{}"]), on_bad="fail").count() == 1


USER_CASES = [
    ('{"name":"a","age":"28"}', (("a", 28, None, None), None)),
    ('{"name":"a","age":28}', (("a", 28, None, None), None)),
    ('{"name":"O\'B","age":" 29 ","gender":"1","address":"x"}', (("O'B", 29, 1, "x"), None)),
    ('{"age":"-1","gender":0}', ((None, -1, 0, None), None)),
    ('{"age":null}', ((None, None, None, None), None)),
    ("{}", ((None, None, None, None), None)),
    ('{"age":"x"}', (None, "age")),
    ('{"age":28.9}', (None, "age")),
    ('{"age":"28.9"}', (None, "age")),
    ('{"age":3000000000}', (None, "age")),
    ('{"age":true}', (None, "age")),
    ('{"age":""}', (None, "age")),
    ('{"age":"28","gender":"f"}', (None, "gender")),
    ('{"age":"x","gender":"f"}', (None, "age")),
    ('{"gender":1.5}', (None, "gender")),
    ('{"gender":"1.0"}', (None, "gender")),
    ('{"age":"28\\u2028"}', (None, "age")),
    ('{"age":"28\\n"}', ((None, 28, None, None), None)),
    ("{bad", (None, "payload")),
    ("null", (None, "payload")),
    ('[{"name":"a"}]', (None, "payload")),
    ("", (None, "payload")),
    (None, (None, "payload")),
]


def test_decode_users(spark):
    got = decode_users(_records(spark, [c[0] for c in USER_CASES]), on_bad="flag").orderBy("offset").collect()
    for (value, (fields, reason)), r in zip(USER_CASES, got):
        assert r.reason == reason, value
        assert r.bad is (reason is not None)
        if fields is not None:
            assert (r.name, r.age, r.gender, r.address) == fields, value
        else:
            assert (r.name, r.age, r.gender, r.address) == (None, None, None, None)


def test_parser_runs_once_per_record(spark, capsys):
    df = decode_logs(_records(spark, ["{}"]), on_bad="drop").where(F.col("message").isNotNull())
    df.explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_a_payload_is_exactly_one_json_object(spark):
    # Payloads corrupted on purpose for the test.
    bad = ['{"hostname":"a"} trailing', '{"hostname":"a"}{"hostname":"b"}', '{"hostname":"a"}]', '{"hostname":NaN}',
           '{"hostname":"a"},{"hostname":"b"}', "", " ", "null", "[]", "1", '{"hostname":"a"', None, '{"_end":"1"}]', ',']
    good = ['{"hostname":"a"}', ' {"hostname":"a"}\n', '{"hostname":"a","x":[{"y":1}]}']
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(bad + good)],
                                 "topic string, partition int, offset long, value string")
    from topicflow.operators.decode import decode_logs

    got = {r.offset: (r.bad, r.hostname) for r in decode_logs(rows, on_bad="flag").collect()}
    assert got == {i: (True, None) if i < len(bad) else (False, "a") for i in range(len(bad + good))}
