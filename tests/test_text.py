"""Client-id extraction, tokens, key:value pairs and the blank rule on small rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model
from topicflow.functions import text

CID_CASES = [
    ("a cid:'42' b", "42"),
    ("cid:1 cid:2", "2"),
    ("cid:1 cid:", ""),
    ("cid:a:b", "a:b"),
    ("cid: 42", ""),
    ("xcid:9", "0"),
    ("CID:9", "0"),
    ("cid:7 cid", "7"),
    ("cid:'a b'", "a"),
    ("cid:0", "0"),
    ("cid:'null'", "null"),
    ("cid:NULL", "NULL"),
    ("cid:00", "00"),
    ("cid:'42',", "42,"),
    ('cid:"5"', '"5"'),
    ("a\tcid:5\nb", "5"),
    ("a　cid:5", "0"),
    ("cid:　", "　"),
    ("cid: ", " "),
    ("x:cid:3", "0"),
    ("cid:1\x0bcid:9", "9"),
]


def test_cid_cases(spark):
    df = spark.createDataFrame([(m,) for m, _ in CID_CASES], "m string")
    got = [r[0] for r in df.select(text.extract_cid("m")).collect()]
    assert got == [c for _, c in CID_CASES]


def test_valid_id(spark):
    ids = ["42", "", "0", "null", "NULL", "00", "　", " ", "null,", None]
    want = [True, False, False, False, True, True, False, True, True, False]
    df = spark.createDataFrame([(i,) for i in ids], "c string")
    assert [r[0] for r in df.select(F.coalesce(text.is_valid_id("c"), F.lit(False))).collect()] == want


def test_blank_rule(spark):
    cases = [None, "", " ", "\t\n", "　", "\u001c", "\u000b", " ", " ", " ", "a", " a "]
    df = spark.createDataFrame([(c,) for c in cases], "m string")
    got = [r[0] for r in df.select(text.is_blank("m")).collect()]
    assert got == [model.is_blank(c) for c in cases]


ALPHABET = st.sampled_from(list("ab:'\" \t\n\x0b\x0c\r　 cidCID,0"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=12))
def test_text_rules_match_model(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, m string")
    rows = df.select(
        "i",
        text.extract_cid("m").alias("cid"),
        text.field_lookup("m", "a", "none").alias("a"),
        text.nonempty_tokens("m").alias("toks"),
        text.first_per_key(text.kv_pairs("m")).alias("kv"),
    ).orderBy("i").collect()
    for m, r in zip(messages, rows):
        assert r.cid == model.lookup(m, "cid", "0")
        assert r.a == model.lookup(m, "a", "none")
        assert r.toks == [t for t in model.tokens(m) if t]
        assert {p.key: p.value for p in r.kv} == model.kv_pairs(m)
        assert len(r.kv) == len(model.kv_pairs(m))


def test_field_lookup_key_and_default(spark):
    msgs = ["GET status:200 status:'404'", "status:", "x status2:1", "STATUS:5", None, "a:b:c"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r[0] for r in df.select(text.field_lookup("m", "status", "none")).collect()]
    assert got == ["404", "", "none", "none", "none", "none"]
    # A key can never hold a colon, so such a lookup always gives the default.
    assert df.select(text.field_lookup("m", "a:b", "none")).distinct().collect()[0][0] == "none"
    assert [r[0] for r in df.select(text.field_lookup("m", "a", "-")).collect()][-1] == "b:c"
