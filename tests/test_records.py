"""Entities, labelled lines, JSON encoding and keyed draws."""

import hashlib

from pyspark.sql import functions as F

from topicflow.functions import keyed_draw
from topicflow.functions.records import encode_json
from topicflow.plans.entities import entities_through_view, labelled_lines

ENTITY_CASES = [
    ("a,b", "a", "b"),
    ("a,b,c", "a", "c"),
    ("a", "a", "a"),
    ("a,", "a", "a"),
    ("a,b,,", "a", "b"),
    (",b", "", "b"),
    (",", "", ""),
    (",,,", "", ""),
    ("", "", ""),
    (" ", " ", " "),
    (" x , y ", " x ", " y "),
    ("北,名字", "北", "名字"),
    ("a,\n", "a", "\n"),
    ("a,b\n,", "a", "b\n"),
]


def test_entities_through_view(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(ENTITY_CASES)], "line_id long, value string")
    got = entities_through_view(spark, lines, view="test_entities").collect()
    assert [(r.id, r.name) for r in got] == [(i, n) for _, i, n in ENTITY_CASES]
    assert spark.table("test_entities").count() == len(ENTITY_CASES)


def test_labelled_lines(spark):
    lines = spark.createDataFrame([(0, "a,b,c"), (1, "")], "line_id long, value string")
    got = [r.line for r in labelled_lines(entities_through_view(spark, lines, view="test_lines")).collect()]
    assert got == ["stream print==>> Entity(a,c)", "stream print==>> Entity(,)"]


def test_keyed_draw_matches_md5(spark):
    rows = [("app-logs", 3, 1200456), ("logs", 0, 0), ("logs", 1, 99999999999)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = [r[0] for r in df.select(keyed_draw(seed=42)).collect()]
    want = [int(hashlib.md5(f"42:{t}:{p}:{o}".encode()).hexdigest()[:8], 16) % 100 for t, p, o in rows]
    assert got == want


def test_encode_json_omits_nulls_and_keeps_order(spark):
    df = spark.createDataFrame([("h", None, "it's \"q\"")], "a string, b string, c string")
    got = df.select(encode_json(["a", "b", ("@c", F.col("c"))])).first()[0]
    assert got == '{"a":"h","@c":"it\'s \\"q\\""}'


def test_format_record_prints_null(spark):
    from topicflow.functions import format_record

    df = spark.createDataFrame([("O'B", 28, None)], "name string, age int, address string")  # made-up user
    got = df.select(format_record("User(%s, %d, %s)", ["name", "age", "address"])).first()[0]
    assert got == "User(O'B, 28, null)"


def test_lines_from_collection_and_files(spark, scratch):
    from topicflow.sources.collection import from_collection, read_lines

    lines = ["kafka,apache kafka", "spark,spark", "a,b,,", ""]
    table = from_collection(spark, lines)
    got = [(r.id, r.name) for r in entities_through_view(spark, table, view="collected").orderBy("id").collect()]
    assert sorted(got) == sorted([("kafka", "apache kafka"), ("spark", "spark"), ("a", "b"), ("", "")])
    table.select("value").write.text(f"{scratch}/lines")
    read = read_lines(spark, f"{scratch}/lines")
    assert sorted(r.value for r in read.collect()) == sorted(lines)
    assert read.select("line_id").distinct().count() == len(lines)
