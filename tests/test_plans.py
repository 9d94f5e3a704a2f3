"""Physical plan shape of the main queries: pruned scans, one shuffle, sized broadcasts."""

import re

from topicflow.plans import logs, offsets
from topicflow.sources.topic import read_topic_dump


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_fan_out_plan(spark, data_root, capsys):
    recs = read_topic_dump(spark, f"{data_root}/sf0.01/log_records.parquet")
    plan = _plan(logs.fan_out_rows(recs), capsys)
    assert plan.count("Exchange hashpartitioning(topic") == 1
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_draw_plan_reads_only_positions(spark, data_root, capsys):
    recs = read_topic_dump(spark, f"{data_root}/sf0.01/log_records.parquet")
    plan = _plan(logs.draws(recs), capsys)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    assert "from_json" not in plan


def test_resume_join_is_a_broadcast_of_the_start_table(spark, data_root, capsys):
    plan = _plan(offsets.resume_from_committed_offsets(spark, f"{data_root}/sf0.01"), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The record side is never shuffled on the topic partition alone (a few huge keys).
    assert not re.search(r"hashpartitioning\(topic#\d+, partition#\d+, \d+\)", plan)
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "value" not in schema


def test_cid_plan_shuffles_only_small_columns(spark, data_root, capsys):
    recs = read_topic_dump(spark, f"{data_root}/sf0.01/log_records.parquet")
    plan = _plan(logs.cid_records(recs), capsys)
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchange) == 1
