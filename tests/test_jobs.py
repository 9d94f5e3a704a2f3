"""Jobs end to end: DuckDB SQL, sinks, stream-equals-batch, restarts and plan shape."""

import pytest
from pyspark.sql import functions as F

from tests.compare import compare, rows
from topicflow import schemas
from topicflow.plans import entities, logs, offsets, reports
from topicflow.sinks.targets import BulkIndexTarget, TableTarget, TopicTarget
from topicflow.sources.topic import read_topic_dump
from topicflow.streaming.runner import run

ORACLES = {
    "distinct_log_records": (logs.distinct_log_records, logs.DISTINCT_LOG_RECORDS_SQL),
    "blank_messages": (logs.blank_messages, logs.BLANK_MESSAGES_SQL),
    "extract_cid": (logs.extract_cids, logs.CLIENT_IDS_SQL),
    "message_field_lookup": (logs.message_status_lookup, logs.STATUS_FIELD_SQL),
    "message_tokens": (logs.message_tokens, logs.MESSAGE_TOKENS_SQL),
    "valid_cid_logs": (logs.valid_cid_logs, logs.VALID_CID_LOGS_SQL),
    "keyed_draw": (logs.keyed_draws, logs.KEYED_DRAW_SQL),
    "logs_to_table": (logs.logs_to_table, logs.SAMPLED_LOGS_SQL),
    "logs_fan_out": (logs.logs_fan_out, logs.FAN_OUT_LOGS_SQL),
    "entities": (entities.entities_via_view, entities.ENTITIES_SQL),
    "labelled_lines": (entities.labelled_entity_lines, entities.LABELLED_LINES_SQL),
    "start_positions": (offsets.consumer_start_positions, offsets.START_POSITIONS_SQL),
    "resume_records": (offsets.resume_from_committed_offsets, offsets.RESUME_RECORDS_SQL),
    "consumer_lag": (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    "logs_from_commits": (offsets.logs_to_table_from_commits, offsets.LOGS_FROM_COMMITS_SQL),
    "hourly_outcomes": (reports.hourly_log_outcomes, reports.HOURLY_OUTCOMES_SQL),
    "client_activity": (reports.client_daily_activity, reports.CLIENT_ACTIVITY_SQL),
    "client_sessions": (reports.client_sessions, reports.CLIENT_SESSIONS_SQL),
    "offset_gaps": (offsets.offset_gaps, offsets.OFFSET_GAPS_SQL),
    "commit_delay": (offsets.commit_delay, offsets.COMMIT_DELAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_sql(spark, data_root, name, folder):
    fn, sql = ORACLES[name]
    data_dir = f"{data_root}/{folder}"
    n_spark, n_duck, missing, extra = compare(fn(spark, data_dir), data_dir, sql)
    assert not missing and not extra, (name, n_spark, n_duck, list(missing.items())[:3], list(extra.items())[:3])


def test_table_target_reads_one_committed_attempt_per_batch(spark, scratch):
    from topicflow.sinks.targets import attempt_path

    t = TableTarget(scratch, schemas.USER, writer="one")
    a = spark.createDataFrame([("a", 1, 0, "x"), ("b", 2, 1, None)], schemas.USER)
    # An attempt cut off before its commit record: its rows are never read.
    a.write.parquet(attempt_path(t.path, 0))
    t.write_batch(a, 0)
    t.write_batch(a, 1)
    t.write_batch(a, 1)  # a replay of batch 1 writes the same rows again
    assert sorted(r.name for r in t.read(spark).collect()) == ["a", "a", "b", "b"]
    assert TableTarget(f"{scratch}-missing", schemas.USER).read(spark).count() == 0


def test_bulk_index_round_trip(spark, scratch):
    target = BulkIndexTarget(scratch, "idx", docs_per_file=2)
    docs = spark.createDataFrame([(f"t:0:{i}", f'{{"message":"m{i}"}}') for i in range(5)], "doc_id string, source string")
    target.write_batch(docs, 0)
    target.write_batch(docs, 0)
    got = {r.doc_id: r.source for r in target.read_documents(spark).collect()}
    assert got == {f"t:0:{i}": f'{{"message":"m{i}"}}' for i in range(5)}
    actions = target.read_pairs(spark).select(F.get_json_object("action", "$.index._index")).distinct().collect()
    assert actions[0][0] == "idx"


class _FailOnce:
    def __init__(self, target, batch_id):
        self.target, self.batch_id, self.fired = target, batch_id, False

    def __getattr__(self, name):
        return getattr(self.target, name)

    def write_batch(self, df, batch_id):
        self.target.write_batch(df, batch_id)
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError("made-up failure after a write")


def test_stream_with_restart_equals_batch(spark, data_root, scratch):
    dump = f"{data_root}/odd/log_records.parquet"
    src = f"{scratch}/input"
    spark.read.parquet(dump).repartition(4).write.parquet(src)

    batch_table = TableTarget(f"{scratch}/batch", schemas.LOG_TABLE)
    job = logs.LogsFanOut(batch_table, TopicTarget(f"{scratch}/batch_topic"),
                          TableTarget(f"{scratch}/bq", schemas.QUARANTINE_LOG))
    logs.run_job(job, read_topic_dump(spark, dump))

    table = TableTarget(f"{scratch}/stream", schemas.LOG_TABLE)
    topic = TopicTarget(f"{scratch}/topic")
    quarantine = TableTarget(f"{scratch}/sq", schemas.QUARANTINE_LOG)
    job = logs.LogsFanOut(_FailOnce(table, 1), topic, quarantine)
    checkpoint = f"{scratch}/checkpoint"
    with pytest.raises(Exception, match="made-up failure"):
        logs.run_job(job, read_topic_dump(spark, src, stream=True, max_files_per_trigger=1), checkpoint)
    logs.run_job(job, read_topic_dump(spark, src, stream=True, max_files_per_trigger=1), checkpoint)
    logs.run_job(job, read_topic_dump(spark, src, stream=True, max_files_per_trigger=1), checkpoint)

    cols = schemas.LOG_TABLE.fieldNames()
    want = rows([tuple(r) for r in batch_table.read(spark).collect()], cols)
    assert rows([tuple(r) for r in table.read(spark).collect()], cols) == want
    published = {r.value for r in topic.read(spark).collect()}
    expected = {r.value for r in logs.topic_messages(logs.fan_out_rows(read_topic_dump(spark, dump))).collect()}
    assert published == expected
    assert quarantine.read(spark).count() == logs.bad_records(read_topic_dump(spark, dump)).count()


def test_offsets_on_small_rows(spark):
    ts = F.to_timestamp(F.lit("2026-11-02 00:00:00"))
    recs = spark.createDataFrame(
        [("app-logs", 0, o) for o in (10, 11, 13)] + [("app-logs", 1, 5), ("user-profile", 0, 7), ("user-profile", 0, 9)],
        "topic string, partition int, offset long",
    )
    commits = spark.createDataFrame(
        [("g-logs", "app-logs", 0, 12, 1), ("g-logs", "app-logs", 0, 99, 0), ("g-logs", "app-logs", 1, 50, 1),
         ("g-users", "user-profile", 0, 3, 1), ("g-users", "user-profile", 0, 3, 1)],
        "group_id string, topic string, partition int, committed_offset long, t int",
    ).withColumn("commit_time", F.timestamp_add("SECOND", F.col("t"), ts)).drop("t")
    starts = offsets.start_positions(commits, offsets.partition_bounds(recs))
    got = {(r.group_id, r.partition): (r.start_offset, r.origin) for r in starts.collect()}
    assert got == {("g-logs", 0): (12, "committed"), ("g-logs", 1): (6, "reset"), ("g-users", 0): (7, "reset")}
    read = offsets.records_to_read(recs, starts).collect()
    assert sorted((r.group_id, r.partition, r.offset) for r in read) == [
        ("g-logs", 0, 13), ("g-users", 0, 7), ("g-users", 0, 9)]


def test_sampled_plan_has_one_shuffle_and_no_python(spark, data_root, capsys):
    recs = read_topic_dump(spark, f"{data_root}/sf0.01/log_records.parquet")
    logs.sampled_rows(recs).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "from_json" in plan and plan.count("from_json") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def test_stream_reads_equal_batch_reads(spark, data_root, scratch):
    dump = f"{data_root}/odd/log_records.parquet"
    src = f"{scratch}/input"
    # Copies of a record land in different files, so in different micro-batches.
    records = spark.read.parquet(dump)
    spread = records.withColumn("_f", F.monotonically_increasing_id() % 5)
    spread.repartitionByRange(5, "_f").drop("_f").write.parquet(src)

    for name, build, schema in [
        ("distinct", logs.distinct_records, schemas.ENVELOPE),
        ("quarantine", logs.bad_records, schemas.QUARANTINE_LOG),
        ("valid", logs.valid_rows, None),
    ]:
        batch = build(read_topic_dump(spark, dump))
        target = TableTarget(f"{scratch}/{name}", schema or batch.schema)
        stream = build(read_topic_dump(spark, src, stream=True, max_files_per_trigger=1))
        run(stream, target.write_batch, f"{scratch}/{name}-checkpoint")
        cols = batch.columns
        got = rows([tuple(r) for r in target.read(spark).select(*cols).collect()], cols)
        assert got == rows([tuple(r) for r in batch.collect()], cols), name


def test_offset_gate_removes_redelivered_records(spark, data_root, scratch):
    from pyspark.sql import Window

    from topicflow.streaming.gate import OffsetGate

    dump = f"{data_root}/odd/log_records.parquet"
    src = f"{scratch}/ordered"
    records = spark.read.parquet(dump)
    # Three chunks in offset order per partition, then a chunk re-delivering older records.
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    chunked = records.withColumn("_chunk", F.floor(F.percent_rank().over(w) * 2.999)).cache()
    for k in range(3):
        chunked.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.mode("append").parquet(src)
    redelivered = chunked.where((F.col("_chunk") <= 1) & (F.col("offset") % 5 == 0)).drop("_chunk")
    redelivered.coalesce(1).write.mode("append").parquet(src)
    # The re-delivered chunk holds records the job keeps, so without the gate they would be stored twice.
    assert logs.sampled_rows(redelivered).count() > 0

    expected = TableTarget(f"{scratch}/expected", schemas.LOG_TABLE)
    logs.run_job(logs.LogsToTable(expected, TableTarget(f"{scratch}/eq", schemas.QUARANTINE_LOG)),
                 read_topic_dump(spark, dump))

    table = TableTarget(f"{scratch}/table", schemas.LOG_TABLE)
    quarantine = TableTarget(f"{scratch}/q", schemas.QUARANTINE_LOG)
    job = logs.LogsToTable(_FailOnce(table, 2), quarantine, distinct=False)
    gate = OffsetGate(f"{scratch}/marks")
    checkpoint = f"{scratch}/checkpoint"
    for _ in range(2):
        stream = job.prepare(read_topic_dump(spark, src, stream=True, max_files_per_trigger=1))
        try:
            run(stream, gate.wrap(job.deliver), checkpoint)
        except Exception as e:
            assert "made-up failure" in str(e)
    cols = schemas.LOG_TABLE.fieldNames()
    assert rows([tuple(r) for r in table.read(spark).collect()], cols) == rows(
        [tuple(r) for r in expected.read(spark).collect()], cols)
    assert quarantine.read(spark).count() == logs.bad_records(read_topic_dump(spark, dump)).count()


def test_starting_offsets_option(spark):
    import json

    from topicflow.operators.offsets import starting_offsets_option

    starts = spark.createDataFrame(
        [("g", "app-logs", 0, 12, "committed"), ("g", "app-logs", 3, 7, "reset"), ("h", "user-profile", 0, 1, "reset")],
        "group_id string, topic string, partition int, start_offset long, origin string",
    )
    assert json.loads(starting_offsets_option(starts, "g")) == {"app-logs": {"0": 12, "3": 7}}
    with pytest.raises(ValueError):
        starting_offsets_option(starts, "g", max_partitions=1)


def test_compacted_table_has_the_same_rows(spark, scratch):
    t = TableTarget(f"{scratch}/t", schemas.USER)
    for i in range(5):
        t.write_batch(spark.createDataFrame([(f"u{i}", i, 0, None), (f"v{i}", i, 1, "x")], schemas.USER), i)
    c = t.compact_into(spark, f"{scratch}/compact")
    cols = schemas.USER.fieldNames()
    assert rows([tuple(r) for r in c.read(spark).collect()], cols) == rows([tuple(r) for r in t.read(spark).collect()], cols)
    assert t.read(spark).count() == 10


def test_fan_out_messages_are_published(spark, data_root, scratch):
    topic = TopicTarget(scratch)
    messages = logs.fan_out_topic_messages(spark, f"{data_root}/sf0.001", topic)
    published = sorted(r.value for r in topic.read(spark).collect())
    assert published and published == sorted(r.value for r in messages.collect())


def test_generated_rows_are_as_many_as_log_records(spark, data_root):
    from topicflow.plans.sql_script import generated_to_console

    folder = f"{data_root}/sf0.001"
    rows = generated_to_console(spark, folder).collect()
    assert sorted(r.f_sequence for r in rows) == list(range(1, logs._records(spark, folder).count() + 1))
