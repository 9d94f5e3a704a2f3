"""Jobs and scripts that run again: each record is stored once, also those that came in between."""

import json

import pytest
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.__main__ import main
from topicflow.plans import logs, offsets
from topicflow.plans.sql_script import GENERATED_SCHEMA, PRINT_SCHEMA, run_named_script
from topicflow.sinks.targets import BulkIndexTarget, TableTarget


def _records(spark, partition, start, end):
    """Log records made up for the test, each naming a client."""
    payload = F.to_json(F.struct(F.lit("h").alias("hostname"), F.concat(F.lit("cid:c"), "id").alias("message")))
    return spark.range(start, end).select(
        F.lit("app-logs").alias("topic"), F.lit(partition).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("string").alias("key"), payload.alias("value")).coalesce(1)


def _commits(spark, path, rows):
    spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, t long").select(
        "group_id", "topic", "partition", "committed_offset", F.timestamp_seconds("t").alias("commit_time"),
        F.lit(None).cast("string").alias("metadata")).write.mode("append").parquet(path)


def _kept(spark, records):
    return sorted(r.cid for r in logs.sampled_rows(records).collect())


def test_job_takes_over_from_commits_and_goes_on(spark, scratch):
    dump, commits = f"{scratch}/log_records.parquet", f"{scratch}/consumer_offsets.parquet"
    for p in (0, 1):
        _records(spark, p, 0, 400).write.mode("append").parquet(dump)
    _commits(spark, commits, [("logs-to-table", "app-logs", 0, 150, 1), ("other", "app-logs", 1, 0, 2)])
    run = lambda: sorted(r.cid for r in offsets.logs_to_table_from_commits(spark, scratch, out=f"{scratch}/out").collect())
    expected = _records(spark, 0, 150, 400)
    assert run() == _kept(spark, expected) != []

    # Later commits and records don't move the start; a new partition is read whole.
    _commits(spark, commits, [("logs-to-table", "app-logs", 1, 10, 9)])
    for part in [_records(spark, 0, 300, 500), _records(spark, 1, 400, 600), _records(spark, 2, 0, 200)]:
        part.write.mode("append").parquet(dump)
    expected = _records(spark, 0, 150, 500).union(_records(spark, 1, 400, 600)).union(_records(spark, 2, 0, 200))
    assert run() == run() == _kept(spark, expected)


def test_group_without_commits_starts_at_the_end(spark, scratch):
    _records(spark, 0, 0, 300).write.parquet(f"{scratch}/log_records.parquet")
    _commits(spark, f"{scratch}/consumer_offsets.parquet", [("other", "app-logs", 0, 5, 1)])
    assert offsets.logs_to_table_from_commits(spark, scratch).isEmpty()


def test_command_line_starts_from_commits(spark, scratch):
    _records(spark, 0, 0, 300).write.parquet(f"{scratch}/dump")
    _commits(spark, f"{scratch}/commits", [("g", "app-logs", 0, 100, 1)])
    given = ["logs-to-table", "--source", f"{scratch}/dump", "--stream", "--out", f"{scratch}/out", "--checkpoint",
             f"{scratch}/checkpoint", "--commits", f"{scratch}/commits"]
    for _ in range(2):
        main([*given, "--group", "g"])
    stored = TableTarget(f"{scratch}/out/table", schemas.LOG_TABLE).read(spark)
    assert sorted(r.cid for r in stored.collect()) == _kept(spark, _records(spark, 0, 100, 300))
    with pytest.raises(SystemExit, match="--group"):
        main(given)


def test_scripts_go_on_where_they_ended(spark, scratch):
    _records(spark, 0, 0, 20).write.parquet(f"{scratch}/log_records.parquet")
    table = TableTarget(f"{scratch}/out/print_table", PRINT_SCHEMA)
    given = ["script", "--script", "log_levels", "--data-dir", scratch, "--out", f"{scratch}/out", "--checkpoint", f"{scratch}/c"]
    for expected in (20, 20):
        main(given)
        assert table.read(spark).count() == expected
    _records(spark, 0, 20, 25).write.mode("append").parquet(f"{scratch}/log_records.parquet")
    main(given)
    assert table.read(spark).count() == 25


def test_finished_sequence_ends_again(spark, scratch):
    table = TableTarget(f"{scratch}/t", GENERATED_SCHEMA)
    for _ in range(2):
        run_named_script(spark, "generated", sink_target=table, checkpoint=f"{scratch}/c", end=7, rows_per_batch=5, trigger_seconds=0)
    assert sorted(r.f_sequence for r in table.read(spark).collect()) == list(range(1, 8))


def test_index_job_stops_at_a_bad_record_on_request(spark, scratch):
    bad = _records(spark, 0, 0, 3).withColumn("value", F.lit("{bad"))
    job = logs.LogsToIndex(BulkIndexTarget(f"{scratch}/i", "i"), TableTarget(f"{scratch}/q", schemas.QUARANTINE_LOG), on_bad="fail")
    with pytest.raises(Exception, match="undecodable record: app-logs:0"):
        logs.run_job(job, bad)


def test_bulk_files_are_read_in_splits(spark, scratch):
    target = BulkIndexTarget(scratch, 'an "index"')
    docs = {f"t:{i}": json.dumps({"message": "x" * (i % 50) + '{"index":{"_index":'}) for i in range(3000)}
    target.write_batch(spark.createDataFrame(list(docs.items()), "doc_id string, source string").coalesce(1), 0)
    size = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in size}
    try:
        for k, v in size.items():
            spark.conf.set(k, v)
        pairs = target.read_pairs(spark)
        assert pairs.rdd.getNumPartitions() > 20
        got = {json.loads(r.action)["index"]["_id"]: r.source for r in pairs.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == docs
