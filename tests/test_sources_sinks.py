"""Generated tables, Kafka options and the JDBC sink (on embedded Derby)."""

import uuid

from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.sinks.jdbc import JdbcTarget
from topicflow.sources.generated import generated_table
from topicflow.sinks.targets import TableTarget, TopicTarget
from topicflow.sources.topic import kafka_options, read_topic_dump


def test_generated_sequence_is_complete_and_in_range(spark):
    df = generated_table(spark, start=1, end=1000, int_min=1, int_max=1_000_000, str_length=10, seed=7)
    stats = df.agg(
        F.count("*"), F.countDistinct("f_sequence"), F.min("f_sequence"), F.max("f_sequence"),
        F.min("f_random"), F.max("f_random"), F.min(F.length("f_random_str")), F.max(F.length("f_random_str")),
    ).first()
    assert tuple(stats)[:4] == (1000, 1000, 1, 1000)
    assert 1 <= stats[4] <= stats[5] <= 1_000_000
    assert stats[6] == stats[7] == 10
    again = generated_table(spark, start=1, end=1000, seed=7)
    assert df.select("f_sequence", "f_random", "f_random_str").exceptAll(
        again.select("f_sequence", "f_random", "f_random_str")).count() == 0


def test_kafka_options_reset_policy():
    opts = kafka_options("b:9092", "app-logs", reset="earliest", group_prefix="user-to-table")
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "app-logs"
    assert opts["groupIdPrefix"] == "user-to-table"


def test_entities_view_over_a_stream(spark, scratch):
    from topicflow.plans.entities import entities_through_view, labelled_lines
    from topicflow.sinks.targets import TextTarget
    from topicflow.streaming.runner import run

    src = f"{scratch}/lines"
    spark.createDataFrame([(0, "a,b,c"), (1, "x,"), (2, "")], schemas.ENTITY_LINES).write.parquet(src)
    stream = spark.readStream.schema(schemas.ENTITY_LINES).parquet(src)
    entities = entities_through_view(spark, stream, view="streamed_entities")
    assert entities.isStreaming
    out = TextTarget(f"{scratch}/printed")
    run(labelled_lines(entities), out.write_batch, f"{scratch}/checkpoint")
    got = sorted(r.value for r in spark.read.text(f"{scratch}/printed/_batch=*").collect())
    assert got == ["stream print==>> Entity(,)", "stream print==>> Entity(a,c)", "stream print==>> Entity(x,x)"]


def test_generated_stream_is_bounded(spark, scratch):
    from pyspark.sql import types as T

    from topicflow.sinks.targets import TableTarget
    from topicflow.sources.generated import sequence_finished
    from topicflow.streaming.runner import run_until

    schema = T.StructType([T.StructField("f_sequence", T.IntegerType()), T.StructField("f_random", T.IntegerType()),
                           T.StructField("f_random_str", T.StringType())])
    stream = generated_table(spark, start=1, end=30, stream=True, rows_per_batch=10).drop("ts")
    target = TableTarget(f"{scratch}/gen", schema)
    run_until(stream, target.write_batch, f"{scratch}/checkpoint", sequence_finished(30))
    got = target.read(spark)
    assert sorted(r.f_sequence for r in got.collect()) == list(range(1, 31))


class ParquetBackedTable:
    """Storage calls of a replay-safe JDBC table, backed by a Parquet folder for the test.

    No database may be started here, so the JDBC reads and appends are swapped for
    Parquet ones; the replay logic under test is unchanged.
    """

    def __init__(self, path):
        self.path = path

    def bind(self, target):
        def stored_rows(spark):
            try:
                return spark.read.parquet(self.path)
            except Exception:
                return None

        target._stored_rows = stored_rows
        target._append = lambda rows: rows.write.mode("append").parquet(self.path)
        return target


def test_replay_safe_table_completes_a_partial_batch_once(spark, scratch):
    from topicflow.sinks.jdbc import ReplaySafeJdbcTarget

    target = ParquetBackedTable(scratch).bind(ReplaySafeJdbcTarget("jdbc:none", "t_user", schemas.USER, writer="one"))
    # Users made up for the test.
    rows = [("t", 0, i, f"u{i}", 20 + i, i % 2, "O'Dacey" if i == 1 else None) for i in range(6)]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset long, name string, age int, "
                                        "gender int, address string")
    target.write_batch(batch.where(F.col("offset") < 2), 0)  # a write that stopped half-way
    target.write_batch(batch, 0)  # the replay
    target.write_batch(batch, 0)  # and another
    target.write_batch(batch.where(F.col("offset") == 5).withColumn("offset", F.lit(9)), 1)
    got = sorted(tuple(r) for r in target.read(spark).collect())
    want = sorted([(f"u{i}", 20 + i, i % 2, "O'Dacey" if i == 1 else None) for i in range(6)] + [("u5", 25, 1, None)],
                  key=str)
    assert sorted(got, key=str) == want


def test_command_line_runs_a_job(spark, data_root, scratch):
    from topicflow.__main__ import main
    from topicflow.sinks.targets import TableTarget

    main(["logs-to-table", "--source", f"{data_root}/odd/log_records.parquet", "--out", scratch])
    from topicflow.plans import logs

    want = logs.logs_to_table(spark, f"{data_root}/odd")
    got = TableTarget(f"{scratch}/table", schemas.LOG_TABLE).read(spark).drop("num")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_command_line_entities_and_script(spark, data_root, scratch):
    from topicflow.__main__ import main
    from topicflow.plans.sql_script import PRINT_SCHEMA
    from topicflow.sinks.targets import TableTarget

    main(["entities", "--source", f"{data_root}/odd/entity_lines.parquet", "--out", f"{scratch}/e"])
    printed = spark.read.text(f"{scratch}/e/printed/_batch=*")
    assert printed.count() == spark.read.parquet(f"{data_root}/odd/entity_lines.parquet").count()
    assert printed.where(~F.col("value").startswith("stream print==>> Entity(")).count() == 0

    main(["script", "--script", "log_levels", "--data-dir", f"{data_root}/odd", "--out", f"{scratch}/s"])
    got = TableTarget(f"{scratch}/s/print_table", PRINT_SCHEMA).read(spark)
    assert got.count() > 0 and got.columns == ["hostname", "log_type", "at_timestamp"]


def test_log_jobs_share_one_database_table(spark, data_root, scratch):
    from topicflow.plans import logs
    from topicflow.sinks.jdbc import ReplaySafeJdbcTarget

    records = read_topic_dump(spark, f"{data_root}/odd/log_records.parquet")
    quarantine = TableTarget(f"{scratch}/q", schemas.QUARANTINE_LOG)
    shared = ParquetBackedTable(f"{scratch}/db")
    table = lambda writer: shared.bind(ReplaySafeJdbcTarget("jdbc:none", "demo_log", schemas.LOG_TABLE, writer=writer))
    jobs = [logs.LogsToTable(table("sample"), quarantine, above=50),
            logs.LogsFanOut(table("fan-out"), TopicTarget(f"{scratch}/topic"), quarantine, above=50)]
    sizes = []
    for job in [*jobs, *jobs]:  # the second turn replays both batches
        logs.run_job(job, records)
        sizes.append(job.table.read(spark).count())
    assert sizes[0] > 0 and sizes == [sizes[0]] + [2 * sizes[0]] * 3


def test_offset_marks_are_refused_for_files(scratch, data_root):
    import pytest
    from topicflow.__main__ import main

    with pytest.raises(SystemExit, match="needs --kafka"):
        main(["users-to-table", "--source", f"{data_root}/odd/user_records.parquet", "--out", scratch, "--dedupe", "offsets"])
