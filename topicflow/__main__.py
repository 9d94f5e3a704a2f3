"""Run a job from the command line (for ``spark-submit``).

Examples::

    spark-submit --py-files topicflow.zip topicflow/__main__.py logs-fan-out \\
        --source s3://dumps/app-logs/ --stream --out s3://tables/logs-fan-out \\
        --checkpoint s3://checkpoints/logs-fan-out
    python -m topicflow users-to-table --kafka broker:9092 --topic user-profile --reset earliest \\
        --jdbc-url jdbc:mysql://db/app --out s3://tables/users --checkpoint s3://checkpoints/users

Input is a Parquet topic dump (``--source``, read as a stream with ``--stream``) or a
Kafka topic (``--kafka`` and ``--topic``; always a stream). Outputs go under ``--out``:
``table`` (Parquet, replay-safe), ``quarantine``, ``topic`` (fan-out, unless
``--kafka-out`` is given) and ``index`` (bulk-index files, unless ``--index-hosts``).
With ``--jdbc-url`` the main table is a replay-safe JDBC table instead.
"""

from __future__ import annotations

import argparse

from topicflow import schemas
from topicflow.operators.offsets import starting_offsets_option
from topicflow.plans.logs import LogsFanOut, LogsToIndex, LogsToTable
from topicflow.plans.offsets import records_from, starts_taken_over
from topicflow.plans.users import UsersToTable
from topicflow.session import build_session
from topicflow.sinks.index import HttpBulkIndexTarget, http_sender
from topicflow.sinks.jdbc import ReplaySafeJdbcTarget
from topicflow.sinks.targets import BulkIndexTarget, TableTarget, TopicTarget
from topicflow.sources.topic import kafka_options, read_kafka, read_topic_dump
from topicflow.plans.entities import entities_through_view, print_entities
from topicflow.plans.sql_script import GENERATED_SCHEMA, PRINT_SCHEMA, run_named_script
from topicflow.sinks.targets import ConsoleTarget, TextTarget
from topicflow.streaming.gate import OffsetGate
from topicflow.streaming.runner import run

JOBS = ("users-to-table", "logs-to-table", "logs-fan-out", "logs-to-index", "entities", "script")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="topicflow", description="Run a topicflow job.")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--source", help="Parquet topic dump, or entity lines for the entities job (file or folder)")
    p.add_argument("--script", help="name of a stored script for the script job (log_levels, generated)")
    p.add_argument("--data-dir", help="folder of input tables for the log_levels script")
    p.add_argument("--console", action="store_true", help="print lines to standard output instead of files")
    p.add_argument("--stream", action="store_true", help="read the dump folder as a stream")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--kafka", help="Kafka bootstrap servers (read the topic as a stream)")
    p.add_argument("--topic", help="Kafka topic to read")
    p.add_argument("--reset", default="latest", choices=("earliest", "latest"), help="start of a first run")
    p.add_argument("--commits", help="table of a consumer group's commits; the first run starts where --group committed")
    p.add_argument("--group", help="consumer group to take over")
    p.add_argument("--max-offsets-per-trigger", type=int, help="bound on records per Kafka micro-batch")
    p.add_argument("--out", required=True, help="folder for the job's tables and files")
    p.add_argument("--checkpoint", help="checkpoint folder (needed for streams; a script run again with it goes on where it ended)")
    p.add_argument("--jdbc-url", help="write the main table over JDBC instead of Parquet")
    p.add_argument("--jdbc-table", help="JDBC table name (t_user or demo_log by default)")
    p.add_argument("--jdbc-driver", help="class name of the JDBC driver")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--kafka-out", help="bootstrap servers for the fan-out topic")
    p.add_argument("--topic-out", default="logs-out", help="fan-out topic name")
    p.add_argument("--index", default="app-logs-index", help="index name")
    p.add_argument("--index-hosts", help="comma-separated index hosts; send documents directly")
    p.add_argument("--index-user")
    p.add_argument("--index-password")
    p.add_argument("--seed", type=int, default=42, help="seed of the keyed draw")
    p.add_argument("--dedupe", choices=("state", "offsets"),
                   help="copy removal on a stream: state store (any order; default for files) or offset "
                        "marks (bounded state; Kafka only, where offsets arrive in order, and its default)")
    p.add_argument("--interval", help="keep running, with a micro-batch at this interval (such as '10 seconds'); "
                                      "without it a stream takes what is there and ends")
    p.add_argument("--on-bad", default="quarantine", choices=("quarantine", "fail"),
                   help="store undecodable records apart, or stop at the first")
    return p


def _table(args, default_name: str, schema):
    if args.jdbc_url:
        given = {"driver": args.jdbc_driver, "user": args.jdbc_user, "password": args.jdbc_password}
        return ReplaySafeJdbcTarget(args.jdbc_url, args.jdbc_table or default_name, schema,
                                    properties={k: v for k, v in given.items() if v})
    return TableTarget(f"{args.out}/table", schema)


def _script_schema(name: str):
    return GENERATED_SCHEMA if name == "generated" else PRINT_SCHEMA


def build_job(args, distinct: bool = True):
    quarantine_schema = schemas.QUARANTINE_USER if args.job == "users-to-table" else schemas.QUARANTINE_LOG
    quarantine = TableTarget(f"{args.out}/quarantine", quarantine_schema)
    if args.job == "users-to-table":
        return UsersToTable(_table(args, "t_user", schemas.USER), quarantine, distinct=distinct, on_bad=args.on_bad)
    if args.job == "logs-to-table":
        return LogsToTable(_table(args, "demo_log", schemas.LOG_TABLE), quarantine, seed=args.seed,
                           distinct=distinct, on_bad=args.on_bad)
    if args.job == "logs-fan-out":
        topic = (TopicTarget(kafka_options={"kafka.bootstrap.servers": args.kafka_out}, topic=args.topic_out)
                 if args.kafka_out else TopicTarget(f"{args.out}/topic"))
        return LogsFanOut(_table(args, "demo_log", schemas.LOG_TABLE), topic, quarantine, seed=args.seed,
                          distinct=distinct, on_bad=args.on_bad)
    if args.index_hosts:
        index = HttpBulkIndexTarget(args.index, http_sender(args.index_hosts.split(","), args.index_user,
                                                            args.index_password))
    else:
        index = BulkIndexTarget(f"{args.out}/index", args.index)
    return LogsToIndex(index, quarantine, on_bad=args.on_bad)


def _starts(spark, args):
    """Where the job takes over its consumer group. A Kafka topic is read once for this, on the first run."""
    if not args.group:
        raise SystemExit("--commits needs --group")
    if args.kafka:
        there = read_kafka(spark, kafka_options(args.kafka, args.topic, reset="earliest"), stream=False)
    else:
        there = read_topic_dump(spark, args.source)
    commits = spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(args.commits)
    return starts_taken_over(there, commits, args.group, f"{args.checkpoint}/starts")


def _printer(args):
    return ConsoleTarget() if args.console else TextTarget(f"{args.out}/printed")


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"topicflow-{args.job}")
    if args.job == "script":
        target = ConsoleTarget() if args.console else TableTarget(f"{args.out}/print_table", _script_schema(args.script))
        run_named_script(spark, args.script, args.data_dir, target, stream=True, checkpoint=args.checkpoint)
        return
    if args.job == "entities":
        if args.stream:
            lines = spark.readStream.schema(schemas.ENTITY_LINES).parquet(args.source)
        else:
            lines = spark.read.schema(schemas.ENTITY_LINES).parquet(args.source)
        print_entities(entities_through_view(spark, lines), _printer(args), args.checkpoint)
        return
    if not (args.kafka or args.source):
        raise SystemExit("give --source or --kafka")
    if (args.kafka or args.stream or args.commits) and not args.checkpoint:
        raise SystemExit("a stream and --commits need --checkpoint")
    starts = _starts(spark, args) if args.commits else None
    if args.kafka:
        extra = {"maxOffsetsPerTrigger": str(args.max_offsets_per_trigger)} if args.max_offsets_per_trigger else None
        first = starting_offsets_option(starts, args.group) if starts else None
        records = read_kafka(spark, kafka_options(args.kafka, args.topic, reset=args.reset, extra=extra, starting_offsets=first))
    else:
        records = read_topic_dump(spark, args.source, stream=args.stream,
                                  max_files_per_trigger=args.max_files_per_trigger)
        records = records_from(records, starts) if starts else records
    if args.dedupe == "offsets" and not args.kafka:
        raise SystemExit("--dedupe offsets needs --kafka: files may arrive in any order")
    gated = bool(args.kafka) and args.dedupe != "state"
    job = build_job(args, distinct=not gated)
    deliver = OffsetGate(f"{args.checkpoint}/marks").wrap(job.deliver) if gated else job.deliver
    run(job.prepare(records), deliver, args.checkpoint, query_name=args.job,
        trigger={"processingTime": args.interval} if args.interval else None)


if __name__ == "__main__":
    main()
