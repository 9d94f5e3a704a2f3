"""Patterns behind free-text log messages: which words are fixed, and which places vary.

Messages with equally many tokens start as one group, which is divided place by place. At
each place a token is fixed if the whole group has it, or enough of the group does. Messages
that share a fixed token form a group; all others form one more, whose place varies.

Equal messages are counted first and then travel as one row. Groups that one task can hold are
finished there in one go. Larger ones are divided by Spark, one place at a time, with counts
that tasks add up before anything is shuffled; so the largest group is never in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import nonempty_tokens, not_blank
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.schemas import POSITION
from topicflow.session import fresh_path
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import LOG_RECORDS, table_path

VARIABLE = "<*>"


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "message-groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def divide(messages: list[tuple[list[str], int]], place: int, least: int, percent: int) -> Iterator[tuple[list[str | None], int]]:
    """The patterns of one group from ``place`` on, with their records; None is a place that varies.

    Each message is its tokens and how many records have it. All have equally many tokens.
    """
    waiting = [(messages, place, [])]
    while waiting:
        group, at, found = waiting.pop()
        total = sum(n for _, n in group)
        if at == len(group[0][0]):
            yield found, total
            continue
        counts = Counter()
        for tokens, n in group:
            counts[tokens[at]] += n
        parts: dict[str | None, list] = {}
        for message in group:
            n = counts[message[0][at]]
            fixed = n == total or n >= least and 100 * n >= percent * total
            parts.setdefault(message[0][at] if fixed else None, []).append(message)
        waiting += [(part, at + 1, [*found, token]) for token, part in parts.items()]


def templates_of(messages: DataFrame, least: int = 10, percent: int = 5, task_messages: int = 10_000) -> DataFrame:
    """Columns pattern, places, records from a text column ``message``, one row for each record.

    ``pattern`` has the tokens with ``<*>`` where they vary, and ``places`` lists these places, from 1.
    A token is fixed if the whole group has it, or at least ``least`` records and ``percent`` percent of the group.
    Groups of up to ``task_messages`` different messages are finished within a task; this has no effect on the result.
    """
    text = F.concat_ws(" ", nonempty_tokens("message"))
    # What is known of a message's pattern: each fixed token followed by a space, and a lone space where it varies.
    rows = _stored(messages.groupBy(text.alias("text")).agg(F.count("*").alias("n")).where("text != ''").select(
        "text", "n", F.size(F.split("text", " ")).alias("tokens"), F.lit("").alias("done")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))]
        done = rows[0][3]
        place = done.count(" ")
        found = list(divide([(text.split(" "), n) for text, n, _, _ in rows], place, least, percent))
        yield pa.RecordBatch.from_arrays(
            [pa.array([done + "".join(f"{t or ''} " for t in pattern) for pattern, _ in found], pa.string()),
             pa.array([n for _, n in found], pa.int64())], ["done", "n"])

    group, place, found = ["tokens", "done"], 0, None
    while True:
        large = rows.groupBy(*group).agg(F.count("*").alias("texts"), F.sum("n").alias("total")).where(F.col("texts") > task_messages)
        large = _stored(large)
        # Few rows: each stands for more than task_messages others.
        small = rows.join(large, group, "left_anti").select("text", "n", "tokens", "done").groupBy(*group).applyInArrow(finish, "done string, n bigint")
        found = small if found is None else found.union(small)
        rows = rows.join(large.select(*group, "total"), group).withColumn("token", F.get(F.split("text", " "), F.lit(place)))
        whole = rows.where(F.col("tokens") == place).groupBy("done").agg(F.sum("n").alias("n"))
        found = found.union(whole)
        rows = rows.where(F.col("tokens") > place)
        if large.where(F.col("tokens") > place).isEmpty():
            break
        counts = rows.groupBy(*group, "token", "total").agg(F.sum("n").alias("same"))
        fixed = counts.where((F.col("same") == F.col("total")) | (F.col("same") >= least) & (100 * F.col("same") >= percent * F.col("total")))
        fixed = _stored(fixed.select(*group, "token", F.lit(True).alias("fixed")))
        rows = _stored(rows.join(fixed, [*group, "token"], "left").select(
            "text", "n", "tokens", F.concat("done", F.when(F.col("fixed"), F.col("token")).otherwise(F.lit("")), F.lit(" ")).alias("done")))
        place += 1

    parts = F.split("done", " ")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    varies = F.transform(parts, lambda t, i: F.when(t == "", (i + 1).cast("string")))
    return found.select(F.array_join(F.transform(parts, lambda t: F.when(t == "", VARIABLE).otherwise(t)), " ").alias("pattern"),
                        F.array_join(varies, ",").alias("places"), F.col("n").alias("records"))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patterns of all decodable log messages that are not blank."""
    decoded = decode_logs(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)), on_bad="drop")
    return templates_of(distinct_positions(decoded.where(not_blank("message")).select(*POSITION, "message")))
