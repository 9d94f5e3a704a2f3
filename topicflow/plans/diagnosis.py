"""What goes wrong in the logged applications: stack traces by place in the code, and hours at which outcomes shift."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import extract_cid, is_blank, is_valid_id, nonempty_tokens
from topicflow.operators.columns import add_columns_once
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.operators.logs import with_cid
from topicflow.plans.logs import _NOT_BLANK, _TOKENS, DECODED_LOGS_SQL, _lookup_sql
from topicflow.schemas import POSITION
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import LOG_RECORDS, table_path

# A message up to the bracket in its first line of the form "at place(".
_UP_TO_FRAME = r"^[\s\S]*?(?<![^\n])[ \t]*at [^(\n]*\("


def errors_by_place(records: DataFrame) -> DataFrame:
    """Stack traces in messages, by exception and the place that their first frame names.

    The exception is the last word before that frame which ends in ``Exception:`` or ``Error:``, null
    if there is none. ``clients`` counts the distinct valid client ids exactly. One place may make a
    third of all records: they are counted by client first, on the map side.
    """
    d = decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"]).where(F.contains("message", F.lit("at ")))
    d = add_columns_once(d, {"head": F.regexp_extract("message", _UP_TO_FRAME, 0)}).where(F.col("head") != "")
    line = F.substring_index("head", "\n", -1)
    before = F.substr("head", F.lit(1), F.length("head") - F.length(line))
    named = F.filter(nonempty_tokens(before), lambda t: t.endswith("Exception:") | t.endswith("Error:"))
    last = F.try_element_at(named, F.lit(-1))
    cid = extract_cid("message")
    rows = distinct_positions(d.select(
        *POSITION, "timestamp", F.substr(last, F.lit(1), F.length(last) - 1).alias("exception"),
        F.regexp_extract(line, r"^[ \t]*at ([^(]*)\(", 1).alias("frame"), F.when(is_valid_id(cid), cid).alias("cid")))
    by_client = rows.groupBy("exception", "frame", "cid").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return by_client.groupBy("exception", "frame").agg(
        F.sum("n").alias("records"), F.count("cid").alias("clients"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def best_segments(n: np.ndarray, x: np.ndarray) -> list[tuple[int, int]]:
    """The likeliest division of hours, with ``n`` records each of which ``x`` had an outcome, into runs of one share.

    Each run costs the logarithm of the number of hours. A start that is already worse than a new run
    from here on can never win again and is left out, so changing series take near-linear time.
    """
    total, hit = np.append(0, np.cumsum(n)).astype(float), np.append(0, np.cumsum(x)).astype(float)
    best, back, cost = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int), np.log(len(n))
    starts = np.array([0])
    for end in range(1, len(n) + 1):
        size, ones = total[end] - total[starts], hit[end] - hit[starts]
        zeros = size - ones
        value = best[starts] + ones * np.log(np.maximum(ones, 1) / size) + zeros * np.log(np.maximum(zeros, 1) / size)
        at = np.argmax(value)
        best[end], back[end] = value[at] - cost, starts[at]
        starts = np.append(starts[value >= best[end] - 1e-6], end)
    cuts = [len(n)]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return list(zip(cuts[:0:-1], cuts[-2::-1]))


def outcome_shifts(records: DataFrame) -> DataFrame:
    """Hours at which the share of a namespace's records that are blank, or name no valid client, shifts.

    Records are counted by namespace and UTC hour of the broker time. The hours of each namespace, a
    few thousand a year, are then divided into segments with one share each: one row per segment.
    """
    d = with_cid(decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"]))
    hour = F.floor(F.unix_seconds("timestamp") / 3600) * 3600
    blank = is_blank("message")
    rows = distinct_positions(d.select(
        *POSITION, "namespace", hour.alias("hour"), blank.alias("blank"), (~blank & ~is_valid_id("cid")).alias("no_client")))
    counts = rows.groupBy("namespace", "hour").agg(
        F.count("*").alias("n"), F.count_if("blank").alias("blank"), F.count_if("no_client").alias("no_client"))
    outcomes = F.explode(F.create_map(F.lit("blank"), "blank", F.lit("no_client"), "no_client")).alias("outcome", "x")

    def divide(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        out = []
        for first, end in best_segments(hours.n.to_numpy(), hours.x.to_numpy()):
            run = hours.iloc[first:end]
            out.append((run.namespace.iloc[0], run.outcome.iloc[0], run.hour.iloc[0], run.hour.iloc[-1],
                        run.n.sum(), run.x.sum() / run.n.sum()))
        return pd.DataFrame(out, columns=["namespace", "outcome", "start_hour", "end_hour", "records", "share"])

    found = counts.select("namespace", "hour", "n", outcomes).groupBy("namespace", "outcome").applyInPandas(
        divide, "namespace string, outcome string, start_hour long, end_hour long, records long, share double")
    return found.withColumns({c: F.timestamp_seconds(c) for c in ("start_hour", "end_hour")})


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors_by_place(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)))


def outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_shifts(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)))


# The stack traces stated in DuckDB SQL over a view ``log_records``.
ERROR_GROUPS_SQL = DECODED_LOGS_SQL + f""",
times AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS seen FROM log_records),
lines AS (
  SELECT *, string_split(message, chr(10)) AS lines,
    list_position(list_transform(lines, lambda l: regexp_matches(l, '^[ \\t]*at [^(]*\\(')), true) AS place,
    {_lookup_sql('cid', '0')} AS cid
  FROM decoded WHERE message IS NOT NULL
),
words AS (
  SELECT *, regexp_extract(lines[place], '^[ \\t]*at ([^(]*)\\(', 1) AS frame,
    array_to_string(lines[1:place - 1], chr(10)) AS before,
    list_filter({_TOKENS.format(c='before')}, lambda t: ends_with(t, 'Exception:') OR ends_with(t, 'Error:'))[-1] AS word
  FROM lines WHERE place > 0
)
SELECT left(word, -1) AS exception, frame, count(*) AS records,
  count(DISTINCT CASE WHEN {_NOT_BLANK.format(c='cid')} AND cid NOT IN ('0', 'null') THEN cid END) AS clients,
  min(seen) AS first_seen, max(seen) AS last_seen
FROM words w JOIN times t ON t.topic = w.topic AND t."partition" = w."partition" AND t."offset" = w."offset"
GROUP BY ALL
"""
