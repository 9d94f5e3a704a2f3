"""Reports over the log topic: what became of every record, and when and how much each client was active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.draw import DEFAULT_SEED, keyed_draw
from topicflow.functions.text import is_blank, is_valid_id
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.operators.logs import valid_cid_logs, with_cid
from topicflow.plans.logs import _NOT_BLANK, _VALID_SQL, DECODED_LOGS_SQL, _lookup_sql
from topicflow.schemas import POSITION
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import LOG_RECORDS, table_path

OUTCOMES = ["bad", "blank", "no_client", "not_sampled", "stored"]


def outcomes_by_hour(records: DataFrame, above: int = 90, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per topic and UTC hour of the broker time: all records, and how many met each outcome.

    A record counts under the first outcome that applies on its way to the log table, so
    the outcomes add up to ``records``. Only positions, hours and outcomes are shuffled.
    """
    d = with_cid(decode_logs(records, on_bad="flag", keep=[*POSITION, "timestamp"]))
    outcome = (
        F.when(F.col("bad"), F.lit("bad"))
        .when(is_blank("message"), F.lit("blank"))
        .when(~is_valid_id("cid"), F.lit("no_client"))
        .when(keyed_draw(seed=seed) <= F.lit(above), F.lit("not_sampled"))
        .otherwise(F.lit("stored"))
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    rows = distinct_positions(d.select(*POSITION, hour.alias("hour"), outcome.alias("outcome")))
    return rows.groupBy("topic", "hour").agg(
        F.count("*").alias("records"), *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES]
    )


def activity_by_client(records: DataFrame) -> DataFrame:
    """Per client id and UTC day of the broker time: records that name the client, and their distinct hosts.

    Records are counted by client, day and host first, so a very active client is one
    small row per host before its rows meet.
    """
    v = valid_cid_logs(decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    rows = distinct_positions(v.select(*POSITION, "cid", day.alias("day"), "hostname"))
    per_host = rows.groupBy("cid", "day", "hostname").agg(F.count("*").alias("n"))
    return per_host.groupBy("cid", "day").agg(F.sum("n").alias("records"), F.count("hostname").alias("hosts"))


def sessions_by_client(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per client id, runs of records in which each comes less than ``gap_minutes`` after the one before.

    Records of a client that fall into one clock interval of that length always belong together. They
    are counted as one row first, on the map side, so the most active client is 48 rows a day
    before its rows meet and are put in order.
    """
    v = valid_cid_logs(decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"]))
    rows = distinct_positions(v.select(*POSITION, "cid", "timestamp"))
    gap = gap_minutes * 60_000_000
    parts = rows.groupBy("cid", F.floor(F.unix_micros("timestamp") / gap).alias("part")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    in_time = Window.partitionBy("cid").orderBy("part")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begun = parts.withColumn("begins", F.when(pause < gap, 0).otherwise(1)).withColumn("session", F.sum("begins").over(in_time))
    return begun.groupBy("cid", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("records")).drop("session")


def hourly_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes_by_hour(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)))


def client_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_client(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_by_client(read_topic_dump(spark, table_path(data_dir, LOG_RECORDS)))


# The same results stated in DuckDB SQL over a view ``log_records``.
_TIMES = """times AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS seen FROM log_records)"""

HOURLY_OUTCOMES_SQL = DECODED_LOGS_SQL + f""",
{_TIMES},
outcomes AS (
  SELECT t.topic, date_trunc('hour', t.seen) AS hour,
    CASE WHEN d.topic IS NULL THEN 'bad'
         WHEN d.message IS NULL OR NOT {_NOT_BLANK.format(c='d.message')} THEN 'blank'
         WHEN NOT {_NOT_BLANK.format(c='cid')} OR cid IN ('0', 'null') THEN 'no_client'
         WHEN CAST(concat('0x', substr(md5(concat_ws(':', '42', t.topic, t."partition", t."offset")), 1, 8)) AS BIGINT)
              % 100 <= 90 THEN 'not_sampled'
         ELSE 'stored' END AS outcome
  FROM times t LEFT JOIN (SELECT *, {_lookup_sql('cid', '0')} AS cid FROM decoded) d
    ON t.topic = d.topic AND t."partition" = d."partition" AND t."offset" = d."offset"
)
SELECT topic, hour, count(*) AS records,
  {", ".join(f"count(*) FILTER (outcome = '{o}') AS {o}" for o in OUTCOMES)}
FROM outcomes GROUP BY ALL
"""

CLIENT_ACTIVITY_SQL = _VALID_SQL + f""",
{_TIMES}
SELECT cid, CAST(seen AS DATE) AS day, count(*) AS records, count(DISTINCT hostname) AS hosts
FROM valid v JOIN times t ON t.topic = v.topic AND t."partition" = v."partition" AND t."offset" = v."offset"
GROUP BY ALL
"""

CLIENT_SESSIONS_SQL = _VALID_SQL + f""",
{_TIMES},
seen AS (
  SELECT cid, seen, coalesce(seen - lag(seen) OVER w >= INTERVAL 30 MINUTE, true) AS begins
  FROM valid v JOIN times t ON t.topic = v.topic AND t."partition" = v."partition" AND t."offset" = v."offset"
  WINDOW w AS (PARTITION BY cid ORDER BY seen)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY cid ORDER BY seen RANGE UNBOUNDED PRECEDING) AS session FROM seen)
SELECT cid, min(seen) AS session_start, max(seen) AS session_end, count(*) AS records FROM numbered GROUP BY cid, session
"""
