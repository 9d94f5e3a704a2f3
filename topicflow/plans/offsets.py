"""Positions over topic dumps: where consumer groups start and what they read, how late they are, missing offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.operators.joins import join_bounded
from topicflow.operators.offsets import partition_bounds, records_to_read, start_positions
from topicflow.operators.running import with_earlier_max
from topicflow.plans.logs import _VALID_SQL, LogsToTable, run_job
from topicflow.schemas import POSITION
from topicflow.session import fresh_path
from topicflow.sinks.targets import TableTarget
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import CONSUMER_OFFSETS, LOG_RECORDS, USER_RECORDS, table_path


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the position columns are read from the dumps.
    logs = spark.read.parquet(table_path(data_dir, LOG_RECORDS)).select(*POSITION)
    users = spark.read.parquet(table_path(data_dir, USER_RECORDS)).select(*POSITION)
    return logs.unionByName(users)


def _offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(table_path(data_dir, CONSUMER_OFFSETS))


def consumer_start_positions(spark: SparkSession, data_dir: str, reset: dict | None = None) -> DataFrame:
    """Per group and topic partition: the start offset and whether it was committed or reset."""
    return start_positions(_offsets(spark, data_dir), partition_bounds(_positions(spark, data_dir)), reset)


def lag_per_partition(positions: DataFrame, offsets: DataFrame, reset: dict | None = None) -> DataFrame:
    """Per group and topic partition: start, end, offset gap and distinct records left.

    ``records`` counts the distinct positions at or after the start (offsets may have
    gaps, so it can be below ``end_offset - start_offset``). The count is a partial
    aggregate per task followed by a shuffle of one row per task and partition.
    """
    bounds = partition_bounds(positions)
    starts = start_positions(offsets, bounds, reset).checkpoint(eager=True)
    counts = (
        records_to_read(positions, starts)
        .groupBy("group_id", "topic", "partition")
        .agg(F.count("*").alias("records"))
    )
    return (
        starts.join(bounds.select("topic", "partition", F.col("end").alias("end_offset")), ["topic", "partition"])
        .join(counts, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition", "start_offset", "end_offset",
            (F.col("end_offset") - F.col("start_offset")).alias("offset_lag"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str, reset: dict | None = None) -> DataFrame:
    """How far behind each consumer group is in each partition of its topic."""
    return lag_per_partition(_positions(spark, data_dir), _offsets(spark, data_dir), reset)


def resume_from_committed_offsets(spark: SparkSession, data_dir: str, reset: dict | None = None) -> DataFrame:
    """The distinct records each group reads when it restarts from its start positions."""
    positions = _positions(spark, data_dir)
    starts = start_positions(_offsets(spark, data_dir), partition_bounds(positions), reset)
    return records_to_read(positions, starts)


def starts_taken_over(records: DataFrame, offsets: DataFrame, group_id: str, path: str) -> DataFrame:
    """Where a job that takes over a consumer group starts in each partition of ``records``.

    The positions are worked out on the job's first run and kept under ``path``. Later runs read
    them there, so that neither new commits nor new records move the start.
    """
    spark, kept = records.sparkSession, TableTarget(path, schemas.START_POSITIONS)
    if not kept.is_written(spark):
        kept.write_batch(start_positions(offsets, partition_bounds(records.select(*POSITION)), group_id=group_id), 0)
    return kept.read(spark)


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of a table or stream from their partition's start on; partitions without a start are new, and read whole.

    The start table has one row per topic partition, and its size is checked before it is broadcast.
    """
    own = starts.select("topic", "partition", "start_offset")
    placed = join_bounded(records, own, ["topic", "partition"], 1_000_000, "left")
    return placed.where("start_offset IS NULL OR offset >= start_offset").select(*records.columns)


def logs_to_table_from_commits(spark: SparkSession, data_dir: str, group_id: str = "logs-to-table",
                               out: str | None = None) -> DataFrame:
    """Run the log-to-table job from where its consumer group committed; return the table's rows.

    A group without commits starts at every partition's end. A further run with the same ``out``
    adds the records that came since, whatever was committed in between.
    """
    root, dump = out or fresh_path(spark, "logs-from-commits"), table_path(data_dir, LOG_RECORDS)
    starts = starts_taken_over(read_topic_dump(spark, dump), _offsets(spark, data_dir), group_id, f"{root}/starts")
    job = LogsToTable(TableTarget(f"{root}/demo_log", schemas.LOG_TABLE),
                      TableTarget(f"{root}/quarantine", schemas.QUARANTINE_LOG))
    run_job(job, records_from(read_topic_dump(spark, dump, stream=True), starts), f"{root}/checkpoint")
    return job.table.read(spark).drop("num")


def _timed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    dumps = [read_topic_dump(spark, table_path(data_dir, t)).select(*POSITION, "timestamp") for t in (LOG_RECORDS, USER_RECORDS)]
    return dumps[0].unionByName(dumps[1])


def missing_offsets(positions: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Every unbroken run of offsets that lie between two records of a topic partition and have none.

    ``positions`` has the topic position and ``timestamp``; rows that repeat a position change nothing.
    ``time_before`` and ``time_after`` are the times of the records next to the run.
    """
    row = F.struct("offset", "timestamp")
    last = with_earlier_max(positions, ["topic", "partition"], "offset", row, "last", block)
    return last.where(F.col("offset") > F.col("last.offset") + 1).select(
        "topic", "partition", (F.col("last.offset") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
        F.col("last.timestamp").alias("time_before"), F.col("timestamp").alias("time_after"),
    ).dropDuplicates(["topic", "partition", "first_missing"])


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing from both topic dumps: records that were lost, removed or never read."""
    return missing_offsets(_timed_positions(spark, data_dir))


def delay_of_commits(positions: DataFrame, offsets: DataFrame, block: int = 1_000_000) -> DataFrame:
    """How old the last record was that a consumer group had read, at each of its commits.

    That record has the greatest offset below the committed one. It is unknown, and the delay null, if
    there is none, or if the commit lies beyond the partition's end. Repeated commits are one.
    """
    commit = ["group_id", "topic", "partition", "committed_offset", "commit_time"]
    commits = offsets.select(*commit).distinct()
    both = positions.unionByName(commits.withColumn("offset", F.col("committed_offset")), allowMissingColumns=True)
    row = F.when(F.col("committed_offset").isNull(), F.struct("offset", "timestamp"))
    read = with_earlier_max(both, ["topic", "partition"], "offset", row, "last", block).where(F.col("committed_offset").isNotNull())
    ends = partition_bounds(positions).select("topic", "partition", "end")
    known = F.col("committed_offset") <= F.col("end")
    return read.join(ends, ["topic", "partition"], "left").select(
        *commit, F.when(known, F.col("last.offset")).alias("last_offset"), F.when(known, F.col("last.timestamp")).alias("last_time"),
    ).withColumn("delay_us", F.unix_micros("commit_time") - F.unix_micros("last_time"))


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay of every commit of every consumer group."""
    return delay_of_commits(_timed_positions(spark, data_dir), _offsets(spark, data_dir))


# The same results stated in DuckDB SQL over views ``consumer_offsets``, ``log_records`` and ``user_records``.
START_POSITIONS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION ALL SELECT topic, "partition", "offset" FROM user_records
),
bounds AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS "end" FROM recs GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS c
  FROM consumer_offsets GROUP BY ALL
)
SELECT g.group_id, g.topic, b."partition",
  CASE WHEN l.c BETWEEN b.earliest AND b."end" THEN l.c
       WHEN g.topic = 'user-profile' THEN b.earliest ELSE b."end" END AS start_offset,
  CASE WHEN l.c BETWEEN b.earliest AND b."end" THEN 'committed' ELSE 'reset' END AS origin
FROM groups g JOIN bounds b ON g.topic = b.topic
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = b."partition"
"""

RESUME_RECORDS_SQL = f"""
WITH starts AS ({START_POSITIONS_SQL}),
recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM log_records
    UNION ALL SELECT topic, "partition", "offset" FROM user_records)
)
SELECT s.group_id, r.topic, r."partition", r."offset"
FROM recs r JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
"""

CONSUMER_LAG_SQL = f"""
WITH starts AS ({START_POSITIONS_SQL}),
recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM log_records
    UNION ALL SELECT topic, "partition", "offset" FROM user_records)
),
bounds AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT s.group_id, s.topic, s."partition", s.start_offset, b.end_offset, b.end_offset - s.start_offset AS offset_lag,
  (SELECT count(*) FROM recs r WHERE r.topic = s.topic AND r."partition" = s."partition"
     AND r."offset" >= s.start_offset) AS records
FROM starts s JOIN bounds b ON s.topic = b.topic AND s."partition" = b."partition"
"""

LOGS_FROM_COMMITS_SQL = _VALID_SQL + f""",
starts AS ({START_POSITIONS_SQL})
SELECT v.hostname, v.namespace, v.log_type, v.cid, v.at_timestamp AS "timestamp"
FROM valid v JOIN starts s ON s.topic = v.topic AND s."partition" = v."partition"
WHERE s.group_id = 'logs-to-table' AND v."offset" >= s.start_offset AND v.draw > 90
"""

_TIMED_SQL = """timed AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM user_records
)"""

OFFSET_GAPS_SQL = f"""
WITH {_TIMED_SQL},
pairs AS (
  SELECT *, lag("offset") OVER w AS last_offset, lag("timestamp") OVER w AS last_time
  FROM timed WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", last_offset + 1 AS first_missing, "offset" - 1 AS last_missing,
  last_time AS time_before, "timestamp" AS time_after
FROM pairs WHERE "offset" > last_offset + 1
"""

COMMIT_DELAY_SQL = f"""
WITH {_TIMED_SQL},
commits AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_time FROM consumer_offsets),
ends AS (SELECT topic, "partition", max("offset") + 1 AS "end" FROM timed GROUP BY ALL)
SELECT c.*, t."offset" AS last_offset, t."timestamp" AS last_time, epoch_us(c.commit_time) - epoch_us(t."timestamp") AS delay_us
FROM commits c LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition" AND c.committed_offset <= e."end"
ASOF LEFT JOIN timed t ON t.topic = e.topic AND t."partition" = e."partition" AND t."offset" < c.committed_offset
"""
