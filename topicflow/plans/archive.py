"""Log records by the moment at which they arose: a table divided by day, and counts for each hour.

Records reach a topic late now and then, so the broker's time does not tell when they arose. Their
own time is text in several forms, and some of it is useless; then the broker's time stands in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow import schemas
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.operators.running import with_earlier_max
from topicflow.plans.logs import run_job
from topicflow.schemas import POSITION
from topicflow.session import fresh_path
from topicflow.sinks.targets import TableTarget, attempt_path, only_missing
from topicflow.sources.topic import read_topic_dump
from topicflow.streaming.runner import fan_out
from topicflow.tables import LOG_RECORDS, table_path

_KINDS = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(), "timestamp": T.TimestampType()}


def _schema(columns: str) -> T.StructType:
    """Schema of ``name type, name type ...``; a session is not needed."""
    return T.StructType([T.StructField(name, _KINDS[kind]) for name, kind in map(str.split, columns.split(","))])


ARCHIVE = _schema("day date, event_time timestamp, topic string, partition int, offset bigint, "
                  "hostname string, namespace string, log_type string, message string")

_DATE, _TIME = r"\d{4}-\d{2}-\d{2}", r"\d{2}:\d{2}:\d{2}"
# Offsets from UTC reach 14 hours.
_ZONED = rf"^{_DATE}T{_TIME}\.\d{{3}}(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))\z"
_SPACED = rf"^{_DATE} {_TIME},\d{{3}}\z"
_MILLIS = r"^\d{13}\z"


def event_time(text: Column, otherwise: Column) -> Column:
    """The moment that a log record's own time text names, else ``otherwise``.

    Known forms: ``2026-11-03T04:05:06.789Z``, the same with an offset such as ``+08:00``,
    ``2026-11-03 04:05:06,789`` in UTC, and 13 digits of milliseconds. Null, any other text and
    times that do not exist give ``otherwise``. The session's time zone plays no part.
    """
    spaced = F.concat(F.translate(text, " ,", "T."), F.lit("Z"))
    found = (
        F.when(text.rlike(_ZONED), text.try_cast("timestamp"))
        .when(text.rlike(_SPACED), spaced.try_cast("timestamp"))
        .when(text.rlike(_MILLIS), F.timestamp_millis(text.try_cast("bigint")))
    )
    return F.coalesce(found, otherwise)


def utc_hour(time: str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


class LogArchive:
    """Keep every decoded log record in a table divided by the UTC day on which it arose.

    Late records land in the folder of their own day. Undecodable records are quarantined.
    Both tables are replay-safe, so a restarted stream stores each record once.
    """

    def __init__(self, table: TableTarget, quarantine: TableTarget, on_bad: str = "quarantine"):
        self.table, self.quarantine, self.on_bad = table, quarantine, on_bad

    def prepare(self, records: DataFrame) -> DataFrame:
        d = decode_logs(records, on_bad=self.on_bad, keep=[*POSITION, "timestamp", "value"])
        d = d.withColumn("event_time", event_time(F.col("at_timestamp"), F.col("timestamp")))
        day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
        return distinct_positions(d.select(
            *POSITION, "bad", F.when(F.col("bad"), F.col("value")).alias("value"), day.alias("day"), "event_time",
            "hostname", "namespace", "log_type", "message"))

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        fan_out(
            lambda b, i: self.table.write_batch(b.where(~F.col("bad")), i),
            lambda b, i: self.quarantine.write_batch(b.where(F.col("bad")), i),
        )(batch, batch_id)


class HourlyCounts:
    """Count log records by namespace and by the UTC hour in which they arose, while they stream in.

    Each topic partition has its own clock: the latest event time of its records so far. A record is late
    if its hour was over by that clock. Late records go to a table of their own. The on-time counts of an
    hour are final, and are given out once, when the clocks of all ``partitions`` (topic, partition) have
    passed the hour.

    Partitions deliver their records in the order of their offsets. So offsets that a partition has passed
    are copies, and don't count again. Clocks are stored after each micro-batch, one row for each partition;
    a batch that is replayed starts from the same clocks and writes the same rows.
    """

    _CLOCKS = "topic string, partition int, offset bigint, latest timestamp"

    def __init__(self, path: str, partitions: DataFrame):
        self.path, self.partitions = path.rstrip("/"), partitions
        counts = _schema("hour timestamp, namespace string, records bigint")
        self.late = TableTarget(f"{self.path}/late", _schema(
            "topic string, partition int, offset bigint, hour timestamp, namespace string, event_time timestamp"))
        self.counted, self.closed = TableTarget(f"{self.path}/counted", counts), TableTarget(f"{self.path}/closed", counts)

    def prepare(self, records: DataFrame) -> DataFrame:
        d = decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"])
        time = event_time(F.col("at_timestamp"), F.col("timestamp"))
        return d.select(*POSITION, "namespace", time.alias("event_time")).withColumn("hour", utc_hour("event_time"))

    def _clocks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The clocks before a batch."""
        for earlier in range(batch_id - 1, -1, -1):
            try:
                stored = spark.read.schema(self._CLOCKS).parquet(f"{self.path}/clocks/_batch={earlier}")
            except AnalysisException as e:
                only_missing(e)  # a batch without records
                continue
            return _latest(stored)
        return spark.createDataFrame([], self._CLOCKS)

    def _passed(self, clocks: DataFrame):
        """The time that all partitions have passed, or None."""
        row = self.partitions.join(clocks, ["topic", "partition"], "left").agg(
            F.min("latest").alias("passed"), F.count_if(F.col("latest").isNull()).alias("silent")).first()
        return None if row.silent else row.passed

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._clocks(spark, batch_id)
        clock = before.select("topic", "partition", F.col("offset").alias("mark"), "latest")
        new = batch.join(clock, ["topic", "partition"], "left").where("mark is null or offset > mark")
        rows = with_earlier_max(new.dropDuplicates(POSITION), ["topic", "partition"], "offset", F.col("event_time"), "seen")
        over = F.col("hour") + F.expr("interval 1 hour")
        rows = rows.withColumn("is_late", F.coalesce(F.greatest("seen", "latest") >= over, F.lit(False)))

        self.late.write_batch(rows.where("is_late"), batch_id)
        sums = fresh_path(spark, "hourly-sums")
        rows.groupBy("topic", "partition", "hour", "namespace", "is_late").agg(
            F.count("*").alias("records"), F.max("offset").alias("offset"), F.max("event_time").alias("latest")).write.parquet(sums)
        sums = spark.read.parquet(sums)
        self.counted.write_batch(
            sums.where("not is_late").groupBy("hour", "namespace").agg(F.sum("records").alias("records")), batch_id)

        after = _latest(before.unionByName(sums.select("topic", "partition", "offset", "latest")))
        passed, now = self._passed(before), self._passed(after)
        if now is not None:
            done = (over <= F.lit(now)) & (F.lit(True) if passed is None else over > F.lit(passed))
            self.closed.write_batch(self._on_time(spark).where(done), batch_id)
        after.coalesce(1).write.parquet(attempt_path(f"{self.path}/clocks", batch_id))

    def _on_time(self, spark: SparkSession) -> DataFrame:
        return self.counted.read(spark).groupBy("hour", "namespace").agg(F.sum("records").alias("records"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Columns hour, namespace, on_time, late, once the input has ended: hours still open count as they are."""
        closed = self.closed.read(spark)
        still_open = self._on_time(spark).join(closed.select("hour").distinct(), "hour", "left_anti")
        on_time = closed.unionByName(still_open).select("hour", "namespace", F.col("records").alias("on_time"), F.lit(0).alias("late"))
        late = self.late.read(spark).select("hour", "namespace", F.lit(0).alias("on_time"), F.lit(1).alias("late"))
        return on_time.unionByName(late).groupBy("hour", "namespace").agg(
            F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))


def _latest(clocks: DataFrame) -> DataFrame:
    return clocks.groupBy("topic", "partition").agg(F.max("offset").alias("offset"), F.max("latest").alias("latest"))


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job over the dump as a checkpointed stream; return the archive's rows."""
    root = fresh_path(spark, "log-archive")
    job = LogArchive(TableTarget(f"{root}/archive", ARCHIVE, divided_by=("day",)),
                     TableTarget(f"{root}/quarantine", schemas.QUARANTINE_LOG))
    run_job(job, read_topic_dump(spark, table_path(data_dir, LOG_RECORDS), stream=True), f"{root}/checkpoint")
    return job.table.read(spark)


def log_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by hour and namespace over the dump as a checkpointed stream; return on-time and late counts."""
    root, dump = fresh_path(spark, "hourly-counts"), table_path(data_dir, LOG_RECORDS)
    partitions = read_topic_dump(spark, dump).select("topic", "partition").distinct()
    job = HourlyCounts(f"{root}/counts", partitions)
    run_job(job, read_topic_dump(spark, dump, stream=True), f"{root}/checkpoint")
    return job.totals(spark)
