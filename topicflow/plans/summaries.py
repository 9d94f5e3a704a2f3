"""Answers for any range of time from small stored summaries, and the most frequent fields.

Summaries are sketches that can be merged. One is stored for each day or hour, so a range of
days or hours is answered without reading any log record again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import field_lookup, first_per_key, kv_pairs, strip_quotes, tokens
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.operators.joins import join_bounded
from topicflow.operators.logs import valid_cid_logs
from topicflow.plans.archive import utc_hour
from topicflow.schemas import POSITION
from topicflow.session import fresh_path
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import LOG_RECORDS, table_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_dump(spark, table_path(data_dir, LOG_RECORDS))


def _write(summaries: DataFrame, path: str) -> DataFrame:
    summaries.write.parquet(path)
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


# ---------------------------------------------------------------------------------------
# Distinct clients


def clients_by_day(records: DataFrame) -> DataFrame:
    """Distinct (day, cid) of records with a valid client id, by UTC day of the broker time.

    Copies of a record name the same client on the same day, so they need no removal of their own.
    """
    v = valid_cid_logs(decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return v.select(day.alias("day"), "cid").distinct()


def client_summaries(daily: DataFrame) -> DataFrame:
    """One row a day: a sketch of its clients. 64 KB at most, with a standard error of 0.4%."""
    return daily.groupBy("day").agg(F.hll_sketch_agg("cid", 16).alias("clients"))


def estimate_clients(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each summary's day, about how many clients were active on it or the ``days`` - 1 days before."""
    covers = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("last")
    merged = summaries.select(covers, "day", "clients").groupBy("last").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients"), F.max("day").alias("day"))
    return merged.where(F.col("last") == F.col("day")).select("day", "clients")


def count_clients(daily: DataFrame, days: int = 7) -> DataFrame:
    """The exact number for the same ranges.

    A client counts from a day on which it is active until ``days`` later, or until it is active again and counts
    anew. So each active day adds a client at one end and takes it away at the other, and sums over the days do the rest.
    """
    again = F.lead("day").over(Window.partitionBy("cid").orderBy("day"))
    spans = daily.select("day", F.least(F.date_add("day", days), again).alias("until"))
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change"), F.lit(True).alias("active")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"), F.lit(False).alias("active")))).alias("c"))
    by_day = changes.groupBy("c.day").agg(F.sum("c.change").alias("change"), F.max("c.active").alias("active"))
    total = F.sum("change").over(Window.orderBy("day"))  # one row a day
    return by_day.select("day", "active", total.alias("exact_clients")).where("active").drop("active")


def rolling_clients(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct clients of each 7 days, estimated from stored daily summaries, with the exact number beside it."""
    daily = clients_by_day(_records(spark, data_dir))
    summaries = _write(client_summaries(daily), out or fresh_path(spark, "client-summaries"))
    return estimate_clients(summaries).join(count_clients(daily), "day").select("day", "clients", "exact_clients")


# ---------------------------------------------------------------------------------------
# Durations


def request_durations(records: DataFrame) -> DataFrame:
    """log_type, hour and milliseconds of every record with a field like ``took:31ms`` of 1 to 9 digits."""
    d = decode_logs(records, on_bad="drop", keep=[*POSITION, "timestamp"])
    millis = F.regexp_extract(field_lookup("message", "took", ""), r"^([0-9]{1,9})ms\z", 1)
    rows = d.select(*POSITION, "log_type", utc_hour("timestamp").alias("hour"), millis.alias("ms")).where("ms != ''")
    return distinct_positions(rows).select("log_type", "hour", F.col("ms").cast("bigint").alias("ms"))


def duration_summaries(durations: DataFrame) -> DataFrame:
    """One row for each log type and hour: the number of durations, and a sketch of them that errs by 0.2% in rank."""
    return durations.groupBy("log_type", "hour").agg(
        F.count("*").alias("durations"), F.kll_sketch_agg_bigint("ms", 2048).alias("sketch"))


def rolling_durations(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Median and 99th percentile over each summary's hour and the ``hours`` - 1 hours before it."""
    span = F.sequence(F.col("hour"), F.col("hour") + F.make_dt_interval(hours=F.lit(hours - 1)), F.expr("interval 1 hour"))
    merged = summaries.select("log_type", F.col("hour").alias("own"), "durations", "sketch", F.explode(span).alias("hour")).groupBy(
        "log_type", "hour").agg(F.sum("durations").alias("durations"), F.kll_merge_agg_bigint("sketch").alias("sketch"), F.max("own").alias("own"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.where(F.col("own") == F.col("hour")).select(
        "log_type", "hour", "durations", quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))


def duration_quantiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Request durations of the last 24 hours, hour by hour and log type, from stored hourly summaries."""
    path = out or fresh_path(spark, "duration-summaries")
    return rolling_durations(_write(duration_summaries(request_durations(_records(spark, data_dir))), path))


# ---------------------------------------------------------------------------------------
# Frequent fields


def most_frequent_fields(records: DataFrame, top: int = 100, buckets: int = 1 << 18) -> DataFrame:
    """The ``top`` key:value fields that the most records carry, with exact counts; ties by key, then value.

    Most fields are rare, such as the ids of requests, and are never shuffled. Tokens are counted by a hash with
    few values first. No field is more frequent than its hash value. The fields of the most frequent
    hash values are counted exactly; what the last of their best ``top`` has is needed to be among the best of all. So
    only fields whose hash value reaches it remain to be counted, most often none. Copies of a record, and tokens that a
    later one with the same key overrules, only raise the first counts, which are upper bounds.

    The exact counts take in every row, which tasks add up by themselves. What copies add is then taken off again, so
    that only records with copies are shuffled.
    """
    bucket = lambda token: F.pmod(F.xxhash64(strip_quotes(token)), F.lit(buckets)).cast("int").alias("bucket")
    with_fields = lambda rows: decode_logs(rows, on_bad="drop").where(F.instr("message", ":") > 0)
    found = with_fields(records).select(F.explode(tokens("message")).alias("token")).where(F.instr("token", ":") > 0)
    sizes = _write(found.groupBy(bucket("token")).count(), fresh_path(records.sparkSession, "field-buckets"))

    several = records.groupBy(*[F.col(c).alias(f"_{c}") for c in POSITION]).count().where("count > 1").drop("count")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POSITION]
    copied = join_bounded(records, several, same, 1_000_000, "left_semi")

    def fields(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        """Those in some buckets. There are at most ``buckets`` of these, so they can be broadcast."""
        pairs = with_fields(rows).select(*POSITION, kv_pairs("message").alias("pairs")).select(*POSITION, F.inline(first_per_key("pairs")))
        return pairs.withColumn("bucket", bucket(F.concat("key", F.lit(":"), "value"))).join(
            F.broadcast(chosen.select("bucket")), "bucket", "left_semi")

    def best(counts: DataFrame) -> DataFrame:
        return counts.orderBy(F.desc("records"), "key", "value").limit(top)

    def count(chosen: DataFrame) -> DataFrame:
        every = fields(records, chosen).groupBy("key", "value").agg(F.count("*").alias("n"))
        surplus = fields(copied, chosen).groupBy(*POSITION, "key", "value").agg((1 - F.count("*")).alias("n"))
        return best(every.union(surplus.select("key", "value", "n")).groupBy("key", "value").agg(F.sum("n").alias("records")))

    first = _write(sizes.orderBy(F.desc("count")).limit(20 * top), fresh_path(records.sparkSession, "frequent-buckets"))
    counted = _write(count(first), fresh_path(records.sparkSession, "field-counts"))
    last = counted.agg(F.count("*").alias("n"), F.min("records").alias("least")).first()
    rest = sizes.where(F.col("count") >= (last.least if last.n == top else 0)).join(F.broadcast(first), "bucket", "left_anti")
    return best(counted if rest.isEmpty() else counted.union(count(rest)))


def frequent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent fields of all log records."""
    return most_frequent_fields(_records(spark, data_dir))
