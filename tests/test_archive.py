"""The archive by day and the hourly counts, against plain Python over whole tables and over a stream cut in parts."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from topicflow.plans import archive, logs
from topicflow.plans.logs import run_job
from topicflow.sources.topic import read_topic_dump

UTC = dt.timezone.utc


def plain_time(text, otherwise):
    text = text or ""
    try:
        if re.fullmatch(r"[0-9]{13}", text):
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9:]{8},[0-9]{3}", text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S,%f")
        if m := re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:]{8}\.[0-9]{3})(Z|([+-])([0-9]{2}):([0-5][0-9]))", text):
            away = dt.timedelta(hours=int(m[4] or 0), minutes=int(m[5] or 0))
            if away <= dt.timedelta(hours=14):
                return dt.datetime.strptime(m[1], "%Y-%m-%dT%H:%M:%S.%f") - (-away if m[3] == "-" else away)
    except ValueError:
        pass
    return otherwise


def test_event_times(spark):
    texts = ["2026-11-03T04:05:06.789Z", "2026-11-03T04:05:06.789+08:00", "2026-11-03T04:05:06.789-14:00", "2026-11-03T04:05:06.789+14:01",
             "2026-11-03 04:05:06,789", "1762142706789", "176214270678", "2026-02-30T04:05:06.789Z", "2026-11-03T24:00:00.000Z",
             "2026-11-03 04:05:60,000", " 2026-11-03 04:05:06,789", "2026-11-03T04:05:06.789Z\n", "", None, "2026-11-03T04:05:06Z"]
    broker = dt.datetime(2026, 11, 9)
    df = spark.createDataFrame([(i, t, broker) for i, t in enumerate(texts)], "i int, t string, b timestamp")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.i: r.us for r in df.select("i", F.unix_micros(archive.event_time(F.col("t"), F.timestamp_seconds(F.lit(5)))).alias("us")).collect()}
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = {i: plain_time(t, dt.datetime(1970, 1, 1, 0, 0, 5)).replace(tzinfo=UTC) for i, t in enumerate(texts)}
        assert got == {i: round(t.timestamp() * 1000) * 1000 for i, t in want.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    """Position to (event time in microseconds, fields) of every decoded record."""
    folder = f"{data_root}/{request.param}"
    times = {(r.topic, r.partition, r.offset): r.t for r in spark.read.parquet(f"{folder}/log_records.parquet").select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("t")).collect()}
    rows = {}
    for r in logs.decode_log_records(spark, folder).where("not bad").collect():
        at = (r.topic, r.partition, r.offset)
        own = plain_time(r.at_timestamp, None)
        rows[at] = (times[at] if own is None else round(own.replace(tzinfo=UTC).timestamp() * 1000) * 1000, r.hostname, r.namespace, r.log_type, r.message)
    return folder, rows


def test_archive_holds_every_decoded_record_on_its_day(spark, case):
    folder, rows = case
    table = archive.log_archive(spark, folder)
    got = [(*r[:3], r.us, r.day, *r[3:7]) for r in table.select(
        "topic", "partition", "offset", "hostname", "namespace", "log_type", "message", "day", F.unix_micros("event_time").alias("us")).collect()]
    day = lambda us: (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).date()
    assert Counter(got) == Counter((*at, us, day(us), *fields) for at, (us, *fields) in rows.items())


def plain_counts(rows):
    clock, out, hour = {}, {}, 3_600_000_000
    for (topic, partition, _), (us, _, namespace, _, _) in sorted(rows.items(), key=lambda x: x[0]):
        begin = us // hour * hour
        late = clock.get((topic, partition), -1) >= begin + hour
        out.setdefault((begin, namespace), [0, 0])[late] += 1
        clock[topic, partition] = max(clock.get((topic, partition), -1), us)
    return {k: tuple(v) for k, v in out.items()}


def _counts(df):
    return {(r.us, r.namespace): (r.on_time, r.late) for r in df.withColumn("us", F.unix_micros("hour")).collect()}


def test_hourly_counts(spark, case):
    folder, rows = case
    assert _counts(archive.log_rate_windows(spark, folder)) == plain_counts(rows)


class StopOnce(archive.HourlyCounts):
    """Fails once after each table that the third batch writes."""

    def __init__(self, *args):
        super().__init__(*args)
        for target in (self.late, self.counted, self.closed):
            target.write_batch = self._stop_after(target.write_batch)

    @staticmethod
    def _stop_after(write):
        stopped = []

        def wrapped(df, batch_id):
            write(df, batch_id)
            if batch_id == 2 and not stopped:
                stopped.append(True)
                raise RuntimeError("stopped on purpose")
        return wrapped


def test_hourly_counts_of_a_stream_in_parts_with_restarts(spark, data_root, scratch):
    dump = f"{data_root}/sf0.01/log_records.parquet"
    records = read_topic_dump(spark, dump)
    for i in range(5):  # every partition's records in order, with copies that come again later
        part = records.withColumn("part", F.ntile(5).over(Window.partitionBy("topic", "partition").orderBy("offset")))
        part.where((F.col("part") == i + 1) | (F.col("part") == i) & (F.col("offset") % 50 == 0)).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    job = StopOnce(f"{scratch}/counts", records.select("topic", "partition").distinct())
    failures = 0
    while True:
        try:
            run_job(job, read_topic_dump(spark, f"{scratch}/in", stream=True, max_files_per_trigger=1), f"{scratch}/checkpoint")
            break
        except Exception as e:
            assert "stopped on purpose" in str(e)
            failures += 1
    assert failures == 3
    assert _counts(job.totals(spark)) == _counts(archive.log_rate_windows(spark, f"{data_root}/sf0.01"))
    closed = job.closed.read(spark)
    assert 0 < closed.count() == closed.select("hour", "namespace").distinct().count()

