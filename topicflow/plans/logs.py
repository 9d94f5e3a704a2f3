"""Log pipelines over topic records of application logs.

DataFrame-level builders take envelope rows (batch or stream) and return DataFrames.
Each follows the same plan shape: decode the JSON payload once, apply the narrow
filters and projections, and only then remove replayed copies on the topic position.
Copies are equal in every column, so filtering first is exact, and the one shuffle
(the de-duplication) carries only the surviving rows and columns. No step keys a
shuffle on host, namespace or client id, so their skew does not create hot tasks.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.functions.draw import DEFAULT_SEED, keyed_draw
from topicflow.functions.records import encode_json
from topicflow.functions.text import extract_cid, field_lookup, first_per_key, is_blank, is_valid_id, kv_pairs
from topicflow.functions.text import nonempty_tokens, not_blank
from topicflow.operators.columns import add_columns_once
from topicflow.operators.decode import decode_logs
from topicflow.operators.dedupe import distinct_positions
from topicflow.operators.logs import LOG_TABLE_COLUMNS
from topicflow.operators.logs import valid_cid_logs as valid_cid_logs_of
from topicflow.operators.logs import with_cid
from topicflow.schemas import POSITION
from topicflow.session import fresh_path
from topicflow.sinks.index import HttpBulkIndexTarget
from topicflow.sinks.targets import BulkIndexTarget, TableTarget, TopicTarget
from topicflow.sources.topic import read_topic_dump
from topicflow.streaming.runner import fan_out, run
from topicflow.tables import LOG_RECORDS, table_path

# Index name used when none is configured.
DEFAULT_INDEX = "app-logs-index"

# Fields of a published fan-out message, in record order.
FAN_OUT_FIELDS = ["hostname", "namespace", "log_type", "cid", "message", "@timestamp", "num"]


def _good(records: DataFrame) -> DataFrame:
    return decode_logs(records, on_bad="drop")


def distinct_records(records: DataFrame) -> DataFrame:
    """Every topic position once, all envelope columns unchanged; nothing is decoded."""
    return distinct_positions(records)


def decoded_records(records: DataFrame) -> DataFrame:
    """Decoded log fields plus ``bad`` for every distinct position."""
    return distinct_positions(decode_logs(records, on_bad="flag"))


def bad_records(records: DataFrame) -> DataFrame:
    """Distinct records whose payload cannot be decoded, with the raw payload."""
    d = decode_logs(records, on_bad="flag", keep=[*POSITION, "value"])
    return distinct_positions(d.where(F.col("bad")).select(*POSITION, "value"))


def blank_message_records(records: DataFrame) -> DataFrame:
    """Decodable records whose message is blank (what the not-blank filter drops)."""
    d = _good(records)
    return distinct_positions(d.where(is_blank("message")).select(*POSITION, "message"))


def cid_records(records: DataFrame) -> DataFrame:
    """Client id of every decodable record with a non-blank message."""
    d = _good(records)
    return distinct_positions(d.where(not_blank("message")).select(*POSITION, extract_cid("message").alias("cid")))


def field_records(records: DataFrame, key: str, default: str) -> DataFrame:
    """Value of field ``key`` (or ``default``) for every decodable, non-blank message."""
    d = _good(records)
    value = field_lookup("message", key, default)
    return distinct_positions(d.where(not_blank("message")).select(*POSITION, value.alias("value")))


def token_rows(records: DataFrame) -> DataFrame:
    """One row per non-empty token of each decodable message, with its 1-based position."""
    d = _good(records).where(F.col("message").isNotNull()).select(*POSITION, "message")
    d = distinct_positions(d)
    return d.select(*POSITION, F.posexplode(nonempty_tokens("message")).alias("pos", "token")).select(
        *POSITION, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def kv_rows(records: DataFrame) -> DataFrame:
    """One row per record and distinct key of its ``key:value`` tokens; the last wins."""
    # A message without a colon has no pairs; inline of an empty array emits no rows.
    d = _good(records).where(F.instr("message", ":") > 0)
    sorted_pairs = d.select(*POSITION, kv_pairs("message").alias("_sorted"))
    pairs = sorted_pairs.select(*POSITION, first_per_key("_sorted").alias("kv"))
    return distinct_positions(pairs).select(*POSITION, F.inline("kv"))


def _valid(decoded: DataFrame) -> DataFrame:
    return valid_cid_logs_of(decoded)


def valid_rows(records: DataFrame) -> DataFrame:
    """Records with a non-blank message and a valid client id, in log-table columns."""
    v = _valid(_good(records))
    cols = [*POSITION, "hostname", "namespace", "log_type", "cid", F.col("at_timestamp").alias("timestamp")]
    return distinct_positions(v.select(*cols))


def draws(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keyed draw of every distinct position; the payload is not read."""
    return distinct_positions(records.select(*POSITION, keyed_draw(seed=seed).alias("draw")))


def random_seed() -> int:
    """A fresh seed for one run, for draws that need not be reproducible.

    Drawing through :func:`keyed_draw` with a seed chosen per run keeps every draw
    uniform and independent across records, while copies of one record (and the two
    sinks of the fan-out) still see the same value.
    """
    return secrets.randbits(31)


def sampled_rows(records: DataFrame, above: int = 90, seed: int | None = DEFAULT_SEED,
                 keep_position: bool = False) -> DataFrame:
    """Valid records whose draw is above ``above``: 9% for 90.

    ``seed=None`` draws with a fresh per-run seed (not reproducible).
    """
    seed = random_seed() if seed is None else seed
    v = _valid(_good(records)).where(keyed_draw(seed=seed) > F.lit(above))
    cols = [*POSITION, "hostname", "namespace", "log_type", "cid", F.col("at_timestamp").alias("timestamp")]
    out = distinct_positions(v.select(*cols))
    return out if keep_position else out.select(*LOG_TABLE_COLUMNS)


def fan_out_rows(records: DataFrame, above: int = 95, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Valid records with ``num`` (the draw) above ``above``, with position and message."""
    seed = random_seed() if seed is None else seed
    v = _valid(_good(records)).withColumn("num", keyed_draw(seed=seed)).where(F.col("num") > F.lit(above))
    cols = [*POSITION, "hostname", "namespace", "log_type", "cid", "message", "at_timestamp", "num"]
    return distinct_positions(v.select(*cols))


def table_rows(rows: DataFrame, with_num: bool) -> DataFrame:
    """Log-table columns of job rows, after the topic position, which targets may store as a key."""
    num = F.col("num").cast("int") if with_num else F.lit(None).cast("int")
    cols = [*POSITION, "hostname", "namespace", "log_type", "cid", F.col("at_timestamp").alias("timestamp"), num.alias("num")]
    return rows.select(*cols)


def topic_messages(rows: DataFrame) -> DataFrame:
    """Published fan-out messages: one JSON object per kept record, nulls omitted."""
    fields = [(f, F.col("at_timestamp") if f == "@timestamp" else F.col(f)) for f in FAN_OUT_FIELDS]
    return rows.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        encode_json(fields).alias("value"),
    )


def doc_id() -> F.Column:
    """Document id of a record: ``topic:partition:offset``."""
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def index_documents(decoded: DataFrame) -> DataFrame:
    """``(doc_id, source)`` of decoded records; ``source`` holds the non-null fields."""
    fields = [(f, F.col("at_timestamp") if f == "@timestamp" else F.col(f)) for f in schemas.LOG_FIELDS]
    return decoded.select(doc_id().alias("doc_id"), encode_json(fields).alias("source"))


# ---------------------------------------------------------------------------------------
# Jobs with sinks. Each works on a table (one batch) or a stream (checkpointed batches).


class LogsToTable:
    """Sampled log-to-table job: valid ids, draw above 90, appended to the log table.

    Undecodable records are quarantined with their raw payload. Both outputs are
    replay-safe tables, so a restarted stream stores each record once. ``distinct=False``
    skips the removal of replayed copies, for inputs that have none by construction.
    """

    def __init__(self, table: TableTarget, quarantine: TableTarget, above: int = 90, seed: int = DEFAULT_SEED,
                 distinct: bool = True, on_bad: str = "quarantine"):
        self.table, self.quarantine, self.above, self.seed = table, quarantine, above, seed
        self.distinct, self.on_bad = distinct, on_bad

    def prepare(self, records: DataFrame) -> DataFrame:
        d = decode_logs(records, on_bad=self.on_bad, keep=[*POSITION, "timestamp", "value"])
        # The draw comes first: few records then need their client id.
        d = with_cid(d.where(F.col("bad") | (keyed_draw(seed=self.seed) > F.lit(self.above))))
        rows = d.where(F.col("bad") | (not_blank("message") & is_valid_id("cid"))).select(
            *POSITION, "timestamp", "bad", F.when(F.col("bad"), F.col("value")).alias("value"),
            "hostname", "namespace", "log_type", "cid", "at_timestamp",
        )
        return distinct_positions(rows) if self.distinct else rows

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        fan_out(
            lambda b, i: self.table.write_batch(table_rows(b.where(~F.col("bad")), with_num=False), i),
            lambda b, i: self.quarantine.write_batch(b.where(F.col("bad")), i),
        )(batch, batch_id)


class LogsFanOut:
    """Fan-out job: valid ids with ``num`` above 95, to the log table and a topic.

    Each micro-batch is computed once and written to both sinks; the table write is
    replay-safe, the topic publish is at-least-once. ``seed=None`` uses a fresh random
    seed per job object instead of the reproducible keyed draw; a stream that may be
    restarted should pass a fixed seed (any value), so that a replayed batch draws the
    same ``num`` as the messages already published.
    """

    def __init__(self, table: TableTarget, topic: TopicTarget, quarantine: TableTarget, above: int = 95,
                 seed: int | None = DEFAULT_SEED, distinct: bool = True, on_bad: str = "quarantine"):
        self.table, self.topic, self.quarantine, self.above = table, topic, quarantine, above
        self.seed = random_seed() if seed is None else seed
        self.distinct, self.on_bad = distinct, on_bad

    def prepare(self, records: DataFrame) -> DataFrame:
        d = decode_logs(records, on_bad=self.on_bad, keep=[*POSITION, "timestamp", "value"])
        # Bad records are kept for the quarantine, so the draw filter cannot move below
        # the parse; compute the draw once instead of once per use. It comes before the
        # client id, which few records then need.
        d = add_columns_once(d, {"num": keyed_draw(seed=self.seed)})
        d = with_cid(d.where(F.col("bad") | (F.col("num") > F.lit(self.above))))
        rows = d.where(F.col("bad") | (not_blank("message") & is_valid_id("cid"))).select(
            *POSITION, "timestamp", "bad", F.when(F.col("bad"), F.col("value")).alias("value"),
            "hostname", "namespace", "log_type", "cid", "message", "at_timestamp", "num",
        )
        return distinct_positions(rows) if self.distinct else rows

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        fan_out(
            lambda b, i: self.table.write_batch(table_rows(b.where(~F.col("bad")), with_num=True), i),
            lambda b, i: self.topic.write_batch(topic_messages(b.where(~F.col("bad"))), i),
            lambda b, i: self.quarantine.write_batch(b.where(F.col("bad")), i),
        )(batch, batch_id)


class LogsToIndex:
    """Index every decodable log record as a JSON document with id ``topic:partition:offset``.

    Replays and repeated records overwrite their own document, so the index needs no
    de-duplication; undecodable records go to the quarantine table. On a stream
    the quarantine removes copies within each micro-batch; wrap ``deliver`` in an
    :class:`~topicflow.streaming.gate.OffsetGate` to remove them across batches too.
    """

    def __init__(self, index: BulkIndexTarget | HttpBulkIndexTarget, quarantine: TableTarget, on_bad: str = "quarantine"):
        self.index, self.quarantine, self.on_bad = index, quarantine, on_bad

    def prepare(self, records: DataFrame) -> DataFrame:
        d = decode_logs(records, on_bad=self.on_bad, keep=[*POSITION, "value"])
        return d.select(
            *POSITION, "bad", F.when(F.col("bad"), F.col("value")).alias("value"),
            "hostname", "namespace", "log_type", "message", "at_timestamp",
        )

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        fan_out(
            # Ids come from the position: copies in one batch index the same document.
            lambda b, i: self.index.write_batch(index_documents(b.where(~F.col("bad"))), i),
            lambda b, i: self.quarantine.write_batch(distinct_positions(b.where(F.col("bad"))), i),
        )(batch, batch_id)


def run_job(job, records: DataFrame, checkpoint: str | None = None, query_name: str | None = None):
    """Run a job over a table or a stream of topic records."""
    return run(job.prepare(records), job.deliver, checkpoint, query_name)


# ---------------------------------------------------------------------------------------
# Entry points over a folder of tables: each takes (spark, data_dir).


def _records(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    return read_topic_dump(spark, table_path(data_dir, LOG_RECORDS), stream=stream)


def distinct_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(_records(spark, data_dir))


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_records(_records(spark, data_dir))


def quarantine_bad_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write undecodable records to their own table and return its rows."""
    target = TableTarget(out or fresh_path(spark, "quarantine-logs"), schemas.QUARANTINE_LOG)
    target.write_batch(bad_records(_records(spark, data_dir)), 0)
    return target.read(spark)


def blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_message_records(_records(spark, data_dir))


def extract_cids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cid_records(_records(spark, data_dir))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(_records(spark, data_dir))


def message_kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv_rows(_records(spark, data_dir))


def message_status_lookup(spark: SparkSession, data_dir: str, key: str = "status", default: str = "none") -> DataFrame:
    """Field lookup with a configurable key; ``status`` with default ``none`` here."""
    return field_records(_records(spark, data_dir), key, default)


def valid_cid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(_records(spark, data_dir))


def keyed_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return draws(_records(spark, data_dir))


def sample_valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseeded 9% sample of the valid-id records (a fresh seed per run)."""
    return sampled_rows(_records(spark, data_dir), above=90, seed=None, keep_position=True)


def fan_out_topic_messages(spark: SparkSession, data_dir: str, topic: TopicTarget | None = None) -> DataFrame:
    """Publish the fan-out messages, without keys, to ``topic`` (default: a new folder); return them.

    The messages are stored first, so that those published are those returned.
    """
    path = fresh_path(spark, "fan-out-messages")
    topic_messages(fan_out_rows(_records(spark, data_dir))).write.parquet(path)
    messages = spark.read.parquet(path)
    (topic or TopicTarget(fresh_path(spark, "fan-out-topic"))).write_batch(messages, 0)
    return messages


def logs_to_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the sampled log-to-table job over the records that ``out`` has not seen yet; return the table's rows."""
    root = out or fresh_path(spark, "logs-to-table")
    job = LogsToTable(TableTarget(f"{root}/demo_log", schemas.LOG_TABLE),
                      TableTarget(f"{root}/quarantine", schemas.QUARANTINE_LOG))
    run_job(job, _records(spark, data_dir, stream=True), f"{root}/checkpoint")
    return job.table.read(spark).drop("num")


def _fan_out(spark: SparkSession, data_dir: str, seed, root: str) -> DataFrame:
    job = LogsFanOut(TableTarget(f"{root}/demo_log", schemas.LOG_TABLE), TopicTarget(f"{root}/topic"),
                     TableTarget(f"{root}/quarantine", schemas.QUARANTINE_LOG), seed=seed)
    run_job(job, _records(spark, data_dir, stream=True), f"{root}/checkpoint")
    return job.table.read(spark)


def logs_fan_out(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the fan-out job over the records that ``out`` has not seen yet; return the log table's rows."""
    return _fan_out(spark, data_dir, DEFAULT_SEED, out or fresh_path(spark, "logs-fan-out"))


def logs_fan_out_unseeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fan-out job with a fresh random seed; return the log table's rows."""
    return _fan_out(spark, data_dir, None, fresh_path(spark, "logs-fan-out-unseeded"))


def logs_to_index(spark: SparkSession, data_dir: str, index: BulkIndexTarget | HttpBulkIndexTarget,
                  out: str | None = None) -> None:
    """Index every decodable record that ``out``, with the job's checkpoint and quarantine, has not seen yet."""
    root = out or fresh_path(spark, "logs-to-index")
    job = LogsToIndex(index, TableTarget(f"{root}/quarantine", schemas.QUARANTINE_LOG))
    run_job(job, _records(spark, data_dir, stream=True), f"{root}/checkpoint")


def indexed_documents(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Write every decodable record to bulk-index files; return the documents ``(doc_id, source)`` they leave in an index."""
    target = BulkIndexTarget(fresh_path(spark, "indexed-documents"), index)
    logs_to_index(spark, data_dir, target)
    return target.read_documents(spark)


def index_bulk_lines(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Write bulk-index lines to a folder; return them as ``(doc_id, action, source)``."""
    target = BulkIndexTarget(fresh_path(spark, "index-bulk-lines"), index)
    docs = index_documents(distinct_positions(_good(_records(spark, data_dir))))
    target.write_batch(docs, 0)
    meta = F.from_json("action", "index struct<_index string, _id string>")
    return target.read_pairs(spark).select(meta["index"]["_id"].alias("doc_id"), "action", "source")


# ---------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL for the deterministic log queries, over a view ``log_records``.
# Used by the tests to check the Spark plans against an independent engine.

_NOT_BLANK = (
    "regexp_matches({c}, '[^\\t-\\r\\x1C-\\x20\\x{{1680}}\\x{{2000}}-\\x{{2006}}"
    "\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]')"
)
_TOKENS = "regexp_split_to_array({c}, '[ \\t\\n\\x0B\\f\\r]')"


def _lookup_sql(key: str, default: str) -> str:
    last = f"list_filter({_TOKENS.format(c='message')}, lambda t: starts_with(t, '{key}:'))"
    return (
        f"CASE WHEN len({last}) = 0 THEN '{default}' "
        f"ELSE replace(substr({last}[-1], {len(key) + 2}), '''', '') END"
    )


DECODED_LOGS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM log_records
),
decoded AS (
  SELECT topic, "partition", "offset",
         CASE WHEN is_object THEN json_extract_string(value, '$.hostname') END AS hostname,
         CASE WHEN is_object THEN json_extract_string(value, '$.namespace') END AS namespace,
         CASE WHEN is_object THEN json_extract_string(value, '$.log_type') END AS log_type,
         CASE WHEN is_object THEN json_extract_string(value, '$.message') END AS message,
         CASE WHEN is_object THEN json_extract_string(value, '$."@timestamp"') END AS at_timestamp
  FROM recs WHERE is_object
)
"""

DISTINCT_LOG_RECORDS_SQL = (
    'SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value FROM log_records'
)

BLANK_MESSAGES_SQL = DECODED_LOGS_SQL + f"""
SELECT topic, "partition", "offset", message FROM decoded
WHERE message IS NULL OR NOT {_NOT_BLANK.format(c='message')}
"""

CLIENT_IDS_SQL = DECODED_LOGS_SQL + f"""
SELECT topic, "partition", "offset", {_lookup_sql('cid', '0')} AS cid FROM decoded
WHERE message IS NOT NULL AND {_NOT_BLANK.format(c='message')}
"""

STATUS_FIELD_SQL = DECODED_LOGS_SQL + f"""
SELECT topic, "partition", "offset", {_lookup_sql('status', 'none')} AS value FROM decoded
WHERE message IS NOT NULL AND {_NOT_BLANK.format(c='message')}
"""

MESSAGE_TOKENS_SQL = DECODED_LOGS_SQL + f"""
SELECT topic, "partition", "offset", CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT topic, "partition", "offset",
             list_filter({_TOKENS.format(c='message')}, lambda t: t <> '') AS toks
      FROM decoded WHERE message IS NOT NULL)
"""

_VALID_SQL = DECODED_LOGS_SQL + f""",
with_cid AS (
  SELECT *, {_lookup_sql('cid', '0')} AS cid FROM decoded
  WHERE message IS NOT NULL AND {_NOT_BLANK.format(c='message')}
),
valid AS (
  SELECT *, CAST(CAST(concat('0x', substr(md5(concat_ws(':', '42', topic, "partition", "offset")), 1, 8))
                 AS BIGINT) % 100 AS INTEGER) AS draw
  FROM with_cid WHERE {_NOT_BLANK.format(c='cid')} AND cid NOT IN ('0', 'null')
)
"""

VALID_CID_LOGS_SQL = _VALID_SQL + """
SELECT topic, "partition", "offset", hostname, namespace, log_type, cid, at_timestamp AS "timestamp" FROM valid
"""

KEYED_DRAW_SQL = """
SELECT DISTINCT topic, "partition", "offset",
  CAST(CAST(concat('0x', substr(md5(concat_ws(':', '42', topic, "partition", "offset")), 1, 8)) AS BIGINT) % 100
       AS INTEGER) AS draw
FROM log_records
"""

SAMPLED_LOGS_SQL = _VALID_SQL + """
SELECT hostname, namespace, log_type, cid, at_timestamp AS "timestamp" FROM valid WHERE draw > 90
"""

FAN_OUT_LOGS_SQL = _VALID_SQL + """
SELECT hostname, namespace, log_type, cid, at_timestamp AS "timestamp", draw AS num FROM valid WHERE draw > 95
"""
