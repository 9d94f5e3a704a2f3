"""Sink targets written once per micro-batch (or once for a batch run).

No target deletes or overwrites anything: every write goes to a new attempt folder
``_batch=<id>/_attempt=<time>-<uuid>``. Delivery guarantees:

- :class:`TableTarget` is replay-safe (exactly-once with a checkpointed stream): after
  an attempt's files are written it records a commit, and readers keep one committed
  attempt per writer and batch, so every run adds its rows. A batch replayed after a failure recomputes the same rows, so which
  committed attempt is read does not matter, and an attempt cut off before its commit
  is never read.
- :class:`TopicTarget` publishes at least once: a replayed batch publishes again.
- :class:`BulkIndexTarget` writes bulk-index request lines whose document ids are
  stable, so replayed attempts overwrite their own documents when loaded.
- :class:`TextTarget` and :class:`ConsoleTarget` render lines for people.

Each target's ``write_batch(df, batch_id)`` runs distributed Spark writes; nothing is
collected to the driver.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from topicflow.operators.joins import join_bounded
from topicflow.sinks.writers import writer_id

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"
COMMITS = "_commits"


def new_attempt() -> str:
    """A fresh, time-ordered attempt id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one write attempt of ``batch_id`` under ``root``."""
    return f"{root}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={new_attempt()}"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _record_commit(spark: SparkSession, root: str, batch_id: int, attempt: str, writer: str | None = None) -> None:
    """Append the one-row commit record ``(writer, batch, attempt)`` of a completed write."""
    record = spark.range(1).select(
        F.lit(writer_id(spark, writer)).alias("writer"), F.lit(int(batch_id)).cast("long").alias("batch"),
        F.lit(attempt).alias("attempt"),
    )
    record.write.mode("errorifexists").parquet(f"{root}/{COMMITS}/{batch_id}-{attempt}")


def only_missing(error: AnalysisException) -> None:
    """Nothing written yet reads as empty; any other failure to read is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class TableTarget:
    """A Parquet table folder written one attempt folder per micro-batch.

    ``write_batch`` writes the rows to a new attempt folder, then appends a one-row
    commit record ``(writer, batch, attempt)`` under ``_commits``. :meth:`read` keeps, for
    each writer and batch, the rows of its earliest committed attempt, so replays and attempts that
    stopped half-way never add rows. Nothing is ever deleted. The writer is the stream
    (by its checkpoint) or the single batch run, unless ``writer`` names one.
    Each attempt is divided into folders by the columns ``divided_by``; readers that filter on them skip the others.
    """

    def __init__(self, path: str, schema: T.StructType, writer: str | None = None, divided_by: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.writer = writer
        self.divided_by = divided_by

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        folder = attempt_path(self.path, batch_id)
        _conform(df, self.schema).write.mode("errorifexists").partitionBy(*self.divided_by).parquet(folder)
        _record_commit(df.sparkSession, self.path, batch_id, folder.rsplit("=", 1)[1], self.writer)

    def is_written(self, spark: SparkSession) -> bool:
        """Whether any batch, even one without rows, is complete."""
        try:
            return not spark.read.schema("batch long").parquet(f"{self.path}/{COMMITS}/*").isEmpty()
        except AnalysisException as e:
            only_missing(e)
            return False

    def compact_into(self, spark: SparkSession, path: str, rows_per_file: int = 5_000_000) -> "TableTarget":
        """Rewrite all batches into a new table at ``path`` with few, bounded files.

        A long-running stream leaves one small folder per micro-batch; readers of the
        compacted copy list and open far fewer files. The rows are unchanged and the
        source table is left as it is; ``path`` must not hold a table yet. Returns the
        new table (its rows form batch 0).
        """
        target = TableTarget(path, self.schema, divided_by=self.divided_by)
        rows = self.read(spark)
        folder = attempt_path(target.path, 0)
        rows.write.mode("errorifexists").partitionBy(*self.divided_by).option(
            "maxRecordsPerFile", str(rows_per_file)).parquet(folder)
        _record_commit(spark, target.path, 0, folder.rsplit("=", 1)[1])
        return target

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(
            [
                *self.schema.fields,
                T.StructField(BATCH_COLUMN, T.LongType(), True),
                T.StructField(ATTEMPT_COLUMN, T.StringType(), True),
            ]
        )
        names = [f"`{f.name}`" for f in self.schema.fields]
        try:
            data = spark.read.schema(full).parquet(self.path)
            # Globbing the record folders: Spark skips a folder named with a leading "_"
            # when it lists one, which keeps the records out of the table's own rows.
            commits = spark.read.schema("writer string, batch long, attempt string").parquet(f"{self.path}/{COMMITS}/*")
        except AnalysisException as e:
            only_missing(e)
            return spark.createDataFrame([], self.schema)
        # The earliest committed attempt of each batch; attempt ids are unique in a table.
        chosen = commits.groupBy("writer", "batch").agg(F.min("attempt").alias(ATTEMPT_COLUMN)).select(ATTEMPT_COLUMN)
        return join_bounded(data, chosen, ATTEMPT_COLUMN, 1_000_000, "left_semi").select(*names)


class TopicTarget:
    """Publish JSON messages, without a key, to a topic.

    With ``kafka_options`` the messages go to Kafka (the connector must be on the
    classpath). Otherwise ``path`` is a folder standing in for the topic: every write
    appends text files with one message per line. Either way a replayed batch publishes
    its messages again (at-least-once); copies are identical.
    """

    def __init__(self, path: str | None = None, kafka_options: dict | None = None, topic: str | None = None):
        if not path and not kafka_options:
            raise ValueError("give a folder path or Kafka options")
        self.path = path.rstrip("/") if path else None
        self.kafka_options = kafka_options
        self.topic = topic

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        messages = df.select(F.col("value").cast("string").alias("value"))
        if self.kafka_options:
            w = messages.write.format("kafka").options(**self.kafka_options)
            if self.topic:
                w = w.option("topic", self.topic)
            w.save()
        else:
            messages.write.mode("append").text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Messages in the folder (one row per published copy)."""
        try:
            return spark.read.text(self.path)
        except AnalysisException as e:
            only_missing(e)
            return spark.createDataFrame([], "value string")


class BulkIndexTarget:
    """Bulk-index request lines for a search index, one folder per micro-batch.

    Each document becomes an action line ``{"index": {"_index": I, "_id": id}}``
    directly followed by its source line. Files hold at most ``docs_per_file``
    documents, so each file is one bounded bulk request for the loader. A replayed
    batch writes a new attempt folder with the same documents under the same ids, so
    loading the files leaves one document per id.
    """

    def __init__(self, path: str, index: str, docs_per_file: int = 20_000):
        self.path = path.rstrip("/")
        self.index = index
        self.docs_per_file = docs_per_file

    def action(self, doc_id="doc_id"):
        meta = F.struct(F.lit(self.index).alias("_index"), F.col(doc_id).alias("_id"))
        return F.to_json(F.struct(meta.alias("index")))

    def write_batch(self, docs: DataFrame, batch_id: int) -> None:
        pair = F.concat_ws("\n", self.action(), F.col("source"))
        (
            docs.select(pair.alias("value"))
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", str(self.docs_per_file))
            .text(attempt_path(self.path, batch_id))
        )

    def read_pairs(self, spark: SparkSession) -> DataFrame:
        """Every ``(action, source)`` line pair in the files, one row per pair.

        A pair is what lies between the beginnings of two action lines, so files are read in splits.
        No source may itself begin like an action line of this index.
        """
        begin = f'{{"index":{{"_index":{json.dumps(self.index, ensure_ascii=False)},"_id":'
        try:
            found = spark.read.option("lineSep", f"\n{begin}").text(self.path)
        except AnalysisException as e:
            only_missing(e)
            return spark.createDataFrame([], "action string, source string")
        # The first pair of a file still has the beginning of its action line.
        rest = F.when(F.startswith("value", F.lit(begin)), F.substr("value", F.lit(len(begin) + 1))).otherwise(F.col("value"))
        lines = F.split(rest, "\n")
        return found.where(F.length("value") > 0).select(
            F.concat(F.lit(begin), F.get(lines, F.lit(0))).alias("action"), F.get(lines, F.lit(1)).alias("source"))

    def read_documents(self, spark: SparkSession) -> DataFrame:
        """The indexed state: one row per document id, ``(doc_id, source)``.

        A replayed document carries identical content, so which copy is kept does not
        matter.
        """
        meta = F.from_json("action", "index struct<_index string, _id string>")
        docs = self.read_pairs(spark).select(meta["index"]["_id"].alias("doc_id"), "source")
        return docs.dropDuplicates(["doc_id"])


class TextTarget:
    """Append rendered text lines to a folder of text files (a replay prints again)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.select(F.col(df.columns[0]).cast("string")).write.mode("errorifexists").text(
            attempt_path(self.path, batch_id)
        )


def _print_partition(rows) -> None:
    for r in rows:
        print(r[0])


class ConsoleTarget:
    """Print each row on the standard output of the task that holds it, columns joined by commas."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")) for c in df.columns]
        df.select(F.concat_ws(", ", *values)).foreachPartition(_print_partition)
