"""Read topic records, from a broker or from a dump of one, as a table or a stream.

Every reader returns the envelope columns of :data:`topicflow.schemas.ENVELOPE`:
``topic, partition, offset, timestamp, timestamp_type, key, value``, with ``value`` as
text. Downstream steps only read the columns they need, and Catalyst prunes the rest at
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.schemas import ENVELOPE

# Where a consumer with no usable committed position starts: the broker's reset policy.
RESET_EARLIEST = "earliest"
RESET_LATEST = "latest"


def read_topic_dump(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet dump of a topic. As a stream, new files become new micro-batches."""
    if not stream:
        return spark.read.schema(ENVELOPE).parquet(path)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A file stream watches a folder: watch the file's folder for that name only.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str, reset: str = RESET_LATEST,
                  group_prefix: str | None = None, extra: dict | None = None,
                  starting_offsets: str | None = None) -> dict:
    """Options for Spark's Kafka source.

    ``reset`` plays the role of a consumer's ``auto.offset.reset``: it only applies to a
    query's first run. A restarted query resumes from its own checkpoint.
    ``starting_offsets`` (per-partition JSON, see
    :func:`topicflow.operators.offsets.starting_offsets_option`) starts a first run from
    a consumer group's committed positions instead.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets or reset,
        # Stop rather than skip records the broker no longer holds.
        "failOnDataLoss": "true",
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: dict, stream: bool = True) -> DataFrame:
    """Read a Kafka topic (needs the Kafka connector on the classpath) as envelope rows."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )
