"""Dry-run of the default ``fail`` policy over a topic dump.

The production jobs can run with ``on_bad="fail"``, which stops the job at the first
record that cannot be decoded. Before switching a job to that policy, a team wants to
know whether a dump would stop it: this runs the decode under the policy and reports
the outcome as a one-row table instead of raising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.decode import decode_logs, decode_users
from topicflow.sources.topic import read_topic_dump
from topicflow.tables import LOG_RECORDS, USER_RECORDS, table_path

_DECODERS = {USER_RECORDS: decode_users, LOG_RECORDS: decode_logs}


def run_fail_policy(records: DataFrame, decoder) -> tuple[bool, str | None]:
    """Decode every record under the ``fail`` policy; return ``(failed, error text)``."""
    try:
        decoder(records, on_bad="fail").write.format("noop").mode("overwrite").save()
    except Exception as e:  # the job failure surfaces as a Spark or Py4J error
        text = str(e)
        at = text.find("undecodable record: ")
        if at < 0:  # not the policy's doing
            raise
        return True, text[at:].splitlines()[0]
    return False, None


def fail_policy_report(spark: SparkSession, data_dir: str, table: str = USER_RECORDS) -> DataFrame:
    """One row ``(source, policy, failed, error)`` for decoding ``table`` under ``fail``."""
    records = read_topic_dump(spark, table_path(data_dir, table))
    failed, error = run_fail_policy(records, _DECODERS[table])
    return spark.range(1).select(
        F.lit(table).alias("source"),
        F.lit("fail").alias("policy"),
        F.lit(failed).alias("failed"),
        F.lit(error).cast("string").alias("error"),
    )
