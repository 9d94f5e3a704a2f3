"""Who writes a batch: batch ids are only unique within one writer."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def writer_id(spark: SparkSession, given: str | None = None) -> str:
    """``given``, or the running stream's id, or a new id for this batch run.

    A stream keeps its id in its checkpoint, so a restarted stream is the same writer and
    its replayed batches are recognised. A new checkpoint is a new writer.
    """
    return given or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex
