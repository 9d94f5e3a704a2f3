"""Lines as a table: from a small in-memory list or from text files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.schemas import ENTITY_LINES


def from_collection(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A ``line_id, value`` table from a list held by the driver (small inputs only)."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], ENTITY_LINES)


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """``line_id, value`` from text files, one row per line; read in parallel.

    ``line_id`` is unique but not consecutive (it encodes the task and the position in
    it), so no single task numbers all lines. As a stream, new files become new batches.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value"))
