"""Exact copy removal for ordered topics with one state row per topic partition.

A broker delivers each topic partition in offset order, and a replayed read re-delivers
offsets that were already read. So a record is new exactly when its offset is above the
highest offset already delivered for its partition (the partition's high-water mark).
:class:`OffsetGate` keeps those marks as a small table in the checkpoint folder, one
file set per micro-batch:

1. read the marks recorded after the previous batch (one row per topic partition);
2. drop rows at or below their partition's mark (a broadcast join, since the table
   has one row per partition, not per record) and copies inside the batch;
3. deliver the batch;
4. record the new marks for this batch id (in a new folder; nothing is overwritten).

A batch that is replayed after a failure reads the same previous marks and therefore
delivers the same rows, so replay-safe sinks store each record once. The state grows
with the number of topic partitions, not with the number of records. The gate relies on
offset order within a partition; for inputs without that order use the state-store
de-duplication (:func:`topicflow.operators.dedupe.distinct_positions`).
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.schemas import POSITION
from topicflow.sinks.targets import only_missing

MARKS = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("mark", T.LongType(), True),
    ]
)


class OffsetGate:
    def __init__(self, path: str, max_broadcast_partitions: int = 1_000_000):
        self.path = path.rstrip("/")
        self.max_broadcast_partitions = max_broadcast_partitions

    def _marks_after(self, spark, batch_id: int) -> DataFrame | None:
        """Marks recorded after ``batch_id`` (the latest earlier batch that has them).

        A replayed batch records its marks again in a new attempt folder; every complete
        attempt holds the same marks and a cut-off one holds a subset, so the maximum
        over all attempts is the batch's marks.
        """
        for earlier in range(batch_id, -1, -1):
            try:
                attempts = spark.read.schema(MARKS).parquet(f"{self.path}/batch={earlier}")
            except AnalysisException as e:
                only_missing(e)
                # Batches that delivered nothing record no marks; look further back.
                continue
            return attempts.groupBy("topic", "partition").agg(F.max("mark").alias("mark"))
        return None

    def new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` above their partition's mark, each position once."""
        marks = self._marks_after(batch.sparkSession, batch_id - 1) if batch_id > 0 else None
        rows = batch
        if marks is not None:
            if marks.count() <= self.max_broadcast_partitions:
                marks = F.broadcast(marks)
            rows = (
                batch.join(marks, ["topic", "partition"], "left")
                .where(F.col("mark").isNull() | (F.col("offset") > F.col("mark")))
                .drop("mark")
            )
        return rows.dropDuplicates(POSITION)

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Write the marks after ``batch_id``: the previous marks raised by this batch."""
        spark = batch.sparkSession
        current = batch.groupBy("topic", "partition").agg(F.max("offset").alias("mark"))
        previous = self._marks_after(spark, batch_id - 1) if batch_id > 0 else None
        marks = current if previous is None else (
            previous.unionByName(current).groupBy("topic", "partition").agg(F.max("mark").alias("mark"))
        )
        folder = f"{self.path}/batch={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        marks.coalesce(1).write.mode("errorifexists").parquet(folder)

    def wrap(self, deliver):
        """A ``deliver`` that passes only new records and records the marks afterwards."""

        def gated(batch: DataFrame, batch_id: int) -> None:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                deliver(self.new_records(batch, batch_id), batch_id)
                self.record(batch, batch_id)
            finally:
                batch.unpersist()

        return gated
