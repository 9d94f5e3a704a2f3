"""Append rows to a relational table over JDBC with bound values.

Spark's JDBC writer binds every value as a statement parameter, so apostrophes and other
characters are stored unchanged and nulls stay null; no SQL text is built from data.
Each task writes its partition in batched inserts; ``num_partitions`` caps the number of
concurrent connections.

:class:`JdbcTarget` is a plain append: a micro-batch replayed after a failure is
inserted again (at-least-once). :class:`ReplaySafeJdbcTarget` stores each record once:
rows carry their source key, writer and micro-batch id, and a batch first reads back which of
its keys the table already holds (a query pushed down to the database that touches only
that batch's rows) and appends the rest. A batch that failed half-way is completed on
replay instead of duplicated. Several jobs can share a table, each as a writer
of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.sinks.writers import writer_id

BATCH_COLUMN = "src_batch"
WRITER_COLUMN = "src_writer"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class JdbcTarget:
    def __init__(self, url: str, table: str, schema: T.StructType, properties: dict | None = None,
                 num_partitions: int | None = None, batch_size: int = 1000):
        self.url, self.table, self.schema = url, table, schema
        self.properties = dict(properties or {})
        self.num_partitions, self.batch_size = num_partitions, batch_size

    def _append(self, rows: DataFrame) -> None:
        w = rows.write.mode("append").option("batchsize", str(self.batch_size))
        if self.num_partitions:
            w = w.option("numPartitions", str(self.num_partitions))
        w.jdbc(self.url, self.table, properties=self.properties)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self._append(_conform(df, self.schema))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


class ReplaySafeJdbcTarget(JdbcTarget):
    """A JDBC table that stores each record once across replays of a micro-batch.

    The table holds the ``schema`` columns plus ``key_columns`` (renamed with a
    ``src_`` prefix), ``src_writer`` and ``src_batch``. :meth:`read` returns only the ``schema``
    columns. Give the database table an index on ``src_writer, src_batch`` (the per-batch
    key read) and a unique key on the ``src_`` columns: a task that committed its rows and then
    lost its executor is retried by Spark, and the unique key turns a second insert of
    the same record into a visible error instead of a duplicate.
    """

    def __init__(self, url: str, table: str, schema: T.StructType, key_columns=("topic", "partition", "offset"),
                 properties: dict | None = None, num_partitions: int | None = None, batch_size: int = 1000,
                 writer: str | None = None):
        super().__init__(url, table, schema, properties, num_partitions, batch_size)
        self.writer = writer
        self.key_columns = list(key_columns)
        self.stored_keys = [f"src_{k}" for k in self.key_columns]

    def _stored_rows(self, spark: SparkSession) -> DataFrame | None:
        """The stored table, or None before the first write created it."""
        try:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        except Exception as e:
            if "exist" in str(e).lower():
                return None
            raise

    def _stored_keys_of_batch(self, spark: SparkSession, writer: str, batch_id: int) -> DataFrame | None:
        """Keys of ``batch_id`` already in the table, or None before the table exists.

        The batch filter and the key projection are pushed down to the database, so only
        that batch's keys are read.
        """
        table = self._stored_rows(spark)
        if table is None:
            return None
        return table.where((F.col(WRITER_COLUMN) == F.lit(writer)) & (F.col(BATCH_COLUMN) == F.lit(int(batch_id)))).select(*self.stored_keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        writer = writer_id(df.sparkSession, self.writer)
        keyed = df.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields],
            *[F.col(k).alias(s) for k, s in zip(self.key_columns, self.stored_keys)],
            F.lit(writer).alias(WRITER_COLUMN),
            F.lit(int(batch_id)).cast("long").alias(BATCH_COLUMN),
        )
        stored = self._stored_keys_of_batch(df.sparkSession, writer, batch_id)
        if stored is not None:
            keyed = keyed.join(stored, self.stored_keys, "left_anti")
        self._append(keyed)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored_rows(spark).select(*[f.name for f in self.schema.fields])
