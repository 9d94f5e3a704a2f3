"""Named SQL scripts: table declarations plus insert statements, run as streaming jobs.

A script is configuration stored under a name. Its tables are declared as Python values
(no SQL dialect is parsed here): a source table names a reader, computed columns as
Spark SQL expressions and an optional watermark; a sink table names a schema and a
target. Each insert is a Spark SQL ``SELECT`` over the source views whose rows go, by
position, into a sink table, continuously, with a checkpoint per insert.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.operators.decode import decode_logs
from topicflow.session import fresh_path
from topicflow.sinks.targets import ConsoleTarget, TableTarget
from topicflow.sources.topic import read_topic_dump
from topicflow.sources.generated import generated_table, sequence_finished
from topicflow.streaming.runner import run, run_until
from topicflow.tables import LOG_RECORDS, table_path


@dataclass
class SourceTable:
    """A named source: ``reader(spark, stream)`` plus computed columns and a watermark."""

    name: str
    reader: Callable[[SparkSession, bool], DataFrame]
    computed: dict[str, str] = field(default_factory=dict)
    watermark: tuple[str, str] | None = None


@dataclass
class SinkTable:
    """A named sink with a fixed schema; rows are matched to it by position."""

    name: str
    schema: T.StructType
    target: object


@dataclass
class Script:
    sources: list[SourceTable]
    sinks: list[SinkTable]
    inserts: list[tuple[str, str]]  # (sink name, SELECT statement)
    # Optional stop condition per sink, for sources that end (a generated sequence).
    until: dict[str, Callable[[DataFrame], bool]] = field(default_factory=dict)
    trigger: dict | None = None


def declare_source(spark: SparkSession, source: SourceTable, stream: bool) -> DataFrame:
    """Register ``source`` as a temporary view and return its DataFrame."""
    df = source.reader(spark, stream)
    for name, expr in source.computed.items():
        df = df.withColumn(name, F.expr(expr))
    if source.watermark:
        column, delay = source.watermark
        # Event time must be a TIMESTAMP (with time zone) for a watermark.
        df = df.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, delay)
    df.createOrReplaceTempView(source.name)
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match query columns to a sink schema by position, casting each to its type."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"query has {len(df.columns)} columns, sink has {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def run_script(spark: SparkSession, script: Script, checkpoint_root: str, stream: bool = True) -> list:
    """Declare the script's tables and run each insert; returns the started queries."""
    for source in script.sources:
        declare_source(spark, source, stream)
    sinks = {s.name: s for s in script.sinks}
    started = []
    for i, (sink_name, select) in enumerate(script.inserts):
        sink = sinks[sink_name]
        rows = conform(spark.sql(select), sink.schema)
        checkpoint = f"{checkpoint_root}/insert-{i}-{sink_name}"
        if stream and sink_name in script.until:
            started.append(run_until(rows, sink.target.write_batch, checkpoint, script.until[sink_name],
                                     trigger=script.trigger))
        else:
            started.append(run(rows, sink.target.write_batch, checkpoint, trigger=script.trigger))
    return started


# ---------------------------------------------------------------------------------------
# Stored scripts, looked up by name.


def _decoded_logs(path: str) -> Callable[[SparkSession, bool], DataFrame]:
    def read(spark: SparkSession, stream: bool) -> DataFrame:
        records = read_topic_dump(spark, path, stream=stream)
        return decode_logs(records, on_bad="drop", keep=["topic", "partition", "offset", "timestamp"])

    return read


PRINT_SCHEMA = T.StructType(
    [
        T.StructField("hostname", T.StringType(), True),
        T.StructField("log_type", T.StringType(), True),
        T.StructField("at_timestamp", T.StringType(), True),
    ]
)


def log_levels_script(data_dir: str, sink_target) -> Script:
    """Project three columns of every decodable log record into a print table.

    The source computes ``ts`` from the broker time and declares it as event time with
    no delay; nothing downstream waits on it, so no row is dropped.
    """
    source = SourceTable(
        name="app_logs",
        reader=_decoded_logs(table_path(data_dir, LOG_RECORDS)),
        computed={"ts": "timestamp"},
        watermark=("ts", "0 seconds"),
    )
    sink = SinkTable("print_table", PRINT_SCHEMA, sink_target)
    return Script([source], [sink], [("print_table", "SELECT hostname, log_type, at_timestamp FROM app_logs")])


GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("f_sequence", T.IntegerType(), True),
        T.StructField("f_random", T.IntegerType(), True),
        T.StructField("f_random_str", T.StringType(), True),
    ]
)


def generated_script(sink_target, end: int = 1000, rows_per_batch: int = 5, trigger_seconds: float = 1.0,
                     seed: int = 0) -> Script:
    """Generate ``1..end`` with a random integer in ``[1, 1000000]`` and a 10-character
    string, ``rows_per_batch`` rows per trigger, and print three columns.

    ``ts`` is the generator's own time column, declared as event time with no delay.
    The stream stops once the batch holding ``end`` has been printed.
    """
    source = SourceTable(
        name="datagen",
        reader=lambda spark, stream: generated_table(
            spark, start=1, end=end, int_min=1, int_max=1_000_000, str_length=10, seed=seed, stream=stream,
            rows_per_batch=rows_per_batch),
        watermark=("ts", "0 seconds"),
    )
    sink = SinkTable("print_table", GENERATED_SCHEMA, sink_target)
    return Script(
        [source], [sink], [("print_table", "SELECT f_sequence, f_random, f_random_str FROM datagen")],
        until={"print_table": sequence_finished(end)},
        trigger={"processingTime": f"{trigger_seconds} seconds"},
    )


SCRIPTS: dict[str, Callable[..., Script]] = {
    "log_levels": lambda data_dir, sink_target: log_levels_script(data_dir, sink_target),
    "generated": lambda data_dir, sink_target, **kw: generated_script(sink_target, **kw),
}


def run_named_script(spark: SparkSession, name: str, data_dir: str | None = None, sink_target=None,
                     stream: bool = True, checkpoint: str | None = None, **options):
    """Run the script stored under ``name``; the sink defaults to the console.

    Run again with the same ``checkpoint``, a script goes on where it ended. Without one, it starts afresh.
    """
    script = SCRIPTS[name](data_dir, sink_target or ConsoleTarget(), **options)
    return run_script(spark, script, checkpoint or fresh_path(spark, f"script-{name}"), stream)


def run_log_levels_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``log_levels`` script as a stream into a table; return the table's rows."""
    table = TableTarget(fresh_path(spark, "print-table"), PRINT_SCHEMA)
    run_named_script(spark, "log_levels", data_dir, table, stream=True)
    return table.read(spark)


def generated_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print as many generated rows as there are log records; return the printed rows.

    The number of rows is known, so the ``generated`` script runs as one batch and ends by
    itself. Values depend on the seed and the row's number alone: what is returned is what
    was printed.
    """
    n = spark.read.parquet(table_path(data_dir, LOG_RECORDS)).count()
    run_named_script(spark, "generated", sink_target=ConsoleTarget(), stream=False, end=n)
    return spark.table("datagen").select(*GENERATED_SCHEMA.names)
