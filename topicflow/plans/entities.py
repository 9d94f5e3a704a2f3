"""Entity job: comma-separated lines to ``(id, name)`` entities, through a named view,
printed after a label.

The view is a plain temporary view, so the same code runs on a table or a stream; the
entity rows are read back with ``spark.table`` and bound to the entity schema again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow import schemas
from topicflow.functions.records import labelled_line
from topicflow.operators.entities import lines_to_entities
from topicflow.session import fresh_path
from topicflow.sinks.targets import TextTarget
from topicflow.streaming.runner import run
from topicflow.tables import ENTITY_LINES, table_path

LABEL = "stream print==>"
VIEW = "entities"


def entities_through_view(spark: SparkSession, lines: DataFrame, view: str = VIEW) -> DataFrame:
    """Entities of ``lines`` registered as ``view`` and read back as typed records."""
    lines_to_entities(lines).createOrReplaceTempView(view)
    return spark.table(view).to(schemas.ENTITY)


def labelled_lines(entities: DataFrame, label: str = LABEL) -> DataFrame:
    """``label> Entity(id,name)`` for each entity, as column ``line``."""
    return entities.select(labelled_line(label, "Entity", ["id", "name"]).alias("line"))


def print_entities(entities: DataFrame, printer, checkpoint: str | None = None, label: str = LABEL):
    """Send each entity's labelled line to ``printer`` (console or text target)."""
    return run(labelled_lines(entities, label), printer.write_batch, checkpoint)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ENTITY_LINES).parquet(table_path(data_dir, ENTITY_LINES))


def entities_via_view(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the entity job over the lines table, printing to a text folder; return the entities."""
    entities = entities_through_view(spark, _lines(spark, data_dir))
    print_entities(entities, TextTarget(out or fresh_path(spark, "entity-print")))
    return entities


def labelled_entity_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Print every entity's labelled line to a text folder; return the lines."""
    entities = entities_through_view(spark, _lines(spark, data_dir))
    print_entities(entities, TextTarget(out or fresh_path(spark, "entity-lines")))
    return labelled_lines(entities)


# The same results stated in DuckDB SQL over a view ``entity_lines``.
ENTITIES_SQL = """
SELECT split_part(t, ',', 1) AS id, string_split(t, ',')[-1] AS name
FROM (SELECT regexp_replace(value, ',+$', '') AS t FROM entity_lines)
"""

LABELLED_LINES_SQL = """
SELECT concat('stream print==>> Entity(', split_part(t, ',', 1), ',', string_split(t, ',')[-1], ')') AS line
FROM (SELECT regexp_replace(value, ',+$', '') AS t FROM entity_lines)
"""
