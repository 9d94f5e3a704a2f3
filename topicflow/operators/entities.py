"""Turn comma-separated lines into entities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.functions.records import first_last_field


def lines_to_entities(df: DataFrame, value: str = "value", sep: str = ",", keep=()) -> DataFrame:
    """One entity per line: ``id`` is the first field, ``name`` the last non-empty-tail one."""
    first, last = first_last_field(value, sep)
    return df.select(*keep, first.alias("id"), last.alias("name"))
