"""Add columns that are evaluated exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) ``columns``, each computed once per row.

    Catalyst pushes a filter below a projection by copying the projected expression into
    the predicate, so an expensive column tested by several predicates (a parsed payload,
    a client id taken from long text) is otherwise evaluated several times per row. A
    one-element ``inline`` generator is not looked through: its output is computed once,
    and predicates that do not use it (such as a draw on the topic position) are still
    pushed below it, down to the scan.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.drop(*columns).select("*", F.inline(F.array(packed)))
