"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_bounded(big: DataFrame, small: DataFrame, on, max_rows: int, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting it.

    ``small`` is first written to the checkpoint folder (``checkpoint``), which cuts its
    lineage and makes the count and the join read the same stored rows. Within
    ``max_rows`` it is broadcast and ``big`` is not shuffled at all. Beyond that the
    join falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    stored = small.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return big.join(F.broadcast(stored), on, how)
    return big.join(stored, on, how)
