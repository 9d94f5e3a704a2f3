"""Remove replayed copies of topic records.

A record is identified by its topic position ``(topic, partition, offset)``; rows that
repeat a position are copies, equal in every column. Because copies are identical, any
deterministic per-row step (decode, filter, project) gives identical results for them,
so pipelines apply their narrow steps first and de-duplicate the smaller result: the
shuffle then carries only surviving rows and the columns that are still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.schemas import POSITION


def distinct_positions(df: DataFrame, keys=POSITION) -> DataFrame:
    """One row per distinct ``keys``.

    In batch this is a hash shuffle on the position (no hot key: each position holds at
    most a few copies). On a stream the seen positions are kept in the checkpointed state
    store, so copies arriving in different micro-batches are emitted once.
    """
    return df.dropDuplicates(list(keys))
