"""Consumer positions: where a restarted group starts and which records it reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.operators.joins import join_bounded
from topicflow.sources.topic import RESET_EARLIEST, RESET_LATEST

# Reset policy of each topic's consumers: user profiles are read from the start, logs
# only from the end (new records).
DEFAULT_RESET = {"user-profile": RESET_EARLIEST, "app-logs": RESET_LATEST}


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per topic partition: ``earliest`` (smallest offset) and ``end`` (largest + 1).

    Reads only the position columns; the partial aggregate leaves one row per partition
    per task, so the shuffle is as small as the number of topic partitions.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + F.lit(1)).alias("end")
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's latest commit per partition: greatest ``commit_time``, then offset."""
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        offsets.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("c"))
        .select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset"))
    )


def _reset_policy(topic: Column, reset: dict, default: str) -> Column:
    if not reset:
        return F.lit(default)
    mapping = F.create_map(*[F.lit(x) for kv in reset.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, topic), F.lit(default))


def start_positions(offsets: DataFrame, bounds: DataFrame, reset: dict | None = None,
                    default_reset: str = RESET_LATEST, group_id: str | None = None) -> DataFrame:
    """Where each group starts in each partition of its topic that holds records.

    The latest commit counts when it lies in ``[earliest, end]``; otherwise, or with no
    commit, the group falls back to its topic's reset policy: ``earliest`` or ``end``.
    With ``group_id``, this one group is placed in every topic of ``bounds``, even if it never committed.
    """
    reset = DEFAULT_RESET if reset is None else reset
    known = offsets if group_id is None else bounds.withColumn("group_id", F.lit(group_id))
    groups = known.select("group_id", "topic").distinct()
    per_partition = groups.join(bounds, "topic")
    joined = per_partition.join(latest_commits(offsets), ["group_id", "topic", "partition"], "left")
    c = F.col("committed_offset")
    in_range = c.isNotNull() & (c >= F.col("earliest")) & (c <= F.col("end"))
    reset_to = F.when(_reset_policy(F.col("topic"), reset, default_reset) == F.lit(RESET_EARLIEST),
                      F.col("earliest")).otherwise(F.col("end"))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        F.when(in_range, c).otherwise(reset_to).cast("bigint").alias("start_offset"),
        F.when(in_range, F.lit("committed")).otherwise(F.lit("reset")).alias("origin"),
    )


def records_to_read(positions: DataFrame, starts: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Distinct records each group reads on restart: offset >= its partition's start.

    The start table has one row per group and topic partition, so it is joined by
    broadcast when its counted size is within ``max_broadcast_rows``; the record side is
    never shuffled on the few partition keys, which would put a whole topic partition in
    one task. The join and the offset filter are narrow and run first, so the one
    shuffle (removing replayed copies) carries only the records still to be read, which
    for consumers near the end of their partitions is a small share of the topic.
    """
    joined = join_bounded(positions.select("topic", "partition", "offset"), starts, ["topic", "partition"],
                          max_broadcast_rows)
    unread = joined.where(F.col("offset") >= F.col("start_offset"))
    return unread.select("group_id", "topic", "partition", "offset").distinct()


def starting_offsets_option(starts: DataFrame, group_id: str, max_partitions: int = 100_000) -> str:
    """Spark's Kafka ``startingOffsets`` JSON for one group: ``{"topic": {"0": 42, ...}}``.

    The start table has one row per topic partition, which is topic metadata rather than
    data; its size is checked before it is brought to the driver to build the option.
    """
    import json

    rows = starts.where(F.col("group_id") == F.lit(group_id)).select("topic", "partition", "start_offset")
    picked = rows.limit(max_partitions + 1).collect()
    if len(picked) > max_partitions:
        raise ValueError(f"group {group_id} has more than {max_partitions} partitions")
    option: dict[str, dict[str, int]] = {}
    for r in picked:
        option.setdefault(r.topic, {})[str(r.partition)] = int(r.start_offset)
    return json.dumps(option, sort_keys=True)
