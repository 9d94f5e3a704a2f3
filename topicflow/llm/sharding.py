"""Shards that all have the corpus's mixture of sources, by proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash and ranked. The rank as a share of the
source's size puts the rows of all sources in one order in which every stretch has the
corpus's mixture. Equal cuts of that order are the shards.

Ranks come from range-partitioned sorts and a running sum of partition sizes. So no task
holds a source, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from topicflow.llm.texts import checkpointed


def _numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """Add each row's place, from 0, in the order of all rows."""
    spark = rows.sparkSession
    placed = checkpointed(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    before, offsets = 0, []
    for part, n in sorted(tuple(r) for r in placed.groupBy("_part").count().collect()):  # one row per partition
        offsets.append((part, before))
        before += n
    starts = spark.createDataFrame(offsets, "_part int, _before bigint")
    return placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop(
        "_part", "_at", "_before")


def interleaved_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", source_col: str = "source",
                       seed: int = 0) -> DataFrame:
    """`docs` with the columns shard (from 0) and slot (from 0 without gaps in each shard).

    Shard sizes differ by one row at most. Rows without a source form a source of their own.
    Rows that repeat an id are separate rows. Columns called shard or slot are replaced; all
    others pass through, and are sorted with the rows: pass only those you need. An empty
    table stays empty.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"))
    ranked = _numbered(rows, ["source", "key", "id"], "rank")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("n")).withColumnRenamed(
        "source", "of")
    shares = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "key", "id", ((F.col("rank") - F.col("first") + 0.5) / F.col("n")).alias("share"))
    placed = _numbered(shares, ["share", "source", "key", "id"], "place")
    total = placed.count()
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    # The first place of shard s is the least p with p * shards >= s * total.
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*", "shard",
        (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))
