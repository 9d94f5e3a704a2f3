"""What came before each row of a key, without sorting a whole key in one task.

A topic partition, or any other key, may hold a third of all rows. So each key is divided
into blocks of consecutive order values. Every block is summed up to one row, and a window
over these few rows tells what all earlier blocks hold. That is then put in front of the
block's own rows, which are sorted block by block. Rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier_max(rows: DataFrame, keys: list[str], order: str, value: Column, name: str,
                     block: int = 1_000_000) -> DataFrame:
    """Add column ``name``: the greatest ``value`` among rows of the same keys with a smaller ``order``.

    ``order`` is a whole-number column that is never null. Null values don't count, and the result is
    null where there is no earlier value. Rows with equal order don't see each other. Null keys
    are keys like any other. With a value that starts with ``order``, such as
    ``struct(order, ...)``, the greatest earlier value is the one of the nearest earlier row.

    ``block`` bounds how many order values one task sorts together.
    """
    placed = rows.withColumn("_block", F.floor(F.col(order) / F.lit(block))).withColumn("_value", value)
    by_block = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy(*keys, "_block").agg(F.max("_value").alias("_own"))
        .select(*keys, "_block", F.max("_own").over(by_block).alias("_value"), F.lit(True).alias("_carried"))
        .where(F.col("_value").isNotNull())
    )
    # Nulls sort first, so what is carried into a block comes before its rows.
    earlier = Window.partitionBy(*keys, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (
        placed.unionByName(before, allowMissingColumns=True)
        .withColumn(name, F.max("_value").over(earlier))
        .where(F.col("_carried").isNull())
        .drop("_block", "_value", "_carried")
    )
