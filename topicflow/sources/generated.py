"""Generated tables: a bounded integer sequence with random integer and string columns.

Values are drawn from a hash of the seed and the sequence number, so a row's values do
not depend on partitioning or on which micro-batch produced it. As a stream the rows
come from the ``rate-micro-batch`` source at a fixed number of rows per batch, and the
stream ends (with an ``availableNow`` trigger or by filtering) at the sequence's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def random_int_between(seq: Column, low: int, high: int, seed: int, salt: str = "int") -> Column:
    """Integer in ``[low, high]`` drawn from a hash of the seed and ``seq``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), seq)
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")


def random_string(seq: Column, length: int, seed: int) -> Column:
    """Lower-case hex string of ``length`` characters from a hash of the seed and ``seq``."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit("str"), seq.cast("string")), 512)
    pieces = max(1, -(-length // 128))
    text = F.concat(*[F.sha2(F.concat(digest, F.lit(str(i))), 512) for i in range(pieces)]) if length > 128 else digest
    return F.substring(text, 1, length)


def generated_table(spark: SparkSession, start: int = 1, end: int = 1000, int_min: int = 1,
                    int_max: int = 1_000_000, str_length: int = 10, seed: int = 0, stream: bool = False,
                    rows_per_batch: int = 5) -> DataFrame:
    """``f_sequence INT, f_random INT, f_random_str STRING`` for ``f_sequence`` in ``[start, end]``."""
    if stream:
        src = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch))
            .option("startTimestamp", "0")
            .load()
        )
        seq = (F.col("value") + F.lit(start)).alias("f_sequence")
        df = src.select(seq, F.localtimestamp().alias("ts")).where(F.col("f_sequence") <= F.lit(end))
    else:
        df = spark.range(start, end + 1).select(F.col("id").alias("f_sequence"), F.localtimestamp().alias("ts"))
    s = F.col("f_sequence")
    return df.select(
        s.cast("int").alias("f_sequence"),
        random_int_between(s, int_min, int_max, seed).alias("f_random"),
        random_string(s, str_length, seed).alias("f_random_str"),
        F.col("ts"),
    )


def sequence_finished(end: int):
    """Stop condition for :func:`topicflow.streaming.runner.run_until`: the batch holds ``end`` or lies past it.

    A batch past the end is empty. A finished stream that is started again meets one.
    """

    def done(batch: DataFrame) -> bool:
        return batch.isEmpty() or not batch.where(F.col("f_sequence") >= F.lit(end)).isEmpty()

    return done
