"""Reproducible and unseeded random draws used for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions._cols import as_col

DEFAULT_SEED = 42


def keyed_draw(topic="topic", partition="partition", offset="offset", seed: int = DEFAULT_SEED,
               buckets: int = 100) -> Column:
    """Integer in ``[0, buckets)`` that depends only on the seed and the topic position.

    The first 8 hex digits of the MD5 of the text ``seed:topic:partition:offset`` (numbers
    in decimal) are read as an unsigned 32-bit integer and reduced modulo ``buckets``. The
    draw keys on the record's position, not its content, so identical payloads at
    different positions are sampled independently, and a replayed or repartitioned batch
    draws the same values.
    """
    text = F.concat_ws(":", F.lit(str(seed)), as_col(topic), as_col(partition).cast("string"),
                       as_col(offset).cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (word % F.lit(buckets)).cast("int")


def random_int(buckets: int = 100, seed: int | None = None) -> Column:
    """Uniform integer in ``[0, buckets)``; unseeded unless ``seed`` is given.

    Unlike :func:`keyed_draw` the value changes between runs and with partitioning.
    """
    r = F.rand() if seed is None else F.rand(seed)
    return F.floor(r * F.lit(buckets)).cast("int")
