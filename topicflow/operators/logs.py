"""Row-level steps of the log jobs: client id, validity, draws and table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.draw import DEFAULT_SEED, keyed_draw, random_int
from topicflow.functions.text import extract_cid, is_valid_id, not_blank
from topicflow.operators.columns import add_columns_once

LOG_TABLE_COLUMNS = ["hostname", "namespace", "log_type", "cid", "timestamp"]


def drop_blank_messages(df: DataFrame, message: str = "message") -> DataFrame:
    """Keep records whose message holds a character that is not Java white space."""
    return df.where(not_blank(message))


def with_cid(df: DataFrame, message: str = "message", default: str = "0") -> DataFrame:
    """Set ``cid`` from the message's last ``cid:`` token, overwriting any incoming one.

    The id is computed once per row even when several filters test it.
    """
    return add_columns_once(df, {"cid": extract_cid(message, default)})


def keep_valid_cid(df: DataFrame, cid: str = "cid") -> DataFrame:
    """Drop ids that are blank or exactly ``0`` or ``null`` (``00`` and ``NULL`` pass)."""
    return df.where(is_valid_id(cid))


def with_draw(df: DataFrame, name: str = "draw", seed: int | None = DEFAULT_SEED, keyed: bool = True) -> DataFrame:
    """Attach a draw in 0..99: keyed on the topic position by default, else unseeded."""
    draw = keyed_draw(seed=seed) if keyed else random_int(100, seed)
    return df.withColumn(name, draw)


def valid_cid_logs(decoded: DataFrame) -> DataFrame:
    """Decoded (good) logs with a non-blank message and a valid client id, with ``cid``."""
    return keep_valid_cid(with_cid(drop_blank_messages(decoded)))


def log_table_columns(df: DataFrame, with_num: bool = False, keep=()) -> DataFrame:
    """Columns of the log table: drop the message and rename ``@timestamp``."""
    cols = [*keep, "hostname", "namespace", "log_type", "cid", F.col("at_timestamp").alias("timestamp")]
    if with_num:
        cols.append(F.col("num").cast("int").alias("num"))
    return df.select(*cols)
