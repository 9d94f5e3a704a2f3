"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sample_by_label(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label (all, if it has fewer), chosen by a hash of the id."""
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()  # one row per label
    chosen = F.lit(False)
    place = F.xxhash64(F.lit(17), F.col(id_col))  # evenly spread over all 64-bit values
    for label, n in counts:
        inside = place < F.lit(per_label * 2**64 // n - 2**63) if n > per_label else F.lit(True)
        chosen = chosen | ((F.col(label_col) == F.lit(label)) & inside)
    return rows.where(chosen)


def id_remainder(id_col: str, of: int):
    """A fixed split of rows into folds: the CRC-32 of the id as text, modulo `of`."""
    return F.crc32(F.col(id_col).cast("string")) % of
