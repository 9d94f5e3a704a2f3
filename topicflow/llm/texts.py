"""Texts of an Arrow column as numpy arrays: words and their hashes, found on the UTF-8 bytes.

A column holds its texts back to back. Working on that one byte array finds the words of
thousands of documents at once, in slices of about a megabyte, so a task's memory depends
on the slice and the longest text, not on the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8, so its powers repeat as late as they can
_LETTERS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z

_spaces = np.zeros(256, bool)
_spaces[[32, *range(9, 14)]] = True
#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = ~_spaces
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words in text order: the row of each one's text, its byte range in the slice, its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def range_hashes(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range [start, end) of a row of letters; equal ranges have equal hashes."""
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * _powers_of(_BASE, len(letters)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(pow(_BASE, -1, 2**64), len(letters) + 1)[start])


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices: first row, bytes, and each text's bounds in them. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> Words:
    """The longest runs of bytes of one kind in every text, hashed as if A-Z were lower case."""
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    first[bounds[:-1][full]] = inside[bounds[:-1][full]]
    last[bounds[1:][full] - 1] = inside[bounds[1:][full] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, range_hashes(_LETTERS[data], start, end))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict] | Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run `work` on every Arrow batch; it yields dicts of equally long columns, or batches."""
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for out in work(batch):
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(out.values(), arrow)],
                    schema=arrow)
        give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return free memory to the system at the end of a task or a training: the process lives on, and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def checkpointed(df: DataFrame) -> DataFrame:
    """Store rows under spark.checkpoint.dir, so that a lost executor costs no repeated work."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from topicflow.session import checkpoint_root

        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `checkpointed`, as a Parquet table. Its true size is known to later plans, which loops need:
    the estimate for a checkpoint grows with every join before it."""
    from topicflow.session import fresh_path

    path = fresh_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
