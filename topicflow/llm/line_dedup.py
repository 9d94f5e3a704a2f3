"""Lines that many documents share, dropped everywhere but in one document.

Only suspected repeats are shuffled:

1. Every long line of every document sets two bits in a Bloom filter of lines seen once;
   if both were set before, it sets them in a second filter, of lines seen twice. Tasks
   send bit positions, not lines, and each range of positions is merged on its own.
2. The filter of lines seen twice is broadcast. Its size is fixed by `filter_bits`, so it
   is bounded at any corpus size. A fuller filter lets more lines through to step 3, and
   never changes the result.
3. Lines that pass are named by a 128-bit hash. Counting their documents confirms the
   repeats exactly, and picks the document that keeps the line. A line that makes more than a
   thousandth of all of them would crowd one task; there are fewer than a thousand such lines,
   so these are broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.texts import checkpointed, map_batches

_SEGMENT = 1 << 20  # filter bits that one group merges
_FREQUENT = 1000  # lines that make more than one part in so many are joined by broadcast
_BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, A-Z in lower case."""
    return line.strip(_BLANKS).lower()


def _values(column: pa.Array) -> Iterator:
    """Python values one by one, so that a batch of long texts is in memory once."""
    return (x.as_py() for x in column)


def _name(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long_lines(text: str | None, min_length: int) -> dict[bytes, None]:
    """The distinct keys of a text with at least `min_length` code points, by their hash."""
    found = {}
    for line in (text or "").encode().split(b"\n"):
        if len(line) >= min_length and len((key := line_key(line)).decode()) >= min_length:
            found[_name(key)] = None
    return found


def _positions(names: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each 16-byte name: shape (names, 2)."""
    return (names.view(np.uint64).reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def seen_twice(docs: DataFrame, min_length: int, filter_bits: int) -> np.ndarray:
    """The packed Bloom filter of long lines that at least two rows of (id, text) hold."""
    def mark(batch):
        count: dict[bytes, int] = {}
        for text in _values(batch.column("text")):
            for name in _long_lines(text, min_length):
                count[name] = count.get(name, 0) + 1
        at = _positions(np.frombuffer(b"".join(count), np.uint8), filter_bits)
        again = np.repeat(np.fromiter(count.values(), np.int64, len(count)) > 1, 2)
        at = at.ravel()
        order = np.argsort(at)
        at, again = at[order], again[order]
        segments, starts = np.unique(at // _SEGMENT, return_index=True)
        ends = pa.array(np.append(starts, len(at)), pa.int32())
        yield {"segment": segments, "at": pa.ListArray.from_arrays(ends, pa.array((at % _SEGMENT).astype(np.int32))),
               "again": pa.ListArray.from_arrays(ends, pa.array(again))}

    def merge(key, batches):
        once, twice = np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
        for batch in batches:
            for i in range(len(batch)):
                at = batch.column("at")[i].values.to_numpy()
                again = batch.column("again")[i].values.to_numpy(zero_copy_only=False)
                twice[at[again | once[at]]] = True
                # Two lines of one task may meet in a position; both then count as seen.
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([np.packbits(twice).tobytes()])], ["segment", "bits"])

    marks = map_batches(docs.select("text"), mark, "segment bigint, at array<int>, again array<boolean>")

    merge.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch],
                             "return": Iterator[pa.RecordBatch]}
    merged = marks.groupBy("segment").applyInArrow(merge, "segment bigint, bits binary")
    packed = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        at = row.segment * _SEGMENT // 8
        packed[at:at + len(part)] = part[:len(packed) - at]
    return packed


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 40,
                        min_documents: int = 5, filter_bits: int = 1 << 26, counts: str = "lines") -> DataFrame:
    """`docs` without repeated lines in its text column, and a struct (total, dropped, kept) named by `counts`.

    total and dropped count lines; kept has a hash of each repeated line that stays in the document.

    A line repeats if its key has at least `min_length` code points and at least
    `min_documents` documents hold it. It stays in the document with the largest id alone.
    All other lines stay as they are. A null text becomes an empty one, which is one empty
    line. Rows without an id are not counted and keep every line; rows that repeat an id
    count as one document and lose the same lines. A column that has the name given by
    `counts` is replaced; all others pass through. An empty table stays empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    shared = spark.sparkContext.broadcast(seen_twice(texts, min_length, filter_bits))

    def suspects(batch):
        bits, rows, names = shared.value, [], []
        for row, text in enumerate(_values(batch.column("text"))):
            found = _long_lines(text, min_length)
            names.extend(found)
            rows.extend([row] * len(found))
        at = _positions(np.frombuffer(b"".join(names), np.uint8), filter_bits)
        hit = ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
        yield {"id": batch.column("id").take(pa.array(np.array(rows, np.int64)[hit])),
               "line": pa.array([names[i] for i in np.flatnonzero(hit)], pa.binary())}

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = checkpointed(map_batches(texts, suspects, f"id {id_type}, line binary").distinct())
    kept = checkpointed(found.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(
        F.col("n") >= min_documents))
    frequent = F.col("n") * _FREQUENT > found.count()
    marked = found.join(F.broadcast(kept.where(frequent).drop("n")), "line", "left")
    others = marked.where("keeper is null").drop("keeper").join(kept.where(~frequent).drop("n"), "line")
    drops = checkpointed(marked.where("keeper is not null").unionByName(others).groupBy("id").agg(
        F.collect_list(F.when(F.col("id") != F.col("keeper"), F.col("line"))).alias("drop"),
        F.collect_list(F.when(F.col("id") == F.col("keeper"), F.col("line"))).alias("keep")))

    @F.arrow_udf("struct<text: string, total: bigint, dropped: bigint, kept: array<binary>>")
    def cut(texts: pa.Array, drop: pa.Array, keep: pa.Array) -> pa.Array:
        out, totals, dropped, stay = [], [], [], []
        for text, names, own in zip(*map(_values, (texts, drop, keep))):
            lines = (text or "").split("\n")
            totals.append(len(lines))
            # Rows that repeat an id may have different texts, so each one is searched for its own lines.
            stay.append(sorted(set(own).intersection(_long_lines(text, min_length))) if own else [])
            if names:
                names = set(names)
                lines = [x for x in lines if len(x) < min_length or _name(line_key(x.encode())) not in names]
            out.append("\n".join(lines))
            dropped.append(totals[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array(stay, pa.list_(pa.binary()))], ["text", "total", "dropped", "kept"])

    cut = cut.asNondeterministic()  # so that a filter on its results does not run it a second time
    joined = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(
        drops.hint("shuffle_hash"), "id", "left").select("row", cut(F.col("row")[text_col], "drop", "keep").alias("new"))
    return joined.select(
        *[F.col("new.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != counts],
        F.struct("new.total", "new.dropped", "new.kept").alias(counts))
