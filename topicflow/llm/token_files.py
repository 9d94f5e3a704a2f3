"""Token ids of a corpus as binary files that training jobs can read in parts.

Documents are put in order by ranges of their id. Each task encodes its range and fills files
of a bounded number of ids. Spark writes them, so they reach any storage that Spark reaches,
and a task that is repeated leaves no second copy. A file holds a header, then the ids of its
documents, how many tokens each has, and all token ids, each as `packed_ints` stores them.

Header, little-endian 64-bit integers: a mark, the number of the range, how many token ids of the
range stand in earlier files, the count of documents, and how many of them (the first) have no id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from topicflow.llm.packed_ints import PackedInts, pack
from topicflow.llm.pieces import PieceCache
from topicflow.llm.texts import text_slices

_MARK = int.from_bytes(b"tokenids", "little")


class PieceEncoder(PieceCache):
    """Encodes texts with the tokenizers library. Names of special tokens in a text are ordinary text."""

    def __init__(self, tokenizer, max_pieces: int = 500_000):
        super().__init__(self._encode_new, max_pieces)
        self.tokenizer = tokenizer
        tokenizer.encode_special_tokens = True

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


def file_bytes(part: int, before: int, doc_ids: list[np.ndarray], n_null: int, sizes: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    """One file: `doc_ids` of documents in order, how many tokens each has, and the token ids."""
    doc_ids, sizes, ids = map(np.concatenate, (doc_ids, sizes, ids))
    head = np.array([_MARK, part, before, len(sizes), n_null], "<i8")
    return b"".join([head.tobytes(), pack(doc_ids), pack(sizes), pack(ids)])


class TokenFile:
    """Reads one file from its bytes: `read` gives any range of its token ids, `ends` where documents end."""

    def __init__(self, data: bytes | memoryview):
        mark, self.part, self.before, self.n_docs, self.n_null = np.frombuffer(data, "<i8", 5).tolist()
        if mark != _MARK:
            raise ValueError("not a file of token ids")
        self.doc_ids = PackedInts(data, 40)
        self.sizes = PackedInts(data, self.doc_ids.end)
        self.ids = PackedInts(data, self.sizes.end)

    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes.read())

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        return self.ids.read(start, stop).astype(np.uint32)


_encoders: dict[int, PieceEncoder] = {}


def _encoder(name: int, definition) -> PieceEncoder:
    if name not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        from tokenizers import Tokenizer

        _encoders.clear()
        _encoders[name] = PieceEncoder(Tokenizer.from_str(definition.value))
    return _encoders[name]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", ids_per_file: int = 1 << 21) -> None:
    """Encode texts with a byte-level tokenizer of the tokenizers library, and write all ids to a new folder.

    Documents stand in ascending order of their whole-number id, those without one first; equal ids are ordered
    by their texts. `end_id` follows each document, so null and empty texts have that one id. A file is closed after
    the document with which it reaches `ids_per_file`. A document is never cut, however long: it is encoded in one go.
    Other columns are ignored. An empty table gives no documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name, sent = hash(definition), spark.sparkContext.broadcast(definition)

    def encode(batches) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(name, sent), TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, n_null, held = [], [], [], 0, 0

        def close():
            return pa.RecordBatch.from_arrays(
                [pa.array([file_bytes(part, before, doc_ids, n_null, sizes, ids)], pa.binary())], ["data"])

        for batch in batches:
            for first, data, bounds in text_slices(batch["text"]):
                found, counts = encoder.encode(data, bounds)
                ends = np.cumsum(counts)
                ids.append(np.insert(found, ends, np.uint32(end_id)))
                sizes.append(counts + 1)
                own = batch["id"].slice(first, len(counts))
                n_null += own.null_count
                doc_ids.append(own.fill_null(0).to_numpy())
                held += len(ids[-1])
                if held >= ids_per_file:
                    yield close()
                    before += held
                    doc_ids, sizes, ids, n_null, held = [], [], [], 0, 0
        if sizes:
            yield close()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    # One row is one file, as it is; the writer ends it with a line break, which readers pass over.
    rows.mapInArrow(encode, "data binary").select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from a folder of token files: id, start, n_tokens, ids.

    `start` counts the ids of all documents before, and `ids` holds unsigned 32-bit little-endian integers.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")

    def measure(batches):
        for batch in batches:
            heads = [TokenFile(x.as_buffer()) for x in batch["content"]]
            yield pa.RecordBatch.from_arrays([pa.array([f.part for f in heads], pa.int64()),
                                              pa.array([f.ids.n for f in heads], pa.int64())], ["part", "n"])

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer())
                ends, n = file.ends(), file.n_docs
                sizes = file.sizes.read()
                ids = pa.Array.from_buffers(pa.large_binary(), n, [
                    None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int64)), pa.py_buffer(file.read().astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, file.part)), pa.array(file.doc_ids.read(), mask=np.arange(n) < file.n_null),
                     pa.array(file.before + ends - sizes), pa.array(sizes), ids.cast(pa.binary())],
                    ["part", "id", "start", "n_tokens", "ids"])

    # One row for each range of documents, so for each task that wrote; small enough to send to all that read.
    totals = files.mapInArrow(measure, "part bigint, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = files.mapInArrow(read, "part bigint, id bigint, start bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(before), "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
