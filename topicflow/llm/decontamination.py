"""Passages of benchmark items in documents, found with suffix arrays of the documents.

Each task cuts its documents into shards of a few megabytes and sorts the word suffixes of
each shard. Suffixes that start with words no benchmark has cannot match and are left out
first. Every benchmark suffix is then looked up by binary search in every shard. Where its first
words occur, the document's words and the item's are sorted as suffixes together: the longest
verbatim match at each place is with a neighbour in that order. So a word that is repeated
thousands of times on both sides takes no more work than others. Documents are not shuffled.

The benchmark is searched in blocks of a bounded number of words, one pass over the
documents for each, so that the broadcast index stays small for any benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.texts import ALPHANUMERIC, find_words, text_slices

SHARD_BYTES = 2 << 20
_MATCHES = "array<struct<item: string, doc_start: int, item_start: int, length: int>>"
_SIEVE = 1 << 20


def longest_matches(texts: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in `texts`: the length of the longest match with `item`, and where it starts there.

    Both hold word numbers from 1. Negative numbers in `texts` match nothing.
    """
    words = np.concatenate([texts, [texts.min(initial=0) - 1], item])
    n, step = len(words), 1
    # ranks[k] orders all places by their next 2 ** k words; equal ranks mean equal words.
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1])
    in_item = order > len(texts)
    before = np.maximum.accumulate(np.where(in_item, np.arange(n), -1))
    behind = np.minimum.accumulate(np.where(in_item, np.arange(n), n)[::-1])[::-1]
    length, start = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for near in (before, behind):
        at = np.flatnonzero(~in_item & (near >= 0) & (near < n))
        place, other = order[at], order[near[at]]
        place, other = place[place < len(texts)], other[place < len(texts)]
        same = np.zeros(len(place), np.int64)
        for k in reversed(range(len(ranks))):
            a, b = place + same, other + same
            inside = np.maximum(a, b) < n
            same += (inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])) << k
        better = same > length[place]
        length[place[better]], start[place[better]] = same[better], other[better] - len(texts) - 1
    return length, start


class BenchmarkIndex:
    """Sorted word suffixes of a block of items (name, text), cut at the window length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = 10):
        self.names = [name for name, _ in items]
        words = [find_words(d, b, ALPHANUMERIC).hash for _, t in items
                 for _, d, b in text_slices(pa.array([t], pa.string()))]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        self.sieve = np.zeros(_SIEVE, bool)
        self.sieve[(self.vocabulary % np.uint64(_SIEVE)).astype(np.int64)] = True
        self.items = [self.number(hashes) for hashes in words]
        suffixes: dict[int, list[tuple[bytes, int]]] = {}
        for item, ids in enumerate(self.items):
            n = min(window, len(ids))
            if n:
                suffixes.setdefault(n, []).extend((k, item) for k in {ids[i:i + n].tobytes() for i in range(len(ids) - n + 1)})
        self.by_length = {}
        for n, found in suffixes.items():
            keys = np.array([k for k, _ in found], f"S{4 * n}")
            order = np.argsort(keys, kind="stable")
            unique, first = np.unique(keys[order], return_index=True)
            heads = np.zeros(len(self.vocabulary) + 1, bool)
            heads[[int.from_bytes(k[:4], "big") for k, _ in found]] = True
            self.by_length[n] = (unique, np.append(first, len(order)), np.array([item for _, item in found])[order], heads)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Big-endian word numbers from 1; 0 for words outside the vocabulary."""
        ids = np.zeros(len(hashes), ">u4")
        maybe = np.flatnonzero(self.sieve[(hashes % np.uint64(_SIEVE)).astype(np.int64)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        at[at == len(self.vocabulary)] = 0
        same = self.vocabulary[at] == hashes[maybe] if len(maybe) else np.zeros(0, bool)
        ids[maybe[same]] = at[same] + 1
        return ids

    def search(self, hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Longest matches in a shard's words: rows (text row, item, shard position, item start, length)."""
        ids = self.number(hashes)
        strange = np.append(0, np.cumsum(ids == 0))
        out = [np.zeros((0, 5), np.int64)]
        for n, (keys, first, items, heads) in self.by_length.items():
            if len(ids) < n:
                continue
            size = len(ids) - n + 1
            starts = np.flatnonzero((strange[n:] == strange[:size]) & (row[n - 1:] == row[:size]) & heads[ids[:size]])
            cut = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(ids, n)[starts]).view(f"S{4 * n}").ravel()
            order = np.argsort(cut, kind="stable")
            cut, starts = cut[order], starts[order]  # the shard's suffix array
            low, high = np.searchsorted(cut, keys, "left"), np.searchsorted(cut, keys, "right")
            pairs = [(np.repeat(starts[a:b], q - p), np.tile(items[p:q], b - a))
                     for a, b, p, q in zip(low, high, first, first[1:]) if b > a]
            if not pairs:
                continue
            at, item = np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])
            order = np.lexsort((at, item))
            at, item = at[order], item[order]
            for here in np.split(at, np.flatnonzero(np.diff(item)) + 1):
                out.append(self._extend(ids, row, here, item[0], n))
                item = item[len(here):]
        return np.concatenate(out)

    def _extend(self, ids: np.ndarray, row: np.ndarray, at: np.ndarray, item: int, n: int) -> np.ndarray:
        """The longest matches with one item among places `at`, where `n` words match; none lies within the one before."""
        new = np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) != 0))
        run = np.cumsum(new) - 1
        # The words of each run of places, with a number of its own behind them that matches nothing.
        first, last = at[new], at[np.append(new[1:], True)]
        size = last - first + n + 1
        offset = np.cumsum(size) - size
        texts = ids[np.minimum(np.repeat(first - offset, size) + np.arange(size.sum()), len(ids) - 1)].astype(np.int64)
        texts[offset + size - 1] = -1 - np.arange(len(size))
        length, start = longest_matches(texts, self.items[item].astype(np.int64))
        place = at - first[run] + offset[run]
        length, start = length[place], start[place]
        longest = new.copy()
        longest[1:] |= length[1:] >= length[:-1]
        at, length, start = at[longest], length[longest], start[longest]
        return np.column_stack([row[at], np.full(len(at), item), at, start, length])


def _blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    block, size = [], 0
    for name, text in items.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10, block_bytes: int = 8 << 20,
                            name: str = "benchmark") -> DataFrame:
    """`docs` with a struct column: n_words and the matches (item, doc_start, item_start, length), in words.

    Words are runs of ASCII letters and digits and of everything beyond ASCII, with A-Z in
    lower case. A match has at least `window` words, or is a whole item that has fewer. At each
    place of a document an item has one match, the longest, unless it lies within the one before.
    Null texts have no words. Items without an id are reported as null. A column called
    `name` is replaced; all others pass through. Empty tables give no matches.
    """
    spark = docs.sparkSession
    found = None
    for block in _blocks(items, item_col, item_text_col, block_bytes):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, window))

        @F.arrow_udf(f"struct<n_words: bigint, matches: {_MATCHES}>")
        def search(texts: pa.Array) -> pa.Array:
            known, counts, found = index.value, [], [np.zeros((0, 5), np.int64)]
            for first, data, bounds in text_slices(texts, SHARD_BYTES):
                words = find_words(data, bounds, ALPHANUMERIC)
                n = np.bincount(words.row, minlength=len(bounds) - 1)
                hits = known.search(words.hash, words.row)
                hits[:, 2] -= (np.cumsum(n) - n)[hits[:, 0]]
                hits[:, 0] += first
                counts.append(n)
                found.append(hits)
            hits = np.concatenate(found)
            hits = hits[np.lexsort((hits[:, 3], hits[:, 1], hits[:, 2], hits[:, 0]))]
            ends = np.append(0, np.cumsum(np.bincount(hits[:, 0], minlength=len(texts))))
            names = pa.array(known.names, pa.string()).take(pa.array(hits[:, 1]))
            places = [pa.array(hits[:, i], pa.int32()) for i in (2, 3, 4)]
            matches = pa.StructArray.from_arrays([names, *places], ["item", "doc_start", "item_start", "length"])
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)], ["n_words", "matches"])

        here = search(F.col(text_col))
        if found is None:
            docs = docs.withColumn(name, here)
        else:
            docs = docs.withColumn(name, F.struct(
                F.col(name).n_words.alias("n_words"), F.concat(F.col(name).matches, here.matches).alias("matches")))
        found = name
    return docs


def words_hit(matches) -> F.Column:
    """How many words of a document lie inside any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m.doc_start.alias("start"), (m.doc_start + m.length).alias("end"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("to"), F.lit(0).cast("bigint").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far.to, span.end).alias("to"),
            (so_far.n + F.greatest(F.lit(0), span.end - F.greatest(so_far.to, span.start))).alias("n")),
        lambda so_far: so_far.n)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, in their own columns."""
    marked = find_benchmark_passages(docs.select(F.struct("*").alias("row"), F.col(options.pop("text_col", "text")).alias("text")),
                                     items, **options)
    return marked.where(F.size(F.col(options.get("name", "benchmark")).matches) == 0).select("row.*")
