"""Phrases whose words stand together far more often than their own frequency explains.

No phrase can be more frequent than its parts. So phrases are looked for among frequent words
only, and long ones among frequent pairs. First, tasks add up occurrences by a hash of the
phrase. Hashes that reach the minimum become a bitmap of bounded size; what it lets through are
the candidates, with every frequent phrase among them. Each is read from one document that holds
it, which was noted along with its count. Then the candidates become a trie in hashed
arrays, which is broadcast. A task keeps one state for every position of its texts and moves all of
them on by one word at a time. How often each state was reached is the exact count of its phrase,
and Spark adds up the tasks' counts. Tries hold a bounded number of phrases: where there are more
candidates, several tries count them one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from topicflow.llm.texts import find_words, mix, stored, text_slices

LONGEST = 5
_SLICE = 1 << 21
_KEEP = 1 << 20
_PART = 1 << 12  # counts that tasks add up together
_STEP = np.uint64(0xD1342543DE82EF95)

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAK
_WORD[[*b" \t"]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Run(NamedTuple):
    """The words of some texts: a key of language and word, how many words its piece still has from here, its text's hash."""

    key: np.ndarray
    left: np.ndarray
    doc: np.ndarray
    lang: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _text_keys(texts: pa.Array) -> np.ndarray:
    """The hash of each text as a single word."""
    whole = np.ones(256, bool)
    return np.concatenate([np.zeros(0, np.uint64)] + [find_words(data, bounds, whole).hash for _, data, bounds in text_slices(texts)])


def _word_keys(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + langs * _STEP)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list[str], _Run]]:
    """The names of the languages in a batch, and its words slice by slice."""
    langs, docs = batch["lang"].dictionary_encode(), batch["doc"].to_numpy().view(np.uint64)
    names, codes = langs.dictionary, langs.indices.to_numpy()
    salts = _text_keys(pa.array([f"{x} " for x in names.to_pylist()]))  # with a space, so that no name is empty
    for first, data, bounds in text_slices(batch["text"], _SLICE):
        words = find_words(data, bounds, _WORD)
        if not len(words.row):
            continue
        piece = np.cumsum(_BREAK[data], dtype=np.int32)[words.start]
        last = np.append((piece[1:] != piece[:-1]) | (words.row[1:] != words.row[:-1]), True)
        ends = np.flatnonzero(last) + 1
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(last))
        lang = codes[first + words.row]
        yield names.to_pylist(), _Run(_word_keys(salts[lang], words.hash), left, docs[first + words.row], lang, words.start, words.end, data)


class _Bitmap:
    """Hashes as bits of a bounded map. It can hold more than was put in, never less."""

    def __init__(self, keys: DataFrame, low: int = 24, high: int = 30):
        """`keys` is a table with a column `key`."""
        bits = min(high, max(low, math.ceil(math.log2(64 * keys.count() + 1))))
        self.mask = np.uint64((1 << bits) - 1)
        place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map"))
        whole = np.zeros(1 << bits - 3, np.uint8)
        for part, data in parts.toLocalIterator():
            whole[(part - 1) * 4096:part * 4096] = np.frombuffer(data, np.uint8)
        self.sent = keys.sparkSession.sparkContext.broadcast(whole)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & self.mask
        return (self.sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Sums:
    """Adds up counts by key, with one document that each was found in, and hands them out when they are many."""

    def __init__(self):
        self.parts, self.new = [], 0

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        self.parts.append((keys, counts, docs[first]))
        self.new += len(keys)

    def take(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        if self.new <= least:
            return
        keys, counts, docs = map(np.concatenate, zip(*self.parts))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        counts, docs = np.bincount(which, counts, len(keys)).astype(np.int64), docs[first]
        self.parts, self.new = [(keys, counts, docs)], len(keys)
        if self.new > least // 2:
            yield _batch([None] * self.new, keys.view(np.int64), counts, docs.view(np.int64))
            self.parts, self.new = [], 0


def _batch(langs: list, keys, counts, docs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), *(pa.array(x, pa.int64()) for x in (keys, counts, docs))],
                                      ["lang", "key", "n", "doc"])


def _longer(keys: np.ndarray, run: _Run, at: np.ndarray, size: int) -> np.ndarray:
    """Keys of the phrases of `size` words at some positions, from those of one word less."""
    return mix(keys * _STEP + run.key[at + size - 1])


def _frequent(texts: DataFrame, count, min_count: int) -> DataFrame:
    """Add up what the tasks counted; keep the keys that reach the minimum, and the totals of languages."""
    sums = texts.mapInArrow(count, "lang string, key bigint, n bigint, doc bigint").groupBy("lang", "key").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"))
    return stored(sums.where(F.col("key").isNull() | (F.col("n") >= min_count)))


def _count_words(batches):
    sums = _Sums()
    for batch in batches:
        for names, run in _runs(batch):
            none = [None] * len(names)
            yield _batch(names, none, np.bincount(run.lang, minlength=len(names)), none)
            sums.add(run.key, run.doc)
            yield from sums.take(_KEEP)
    yield from sums.take()


def _count_pairs(words: _Bitmap):
    def count(batches):
        sums = _Sums()
        for batch in batches:
            for _, run in _runs(batch):
                known = words.holds(run.key)
                at = np.flatnonzero((run.left[:-1] > 1) & known[:-1] & known[1:])
                sums.add(_longer(run.key[at], run, at, 2), run.doc[at])
                yield from sums.take(_KEEP)
        yield from sums.take()
    return count


def _phrases(run: _Run, pairs: _Bitmap, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases of two words and more in which all neighbours are known pairs: size, positions, keys."""
    at = np.flatnonzero(run.left > 1)
    keys = _longer(run.key[at], run, at, 2)
    known = pairs.holds(keys)
    at, keys = at[known], keys[known]
    pair = np.zeros(len(run.key) + longest, bool)
    pair[at] = True
    yield 2, at, keys
    for size in range(3, longest + 1):
        more = (run.left[at] >= size) & pair[at + size - 2]
        at, keys = at[more], keys[more]
        keys = _longer(keys, run, at, size)
        yield size, at, keys


def _count_longer(pairs: _Bitmap, longest: int):
    def count(batches):
        sums = _Sums()
        for batch in batches:
            for _, run in _runs(batch):
                for size, at, keys in _phrases(run, pairs, longest):
                    if size > 2:
                        sums.add(keys, run.doc[at])
                yield from sums.take(_KEEP)
        yield from sums.take()
    return count


def _name_phrases(pairs: _Bitmap, chosen: _Bitmap, longest: int):
    """The text of every candidate, from the document chosen for it and its copies."""
    def name(batches):
        # The last key named of each remainder; a phrase that is named twice does no harm.
        seen = np.zeros(_KEEP, np.uint64)
        seen[0] = 1
        for batch in batches:
            for names, run in _runs(batch):
                langs, phrases = [], []
                for size, at, keys in _phrases(run, pairs, longest):
                    known = chosen.holds(mix(keys ^ run.doc[at]))
                    at, keys = at[known], keys[known]
                    keys, first = np.unique(keys, return_index=True)
                    place = keys % np.uint64(_KEEP)
                    new = seen[place] != keys
                    seen[place] = keys
                    for i in at[first[new]].tolist():
                        words = [_LOWER[run.data[a:b]].tobytes() for a, b in zip(run.start[i:i + size], run.end[i:i + size])]
                        langs.append(names[run.lang[i]])
                        phrases.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string())], ["lang", "phrase"])
    return name


class _Numbers:
    """The place of each key in an array of distinct keys, found by hashing for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.places = np.full(1 << (2 * len(keys)).bit_length(), -1, np.int32)
        rest, at = np.arange(len(keys)), self._first(keys)
        while len(rest):
            free = self.places[at] < 0
            self.places[at[free]] = rest[free]  # of keys that want the same place, one gets it
            out = self.places[at] != rest
            rest, at = rest[out], self._next(at[out])

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) & np.uint64(len(self.places) - 1)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & (len(self.places) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """-1 for unknown keys."""
        found, rest, at = np.full(len(keys), -1), np.arange(len(keys)), self._first(keys)
        while len(rest):
            number = self.places[at]
            used = number >= 0
            rest, at, number = rest[used], at[used], number[used]
            same = self.keys[number] == keys[rest]
            found[rest[same]] = number[same]
            rest, at = rest[~same], self._next(at[~same])
        return found


class DoubleArrayTrie:
    """Phrases as rows of word numbers. One array has the steps from a state by a word, the other where to find each step."""

    def __init__(self, phrases: list[list[int]] | pa.ListArray, n_words: int):
        """Every word is a state by itself, its number plus one; `ends` has the last state of each phrase."""
        self.n_words = n_words
        if not isinstance(phrases, pa.Array):
            phrases = pa.array(phrases, pa.list_(pa.int64()))
        sizes = phrases.value_lengths().to_numpy()
        words = np.zeros((len(sizes), max(sizes, default=1)), np.int64)
        words[np.arange(words.shape[1]) < sizes[:, None]] = phrases.flatten().to_numpy()
        self.ends, self.n_states, known = words[:, 0] + 1, n_words + 1, [np.zeros(0, np.uint64)]
        for size in range(2, words.shape[1] + 1):
            rows = np.flatnonzero(sizes >= size)
            steps, which = np.unique(self._steps(self.ends[rows], words[rows, size - 1]), return_inverse=True)
            self.ends[rows] = self.n_states + which
            self.n_states += len(steps)
            known.append(steps)
        self.steps = _Numbers(np.concatenate(known))

    def _steps(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (states * self.n_words + words).view(np.uint64)

    def walk(self, words: np.ndarray, left: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """States after one word, after two and so on, from all positions at once; word -1 is none of the phrases'."""
        at = np.flatnonzero(words >= 0)
        states = words[at] + 1
        yield states
        for size in range(2, longest + 1):
            more = left[at] >= size
            at, states = at[more], states[more]
            word = words[at + size - 1]
            at, states, word = at[word >= 0], states[word >= 0], word[word >= 0]
            step = self.steps.find(self._steps(states, word))
            at, states = at[step >= 0], step[step >= 0] + self.n_words + 1
            yield states


def _count_phrases(texts: DataFrame, phrases: pa.Table, longest: int) -> DataFrame:
    """Exact counts of phrases: columns lang, phrase, n."""
    langs, names = phrases["lang"].combine_chunks(), phrases["phrase"].combine_chunks()
    split, codes = pc.split_pattern(names, " "), langs.dictionary_encode()
    salts = _text_keys(pa.array([f"{x} " for x in codes.dictionary.to_pylist()]))[codes.indices.to_numpy()]
    words, numbers = np.unique(_word_keys(np.repeat(salts, split.value_lengths().to_numpy()), _text_keys(split.flatten())),
                               return_inverse=True)
    trie = DoubleArrayTrie(pa.ListArray.from_arrays(split.offsets, pa.array(numbers, pa.int64())), len(words))
    sent = texts.sparkSession.sparkContext.broadcast((_Numbers(words), trie, langs, names))

    def count(batches):
        words, trie, _, _ = sent.value
        counts = np.zeros(trie.n_states, np.int64)
        reached = []
        for batch in batches:
            for _, run in _runs(batch):
                reached += trie.walk(words.find(run.key), run.left, longest)
                if sum(map(len, reached)) > len(counts):  # adding up takes as long as there are states
                    counts += np.bincount(np.concatenate(reached), minlength=len(counts))
                    reached = []
        if reached:
            counts += np.bincount(np.concatenate(reached), minlength=len(counts))
        counts = counts[trie.ends]
        parts = range(0, len(counts), _PART)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([counts[i:i + _PART].tobytes() for i in parts])],
                                         ["first", "counts"])

    def add(batches):
        _, _, langs, phrases = sent.value
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                sums[first] = sums.get(first, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for first, counts in sums.items():
            yield pa.RecordBatch.from_arrays(
                [langs.slice(first, len(counts)), phrases.slice(first, len(counts)), pa.array(counts)], ["lang", "phrase", "n"])

    parts = texts.mapInArrow(count, "first bigint, counts binary").repartition("first")
    return parts.mapInArrow(add, "lang string, phrase string, n bigint").where("n > 0")


def count_frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = LONGEST, text_col: str = "text",
                           lang_col: str = "lang", trie_phrases: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Stored tables of the frequent phrases (lang, phrase, n), with the words they consist of, and of all words a language."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(text_col)).bitwiseAND(F.lit(2**32 - 1)).alias("doc"))
    words = _frequent(texts, _count_words, min_count)
    totals = words.where("key is null").select("lang", "n")
    two = _frequent(texts, _count_pairs(_Bitmap(words.where("key is not null"))), min_count)
    pairs = _Bitmap(two)
    frequent = two.union(_frequent(texts, _count_longer(pairs, longest), min_count))

    def choose(batches):
        for batch in batches:
            keys, docs = (batch[x].to_numpy().view(np.uint64) for x in ("key", "doc"))
            yield pa.RecordBatch.from_arrays([pa.array(mix(keys ^ docs).view(np.int64))], ["key"])

    chosen = _Bitmap(stored(frequent.mapInArrow(choose, "key bigint")))
    found = texts.mapInArrow(_name_phrases(pairs, chosen, longest), "lang string, phrase string").distinct()
    found = stored(found)
    single = found.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    # A phrase and all its beginnings are counted by one trie.
    tries = max(1, math.ceil(found.count() / trie_phrases))
    every = stored(found.union(single).withColumn(
        "trie", F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 1)), F.lit(tries))))
    counts = found.select("lang", "phrase", F.lit(0).cast("bigint").alias("n")).limit(0)
    for i in range(tries):
        phrases = every.where(F.col("trie") == i).select("lang", "phrase").toArrow()  # about trie_phrases
        if len(phrases):
            counts = counts.union(stored(_count_phrases(texts, phrases, longest)))
    several = F.contains("phrase", F.lit(" "))
    return counts.where(~several | (F.col("n") >= min_count)), totals


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = LONGEST, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang", trie_phrases: int = 1_000_000) -> DataFrame:
    """The phrases of each language that stand out most: lang, rank, phrase, a, l, r, n, score.

    Words are what spaces and tabs separate, with A-Z in lower case; a phrase ends at a line break
    and at . , ; : ! or ?. A phrase of 2 to `longest` words that occurs at least `min_count` times (a)
    is cut in two where its parts (l and r times) explain it best: its score is 1000 times how much more
    often it occurs than parts strewn at random among the n words of the language, rounded down. Of equal
    cuts the first counts. A phrase that always stands inside the same longer phrase is left out.

    Ties go to the more frequent phrase, then to the first in the order of its UTF-8 bytes. Null languages
    are one, 'und'; null and empty texts have no words. Rows that are equal count one by one. Other columns
    are ignored. Empty tables give an empty result. Very long texts are read in whole, one at a time.
    """
    counts, totals = count_frequent_phrases(docs, min_count, longest, text_col, lang_col, trie_phrases)
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    found = counts.where(size > 1)
    part = lambda first, length: F.array_join(F.slice(F.col("words"), first, length), " ")

    inside = found.where(size > 2).select("lang", "n", words.alias("words")).select(
        "lang", F.col("n").alias("around"), F.explode(F.flatten(F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: part(i, k))))).alias("phrase"))
    around = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = found.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("n")))

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                        F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    # Decimals, as the products pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div "
                   "(cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
