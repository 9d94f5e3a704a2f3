"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of their n-grams of one to four characters, hashed into a fixed
number of features. Letters count in lower case; everything else counts as a gap between
words. The model is trained online by follow-the-regularised-leader with an elastic-net
penalty, which leaves most weights at zero. A temperature, fitted on documents kept out of
the training, turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.samples import sample_by_label
from topicflow.llm.texts import give_back_memory, map_batches, mix, text_slices

FEATURES = 1 << 18
LONGEST = 4
_SCALE = 30.0  # brings mean TF-IDF weights to the size that the learning rate expects
_GAP = 32


class LanguageModel(NamedTuple):
    """Known languages, and for every feature its IDF times its weight in each language."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


@cache
def _folded() -> np.ndarray:
    """Of every code point: its lower-case letter, or a gap if it is no letter."""
    codes = np.full(0x110000, _GAP, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            codes[i] = ord(c.lower()[0])
    return codes


def ngram_slices(column: pa.Array | list[str | None], size: int = 1 << 19):
    """Yield (first row, number of texts, letters per text, [(rows, features) of each n-gram length])."""
    if isinstance(column, list):
        column = pa.array(column, pa.string())
    for first, _, bounds in text_slices(column, size):
        part = column.slice(first, len(bounds) - 1).to_pylist()
        # A gap before and after every text keeps n-grams within it.
        joined = "\n" + "\n".join(x or "" for x in part) + "\n"
        codes = _folded()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        row = np.repeat(np.arange(len(part)), [len(x or "") + 1 for x in part])
        row = np.append(row, len(part) - 1)
        letter = codes != _GAP
        keep = letter.copy()
        keep[:-1] |= letter[1:]  # of several gaps, the last one counts
        codes, row, letter = codes[keep].astype(np.uint64), row[keep], letter[keep]
        grams, value = [], np.zeros(len(codes), np.uint64)
        for n in range(1, LONGEST + 1):
            value = value[:len(codes) - n + 1] if n > 1 else value
            value = value * np.uint64(0x110001) + codes[n - 1:] + np.uint64(1)
            whole = np.flatnonzero((row[:len(value)] == row[n - 1:]) & (letter[:len(value)] if n == 1 else True))
            grams.append((row[whole], (mix(value[whole]) % np.uint64(FEATURES)).astype(np.int64)))
        yield first, len(part), np.bincount(row[letter], minlength=len(part)), grams


def _features(batch: pa.RecordBatch):
    """Distinct features of every text with their share of its n-grams."""
    for first, n, _, grams in ngram_slices(batch.column("text")):
        row, at = (np.concatenate(x) for x in zip(*grams))
        both, count = np.unique(row * FEATURES + at, return_counts=True)
        total = np.bincount(row, minlength=n)
        ends = np.searchsorted(both, np.arange(n + 1) * FEATURES)
        yield {"lang": batch.column("lang").slice(first, n),
               "at": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((both % FEATURES).astype(np.int32))),
               "share": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((count / total[both // FEATURES]).astype(np.float32)))}


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many rows of (text) have each feature, and how many have any."""
    def count(batches):
        used = np.zeros(FEATURES + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for _, n, _, grams in ngram_slices(batch.column(0)):
                ends = [np.searchsorted(row, np.arange(n + 1)) for row, _ in grams]
                for i in range(n):
                    at = np.concatenate([x[e[i]:e[i + 1]] for (_, x), e in zip(grams, ends)])
                    used[at] += 1  # adds one to a feature, however often it is in `at`
                    used[FEATURES] += len(at) > 0
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["at", "n"])
        give_back_memory()

    found = texts.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    used = np.zeros(FEATURES + 1, np.int64)
    used[found["at"].to_numpy()] = found["n"].to_numpy()
    return used[:-1], int(used[-1])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rate: float,
           lasso: float, ridge: float, passes: int, batch: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal updates, `batch` documents at a time. The last feature is the intercept."""
    state = np.zeros((2, FEATURES + 1, classes))  # summed adjusted gradients, summed squared gradients

    def weights(at):
        z, n = state[:, at]
        free = np.where(at == FEATURES, 0.0, lasso)[:, None]
        return np.where(np.abs(z) <= free, 0.0, (np.sign(z) * free - z) / ((1.0 + np.sqrt(n)) / rate + ridge))

    order = np.random.default_rng(0)
    for _ in range(passes):
        shuffled = order.permutation(len(rows))
        for i in range(0, len(rows), batch):
            part = shuffled[i:i + batch]
            at = np.concatenate([np.append(rows[j][0], FEATURES) for j in part])
            x = np.concatenate([np.append(rows[j][1], 1.0) for j in part])[:, None]
            row = np.repeat(np.arange(len(part)), [len(rows[j][0]) + 1 for j in part])
            own, which = np.unique(at, return_inverse=True)
            w = weights(own)
            starts = np.searchsorted(row, np.arange(len(part)))
            wrong = _softmax(np.add.reduceat(w[which] * x, starts)) - np.eye(classes)[labels[part]]
            g = np.stack([np.bincount(which, c, len(own)) for c in (wrong[row] * x).T], axis=1)
            z, n = state[:, own]
            state[0, own] = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / rate * w
            state[1, own] = n + g * g
    every = weights(np.arange(FEATURES + 1))
    return every[:-1], every[-1]


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       per_language: int = 1_000, rate: float = 0.5, lasso: float = 0.05, ridge: float = 0.1,
                       passes: int = 3) -> LanguageModel:
    """Fit on about `per_language` labelled documents of each language; every fifth one calibrates.

    The IDF counts all labelled documents.
    Rows without a language, an id or a letter are not used. Without any labelled rows the
    model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = sample_by_label(known, "id", "lang", per_language).select("lang", "text")
    table = map_batches(sample, _features, "lang string, at array<int>, share array<float>").toArrow()  # as many rows as the sample
    found = [(lang.as_py(), at.values.to_numpy(), share.values.to_numpy()) for batch in table.to_batches()
             for lang, at, share in zip(*batch.columns) if len(at)]
    found.sort(key=lambda r: (r[0], len(r[1]), r[1].tobytes()))
    languages = sorted({lang for lang, _, _ in found})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    used, total = document_frequencies(known.where("lang is not null and id is not null").select("text"))
    idf = np.log((1 + total) / (1 + used)) + 1
    rows = [(at, share * idf[at] * _SCALE) for _, at, share in found]
    labels = np.array([languages.index(lang) for lang, _, _ in found])
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.zeros(len(rows), bool)
    weights, intercepts = _train([r for r, h in zip(rows, held) if not h], labels[~held], len(languages), rate, lasso, ridge, passes)

    temperature = 1.0
    if held.any():
        scores = np.array([x @ weights[at] + intercepts for (at, x), h in zip(rows, held) if h])
        options = np.geomspace(0.05, 20, 121)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(scores)), labels[held]] + 1e-12).mean() for t in options]
        temperature = float(options[int(np.argmin(loss))])
    del table, found, rows
    give_back_memory()
    return LanguageModel(languages, (weights * idf[:, None] * _SCALE).astype(np.float32), intercepts, temperature)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """`docs` with a struct column: lang and its probability, score.

    Texts are read in slices of half a megabyte, longer ones each in one go.
    Texts that are null or have no letter are `und` with a score of 0, and so is every text
    if the model knows no language. A column called `name` is replaced; others pass through.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        known, langs, scores = sent.value, [], []
        names = np.array([*known.languages, "und"], object)
        for _, n, letters, grams in ngram_slices(column):
            sums, total = np.zeros((n, len(known.languages))), np.zeros(n)
            for row, at in grams:
                count = np.bincount(row, minlength=n)
                full = np.flatnonzero(count)
                if len(full):
                    sums[full] += np.add.reduceat(known.weights[at], (np.cumsum(count) - count)[full], axis=0)
                total += count
            sure = (letters > 0) & bool(known.languages)
            best, top = np.full(n, len(names) - 1), np.zeros(n)
            if sure.any():
                p = _softmax((sums[sure] / total[sure, None] + known.intercepts) / known.temperature)
                best[sure], top[sure] = p.argmax(axis=1), p.max(axis=1)
            langs.append(names[best])
            scores.append(top)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, object), *langs]), pa.string()),
             pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield score(column)
        give_back_memory()

    return docs.withColumn(name, identify(F.col(text_col)))
