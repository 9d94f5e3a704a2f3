"""Document quality by co-training a text classifier and a metadata classifier.

The text view measures how the text is written: repetition, capitals, symbols, word and line
lengths. The metadata view knows the source, the language label and the size. Both learn
from the same labelled documents. In every round, each labels the unlabelled documents it
is surest about, in the proportions of the labels, and hands them to the other. Finally each
view is calibrated on labelled documents kept out of the rounds, and a logistic regression
on both gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from topicflow.llm.logistic import fit_logistic, sigmoid
from topicflow.llm.samples import sample_by_label
from topicflow.llm.texts import NOT_SPACE, find_words, text_slices

_BINS, _SOURCES = 12, 64
_TEXT = ["capitals", "digits", "symbols", "spaces", "word_length", "distinct", "repeated", "top_word", "short_lines",
         "line_length", "words"]


class QualityModel(NamedTuple):
    """Bin edges of the text measures, a weight vector for each view, and the final combination."""

    edges: np.ndarray
    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray


def text_measures(column: pa.Array) -> np.ndarray:
    """One row per text with the measures named in _TEXT, over the whole text; zeros for texts without words."""
    out = []
    for _, data, bounds in text_slices(column):
        n = len(bounds) - 1
        size = np.maximum(np.diff(bounds), 1)
        own = np.repeat(np.arange(n), np.diff(bounds))
        count = lambda what: np.bincount(own[what], minlength=n)
        capital = (data >= 65) & (data <= 90)
        digit = (data >= 48) & (data <= 57)
        small = (data >= 97) & (data <= 122)
        space = ~NOT_SPACE[data]
        symbol = ~(capital | digit | small | space | (data >= 128) | np.isin(data, [ord(c) for c in ".,;:'-"]))
        words = find_words(data, bounds, NOT_SPACE)
        total = np.bincount(words.row, minlength=n)
        some = np.maximum(total, 1)
        order = np.lexsort((words.hash, words.row))
        key, row = words.hash[order], words.row[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        runs = np.diff(np.append(np.flatnonzero(new), len(key)))
        top = np.zeros(n)
        np.maximum.at(top, row[new], runs)
        same = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        lines = 1 + count(data == 10)
        out.append(np.column_stack([
            count(capital) / size, count(digit) / size, count(symbol) / size, count(space) / size,
            np.bincount(words.row, words.end - words.start, n) / some, np.bincount(row[new], minlength=n) / np.sqrt(some),
            np.bincount(words.row[1:][same], minlength=n) / some, top / some, lines / some, size / lines, total]))
    return np.concatenate([np.zeros((0, len(_TEXT))), *out])


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One-hot bins of every measure, with an intercept."""
    out = np.zeros((len(values), 1 + len(edges) * _BINS))
    out[:, 0] = 1
    for i, cuts in enumerate(edges):
        out[np.arange(len(values)), 1 + i * _BINS + np.searchsorted(cuts, values[:, i], "right")] = 1
    return out


def _metadata(table) -> np.ndarray:
    """One-hot source and language (hashed) and size, with an intercept, from (source, lang, size) bucket numbers."""
    parts = [np.ones((len(table), 1))]
    for values, n in zip(np.asarray(table, np.int64).reshape(-1, 3).T, (_SOURCES, 16, 32)):
        parts.append(np.eye(n)[values % n])
    return np.concatenate(parts, axis=1)


def _metadata_columns(docs: DataFrame, source_col: str, lang_col: str, size_col: str) -> list:
    """Bucket numbers of the metadata; null values have buckets of their own."""
    bucket = lambda c, n: F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("\0"))), F.lit(n)).cast("int")
    size = F.coalesce(F.least(F.lit(31), F.floor(F.log2(F.greatest(F.col(size_col), F.lit(0)) + 2))), F.lit(0))
    return [bucket(source_col, _SOURCES), bucket(lang_col, 16), size.cast("int")]


def _measured(texts: pa.Array) -> pa.Array:
    values = text_measures(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(_TEXT), pa.int32()), pa.array(values.ravel()))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", lang_col: str = "lang", size_col: str = "n_chars",
                label_col: str = "quality", per_label: int = 5_000, pool: int = 10_000, rounds: int = 5,
                confidence: float = 0.95) -> QualityModel:
    """Fit on about `per_label` labelled documents of each kind and a pool of about `pool` unlabelled ones."""
    known = labels.groupBy(id_col).agg(F.max(label_col).alias("label")).where("label is not null")
    chosen = sample_by_label(known, id_col, "label", per_label)
    metadata = F.array(*_metadata_columns(docs, source_col, lang_col, size_col))
    rows = docs.select(id_col, metadata.alias("about"), F.col(text_col).alias("text"))
    share = pool / max(docs.count(), 1)
    unlabelled = rows.where(F.pmod(F.xxhash64(F.lit(23), id_col), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))).join(
        known, id_col, "left_anti").withColumn("label", F.lit(-1))
    sample = rows.join(F.broadcast(chosen), id_col).unionByName(unlabelled.withColumn("label", F.col("label").cast(known.schema["label"].dataType)))
    measure = F.arrow_udf(lambda texts: _measured(texts), "array<double>", F.ArrowUDFType.SCALAR)
    found = sample.select(id_col, "about", "label", measure("text").alias("text")).toPandas()
    found = found.sort_values(id_col, ignore_index=True)
    y = found.label.to_numpy(float)
    labelled = np.flatnonzero(y >= 0)
    if len(np.unique(y[labelled])) < 2:
        always = float(np.mean(y[labelled])) if len(labelled) else 0.5
        n = 1 + len(_TEXT) * _BINS
        return QualityModel(np.zeros((len(_TEXT), _BINS - 1)), np.zeros(n), np.zeros(1 + _SOURCES + 48),
                            np.array([(always - 0.5) * 10, 0.0, 0.0]))
    measures = np.stack(found.text)
    edges = np.quantile(measures[labelled], np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
    views = [_binned(measures, edges), _metadata(np.stack(found.about))]
    calibrates = labelled[np.arange(len(labelled)) % 4 == 3]
    learns = np.setdiff1d(labelled, calibrates)
    own = [{int(i): y[i] for i in learns} for _ in views]
    base = y[learns].mean()
    free = set(np.flatnonzero(y < 0).tolist())
    for turn in range(rounds + 1):
        fits = []
        for view, known_rows in zip(views, own):
            at = np.fromiter(known_rows, np.int64, len(known_rows))
            fits.append(fit_logistic(view[at], np.array([known_rows[i] for i in at.tolist()]), ridge=1.0))
        if turn == rounds or not free:
            break
        rest = np.array(sorted(free))
        for i, (view, fit) in enumerate(zip(views, fits)):
            p = sigmoid(view[rest] @ fit)
            for label, sure, part in ((1.0, p, base), (0.0, 1 - p, 1 - base)):
                best = np.argsort(-sure, kind="stable")[:int(np.ceil(part * len(y) / 50))]
                for j in rest[best[sure[best] >= confidence]].tolist():
                    own[1 - i].setdefault(j, label)
                    free.discard(j)
    scores = np.column_stack([np.ones(len(calibrates))] + [v[calibrates] @ f for v, f in zip(views, fits)])
    return QualityModel(edges, fits[0], fits[1], fit_logistic(scores, y[calibrates]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", size_col: str = "n_chars", name: str = "quality") -> DataFrame:
    """`docs` with a column from 0 to 1: how likely the document is good.

    Null and empty texts are scored as texts without words; null metadata has values of its
    own. A column called `name` is replaced; all others pass through.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, source: pa.Array, lang: pa.Array, size: pa.Array) -> pa.Array:
        known = sent.value
        about = _metadata(np.column_stack([x.to_numpy(zero_copy_only=False) for x in (source, lang, size)]))
        text = _binned(text_measures(texts), known.edges) @ known.text
        return pa.array(sigmoid(np.column_stack([np.ones(len(text)), text, about @ known.metadata]) @ known.combine))

    return docs.withColumn(name, score(F.col(text_col), *_metadata_columns(docs, source_col, lang_col, size_col)))
