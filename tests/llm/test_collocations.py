"""Phrase mining against counts of every phrase in plain Python, on rows made up for these tests."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from topicflow.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, least, top, longest=5):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    f[(lang, *words[i:i + k])] += 1
    found = [p for p in f if len(p) > 2 and f[p] >= least]
    covered = {(p[0], *p[i:j]) for p in found for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and f[p] >= f[(p[0], *p[i:j])]}
    out = {}
    for p in set(found) - covered:
        lang, *w = p
        score, _, left, right = min(
            (1000 * f[p] * total[lang] // (f[p[:k + 1]] * f[(lang, *w[k:])]), k, f[p[:k + 1]], f[(lang, *w[k:])])
            for k in range(1, len(w)))
        out.setdefault(lang, []).append((-score, -f[p], " ".join(w).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
            for lang, ps in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(ps)[:top], 1)}


def made_up_rows():
    r = random.Random(6)
    words = ["".join(r.choices("abcéß中", k=r.randint(1, 3))) for _ in range(60)]
    fixed = [" ".join(r.choices(words, k=k)) for k in (2, 3, 4, 5, 6)]
    rows = []
    for i in range(300):
        text = "".join(r.choice(words + fixed) + r.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(r.randint(1, 60)))
        rows.append((r.choice(["aa", "bb", "und", None]), text.upper() if i % 5 == 0 else text))
    return rows + [("aa", None), (None, ""), ("aa", " \n.,"), ("cc", "alone"), ("", "x y " * 40), ("bb", rows[3][1] * 500)] + rows[:20]


@pytest.mark.parametrize("trie_phrases", [10**6, 100])
def test_phrases_match_plain_counts(spark, trie_phrases):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows],
                                 "lang string, text string, phrase string, n bigint").repartition(4)
    want = plain_phrases(rows, 12, 40)
    assert len(want) > 80
    assert {tuple(r) for r in collocations.mine_phrases(docs, 12, top=40, trie_phrases=trie_phrases).collect()} == want


def test_phrases_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(docs).collect() == []


def test_trie_holds_exactly_its_phrases():
    r = random.Random(2)
    phrases = sorted({tuple(r.choices(range(40), k=r.randint(1, 5))) for _ in range(3000)})
    trie = collocations.DoubleArrayTrie([list(p) for p in phrases], 40)
    known = {p[:k] for p in phrases for k in range(2, len(p) + 1)} | {(i,) for i in range(40)}
    text = np.array(r.choices(range(-1, 40), k=20_000))
    states = [s.tolist() for s in trie.walk(text, len(text) - np.arange(len(text)), 5)]
    for k in range(1, 6):
        want = [tuple(text[i:i + k]) for i in range(len(text) - k + 1) if tuple(text[i:i + k].tolist()) in known]
        assert len(states[k - 1]) == len(want)
        ends = dict(zip(phrases, trie.ends.tolist()))
        assert all(ends[p] == s for p, s in zip(want, states[k - 1]) if p in ends)


def test_large_tries_are_built_in_linear_time():
    r = np.random.default_rng(3)
    words = np.unique((r.pareto(0.7, (400_000, 3)) * 20).astype(np.int64) % 100_000, axis=0)
    began = time.process_time()
    trie = collocations.DoubleArrayTrie(words.tolist(), 100_000)
    assert time.process_time() - began < 15
    assert len(words) > 200_000 and len(set(trie.ends.tolist())) == len(words)
    *_, ends = trie.walk(words.ravel(), np.tile([3, 2, 1], len(words)), 3)
    assert (ends == trie.ends).all()
