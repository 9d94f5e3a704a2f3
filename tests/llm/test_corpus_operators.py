"""The corpus operators against brute-force versions, on rows made up for these tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicflow.llm import (byte_bpe, decontamination, language_id, line_dedup, near_dedup, neighbours, quality,
                           sharding, toxicity, url_filter)
from topicflow.llm.components import connected_components
from topicflow.llm.samples import sample_by_label

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, lines string"
LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts():
    """Random prose with copies, edits, shared lines, and odd rows: null, empty, blank, very long."""
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdeéß中", k=r.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    shared = ["  Shared line " + prose(12) for _ in range(3)]
    texts = [prose(r.randint(1, 90)) for _ in range(80)]
    for i in range(0, 40, 2):
        words = texts[i].split(" ")
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = "edited"
        texts.append(" ".join(words).upper() if i % 4 else " ".join(words))
    texts += ["\n".join([prose(5), r.choice(shared) + "\t", prose(8)]) for _ in range(24)]
    return texts + [None, "", " \n\t", "one", "ONE", prose(30_000), "\n\n", None]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "x", None if i % 7 == 0 else "s" + str(i % 3), None, "clash", "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(sets):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t) for t in texts]
    group = groups_by_all_pairs(sets)
    got = {r.id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicates_among_heavily_edited_copies(spark, monkeypatch, block):
    """Made-up copies around the threshold: few link with the first one, some with each other."""
    monkeypatch.setattr(near_dedup, "_BLOCK", block)
    r = random.Random(8)
    first = [str(r.randrange(10**6)) for _ in range(200)]
    made = []
    for i in range(120):
        words = list(r.choice(made) if i % 3 == 2 else first)
        for _ in range(r.randint(2, 9) if i % 3 < 2 else r.randint(2, 6)):
            words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
        made.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(made)]
    group = groups_by_all_pairs([shingles(text) for _, text in rows])
    assert 5 < len(set(group)) < 115
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.id: row.component for row in got} == dict(enumerate(group))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(3, text), (3, text), (None, text), (5, text)], "doc_id bigint, text string")
    got = sorted(near_dedup.near_duplicates(rows).select("id", "component").collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 3), (3, 3), (5, 3), (None, None)]


def test_sketches_agree_as_often_as_sets_overlap():
    items = np.arange(3000, dtype=np.uint64)
    a, b = near_dedup.similarity_sketch(items[:2000]), near_dedup.similarity_sketch(items[500:2500])
    assert abs((a == b).mean() - 0.6) < 0.15
    assert len(set(near_dedup.similarity_sketch(items[:1]).tolist())) == near_dedup.BINS


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(60, 80)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 60 for i in [*range(60, 80), 99]}


@pytest.mark.parametrize("parts", [1, 20, 1000])
def test_repeated_lines_stay_in_the_last_document(docs, texts, monkeypatch, parts):
    monkeypatch.setattr(line_dedup, "_FREQUENT", parts)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert keeper
    for row in line_dedup.drop_repeated_lines(docs, filter_bits=1 << 20).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), row.doc_id) == row.doc_id]
        assert (row.text, row.lines.total, row.lines.dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.id == "clash"


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_match_every_window(spark, docs, texts, block_bytes):
    items = [("a", " ".join(texts[3].split(" ")[5:30])), ("b", "ONE"), ("c", None), ("d", ""), ("e", texts[9]), (None, texts[9])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for name, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(name)
    table = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_passages(docs, table, block_bytes=block_bytes)
    rows = found.select("doc_id", "benchmark", decontamination.words_hit(found.benchmark.matches).alias("hit")).collect()
    for row in rows:
        w, hit, names = words(texts[row.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(w[i:i + n])]
        assert (row.benchmark.n_words, row.hit, {m.item for m in row.benchmark.matches}) == (len(w), len(hit), names)
    clean = {r.doc_id for r in rows if not r.hit}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, table).collect()} == clean


def test_bpe_equals_tiktoken_and_round_trips(spark, docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, path)
    rows = docs.select("doc_id", bpe.encode(docs.text).alias("ids")).withColumn("back", bpe.decode("ids")).collect()
    for row in rows:
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "") and row.back == (texts[row.doc_id] or "")

    r = random.Random(1)
    parts = ["a", "th", " ", "\n", "1", "é", "中", "😀", "'s", "'", "'ll", "re", "\xa0", "\x1c", "\x85", "\t", "!"]
    odd = ["", "it's", " 's", "'sx"] + ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(3000)]
    odd += [c * n for c in ("a", "=", " ", "ab", "中") for n in (7, 130, 9001)] + ["".join(r.choices("abcdefinorst", k=20_000))]
    for pairs in (5, 1_000_000):
        ids, ends = byte_bpe.Transducer(ranks, max_pairs=pairs, max_pieces=100).encode(pa.array(odd), size=1000)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [known.encode_ordinary(x) for x in odd]


def test_decoder_waits_for_the_end_of_a_character():
    decoder = byte_bpe.StreamDecoder({0: "中".encode()[:1], 1: "中".encode()[1:]})
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([0]), decoder.feed([], True)] == ["", "中", "", "\ufffd"]


def test_longest_fitting_url_rule_decides(spark):
    rules = [url_filter.UrlRule("allow", "org"), url_filter.UrlRule("block", "a.org", "/es/"), url_filter.UrlRule("block", "a.org", "/en/1")]
    cases = {"http://A.ORG/es/x?q": ("a.org", "/es/x", "a.org/es/", "block"), "http://x.a.org/en/12": ("x.a.org", "/en/12", "a.org/en/1", "block"),
             "http://ba.org/es/": ("ba.org", "/es/", "org/", "allow"), "http://a.org": ("a.org", "", None, "keep"),
             "a.org/es/": ("", "", None, "keep"), None: ("", "", None, "keep"), "": ("", "", None, "keep"), "x\n://a.org/es/#": ("a.org", "/es/", "a.org/es/", "block")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    got = {r.url: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, default="keep").collect()}
    assert got == cases


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(400, 16)), np.tile(rng.normal(size=16), (60, 1))])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (None, [1.0] * 16), (904, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0 or vec_id > 899"), block_rows=20).orderBy("rank").collect():
        found[r.query_id].append(r.id)
    right = 0
    for i in range(0, 460, 10):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        right += len(set(found[i]) & set(np.lexsort((np.arange(460), distance))[:10].tolist()))
    assert right >= 0.9 * 460 and set(found) == set(range(0, 460, 10))


def test_shards_have_equal_sizes_and_the_same_mixture(docs, texts):
    rows = sharding.interleaved_shards(docs.select("doc_id", "source"), 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in {r.source for r in rows}:
        counts = [sum(r.source == source for r in rows if r.shard == s) for s in range(5)]
        assert max(counts) - min(counts) <= 2


def test_classifiers_learn_made_up_classes(spark):
    r = random.Random(3)
    rows = []
    for i in range(600):
        lang = ("en", "fr")[i % 2]
        words = ["".join(r.choices(("thingsaw", "éêàquoui")[i % 2], k=5)) for _ in range(40)]
        toxic, bad = i % 5 == 0, i % 3 == 0
        if toxic:
            words[10:10] = r.choices(["rude", "nasty", "vile"], k=4)  # stand-ins for insults
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), lang, "s", 200, int(toxic), int(not bad)))
    odd = [(700, None, None, None, None, None, None), (701, "", "en", None, 0, 0, 1), (702, "12 !?", None, "s", 5, None, None)]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic int, good int")
    train = table.where("doc_id % 4 != 1")
    held = lambda df: [x for x in df.where("doc_id % 4 = 1 and doc_id < 700").collect()]

    tox = toxicity.score_toxicity(table, toxicity.fit_toxicity(train, train))
    assert np.mean([(x.toxicity.score >= 0.5) == bool(x.toxic) for x in held(tox)]) > 0.95
    langs = language_id.identify_language(table, language_id.fit_language_model(train))
    assert np.mean([x.language.lang == x.lang for x in held(langs)]) > 0.97
    assert {x.language.lang for x in langs.where("doc_id >= 700").collect()} == {"und"}
    good = quality.score_quality(table, quality.fit_quality(train, train, label_col="good"))
    assert np.mean([(x.quality >= 0.5) == bool(x.good) for x in held(good)]) > 0.95
    for scored in (tox.select("toxicity.score"), langs.select("language.score"), good.select("quality")):
        assert all(0 <= x[0] <= 1 for x in scored.collect())


def test_maximal_segments():
    scores = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]
    sums = np.append(0, np.cumsum(scores))
    at = [i for i, s in enumerate(scores) if s > 0]
    found = toxicity.maximal_segments(at, [sums[i] for i in at], [sums[i + 1] for i in at])
    assert found == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert near_dedup.near_duplicates(none).isEmpty()
    assert line_dedup.drop_repeated_lines(none, filter_bits=1 << 20).isEmpty()
    assert decontamination.find_benchmark_passages(none, items).isEmpty()
    assert sharding.interleaved_shards(none).isEmpty()
    assert neighbours.nearest_neighbours(vectors, vectors).isEmpty()
    assert url_filter.judge_urls(none.withColumnRenamed("text", "url"), []).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).isEmpty()
    assert language_id.identify_language(none, language_id.fit_language_model(none)).isEmpty()
    assert quality.score_quality(none, quality.fit_quality(none, labels)).isEmpty()


def test_samples_of_very_frequent_labels_are_not_empty(spark):
    rows = spark.range(8_000_000).select("id", F.when(F.col("id") < 5, "rare").otherwise("frequent").alias("label"))
    found = [r.label for r in sample_by_label(rows, "id", "label", 7).collect()]
    assert found.count("rare") == 5 and 1 <= found.count("frequent") <= 20


def test_language_weights_count_all_labelled_documents(spark, docs, texts, monkeypatch):
    used, total = language_id.document_frequencies(docs.select("text"))
    expected, some = np.zeros(language_id.FEATURES, int), 0
    for text in texts:
        grams = next(language_id.ngram_slices([text]))[3]
        own = np.unique(np.concatenate([at for _, at in grams]))
        expected[own] += 1
        some += len(own) > 0
    assert total == some and (used == expected).all()

    monkeypatch.setattr(language_id, "sample_by_label", lambda rows, *_: rows.where("id < 40 and lang is not null"))
    few, all_rows = (language_id.fit_language_model(x, lang_col="source", lasso=0.0)
                     for x in (docs.where("doc_id < 40"), docs))
    assert few.languages == all_rows.languages and (few.weights != all_rows.weights).any()


def segments_by_definition(scores):
    """The best segment, the earliest and shortest of equal ones, then the same on both sides of it."""
    best = max(((sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i, j = -best[1], -best[2]
    right = [(a + j, b + j, s) for a, b, s in segments_by_definition(scores[j:])]
    return [*segments_by_definition(scores[:i]), (i, j, best[0]), *right]


def found_segments(scores):
    sums = [0, *np.cumsum(scores).tolist()]
    at = [i for i, s in enumerate(scores) if s > 0]
    return toxicity.maximal_segments(at, [sums[i] for i in at], [sums[i + 1] for i in at])


def test_maximal_segments_match_their_definition():
    r = random.Random(9)
    for _ in range(300):
        scores = [r.choice([-1, 1]) * r.randrange(1, 1 << 30) for _ in range(r.randint(0, 25))]
        assert found_segments(scores) == segments_by_definition(scores)


def test_maximal_segments_of_long_falling_sums():
    """Ever lower sums: 200,000 positive words take seconds if each searches all before it."""
    import time

    start = time.process_time()
    assert len(found_segments([1, -2] * 200_000)) == 200_000
    assert time.process_time() - start < 10
