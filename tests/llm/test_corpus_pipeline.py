"""Stages of the corpus pipeline, on documents made up for these tests."""

import random

import corpus_pipeline
from topicflow.llm.texts import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows, lang="en"):
    return spark.createDataFrame([(i, text, lang, "s", len(text)) for i, text in rows], SCHEMA).repartition(3)


def short_lines(seed, n=60):
    r = random.Random(seed)
    return "\n".join(f"w{r.randrange(10**6)} w{r.randrange(10**6)}" for _ in range(n))


def test_near_duplicates_go_row_by_row(spark):
    a, b, c = map(short_lines, range(3))
    docs = documents(spark, [(3, a), (3, a), (None, a), (7, b), (7, c[:-3] + "end"), (2, c), (None, short_lines(3))])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(3, a), (7, b), (2, c), (0, short_lines(3))])


def test_shared_lines_outlast_their_near_duplicates(spark):
    """The last holder of a shared line has near copies: a longer one, a smaller id and a larger id."""
    lines = [f"Shared line {i}, which is long enough to count as one" for i in range(2)]
    body, other = short_lines(10), short_lines(11)
    rows = [(i, short_lines(20 + i) + "\n" + "\n".join(lines)) for i in range(5)]
    rows += [(10, body), (50, f"{body}\n{lines[0]}"), (60, body + "\n" + "longer " * 12)]
    rows += [(11, other + "\nand a few more words than the others have, so many that it is longer"), (51, f"{other}\n{lines[1]}")]
    copies = short_lines(12)
    rows += [(70, copies), (71, copies + " longest"), (72, copies)]
    docs = stored(corpus_pipeline.drop_shared_lines(spark, documents(spark, rows), ""))
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()}
    assert set(kept) == {*range(5), 50, 51, 71}
    assert [sum(line in text for text in kept.values()) for line in lines] == [1, 1]


def test_only_texts_without_letters_go_with_and_without_labels(spark):
    rows = [(1, "plain words"), (2, "été"), (3, "中文"), (4, "12 !?"), (5, ""), (6, "7a")]
    for lang in ("en", None):
        kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows, lang), "")
        assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6]


def test_documents_that_lose_all_words_go(spark):
    line = "One line that is the whole text of many documents"
    docs = documents(spark, [(i, line + "\n \n" + line) for i in range(6)] + [(8, ""), (9, line[:30])])
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(5, line + "\n \n" + line), (8, ""), (9, line[:30])]
