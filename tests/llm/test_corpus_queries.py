"""The table-level corpus functions on a small folder made up for these tests, against plain Python."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_collocations import plain_phrases
from tests.llm.test_corpus_operators import made_up_texts
from tests.llm.test_hard_negatives import all_pairs
from topicflow.llm import queries

TEXTS = made_up_texts() + ["a word or two, " * 120, "A word, and a word or two"]


@pytest.fixture(scope="module")
def folder(spark):
    from topicflow.session import fresh_path

    path = fresh_path(spark, "made-up-tables")
    r = np.random.default_rng(1)
    docs = [(5 * i, t, [None, "de", "en"][i % 3], "s", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{path}/documents.parquet")
    vectors = [(i, r.normal(0, 1, 6).round(3).tolist(), int(r.integers(0, 10))) for i in range(600)]
    vectors += [(700, None, 1), (800, [1.0, None] * 3, 1), (900, [float("nan")] * 6, 1), (1000, [1.0] * 6, None), (1100, [float("inf")] * 6, 2)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_collocations(spark, folder):
    got = queries.find_collocations(spark, folder)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_phrases([([None, "de", "en"][i % 3], t) for i, t in enumerate(TEXTS)], 100, 2000)
    assert want and {tuple(r) for r in got.collect()} == want


def test_token_ids(spark, folder):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = set(), 0
    for i, text in enumerate(TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        want.add((5 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = queries.write_token_ids(spark, folder)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {tuple(r) for r in got.collect()} == want


def test_label_negatives(spark, folder):
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [int(np.floor(256 * x)) for x in r.embedding], r.vec_id % 100 == 0)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 600").collect()]
    want = all_pairs(rows)
    assert want and {tuple(r) for r in queries.mine_label_negatives(spark, folder).collect()} == want
