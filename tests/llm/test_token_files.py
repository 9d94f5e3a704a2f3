"""Packed integers and token files: exact round trips, and the same ids as whole texts give."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_corpus_operators import made_up_texts
from topicflow.llm import token_files
from topicflow.llm.packed_ints import BLOCK, PackedInts, pack


def columns_of_numbers():
    r = np.random.default_rng(3)
    few_large = r.integers(0, 50, 3000)
    few_large[r.integers(0, 3000, 90)] = r.integers(0, 2**40, 90)
    return [np.zeros(0, np.int64), np.array([7]), np.full(700, -5), np.arange(BLOCK), few_large, -few_large,
            r.integers(-2**63, 2**63 - 1, 1000), np.array([-2**63, 2**63 - 1, 0] * 200), r.integers(0, 50_000, 4 * BLOCK + 1)]


@pytest.mark.parametrize("values", columns_of_numbers(), ids=range(9))
@pytest.mark.parametrize("share", [0.5, 0.9, 1.0])
def test_packed_numbers_come_back(values, share):
    data = b"abc" + pack(values, share) + b"\n"
    packed = PackedInts(data, 3)
    assert packed.end == len(data) - 1
    assert np.array_equal(packed.read(), values)
    for start, stop in ((0, 1), (255, 257), (300, 300), (200, 999), (len(values) - 1, len(values) + 5)):
        start = max(0, start)
        assert np.array_equal(packed.read(start, stop), values[start:stop])


def test_few_large_values_do_not_widen_a_block():
    values = np.arange(BLOCK) % 16
    values[[3, 77]] = 2**30
    assert len(pack(values)) < 200


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD = ["a  b", " a", "a ", "a   b", "a 　b   c", "tab \t x", "it's  'll  ", "\n \n x", "<|endoftext|> x", "é ü ß 中 文", "  ", "x\x1c y \x85 z"]


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, tokenizer_file):
    texts = made_up_texts() + ODD
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, None), (-50, texts[0]), (4, "b"), (4, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids", F.lit("clash")).repartition(3)
    token_files.write_token_files(docs, scratch, tokenizer_file, ids_per_file=20_000)
    got = token_files.read_token_files(spark, scratch).orderBy("start").collect()
    assert [r.id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == (np.cumsum([r.n_tokens for r in got]) - [r.n_tokens for r in got]).tolist()
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    want = sorted((str(i), *whole.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows)
    assert sorted((str(r.id), *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_token_files_of_an_empty_table(spark, scratch, tokenizer_file):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), scratch, tokenizer_file)
    assert token_files.read_token_files(spark, scratch).collect() == []


def test_encoder_gives_the_same_ids_after_it_forgot_its_pieces(tokenizer_file):
    import pyarrow as pa

    from topicflow.llm.texts import text_slices

    texts = ODD + [t or "" for t in made_up_texts()[:60]]
    small = token_files.PieceEncoder(Tokenizer.from_file(tokenizer_file), max_pieces=50)
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    ids = [i for _, data, bounds in text_slices(pa.array(texts), 300) for i in small.encode(data, bounds)[0].tolist()]
    assert ids == [i for t in texts for i in whole.encode(t, add_special_tokens=False).ids]
