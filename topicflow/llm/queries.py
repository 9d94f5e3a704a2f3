"""Each operator over the tables in a folder, with results that are easy to compare.

Every function takes (spark, data_dir) and reads <data_dir>/<table>.parquet as a whole.
Texts, spans and token ids are reduced to counts and hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from topicflow.llm import (byte_bpe, collocations, decontamination, hard_negatives, language_id, line_dedup, near_dedup,
                           neighbours, quality, sharding, token_files, toxicity, url_filter)
from topicflow.llm.samples import id_remainder
from topicflow.session import fresh_path
from topicflow.tables import table_path

#: Rules for language sections of a few domains.
SECTION_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth id is held out of the training."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    learns = id_remainder("doc_id", 5) != 0
    model = toxicity.fit_toxicity(docs.where(learns), _read(spark, data_dir, "labels").where(learns))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", (~learns).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.size("toxicity.passages").alias("n_passages"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many went as repeats, and a hash of what is left."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every third id is held out of the training."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = id_remainder("doc_id", 3) == 1
    model = language_id.fit_language_model(docs.where(~held))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a hash of the items they come from."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _read(spark, data_dir, "benchmark"))
    matches = F.col("benchmark.matches")
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.item)))
    hit = decontamination.words_hit(matches)
    return found.select("doc_id", F.col("benchmark.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBpe(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    ids = _read(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SECTION_RULES).select("page_id", "host", "path", "rule", "verdict")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; every fifth id is held out of the training."""
    docs = _read(spark, data_dir, "documents")
    learns = id_remainder("doc_id", 5) != 0
    model = quality.fit_quality(docs.where(learns), _read(spark, data_dir, "labels").where(learns))
    return quality.score_quality(docs, model, name="score").select(
        "doc_id", (~learns).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _read(spark, data_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(_read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equally many documents, each with the corpus's mixture of sources."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.interleaved_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "source")


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most among those that occur a hundred times."""
    return collocations.mine_phrases(_read(spark, data_dir, "documents"), min_count=100, top=2000)


def write_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files; return what the files hold for each document."""
    folder, path = tokenizer_dir or os.environ["TOKENIZER_DIR"], fresh_path(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mine_label_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. One label in seven is moved on by one, so that labels mix among near vectors."""
    rows = _read(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256))
    return hard_negatives.mine_hard_negatives(
        rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0, id_col="vec_id")
