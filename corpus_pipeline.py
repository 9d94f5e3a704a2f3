"""From raw documents to token ids: one Spark job for each stage, stored in between.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns token ids. Only line_dedup adds columns, which near_dedup uses
and drops. Stages can be run alone on any table with the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from topicflow.llm import byte_bpe, decontamination, language_id, line_dedup, near_dedup
from topicflow.llm.texts import stored
from topicflow.session import fresh_path
from topicflow.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter. All others are taken to be in a language that the labels name.

    Texts in other languages stay: the model gives them scores as high as those of known ones.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = language_id.identify_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return marked.where("language.lang != 'und'").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share in one document alone; n_chars follows the text.

    Documents that lose all their words with these lines are dropped.
    For the search for near-duplicates, a column _row numbers the rows, and _shared names the
    shared lines that a row keeps.
    """
    columns = [*docs.columns, "_row", "_shared"]
    kept = line_dedup.drop_repeated_lines(docs.withColumn("_row", F.monotonically_increasing_id()), counts="_lines")
    kept = kept.where((F.col("_lines.dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).withColumn(
        "_shared", F.col("_lines.kept")).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the longest text; of equally long ones, the smallest id.

    A text that alone keeps a shared line goes before longer ones, so that no shared line
    leaves the corpus. Where several texts of a group keep different shared lines, all of them stay.
    Rows are grouped and removed one by one, whatever their ids: of rows that repeat an id and
    its text one stays, two texts under one id are two documents, and rows without an id take part.
    """
    columns = [c for c in docs.columns if c not in ("_row", "_shared")]
    if "_row" not in docs.columns:
        docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    if "_shared" not in docs.columns:
        docs = docs.withColumn("_shared", F.array().cast("array<binary>"))
    groups = near_dedup.near_duplicates(docs, id_col="_row").select(F.col("id").alias("_row"), "component")
    rank = F.struct(F.size("_shared") == 0, -F.char_length("text"), F.col("doc_id").isNull(), "doc_id", "_row")
    # The empty name stands for the group as a whole. Its best row is also the best for each line that it keeps.
    lines = F.explode(F.array_append("_shared", F.lit(b""))).alias("line")
    best = groups.join(docs.select("_row", rank.alias("rank"), lines), "_row").groupBy("component", "line").agg(
        F.min("rank").alias("best")).select("best._row").distinct()
    return docs.join(best.hint("shuffle_hash"), "_row", "left_semi").select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its source and language."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("ids")).withColumn(
        "n_tokens", F.size("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results between stages go under spark.checkpoint.dir."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
