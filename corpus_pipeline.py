"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
the columns of ``documents``; the last one returns them as tokens. ``run`` writes
each stage's result under the session's checkpoint folder and reads it back for the
next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontamination, language, minhash, secret_scan
from ledgerlens.llm.tables import numbered, saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language the labelled ones teach."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, with its smallest id; ids may repeat."""
    rows, key = numbered(docs)
    classes = minhash.near_duplicates(rows, doc_id=key).withColumnRenamed("doc_id", key)
    classes = saved(classes.join(rows.select(key, "doc_id"), key), "row_classes")
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}")
    extra = classes.select(key).join(first, key, "left_anti")
    return rows.join(extra, key, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as byte-pair tokens."""
    return bpe.encode_documents(docs, bpe.read_tokenizer(), decode=False)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mask_secrets", mask_secrets),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
