"""Runnable knowledge-pipeline jobs: indexing and question answering.

A store is kept in parts, each partitioned by kind, in a folder of its own per run or in a
given one. There, a later run finds the newest store and rewrites only the parts that new
items belong to; the previous store stays readable, and the same items again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import knowledge as K
from ledgerlens.session import job_folder
from ledgerlens.sources.catalog import as_catalog_columns, spark_catalog_columns
from ledgerlens.sources.catalog import list_catalog_columns as _list_columns
from ledgerlens.sources.parts import PartedTable, by_hash
from ledgerlens.sources.schemas import KNOWLEDGE, SALES_TABLES
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.writes import attach_comments, register_external

DIM = 64
STORE_PARTS = 16


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def knowledge_store(spark: SparkSession, root: str) -> PartedTable:
    """The knowledge store kept under ``root``; its ``read`` gives the newest complete one."""
    schema = T.StructType([KNOWLEDGE[name] for name in K.STORE_COLUMNS])
    return PartedTable(spark, root, schema, by_hash(STORE_PARTS, "item_id"), inner=("kind",))


def update_store(spark: SparkSession, tables_dir: str, items: DataFrame, output: str | None) -> DataFrame:
    """Merge ``items`` into the store under ``output`` and return it; a new one starts with the ``knowledge`` table."""
    store = knowledge_store(spark, output or f"{job_folder(spark, 'knowledge_store')}/store")
    if store.exists():
        same = ["item_id", "embedding"]
        store.update(items.join(store.beside(items).select(*same), same, "left_anti"), K.upsert_knowledge)
    else:
        store.update(K.upsert_knowledge(_t(spark, tables_dir, "knowledge"), items), lambda _, rows: rows)
    return store.read()


def list_catalog_columns(spark, tables_dir):
    """Every column of every table in schema public, with position, type, nullability and comment."""
    return _list_columns(_t(spark, tables_dir, "catalog_columns"), schema="public")


def schema_documents(spark, tables_dir):
    return K.schema_documents(_t(spark, tables_dir, "catalog_columns"), schema="public")


def ingest_examples(spark, tables_dir):
    return K.ingest_examples(_t(spark, tables_dir, "examples"))


def ingest_documents(spark, tables_dir):
    return K.ingest_documents(_t(spark, tables_dir, "ddl_docs"), kind="ddl")


def embed_text(spark, tables_dir):
    return K.embed_text(_t(spark, tables_dir, "questions"), "question", "question_id", dim=DIM)


def _schema_items(spark, tables_dir) -> DataFrame:
    docs = K.schema_documents(_t(spark, tables_dir, "catalog_columns"), schema="public")
    return K.ingest_documents(docs, kind="schema", column="document")


def _new_items(spark, tables_dir) -> DataFrame:
    return (K.ingest_examples(_t(spark, tables_dir, "examples"))
            .unionByName(K.ingest_documents(_t(spark, tables_dir, "ddl_docs"), kind="ddl")))


def upsert_knowledge(spark, tables_dir, output: str | None = None):
    """Merge ingested examples and DDL into the stored knowledge and write the new store."""
    new = K.with_embeddings(_new_items(spark, tables_dir), DIM)
    return update_store(spark, tables_dir, new, output)


def index_catalog_knowledge(spark, tables_dir, output: str | None = None):
    """Index the catalog of schema public as one embedded item per table and merge it.

    Returns the items built in this run; the merged store is written beside it.
    """
    items = K.with_embeddings(_schema_items(spark, tables_dir), DIM)
    return update_store(spark, tables_dir, items, output).join(items.select("item_id"), "item_id", "left_semi").select(*K.STORE_COLUMNS)


def index_live_catalog(spark, tables_dir, database: str = "public", output: str | None = None):
    """Merge one schema document per sales table, made from the session's own catalog, into the store.

    The tables are registered in ``database`` with their comments first; the merged store is returned.
    """
    register_external(spark, database, {t: table_path(tables_dir, t) for t in SALES_TABLES})
    attach_comments(spark, database)
    docs = K.schema_documents(as_catalog_columns(spark_catalog_columns(spark, database, SALES_TABLES)), schema=database)
    items = K.with_embeddings(K.ingest_documents(docs, kind="schema", column="document"), DIM)
    return update_store(spark, tables_dir, items, output)


def train_knowledge_store(spark, tables_dir, output: str | None = None):
    """The indexing entry point: schema documents, examples and DDL, embedded and merged."""
    new = K.with_embeddings(_schema_items(spark, tables_dir).unionByName(_new_items(spark, tables_dir)), DIM)
    return update_store(spark, tables_dir, new, output)


def retrieve_knowledge(spark, tables_dir):
    return K.retrieve_knowledge(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "knowledge"), k=10, dim=DIM)


def build_prompts(spark, tables_dir):
    questions = _t(spark, tables_dir, "questions")
    hits = K.retrieve_knowledge(questions, _t(spark, tables_dir, "knowledge"), k=10, dim=DIM)
    return K.build_prompts(questions, hits, budget=4096)


def answer_questions(spark, tables_dir, output: str | None = None):
    """Answer questions from the trained store: nearest example's SQL at score 0.6 or more."""
    store = train_knowledge_store(spark, tables_dir, output)
    questions = _t(spark, tables_dir, "questions")
    hits = K.retrieve_knowledge(questions, store, k=10, dim=DIM)
    return K.answer_questions(questions, hits, min_score=0.6)


def question_to_sql(spark, tables_dir, output: str | None = None, generator=None):
    """The question-answering entry point as a batch.

    Trains the store, writes hits, prompts and answers tables, and returns the
    answers. With a ``generator`` the answers are the model's SQL for each
    prompt instead of the nearest stored example. No SQL is executed.
    """
    root = output or job_folder(spark, "question_to_sql")
    store = train_knowledge_store(spark, tables_dir, f"{root}/store")
    questions = _t(spark, tables_dir, "questions")
    K.retrieve_knowledge(questions, store, k=10, dim=DIM).write.mode("overwrite").parquet(f"{root}/hits")
    hits = spark.read.parquet(f"{root}/hits")
    K.build_prompts(questions, hits, budget=4096).write.mode("overwrite").parquet(f"{root}/prompts")
    if generator is None:
        answers = K.answer_questions(questions, hits, min_score=0.6)
    else:
        answers = (K.generate_sql(spark.read.parquet(f"{root}/prompts"), generator)
                   .withColumn("score", F.lit(None).cast("double")))
    answers.write.mode("overwrite").parquet(f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")


def approx_retrieve_knowledge(spark, tables_dir):
    return K.approx_retrieve_knowledge(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "knowledge"),
                                       k=10, dim=DIM)


def embed_with_encoder(spark, tables_dir):
    """Embed questions with a word2vec encoder trained on the worked examples' questions."""
    encoder = K.train_text_encoder(_t(spark, tables_dir, "examples"), "question", dim=DIM)
    return K.embed_with_encoder(_t(spark, tables_dir, "questions"), encoder, "question", "question_id")


def generate_sql_with_model(spark, tables_dir, generator=None):
    """SQL per question from a supplied generator given the built prompts.

    Without a generator, the model-free baseline copies the first SQL query
    of each prompt's context.
    """
    questions = _t(spark, tables_dir, "questions")
    hits = K.retrieve_knowledge(questions, _t(spark, tables_dir, "knowledge"), k=10, dim=DIM)
    prompts = K.build_prompts(questions, hits, budget=4096)
    return K.generate_sql(prompts, generator or K.context_sql_baseline())
