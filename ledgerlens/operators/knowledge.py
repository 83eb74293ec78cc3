"""The text-to-SQL knowledge pipeline as batch jobs.

Schema documents, worked examples (question and SQL) and DDL become knowledge
items keyed by a content hash, get vectors, and are merged into a store.
Questions are embedded the same way, matched to their nearest items, given a
prompt that fits a token budget, and answered with stored SQL. SQL is only
ever returned as text, never run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import blank_to_null, hashed_embedding, item_id, word_count, wording
from ledgerlens.operators.search import candidates, nearest_items, nearest_items_in_cells
from ledgerlens.sources.tables import stored

ITEM_COLUMNS = ("item_id", "kind", "question", "content")
STORE_COLUMNS = ITEM_COLUMNS + ("embedding",)
#: Prompts handed to a model in one call; each may hold thousands of words.
PROMPTS_AT_ONCE = 256


def schema_documents(catalog_columns: DataFrame, schema: str = "public") -> DataFrame:
    """One text document per table of a schema, columns in position order.

    The document reads 'SCHEMA.TABLE: col type [NOT NULL] [-- comment], ...'.
    Columns are gathered per table, a group bounded by the database's column
    limit per table, and sorted by position inside the array.
    """
    cols = (catalog_columns.where(F.col("table_schema") == F.lit(schema))
            .dropDuplicates(["table_schema", "table_name", "column_name"]))
    piece = F.concat(F.col("column_name"), F.lit(" "), F.col("data_type"),
                     F.when(F.col("is_nullable") == "NO", F.lit(" NOT NULL")).otherwise(F.lit("")),
                     F.when(F.col("column_comment").isNotNull(),
                            F.concat(F.lit(" -- "), F.col("column_comment"))).otherwise(F.lit("")))
    per_table = (cols.groupBy("table_schema", "table_name")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("ordinal_position").alias("pos"),
                                                           piece.alias("piece")))).alias("cols")))
    return per_table.select(
        "table_schema", "table_name",
        F.concat(F.col("table_schema"), F.lit("."), F.col("table_name"), F.lit(": "),
                 F.array_join(F.transform("cols", lambda c: c["piece"]), ", ")).alias("document"))


def ingest_examples(examples: DataFrame) -> DataFrame:
    """Distinct worked examples: trimmed (question, SQL) pairs, blanks dropped."""
    pairs = (examples.select(blank_to_null(F.col("question")).alias("question"),
                             blank_to_null(F.col("sql")).alias("content"))
             .where(F.col("question").isNotNull() & F.col("content").isNotNull())
             .withColumn("kind", F.lit("example")))
    return (pairs.select(item_id(F.col("kind"), F.col("question"), F.col("content")).alias("item_id"),
                         "kind", "question", "content")
            .dropDuplicates(["item_id"]))


def ingest_documents(docs: DataFrame, kind: str = "ddl", column: str = "text") -> DataFrame:
    """Distinct trimmed documents of one kind; a multi-statement text stays one item."""
    texts = (docs.select(blank_to_null(F.col(column)).alias("content"))
             .where(F.col("content").isNotNull())
             .select(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("question"), "content"))
    return (texts.select(item_id(F.col("kind"), F.col("question"), F.col("content")).alias("item_id"),
                         "kind", "question", "content")
            .dropDuplicates(["item_id"]))


def embed_text(df: DataFrame, column: str = "question", key: str = "question_id", dim: int = 64,
               encoder: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """``key`` and a vector of ``dim`` floats for the text in ``column``.

    The default is hashed token counts of unit length, computed with built-in
    expressions. ``encoder`` swaps in any trained text encoder: a function from
    a pandas Series of texts to a Series of float lists, run batch-wise
    through Arrow.
    """
    if encoder is None:
        return df.select(key, hashed_embedding(F.col(column), dim).alias("embedding"))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield encoder(texts)

    return df.select(key, encode(F.col(column)).alias("embedding"))


def with_embeddings(items: DataFrame, dim: int = 64) -> DataFrame:
    """Items with vectors: examples embed their question, other kinds their content."""
    text = F.when(F.col("kind") == "example", F.col("question")).otherwise(F.col("content"))
    return items.select(*ITEM_COLUMNS, hashed_embedding(text, dim).alias("embedding"))


def upsert_knowledge(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing items whose id is not among the new ones, plus each new item once.

    Repeatable: running it again on its own output with the same new items
    gives the same rows.
    """
    fresh = new.select(*STORE_COLUMNS).dropDuplicates(["item_id"])
    kept = existing.select(*STORE_COLUMNS).join(fresh.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(fresh)


def retrieve_knowledge(questions: DataFrame, knowledge: DataFrame, k: int = 10, dim: int = 64, **blocks: int) -> DataFrame:
    """Exact top-k items per question and kind by cosine similarity.

    Scores are rounded half away from zero to six places; ties go to the
    smaller item id. Questions without tokens get no hits.
    """
    return _hits_of_wordings(questions, knowledge, dim, lambda asked, items: nearest_items(asked, items, k, **blocks))


def _hits_of_wordings(questions: DataFrame, knowledge: DataFrame, dim: int, search: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Hits with their content for every question. A wording has one vector, so each is searched once."""
    worded = questions.select("question_id", wording(F.col("question")).alias("wording")).where("wording IS NOT NULL")
    asked = stored(worded.select("wording").distinct().withColumn("asked", F.monotonically_increasing_id()), "wordings")
    # A few wordings are one partition, but embedding them takes all cores.
    spread = asked.repartition(questions.sparkSession.sparkContext.defaultParallelism, "asked")
    hits = search(embed_text(spread, "wording", "asked", dim).withColumnRenamed("asked", "question_id"), candidates(knowledge, dim))
    return (hits.withColumnRenamed("question_id", "asked").join(knowledge.select("item_id", "content"), "item_id")
            .join(asked, "asked").join(worded, "wording").select("question_id", "kind", "item_id", "score", "rank", "content"))


def approx_retrieve_knowledge(questions: DataFrame, knowledge: DataFrame, k: int = 10, dim: int = 64, groups: int | None = None,
                              inside: float = 0.99) -> DataFrame:
    """Top-k items per question and kind, compared only with groups of similar items that may hold them.

    Every hit has its exact score. Items far outside their own group may be missed; ``inside``
    sets how few (see ``nearest_items_in_cells``). Vectors with clear clusters need few comparisons.
    """
    return _hits_of_wordings(questions, knowledge, dim, lambda asked, items: nearest_items_in_cells(asked, items, k, groups, inside))


def build_prompts(questions: DataFrame, hits: DataFrame, budget: int = 4096) -> DataFrame:
    """Fit each question's retrieved context into a budget of white-space tokens.

    Hits of all kinds are taken by score, then item id, as the longest leading
    run that fits beside the question. A question already over budget takes
    none. One row per question row: question_id, prompt, items, tokens.
    """
    q = questions.select("question_id", "question", word_count(F.col("question")).alias("q_tokens"))
    w = (Window.partitionBy("question_id").orderBy(F.desc("score"), "item_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (hits.select("question_id", "item_id", "score", "content",
                          word_count(F.col("content")).alias("c_tokens"))
              .withColumn("running", F.sum("c_tokens").over(w)))
    taken = (ranked.join(q.select("question_id", "q_tokens"), "question_id")
             .where(F.col("q_tokens") + F.col("running") <= budget)
             .groupBy("question_id")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("c_tokens").alias("c_tokens"),
                  F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "item_id", "content")))
                  .alias("ctx")))
    joined = q.join(taken, "question_id", "left")
    context = F.array_join(F.transform("ctx", lambda c: c["content"]), "\n\n")
    prompt = F.concat_ws("\n\n", F.concat(F.lit("Question: "), F.coalesce(F.col("question"), F.lit(""))),
                         F.when(F.col("items") > 0, F.concat(F.lit("Context:\n"), context)))
    return joined.select("question_id", prompt.alias("prompt"),
                         F.coalesce(F.col("items"), F.lit(0)).cast("int").alias("items"),
                         (F.col("q_tokens") + F.coalesce(F.col("c_tokens"), F.lit(0))).cast("int").alias("tokens"))


def answer_questions(questions: DataFrame, hits: DataFrame, min_score: float = 0.6) -> DataFrame:
    """The SQL of each question's nearest stored example, or NULL below ``min_score``.

    One row per question row; the SQL is returned as text and never executed.
    """
    best = hits.where((F.col("kind") == "example") & (F.col("rank") == 1)).select("question_id", "score", "content")
    return (questions.select("question_id").join(best, "question_id", "left")
            .select("question_id", F.when(F.col("score") >= min_score, F.col("content")).alias("sql"), "score"))


def generate_sql(prompts: DataFrame, generator: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """SQL text written by a supplied model for each prompt.

    ``generator`` maps a pandas Series of prompts to a Series of SQL strings;
    it runs on the executors, for a few hundred prompts at a time. The returned SQL is never executed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PROMPTS_AT_ONCE):
                part = batch.slice(first, PROMPTS_AT_ONCE)
                sql = generator(part.column("prompt").to_pandas()).astype(object)
                yield pa.RecordBatch.from_arrays([part.column("question_id"), pa.array(sql, pa.string(), from_pandas=True)], names=["question_id", "sql"])

    return prompts.select("question_id", "prompt").mapInArrow(run, "question_id long, sql string")


def recall_at_k(exact: DataFrame, approx: DataFrame) -> float:
    """Mean share of each (question, kind)'s exact top-k items that the approximate result returns."""
    e = exact.select("question_id", "kind", "item_id")
    found = e.join(approx.select("question_id", "kind", "item_id"), ["question_id", "kind", "item_id"], "left_semi")
    per_q = (e.groupBy("question_id").agg(F.count(F.lit(1)).alias("n"))
             .join(found.groupBy("question_id").agg(F.count(F.lit(1)).alias("f")), "question_id", "left"))
    recall = per_q.select(F.avg(F.coalesce(F.col("f"), F.lit(0)) / F.col("n"))).first()[0]
    return 1.0 if recall is None else float(recall)


def train_text_encoder(texts: DataFrame, column: str = "question", dim: int = 64, seed: int = 7,
                       partitions: int = 4):
    """Fit a word2vec text encoder (Spark ML) on the tokens of a text column.

    Spark ML trains on ``partitions`` parts side by side and averages them; the fitted model maps a token list to
    the mean of its word vectors.
    """
    from pyspark.ml.feature import Word2Vec

    from ledgerlens.functions.text import tokens
    docs = texts.select(tokens(F.col(column)).alias("tokens")).where(F.size("tokens") > 0)
    return Word2Vec(vectorSize=dim, numPartitions=partitions, minCount=1, seed=seed, inputCol="tokens", outputCol="vec",
                    maxIter=2).fit(docs)


def embed_with_encoder(df: DataFrame, encoder, column: str = "question", key: str = "question_id") -> DataFrame:
    """``key`` and a unit-length vector from a fitted Spark ML text encoder.

    ``encoder`` is a model such as ``train_text_encoder``'s, reading a
    ``tokens`` column and writing ``vec``. NULL text gives NULL; text without
    known tokens gives zeros.
    """
    from pyspark.ml.functions import vector_to_array

    from ledgerlens.functions.text import tokens
    toks = df.select(key, F.col(column).alias("_text"),
                     F.coalesce(tokens(F.col(column)), F.array().cast("array<string>")).alias("tokens"))
    vecs = encoder.transform(toks).select(key, "_text", vector_to_array("vec").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.transform("v", lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)).cast("float"))
    return vecs.select(key, F.when(F.col("_text").isNotNull(), unit).alias("embedding"))


def context_sql_baseline() -> Callable[[pd.Series], pd.Series]:
    """A model-free baseline generator: the first SQL query found in each prompt's context.

    Useful to run and evaluate the generation path without a language model;
    a real deployment passes its own model to ``generate_sql``. The returned
    function is self-contained, so it ships to executors by value.
    """
    def generate(prompts: pd.Series) -> pd.Series:
        import re
        pattern = re.compile(r"(?ims)^\s*((?:SELECT|WITH)\b.*?)(?:\n\n|\Z)")
        out = []
        for p in prompts:
            ctx = p.split("Context:\n", 1)[1] if p and "Context:\n" in p else ""
            m = pattern.search(ctx)
            out.append(m.group(1).strip() if m else None)
        return pd.Series(out, dtype=object)

    return generate
