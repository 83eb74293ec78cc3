"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0.8 * len(texts) <= len(kept) <= len({*texts.values()})
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert not any(item and item in texts[i] for i in kept for item in items)


def test_pipeline_stages_take_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_rows_that_share_an_id_are_judged_one_by_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    one, two, three = ("the first text has these words", "another text says something else", "a third text stands beside a passage")
    docs = spark.createDataFrame([(5, one), (5, one), (7, one), (7, two), (8, three), (8, item)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(map(tuple, kept.collect())) == sorted([(5, one), (7, two), (8, three), (8, item)])
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, folder)
    assert sorted(map(tuple, clean.collect())) == sorted([(5, one), (7, two), (8, three)])


def test_a_column_named_like_the_row_key_survives(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.createDataFrame([(1, "some words that stand once", 77), (2, "some words that stand once", 78)], "doc_id long, text string, row_key int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_passages):
        docs = stage(spark, docs, folder)
        assert [tuple(r) for r in docs.collect()] == [(1, "some words that stand once", 77)]
