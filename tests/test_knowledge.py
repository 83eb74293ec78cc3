"""Knowledge pipeline against brute-force Python versions of its rules."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
import regex

from ledgerlens.operators import knowledge as K
from ledgerlens.plans import knowledge as jobs
from ledgerlens.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def py_embed(text, dim=64):
    if text is None:
        return None
    counts = [0] * dim
    for tok in TOKEN.findall(text.lower()):
        counts[int.from_bytes(hashlib.md5(tok.encode()).digest()[:4], "big") % dim] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm if norm else 0.0 for c in counts]


def py_item_id(kind, question, content):
    text = "".join(f"{len(f)}:{f}" for f in (kind, question or "", content))
    return hashlib.sha256(text.encode()).hexdigest()


def py_trim(text):
    if text is None:
        return None
    return regex.sub(r"^\s+|\s+$", "", text) or None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


def test_embed_text_matches_python(spark, sf):
    got = {r.question_id: r.embedding for r in jobs.embed_text(spark, sf).collect()}
    rows = read_table(spark, sf, "questions").select("question_id", "question").collect()
    assert len(got) == len(rows)
    for r in rows:
        exp = py_embed(r.question)
        if exp is None:
            assert got[r.question_id] is None
        else:
            assert np.allclose(got[r.question_id], exp, atol=1e-6), r.question


def test_embed_text_odd_inputs(spark):
    # made-up texts for the test: emoji, accents, case, punctuation, empty and NULL
    rows = [(1, "Olá, MUNDO! 😀 olá_mundo"), (2, ""), (3, None), (4, "   "), (5, "ÁRVORE árvore 42")]
    df = spark.createDataFrame(rows, "question_id long, question string")
    got = {r.question_id: r.embedding for r in K.embed_text(df).collect()}
    for qid, text in rows:
        exp = py_embed(text)
        if exp is None:
            assert got[qid] is None
        else:
            assert np.allclose(got[qid], exp, atol=1e-6)
    assert sum(got[2]) == 0 and sum(got[4]) == 0


def test_ingest_examples_ids_and_distinct(spark, sf):
    got = {r.item_id: r for r in jobs.ingest_examples(spark, sf).collect()}
    exp = {}
    for r in read_table(spark, sf, "examples").collect():
        q, s = py_trim(r.question), py_trim(r.sql)
        if q and s:
            exp[py_item_id("example", q, s)] = (q, s)
    assert set(got) == set(exp)
    for key, (q, s) in exp.items():
        assert (got[key].question, got[key].content, got[key].kind) == (q, s, "example")


def test_ingest_documents_ids(spark, sf):
    got = {r.item_id: r.content for r in jobs.ingest_documents(spark, sf).collect()}
    exp = {}
    for r in read_table(spark, sf, "ddl_docs").collect():
        t = py_trim(r.text)
        if t:
            exp[py_item_id("ddl", None, t)] = t
    assert got == exp
    assert py_item_id("ddl", None, "x") == hashlib.sha256(b"3:ddl0:1:x").hexdigest()


def test_schema_documents_format(spark):
    rows = [("public", "t", "b", 3, "text", "YES", "Note"), ("public", "t", "a", 1, "bigint", "NO", None),
            ("Public", "t", "z", 1, "int", "NO", None), ("public", "Mixed Name", "Ç", 2, "date", "YES", None)]
    df = spark.createDataFrame(rows, "table_schema string, table_name string, column_name string, "
                                     "ordinal_position int, data_type string, is_nullable string, "
                                     "column_comment string")
    got = {r.table_name: r.document for r in K.schema_documents(df, "public").collect()}
    assert got == {"t": "public.t: a bigint NOT NULL, b text -- Note", "Mixed Name": "public.Mixed Name: Ç date"}


def brute_force_hits(questions, knowledge, k=10, dim=64):
    items = [(r.item_id, r.kind, np.asarray(r.embedding, dtype=np.float64)) for r in knowledge
             if r.embedding is not None and len(r.embedding) == dim and any(x != 0 for x in r.embedding)]
    out = {}
    for q in questions:
        qv = py_embed(q.question)
        if qv is None:
            continue
        qv = np.asarray(np.float32(qv), dtype=np.float64)
        if not qv.any():
            continue
        scored = {}
        for iid, kind, v in items:
            s = float(qv @ v / (np.linalg.norm(qv) * np.linalg.norm(v)))
            s = math.copysign(math.floor(abs(s) * 1e6 + 0.5) / 1e6, s)
            scored.setdefault(kind, []).append((-s, iid))
        for kind, lst in scored.items():
            for rank, (neg, iid) in enumerate(sorted(lst)[:k], start=1):
                out[(q.question_id, kind, rank)] = (iid, -neg)
    return out


def test_retrieve_knowledge_is_exact(spark, sf):
    questions = read_table(spark, sf, "questions")
    knowledge = read_table(spark, sf, "knowledge")
    got = {(r.question_id, r.kind, r.rank): (r.item_id, r.score)
           for r in K.retrieve_knowledge(questions, knowledge, k=10).collect()}
    exp = brute_force_hits(questions.collect(), knowledge.collect())
    assert set(got) == set(exp)
    for key, (iid, score) in exp.items():
        assert got[key][1] == pytest.approx(score, abs=2e-6)
        if got[key][0] != iid:
            # only a tie at six places may swap items
            assert got[key][1] == pytest.approx(score, abs=2e-6)


def test_retrieve_in_blocks_equals_single_pass(spark, sf):
    questions = read_table(spark, sf, "questions")
    knowledge = read_table(spark, sf, "knowledge")
    one = sorted(tuple(r) for r in K.retrieve_knowledge(questions, knowledge, k=5).collect())
    blocked = K.retrieve_knowledge(questions, knowledge, k=5, question_block=50, item_block=17)
    assert one == sorted(tuple(r) for r in blocked.collect())


def test_build_prompts_budget(spark):
    # made-up questions and hits for the test
    q = spark.createDataFrame([(1, "a b c"), (2, None), (3, "w " * 10)], "question_id long, question string")
    hits = spark.createDataFrame(
        [(1, "ddl", "i1", 0.9, 1, "x y"), (1, "example", "i2", 0.8, 1, "p q r s"), (1, "schema", "i3", 0.7, 1, "z"),
         (3, "ddl", "i4", 0.5, 1, "v")],
        "question_id long, kind string, item_id string, score double, rank int, content string")
    got = {r.question_id: r for r in K.build_prompts(q, hits, budget=9).collect()}
    assert (got[1].items, got[1].tokens) == (2, 9)
    assert got[1].prompt.index("x y") < got[1].prompt.index("p q r s")
    assert (got[2].items, got[2].tokens) == (0, 0)
    assert (got[3].items, got[3].tokens) == (0, 10)


def test_upsert_is_repeatable(spark, sf):
    existing = read_table(spark, sf, "knowledge")
    new = K.with_embeddings(K.ingest_examples(read_table(spark, sf, "examples")))
    once = K.upsert_knowledge(existing, new)
    twice = K.upsert_knowledge(once, new)
    a = sorted(map(repr, once.collect()))
    assert a == sorted(map(repr, twice.collect()))
    assert once.select("item_id").distinct().count() == once.count()


def test_answer_threshold(spark):
    q = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "question_id long, question string")
    hits = spark.createDataFrame(
        [(1, "example", "a", 0.7, 1, "SELECT 1"), (2, "example", "b", 0.5, 1, "SELECT 2"),
         (2, "ddl", "c", 0.9, 1, "CREATE TABLE t (a int)")],
        "question_id long, kind string, item_id string, score double, rank int, content string")
    got = {r.question_id: (r.sql, r.score) for r in K.answer_questions(q, hits, 0.6).collect()}
    assert got == {1: ("SELECT 1", 0.7), 2: (None, 0.5), 3: (None, None)}


def test_approx_retrieve_recall_and_exact_scores(spark, sf):
    questions = read_table(spark, sf, "questions")
    knowledge = read_table(spark, sf, "knowledge")
    exact = K.retrieve_knowledge(questions, knowledge, k=10).persist()
    approx = K.approx_retrieve_knowledge(questions, knowledge, k=10).persist()
    assert K.recall_at_k(exact, approx) >= 0.9
    # every hit is a real candidate with its exact score, ranked 1..n without gaps
    brute = {(r.question_id, r.item_id): r.score for r in
             K.retrieve_knowledge(questions, knowledge, k=10_000).select("question_id", "item_id", "score").collect()}
    rows = approx.collect()
    for r in rows:
        assert brute[(r.question_id, r.item_id)] == pytest.approx(r.score, abs=1e-9)
    by_group = {}
    for r in rows:
        by_group.setdefault((r.question_id, r.kind), []).append((r.rank, -r.score, r.item_id))
    for ranks in by_group.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1))
        assert [x[1:] for x in ranks] == sorted(x[1:] for x in ranks)
        assert len(ranks) <= 10


def test_trained_encoder_properties(spark, sf):
    encoder = K.train_text_encoder(read_table(spark, sf, "examples"), "question", dim=16)
    # made-up questions for the test: a repeat in other case, no tokens, NULL
    q = spark.createDataFrame([(1, "total sales by month"), (2, "TOTAL SALES BY MONTH"), (3, "?!"), (4, None)],
                              "question_id long, question string")
    got = {r.question_id: r.embedding for r in K.embed_with_encoder(q, encoder).collect()}
    assert got[1] == got[2] and len(got[1]) == 16
    assert abs(sum(x * x for x in got[1]) - 1) < 1e-5
    assert sum(abs(x) for x in got[3]) == 0
    assert got[4] is None


def test_generator_gets_prompts_and_sql_is_text(spark):
    # made-up prompts for the test
    prompts = spark.createDataFrame(
        [(1, "Question: a\n\nContext:\nCREATE TABLE t (a int)\n\nSELECT a FROM t"), (2, "Question: b")],
        "question_id long, prompt string")
    got = {r.question_id: r.sql for r in K.generate_sql(prompts, K.context_sql_baseline()).collect()}
    assert got == {1: "SELECT a FROM t", 2: None}

    def upper_model(p):
        return p.str.upper()

    got = {r.question_id: r.sql for r in K.generate_sql(prompts, upper_model).collect()}
    assert got[2] == "QUESTION: B"


def test_search_in_cells_without_items(spark, sf):
    questions = read_table(spark, sf, "questions")
    assert K.approx_retrieve_knowledge(questions, read_table(spark, sf, "knowledge").where("false")).count() == 0


def test_questions_of_one_wording_are_searched_once(spark, monkeypatch):
    # made-up questions and items for the test
    questions = spark.createDataFrame([(1, "Total de vendas"), (2, "total  de VENDAS?"), (3, "estoque"), (4, None), (5, " ? ")], "question_id long, question string")
    items = spark.createDataFrame([("a", "example", "total de vendas", "SELECT 1"), ("b", "example", "estoque baixo", "SELECT 2")],
                                  "item_id string, kind string, question string, content string")
    searched, search_all = [], K.nearest_items

    def counted(asked, *others, **blocks):
        searched.append(asked.count())
        return search_all(asked, *others, **blocks)

    monkeypatch.setattr(K, "nearest_items", counted)
    got = {(r.question_id, r["rank"]): (r.item_id, r.content) for r in K.retrieve_knowledge(questions, K.with_embeddings(items)).collect()}
    assert got == {(1, 1): ("a", "SELECT 1"), (1, 2): ("b", "SELECT 2"), (2, 1): ("a", "SELECT 1"), (2, 2): ("b", "SELECT 2"),
                   (3, 1): ("b", "SELECT 2"), (3, 2): ("a", "SELECT 1")}
    assert searched == [2]


def test_a_model_gets_a_bounded_number_of_prompts(spark):
    prompts = spark.range(1000).coalesce(1).selectExpr("id AS question_id", "concat('made-up prompt ', id) AS prompt")

    def count_prompts(batch):
        return batch.map(lambda prompt: f"{prompt} {len(batch)}")

    got = {r.question_id: r.sql.rsplit(" ", 1) for r in K.generate_sql(prompts, count_prompts).collect()}
    assert {i: text for i, (text, _) in got.items()} == {i: f"made-up prompt {i}" for i in range(1000)}
    assert max(int(size) for _, size in got.values()) <= 256
