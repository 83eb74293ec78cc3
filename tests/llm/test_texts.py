"""Corpus operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, decontamination, katz, language, minhash, repeats, secret_scan, sharding, suffixes, toxicity, vectors
from ledgerlens.llm.components import components
from ledgerlens.llm.tables import release_shuffles, saved
from ledgerlens.llm.text_arrays import utf8

WORDS = [a + b for a in "ba ce di fo gu lin mar nos pel qua".split() for b in "ra te si do lum ver nix tal".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


LONG = prose(1, 4000)
NEAR = prose(2, 300)
ODD = [None, "", " \n\t", "a", LONG, LONG, LONG[:9000], "x" * 5000, "Ünïcödé Ça va 😀 \x00 end", "ab\x1cc d\x85e", NEAR, NEAR.replace(WORDS[3], "other", 1),
       "don't <|endoftext|> it's 123", "same words here", "same words here", "lo lo lo " * 200, prose(3, 60), prose(4, 60) + " " + prose(3, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(ODD)], "doc_id long, text string, shard string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_tokens_match_the_public_library(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, bpe.read_tokenizer()).collect()}
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids)
    assert bpe.encode_documents(empty, bpe.read_tokenizer()).count() == 0


def test_workers_keep_no_words_after_a_task(spark, docs):
    tokenizer = bpe.read_tokenizer()
    bpe.encode_documents(docs, tokenizer).collect()

    def held(batches):
        for _ in batches:
            coder = bpe.transducer(tokenizer)
            yield pa.RecordBatch.from_arrays([pa.array([len(coder) + len(coder.pieces)])], names=["held"])

    assert {r.held for r in spark.range(8, numPartitions=4).mapInArrow(held, "held long").collect()} == {0}


def test_byte_level_decoding_restores_the_text():
    spec = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(spec)
    text = "naïve café 😀 done"
    assert bpe.transducer(spec).decode(tokenizer.encode(text).ids, step=1) == text


def test_shards_hold_equal_bytes_and_gapless_slots(docs, empty):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    for r in rows:
        data = (ODD[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty).count() == 0


def test_one_text_in_every_row_still_splits_evenly(spark):
    rows = sharding.shard_documents(spark.range(4000).selectExpr("id doc_id", "'same' text"), shards=4, part_rows=300).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert len(counts) == 4 and max(counts.values()) - min(counts.values()) <= 8
    assert len({(r.shard, r.slot) for r in rows}) == 4000


def test_equal_texts_share_a_shard(spark):
    texts = [prose(i % 700, 20 + i % 90) if i % 3 else "copied " * 40 + str(i % 70) for i in range(6000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) <= 1.03 * min(sizes.values())


def weighted(text: str | None) -> collections.Counter:
    words = (text or "").split()
    return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or collections.Counter([tuple(words)] if words else [])


def plain_classes(texts: list[str | None]) -> dict[int, int]:
    """Smallest linked text number of each text, by comparing all pairs."""
    sets = [weighted(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = (a & sets[j]).total()
            if a == sets[j] or shared >= 0.8 * (a.total() + sets[j].total() - shared):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return dict(enumerate(root))


def test_near_duplicates_match_brute_force(spark, empty):
    texts = [t for t in ODD if t is None or "\x1c" not in t] + [prose(s, 80) for s in range(20, 30)]
    texts += [" ".join(w if i != 7 * s else "changed" for i, w in enumerate(prose(20, 80).split())) for s in range(1, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == plain_classes(texts)
    assert minhash.near_duplicates(empty).count() == 0


def test_a_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(8)
    texts = []
    for i in range(150):
        words = prose(60, 150).split()
        for at in rng.choice(150, 1 + i % 3, replace=False):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    compared = []
    verified = minhash._verified

    def counted(pairs, docs, least):
        compared.append(pairs.count())
        return verified(pairs, docs, least)

    monkeypatch.setattr(minhash, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == plain_classes(texts)
    assert sum(compared) < 150 * 149 / 2 / 3


def test_outsiders_of_a_large_group_do_not_meet_all_of_it(spark, monkeypatch):
    """Half of the texts are made up to be too far from the rest for a link, a few only alike to one another."""
    rng = np.random.default_rng(9)
    texts = []
    for i in range(240):
        words = prose(61, 150).split()
        edits = rng.choice(150, 1 + i % 2 * (6 + i % 5), replace=False)
        for at in edits:
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
        if i % 40 == 1:
            words[(edits[0] + 75) % 150] = "again"
            texts.append(" ".join(words))
    compared = []
    verified = minhash._verified

    def counted(pairs, docs, least):
        compared.append(pairs.count())
        return verified(pairs, docs, least)

    monkeypatch.setattr(minhash, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == plain_classes(texts)
    assert sum(compared) < 6 * len(texts)


def test_comparing_more_pairs_takes_no_more_memory():
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(150)) for i in range(2000)])
    peaks = []
    for pairs in (500, 500, 2000):
        tracemalloc.start()
        assert minhash.similarity(texts.slice(0, pairs), texts.slice(0, pairs)).tolist() == [1.0] * pairs
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    # The first call also fills a table that later ones share.
    assert peaks[2] < 1.3 * peaks[1]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(100, 99), (99, 99)], "a long, b long"))
    assert {r.id: r.root for r in components(links).collect()} == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = np.append(rng.integers(97, 97 + rng.integers(1, 5), rng.integers(0, 50)), 0).astype(np.uint8)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


def test_repeated_passages_match_brute_force(docs, empty):
    first: dict[bytes, int] = {}
    for i, text in enumerate(ODD):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(ODD):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(data), sum(gone), runs), i
        assert rows[i].kept == bytes(c for c, g in zip(data, gone) if not g)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_are_found_before_the_texts_are_exchanged(docs):
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan


def test_released_exchanges_leave_no_files(spark, docs):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> int:
        return sum(disk.getAllFiles().apply(i).getName().startswith("shuffle_") for i in range(disk.getAllFiles().size()))

    release_shuffles(spark)
    time.sleep(1)
    before = files()
    rows = docs.select(F.col("doc_id").alias("id"), F.hash("text").alias("mark"), "text")
    saved(repeats.repeated_spans(rows).groupBy("id", "mark").count(), "spans")
    release_shuffles(spark)
    time.sleep(1)
    assert files() <= before


def test_language_model_matches_a_plain_one(docs):
    found = katz.train(docs.where("doc_id % 3 != 0"))
    rows = {r.id: r for r in katz.score(docs.withColumnRenamed("doc_id", "id"), found).collect()}
    tokens = {i: [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())] + ["end"] for i, t in enumerate(ODD)}
    counts = collections.Counter(w for i in tokens if i % 3 for w in tokens[i])
    pairs = collections.Counter(p for i in tokens if i % 3 for p in zip(["start", *tokens[i]], tokens[i]))
    times = collections.Counter(v for v, _ in pairs.elements())
    seen = collections.Counter(pairs.values())
    scale = dict(enumerate(katz.discounts([seen[c] for c in range(1, 7)]), 1))
    total, kinds = counts.total(), len(counts)

    def word(w):
        return (counts[w] + 0.5) / (total + 0.5 * (kinds + 1))

    kept = {(v, w): scale.get(n, 1) * n / (times[v] + 0.5) for (v, w), n in pairs.items()}
    weight = {v: (1 - sum(p for (a, _), p in kept.items() if a == v)) / (1 - sum(word(b) for a, b in kept if a == v)) for v in times}
    for v in times:
        whole = sum(kept.get((v, w), weight[v] * word(w)) for w in counts) + weight[v] * word("never seen")
        assert whole == pytest.approx(1)
    for i, own in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert rows[i].base_score == pytest.approx(sum(math.log10(word(w)) for w in own))
        assert rows[i].score == pytest.approx(sum(math.log10(kept.get((v, w)) or weight.get(v, 1) * word(w)) for v, w in zip(["start", *own], own)))


def test_rows_sharing_an_id_are_scored_and_cut_one_by_one(docs, empty):
    model = katz.train(docs)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    alone = {r.id: r[1:] for r in katz.score(texts, model).collect()}
    shared = texts.where("id in (4, 10, 13, 14)").withColumn("id", F.lit(1)).unionAll(texts.where("id in (4, 5)"))
    together = sorted(r[1:] for r in katz.score(shared, model).collect())
    for row, expected in zip(together, sorted(alone[i] for i in (4, 10, 13, 14, 4, 5)), strict=True):
        assert row == pytest.approx(expected)
    nothing = katz.train(empty)
    assert katz.score(texts.where("false"), model).count() == 0
    assert [r.n_known for r in katz.score(texts.where("id = 4"), nothing).collect()] == [0]
    first, second = prose(31, 40), prose(32, 40)
    rows = docs.sparkSession.createDataFrame([(1, first), (2, second), (2, "new " + first), (2, second), (3, second)], "doc_id long, text string")
    kept = sorted((r.doc_id, r.kept.decode()) for r in repeats.remove_repeats(rows).collect())
    assert kept == sorted([(1, first), (2, second), (2, "new "), (2, second), (3, "")])


def test_secrets_keep_pattern_matches_and_learn_their_format(spark, empty):
    # Credentials made up for this test.
    digest = [hashlib.md5(str(i).encode()).hexdigest() for i in range(310)]
    texts = [f"key token = {d[:20]} end" for d in digest[:300]] + ["say " + digest[305][:20] + " now", "plain words only, version-2024-final-report", None, "", "PASSWORD: abc", "AKIA123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert all(spans[i] == [("assign", 4, 32)] for i in range(300))
    assert spans[300] == [("like_assign", 4, 24)]
    assert not any(spans[i] for i in range(301, len(texts)))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == "key [secret] end" and masked[301] == texts[301] and masked[302] is None
    assert secret_scan.find_secrets(empty).count() == 0


def test_edited_benchmark_passages_are_found(spark, empty):
    item = prose(50, 40)
    edited = item.replace("a", "o", 3)[:100] + item[101:]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item)], "item_id long, text string")
    texts = [f"{prose(51, 30)}\n{item.upper()} {prose(52, 30)}", f"{edited} after", item[:120], prose(53, 300), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.edits for r in decontamination.find_passages(docs, items).collect()}
    assert set(found) == {0, 1} and found[0] == 0 and 1 <= found[1] <= 4
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.find_passages(docs, items.where("false")).count() == 0


def test_equal_and_short_benchmark_items_are_all_found(spark):
    item = prose(50, 40)
    items = spark.createDataFrame([(1, item), (2, item), (3, item.upper()), (4, "Short One"), (5, "short\tone"), (6, "q7"), (7, " "), (8, "")], "item_id long, text string")
    texts = [f"{item} end", "a short one, a short one", "short", "one q", "7 q7", None, "é short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.item_id, r.start) for r in decontamination.find_passages(docs, items).collect())
    assert found == [(0, 1, 0), (0, 2, 0), (0, 3, 0), (1, 4, 2), (1, 5, 2), (4, 6, 2), (6, 4, 3), (6, 5, 3)]
    only_short = decontamination.find_passages(docs, items.where("item_id = 6")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in only_short] == [(4, 6, 2, 4, 0)]


def test_passages_are_found_wherever_their_edits_lie():
    texts = [prose(s, 45) for s in range(300, 400)]
    items = decontamination.prepare(decontamination.distinct([[i] for i in range(100)], texts))
    for part in range(3):
        edited = []
        for i, text in enumerate(texts):
            third, changed = len(text) // 3, list(text)
            for at in np.random.default_rng(i).choice(third, int(0.08 * len(text)), replace=False):
                changed[part * third + at] = ["#", "", text[part * third + at] + "#"][at % 3]
            edited.append("before " + "".join(changed) + " after")
        found = decontamination.passages(items, *utf8(pa.array(edited)))
        assert {(text, item) for text, item, *_ in found} >= {(i, i) for i in range(100)}


def test_languages_are_told_apart(spark, empty):
    kinds = {"aa": "the cat and then her ship with".split(), "bb": "über straße nicht größe schön zwölf".split()}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(kinds[k], 12)), k) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "", None), (102, "123 !", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn_languages(docs.where("doc_id < 40 or doc_id > 99"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(docs, network).alias("f")).collect()}
    assert all(found[i].lang == k for i, _, k in rows[40:80])
    assert all(found[i].lang == "und" for i in (100, 101, 102))
    assert language.learn_languages(docs.where("false")) is None


def test_toxic_words_raise_the_score(spark):
    # "vile" and "scummy" stand in for toxic words in texts made up for this test.
    rows = [(i, prose(i + 100, 60) + " vile scummy" * (i % 2 * 3), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = toxicity.learn_toxicity(docs, docs.where("doc_id < 150"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0)], docs.schema)
    found = {r.doc_id: r.s for r in docs.union(odd).select("doc_id", toxicity.toxicity(docs, models).alias("s")).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert found[-1] == found[-2] < 0.5
    assert toxicity.learn_toxicity(docs, docs.where("false")).scores(pa.array(["x"]))[0] < 0.5


def test_insults_are_known_in_new_forms_and_as_phrases():
    # Made up for this test: "vilk..." stands in for an insult with ever new endings, the phrase for one of ordinary words.
    phrase = " ".join(WORDS[:3])
    texts = [prose(i + 900, 80) for i in range(600)]
    forms = pa.array([f"{t} vilk{WORDS[i % 70]}, and vilk{WORDS[i * 7 % 70]}{i}" for i, t in enumerate(texts[:200])])
    phrases = pa.array([f"{t} {phrase} {prose(i, 9)} {phrase}" for i, t in enumerate(texts[200:400])])
    ordinary = pa.array(texts[400:])
    for toxic in (forms, phrases):
        models = toxicity.fit(ordinary.slice(0, 150), toxic.slice(0, 150), (1, 1))
        assert np.mean(models.scores(toxic.slice(150)) >= 0.5) >= 0.9
        assert np.mean(models.scores(ordinary.slice(150)) >= 0.5) <= 0.1


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 8))
    rows[100:200] = rows[0] + rng.normal(size=(100, 8)) * 0.25
    rows[200:220] = rows[1]
    vectors_in = [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [1.0, None] * 4, 0)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(vectors_in, "vec_id long, embedding array<float>, label int"), shard_rows=60).collect()}
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    root = np.arange(300)
    for _ in range(300):
        root = np.where(linked, root, 999).min(axis=1)
    assert [found[i].component_id for i in range(300)] == root.tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 904))
