"""Licence scans, runs of repeated words and whitening against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import licences, runs, spectra, vectors, whitening

WORDS = re.compile("[^\\x20\\x09-\\x0D]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating() -> list[str | None]:
    rng = np.random.default_rng(5)
    texts: list[str | None] = [None, "", " \n", "a", "x " * 5000, "a b\x1c " * 9, "é ü\t" * 40 + "é", "go go go go go stop stop stop stop stop stop"]
    for size in range(400):
        words = rng.choice(list("abcd")[:1 + size % 4], size % 50).tolist()
        at, period = size % 9, 1 + size % 5
        texts.append(" ".join(words[:at + period] + words[at:at + period] * (size % 6) + words[at + period:]))
    return texts


def test_runs_match_a_plain_search(spark, repeating):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(repeating)], "doc_id long, text string, runs int").repartition(3)
    found = {r.doc_id: r.f for r in docs.select("doc_id", runs.find_runs("text").alias("f")).collect()}
    for i, text in enumerate(repeating):
        words = WORDS.findall(text or "")
        expected = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(r) for r in found[i].runs] == expected, text
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)


def test_run_report_names_the_strongest_run(spark):
    texts = [None, "a b " * 4 + "stop " * 6 + "c d " * 12, "x x x x x x end y y y y y y"]
    rows = {r.doc_id: r for r in runs.run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[0]) == (0, 0, None, None, None, None, none, none)
    assert tuple(rows[1])[1:6] == (3, 14, 24, 2, 12000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n14,24,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b stop c d").hexdigest()
    assert tuple(rows[2])[1:6] == (2, 0, 6, 1, 6000)
    assert runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


LICENCE_TEXTS = [
    None, "", "no licence here", "Released under the MIT License.", "CC BY-NC 4.0, cc-by cc by",
    "GNU General\n\nPublic License! the gnu general public licenses", "apache apache license license", "mit licenseé mit License",
    "mit LICENSE Key İx apache", "gnu " * 3000 + "General Public License",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that this notice stays",
    "intro Permission is hereby granted, free of charge, to any person obtaining a copy of this software and other documentation",
    "permission is hereby granted to any person",
]


def test_licence_names_match_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(LICENCE_TEXTS * 2)], "doc_id long, text string, words string").repartition(3)
    found = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert len(found) == 2 * len(LICENCE_TEXTS)
    for i, text in enumerate(LICENCE_TEXTS):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
        expected = [(n.label, k) for n in licences.NAMES for k in range(len(words)) if words[k:k + len(n.text.split())] == n.text.split()]
        assert found[i].n_words == len(words)
        assert sorted((f.label, f.start) for f in found[i].found if f["name"]) == sorted(expected), text
    assert {f.label for f in found[10].found} == {"bsd"} and {f.label for f in found[11].found} == {"mit"}
    assert found[11].found[0].start == 1 and found[11].found[0].share == 0.9
    assert not found[12].found
    assert licences.find_licences(docs.where("false")).count() == 0


def test_licence_scan_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    plan = licences.find_licences(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_spectra_follow_the_scatter_of_their_rows():
    rng = np.random.default_rng(2)
    for dims in (1, 2, 7, 24):
        rows = rng.integers(-9, 9, (150, dims)) * (10 ** (np.arange(dims) % 3)) + 1_000_000
        rows[40:60], rows[:, -1] = rows[0], rows[:, 0]
        parts = [spectra.Spectrum.empty(dims) for _ in range(3)]
        for part, own in zip(parts, (rows[:70], rows[70:70], rows[70:])):
            part.add(own)
            parts[0].merge(part) if part is not parts[0] and part.n else None
        centred = rows - rows.mean(axis=0)
        scatter = centred.T @ centred
        built = parts[0].vectors * parts[0].values @ parts[0].vectors.T
        assert parts[0].n == 150 and np.abs(built - scatter).max() < 1e-10 * np.abs(scatter).max()


def test_whitened_vectors_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 10)) * np.arange(1, 11)
    rows[50:150] = rows[0]
    odd = [None, [], [1.0, None] * 5, [float("nan")] * 10, [float("inf")] * 10]
    table = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])] + [(900 + i, [float(i), 2.0 * i]) for i in range(5)]
    docs = spark.createDataFrame(table, "vec_id long, embedding array<double>").repartition(5)
    vectors = docs.select("vec_id", whitening.fixed_point("embedding").alias("vector"))
    fitted = whitening.fit_whitening(vectors, most=6)
    found = {r.vec_id: r.w for r in vectors.select("vec_id", whitening.whitened(fitted).alias("w")).collect()}
    assert all(found[i] is None for i in range(400, 405))
    whole = np.floor(64 * rows) + 1_000_000
    values, components = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ components[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    ours = np.array([found[i] for i in range(400)])
    assert np.abs(ours * np.sign((ours * expected).sum(axis=0)) - expected).max() < 1e-9
    assert fitted[10].identity_error < 1e-9 and fitted[10].total == pytest.approx(values.sum())
    # Vectors of another length have components of their own; one without variance has no value.
    assert np.abs([found[900 + i][0] for i in range(5)]) == pytest.approx(np.abs(np.arange(5) - 2) / 2 ** 0.5)
    assert found[900][1] is None or np.isnan(found[900][1])
    assert whitening.fit_whitening(vectors.where("false")) == {}


def test_a_dense_shard_of_vectors_is_searched_in_bounded_memory():
    import tracemalloc

    rng = np.random.default_rng(8)
    n = 1500
    rows = rng.normal(size=16) + rng.normal(size=(n, 16)) * 0.02
    ids = np.arange(n)
    near = [sorted({(i - 1) % n, (i + 1) % n, 0}) if i else list(range(n)) for i in range(n)]
    shard = pa.table({"id": ids, "vector": pa.array(list(rows)), "copies": np.ones(n, np.int64), "shard": np.full(n, 3),
                      "shards": pa.array([[1, 3] if i % 2 else [2, 3] for i in range(n)]), "near": pa.array(near, pa.list_(pa.int64()))})
    tracemalloc.start()
    found = vectors._shard_links(shard, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Pairs of the same parity share an earlier shard, so only the others count here.
    assert found["links"].to_pylist() == [n // 2] * n and set(found["root"].to_pylist()) == {0}
    assert peak < 250 << 20
