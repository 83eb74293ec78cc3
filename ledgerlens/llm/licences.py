"""Licences that texts name or quote, found through the rare words of known passages.

Each known passage is indexed by its rarest words, judged by how many documents
hold them. A document looks up its own words there; every hit says where the
passage would begin. Places on which enough rare words agree are then checked for
the passage's key phrases. All of it runs as built-in expressions on one row at a
time, so no text is exchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rare words by which a passage is indexed, and how many of them must agree on its place.
ANCHORS, AGREEING = 4, 2
#: Everything but digits, lower-case ASCII letters and characters beyond ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Passage:
    """Wording of a licence and the phrases in it that must stand; a ``name`` is a phrase that counts by itself."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    name: bool = False

    def key_places(self) -> list[tuple[int, list[str]]]:
        """Each key phrase with its word number in the passage."""
        padded = f" {self.text} "
        return [(padded[:padded.index(f" {key} ")].count(" "), key.split()) for key in self.keys or (self.text,)]


NAMES = (
    Passage("gpl", "gnu general public license", name=True),
    Passage("apache", "apache license", name=True),
    Passage("cc-by", "cc by", name=True),
    Passage("mit", "mit license", name=True),
)

#: Lines and opening passages by which well-known licences are applied, in the words that the scan sees.
PASSAGES = (
    Passage("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Passage("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
            ("free software", "gnu general public license")),
    Passage("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
            ("free software", "gnu lesser general public license")),
    Passage("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Passage("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
            ("permission is hereby granted free of charge", "obtaining a copy of this software")),
    Passage("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
            ("redistribution and use in source and binary forms", "with or without modification")),
    Passage("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            ("permission to use copy modify", "with or without fee")),
    Passage("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Passage("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Passage("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Passage("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
)


def text_words(text: str) -> Column:
    """The words of a text in order, A to Z in lower case; none for a null text."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)
    return F.filter(words, lambda w: w != "")


def document_counts(docs: DataFrame, text: str, passages: tuple[Passage, ...]) -> dict[str, int]:
    """How many documents hold each word of the passages; a word in none of them is left out."""
    known = sorted({w for p in passages for w in p.text.split()})
    held = F.array_distinct(F.filter(text_words(text), lambda w: w.isin(known)))
    return {r.word: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def _index(passages: tuple[Passage, ...], counts: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Passage numbers and places by rare word. The rarest word of a name finds every place that has the name.

    Words that no document holds can't find anything and are passed over.
    """
    postings: dict[str, list[tuple[int, int]]] = {}
    for i, p in enumerate(passages):
        rare = sorted((counts[word], at, word) for at, word in enumerate(p.text.split()) if word in counts)
        for _, at, word in rare[:1 if p.name else ANCHORS]:
            postings.setdefault(word, []).append((i, at))
    return postings


def find_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", passages: tuple[Passage, ...] = NAMES + PASSAGES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` for every row of ``docs``.

    ``found`` lists label, start (word number from 0), whether it is a name, and the share
    of the passage's words that stand in place. A null text counts as empty; rows that
    repeat are each scanned.
    """
    index = _index(passages, document_counts(docs, text, passages))
    postings = F.create_map(*(part for word, places in index.items() for part in (
        F.lit(word), F.array(*(F.struct(F.lit(i).alias("passage"), F.lit(at).alias("at")) for i, at in places)))))
    postings = postings.cast("map<string,array<struct<passage:int,at:int>>>")
    known = F.array(*(F.struct(
        F.lit(p.label).alias("label"), F.lit(p.name).alias("name"), F.lit(1 if p.name else AGREEING).alias("agreeing"),
        F.split(F.lit(p.text), " ").alias("words"),
        F.array(*(F.struct(F.lit(at).alias("at"), F.array(*map(F.lit, key)).alias("words")) for at, key in p.key_places())).alias("keys"))
        for p in passages))

    def begins(hit: Column) -> Column:
        return F.transform(F.element_at(postings, hit.word), lambda p: F.struct(p.passage.alias("passage"), (hit.at - p["at"]).alias("start")))

    def agreed(place: Column, i: Column) -> Column:
        # Equal places lie side by side, so the first of enough equal ones stands for all.
        enough = F.get("places", i + F.get(known, place.passage).agreeing - 1) == place
        return enough & ((i == 0) | (F.get("places", i - 1) != place))

    def stands(place: Column) -> Column:
        return F.forall(F.get(known, place.passage)["keys"], lambda key: (place.start + key["at"] >= 0) & (
            F.slice("words", F.greatest(place.start + key["at"], F.lit(0)) + 1, F.size(key.words)) == key.words))

    def described(place: Column) -> Column:
        passage = F.get(known, place.passage)
        same = F.filter(passage.words, lambda w, j: w == F.get("words", place.start + j))
        return F.struct(passage.label.alias("label"), place.start.cast("long").alias("start"), passage["name"].alias("name"),
                        (F.size(same) / F.size(passage.words)).alias("share"))

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_words(text).alias("words"))
    placed = F.transform("words", lambda w, i: F.when(w.isin(list(index)), F.struct(i.alias("at"), w.alias("word"))))
    rows = rows.select("doc_id", "words", F.filter(placed, lambda hit: hit.isNotNull()).alias("hits"))
    rows = rows.select("doc_id", "words", F.array_sort(F.flatten(F.transform("hits", begins))).alias("places"))
    found = F.transform(F.filter(F.filter("places", agreed), stands), described)
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence names with their places, and the labels of all licences found."""
    found = find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    named = F.filter("found", lambda f: f["name"])
    starts = F.transform("named", lambda f: f.start)

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda f: f.label))), ",")

    return found.select("doc_id", "n_words", "found", named.alias("named")).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f.share)), F.lit(0.0)).alias("score"))
