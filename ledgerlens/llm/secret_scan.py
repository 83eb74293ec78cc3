"""Find credentials in whole texts: fixed patterns, and formats learned from the values they match.

The patterns label credentials in the corpus. From a bounded sample of those
values one probabilistic automaton per kind is inferred. Every other
credential-like string is then scored by how likely each format makes it.
"""

from __future__ import annotations

import re
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.automata import Automaton
from ledgerlens.llm.tables import saved

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
#: Strings worth scoring: long, unbroken, of the characters credentials use.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
SHORTEST_VALUE, SHORTEST_ACCESS = 6, 20
#: How much likelier than a random string of 64 characters a format must make each character.
LEAST_GAIN = 0.5

#: ``kind`` is one of KINDS for a pattern match, empty for a string still to be scored.
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])

Formats = dict[str, tuple[Automaton, float]]


def find_spans(text: str) -> list[dict]:
    """Pattern matches and unmatched credential-like strings, by start; offsets count code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    other = []
    for m in CANDIDATE.finditer(text):
        if DIGIT.search(m[0]) and LETTER.search(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in found):
            other.append((m.start(), len(KINDS), m.end(), m[0]))
    return [{"kind": (*KINDS, "")[kind], "start": start, "end": end, "value": value} for start, kind, end, value in sorted(found + other)]


def scan(text: str) -> Column:
    """All spans of a text column; a null or empty text has none."""
    return F.arrow_udf(lambda texts: pa.array([find_spans(t.as_py() or "") for t in texts], pa.list_(_SPAN)), SPANS)(text)


def learn_formats(spans: DataFrame, column: str = "spans", per_kind: int = 400) -> Formats:
    """An automaton and a least score for each kind that the corpus holds.

    Learns from up to ``per_kind`` distinct matched values a kind, chosen by hash. Every
    second value is kept out of the automaton; 95 % of those reach the least score.
    """
    values = spans.where(F.size(column) > 0).select(F.explode(column).alias("s")).select("s.kind", "s.value").distinct()
    formats = {}
    for kind in KINDS:
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(per_kind).collect()
        if rows:
            learned, judged_by = rows[::2], rows[1::2] or rows
            model = Automaton([r.value for r in learned])
            formats[kind] = model, sorted(model.score(r.value) for r in judged_by)[len(judged_by) // 20]
    return formats


def format_of(string: str, formats: Formats) -> str | None:
    """The kind whose format explains ``string`` best, if that is likely enough."""
    score, kind = max(((model.score(string), kind) for kind, (model, least) in formats.items() if model.score(string) >= least),
                      default=(-log(64), ""))
    return f"like_{kind}" if score > LEAST_GAIN - log(64) else None


def judged(spans: list[dict], formats: Formats) -> list[dict]:
    """``spans`` with scored strings named after their format, and the unlikely ones left out."""
    named = [s if s["kind"] else s | {"kind": format_of(s["value"], formats)} for s in spans]
    return [s for s in named if s["kind"]]


def judge(column: str, formats: Formats) -> Column:
    """The secrets among the spans of a column."""
    return F.arrow_udf(lambda rows: pa.array([judged(r.as_py() or [], formats) for r in rows], pa.list_(_SPAN)), SPANS)(column)


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``; each text is read once.

    Spans are ordered by start, then by kind. Repeated rows are scanned like any other.
    """
    found = saved(docs.select(F.col(doc_id).alias("doc_id"), scan(text).alias("spans")), "secret_spans")
    return found.select("doc_id", judge("spans", learn_formats(found)).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are."""
    formats = learn_formats(docs.select(scan(text).alias("spans")))

    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for whole in texts.to_pylist():
            parts, at = [], 0
            for s in judged(find_spans(whole or ""), formats):
                if s["end"] > at:
                    parts += [whole[at:max(at, s["start"])], mask if s["start"] >= at else ""]
                    at = s["end"]
            out.append("".join(parts) + whole[at:] if parts else whole)
        return pa.array(out, pa.string())

    return docs.withColumn(text, F.arrow_udf(masked, "string")(text))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: pattern matches by kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("spans")
    kinds = F.transform(spans, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    matched = F.filter(spans, lambda s: s.kind.isin(*KINDS))
    return find_secrets(docs).select("doc_id", *counts, F.sha2(_listed(matched), 256).alias("base_sha256"), _listed(spans).alias("spans"))
