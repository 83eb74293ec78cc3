"""Language identification with a small bidirectional gated recurrent network over bytes.

The network is trained here by backpropagation through time on a bounded sample of
labelled texts. It labels every byte of every text: texts are read whole, in
segments that run side by side, and a text's probabilities are the mean over its
bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import blocks, utf8

SEGMENT = 64
UNITS = 8
BLOCK = 1 << 18
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Direction:
    """One gated recurrent layer: input weights by byte, and recurrent weights."""

    byte: np.ndarray    # (3 units, 256): update gate, reset gate, candidate
    gates: np.ndarray   # (2 units, units)
    inner: np.ndarray   # (units, units)

    def run(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (steps + 1, units, lanes) along ``text`` (steps, lanes); ``trace`` collects what learning needs."""
        units = len(self.inner)
        states = np.zeros((len(text) + 1, units, text.shape[1]), np.float32)
        fed = np.empty((3 * units, text.shape[1]), np.float32)
        for t, step in enumerate(text):
            np.take(self.byte, step, axis=1, out=fed, mode="clip")
            before, after = states[t], states[t + 1]
            gate = self.gates @ before
            gate += fed[:2 * units]
            _sigmoid(gate)
            update, reset = gate[:units], gate[units:]
            candidate = self.inner @ np.multiply(reset, before, out=after)
            candidate += fed[2 * units:]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, before, out=after)
            after *= update
            after += before
            if trace is not None:
                trace.append((update, reset, candidate))
        return states

    def slopes(self, text: np.ndarray, states: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weight arrays, carried back through all steps."""
        units = len(self.inner)
        d_gates, d_inner = np.zeros_like(self.gates), np.zeros_like(self.inner)
        d_fed = np.empty((len(text), 3 * units, text.shape[1]), np.float32)
        later = np.zeros_like(states[0])
        for t in range(len(text) - 1, -1, -1):
            (update, reset, candidate), before = trace[t], states[t]
            error = errors[t] + later
            d_gate, d_candidate = d_fed[t, :2 * units], d_fed[t, 2 * units:]
            d_candidate[:] = error * update * (1 - candidate ** 2)
            d_reset_state = self.inner.T @ d_candidate
            d_gate[:units] = error * (candidate - before) * update * (1 - update)
            d_gate[units:] = d_reset_state * before * reset * (1 - reset)
            d_inner += d_candidate @ (reset * before).T
            d_gates += d_gate @ before.T
            later = error * (1 - update) + d_reset_state * reset + self.gates.T @ d_gate
        flat = text.ravel()
        d_byte = np.stack([np.bincount(flat, d_fed[:, k].ravel(), 256) for k in range(3 * units)]).astype(np.float32)
        return [d_byte, d_gates, d_inner]


@dataclass
class LanguageNetwork:
    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray     # (languages, 2 units)

    def label(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Language probabilities (steps, languages, lanes) from the states of both directions."""
        units = ahead.shape[1]
        logits = self.out[:, :units] @ ahead[1:]
        logits += self.out[:, units:] @ behind[:0:-1]
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over the bytes of each text; zeros for an empty text."""
        pooled = np.zeros((len(texts), len(self.languages)))
        for first, _, data, offsets in blocks(texts, BLOCK):
            counts = -(-np.diff(offsets) // SEGMENT)
            owner = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[owner] + place * SEGMENT
            for i in range(0, len(owner), BLOCK // SEGMENT):
                lanes = slice(i, i + BLOCK // SEGMENT)
                at = starts[lanes] + np.arange(SEGMENT)[:, None]
                inside = at < offsets[owner[lanes] + 1]
                text = np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(32))
                labels = self.label(self.forward.run(text), self.backward.run(text[::-1]))
                np.add.at(pooled, first + owner[lanes], np.einsum("tkn,tn->nk", labels, inside.astype(np.float32)))
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def train(texts: list[str], labels: list[str], steps: int = 200, lanes: int = 256, rate: float = 0.02, seed: int = 1) -> LanguageNetwork:
    """Fit the network to random segments of labelled texts, languages in equal shares."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, offsets = utf8(pa.array(texts, pa.string()))
    data = np.append(data, np.full(SEGMENT, 32, np.uint8))
    of_language = [np.flatnonzero(np.array(labels) == name) for name in languages]

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    forward, backward = (Direction(weights(3 * UNITS, 256), weights(2 * UNITS, UNITS), weights(UNITS, UNITS)) for _ in range(2))
    network = LanguageNetwork(languages, forward, backward, weights(len(languages), 2 * UNITS))
    learned = [forward.byte, forward.gates, forward.inner, backward.byte, backward.gates, backward.inner, network.out]
    means, squares = [np.zeros_like(w) for w in learned], [np.zeros_like(w) for w in learned]
    for step in range(1, steps + 1):
        truth = rng.integers(len(languages), size=lanes)
        picked = np.array([rng.choice(of_language[k]) for k in truth])
        spare = np.maximum(offsets[picked + 1] - offsets[picked] - SEGMENT, 0)
        at = offsets[picked] + rng.integers(spare + 1) + np.arange(SEGMENT)[:, None]
        text = np.where(at < offsets[picked + 1], data[at], np.uint8(32))
        traces: tuple[list, list] = ([], [])
        ahead, behind = forward.run(text, traces[0]), backward.run(text[::-1], traces[1])
        error = network.label(ahead, behind)
        error[:, truth, np.arange(lanes)] -= 1
        error /= SEGMENT * lanes
        d_states = network.out.T @ error
        d_out = np.concatenate([np.einsum("tkn,tun->ku", error, side, optimize=True) for side in (ahead[1:], behind[:0:-1])], axis=1)
        slopes = [*forward.slopes(text, ahead, traces[0], d_states[:, :UNITS]),
                  *backward.slopes(text[::-1], behind, traces[1], d_states[::-1, UNITS:]), d_out]
        for w, slope, mean, square in zip(learned, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            w -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return network


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = 400) -> LanguageNetwork | None:
    """Train on up to ``per_language`` texts of each language, chosen by a hash of the id.

    Rows without a language or letters are no examples; None if no example is left.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = usable.select(lang, doc_id).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = usable.join(F.broadcast(chosen.select(doc_id).distinct()), doc_id, "left_semi").select(text, lang).collect()
    return train([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def identify(docs: DataFrame, network: LanguageNetwork | None, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text; ``und`` and 0 where a text is null or has no letters."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(texts: pa.Array) -> pa.Array:
        found = shared.value.probabilities(texts)
        names = pa.array(shared.value.languages).take(pa.array(found.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(found.max(axis=1))], names=["lang", "score"])

    return F.when(F.col(text).rlike(r"\p{L}"), F.arrow_udf(label, "struct<lang:string,score:double>")(text)).otherwise(unknown)


def keep_identified(docs: DataFrame, network: LanguageNetwork | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows whose text is in one of the learned languages with a score of at least ``least``."""
    found = identify(docs, network, text)
    return docs.where((found.lang != UNKNOWN) & (found.score >= least))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every third document, by checksum of its id, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(docs, network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
