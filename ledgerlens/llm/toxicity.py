"""Toxicity scores from models of toxic and of ordinary texts, over words and short phrases.

All are Kneser-Ney smoothed: an absolute discount frees probability, which is dealt
out by how many different words each expression follows in both classes together. An
expression that a class has hardly seen thus gets its probability from shared counts
and favours neither class. A text's score rests on the difference of the two
log-likelihoods per word, summed over the expressions that speak for toxicity:
ordinary words around an insult do not take it back. Beginnings of words count by
themselves, so an insult is known in all its forms, and so do phrases, whose words may
each be ordinary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import LOWER, blocks, chained, mix, slice_hashes, words

#: Texts of a class that must hold an expression before it counts for that class.
DISCOUNT = 3.0
#: Kinds of expression, as letters taken of each word (None: all) and words in a row.
KINDS = ((4, 1), (None, 1), (None, 2), (None, 3))
#: Standard errors, and natural log-likelihood, by which an expression must be likelier in toxic texts; less is chance or topic.
ERRORS, MARGIN = 3.0, 1.0
#: Letters of a word; a punctuation mark beside it is not part of it.
_MARK = np.isin(np.arange(256), [ord(c) for c in "\"'()*,-.:;!?[]_<>"])


def _tokens(data: np.ndarray, offsets: np.ndarray, letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every lower-cased word or its first ``letters``, marks counting as white space."""
    data = np.where(_MARK[data], np.uint8(32), LOWER[data])
    starts, ends, text = words(data, offsets)
    if letters:
        firsts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = np.minimum(ends, firsts[np.minimum(np.searchsorted(firsts, starts) + letters, len(firsts) - 1)])
    return slice_hashes(data, starts, ends), text


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key in sorted ``keys``; the last index + 1 where it is missing."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, len(keys))


@dataclass
class ClassModels:
    """For each kind, the expressions of toxic texts and their gains in log-likelihood, ending in 0 for all others."""

    gains: list[tuple[np.ndarray, np.ndarray]]
    slopes: np.ndarray
    offset: float = -5.0

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """The mean gain per word of each text in each kind; 0 for a text without words."""
        out = np.zeros((len(texts), len(self.gains)))
        for first, last, data, offsets in blocks(texts):
            tokens = {letters: _tokens(data, offsets, letters) for letters, _ in KINDS}
            length = np.maximum(1, np.bincount(tokens[None][1], minlength=last - first))
            for k, ((letters, order), (keys, gains)) in enumerate(zip(KINDS, self.gains)):
                hashes, text = tokens[letters]
                found, at = chained(hashes, text, order)
                out[first:last, k] = np.bincount(text[at], gains[_lookup(keys, found)], last - first) / length
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.ratios(texts) @ self.slopes + self.offset, -50, 50)))


def _counted(texts: pa.Array, letters: int | None, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expressions with the number of texts that hold them; distinct ones of a word more with the expressions they end in.

    Counting texts keeps one text that repeats a word from speaking for its whole class.
    """
    own, longer, endings = ([np.zeros(0, np.uint64)] for _ in range(3))
    for _, _, data, offsets in blocks(texts):
        hashes, text = _tokens(data, offsets, letters)
        found, at = chained(hashes, text, order)
        own.append(found[np.unique(mix(found) + text[at].astype(np.uint64), return_index=True)[1]])
        more, start = chained(hashes, text, order + 1)
        more, one = np.unique(more, return_index=True)
        longer.append(more)
        endings.append(found[np.searchsorted(at, start[one] + 1)])
    more, one = np.unique(np.concatenate(longer), return_index=True)
    return (*np.unique(np.concatenate(own), return_counts=True), more, np.concatenate(endings)[one])


def without_copies(texts: pa.Array) -> pa.Array:
    """The texts of which at least half the runs of five words are in no earlier text, or that have none."""
    runs, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, data, offsets in blocks(texts):
        found, text = _tokens(data, offsets)
        run, at = chained(found, text, 5)
        runs.append(run)
        owners.append(text[at] + first)
    _, at, place = np.unique(np.concatenate(runs), return_index=True, return_inverse=True)
    owners = np.concatenate(owners)
    new = np.bincount(owners, owners[at[place]] == owners, len(texts))
    return texts.filter(pa.array(2 * new >= np.bincount(owners, minlength=len(texts))))


def train(ordinary: pa.Array, toxic: pa.Array, letters: int | None = None, order: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Expressions that are clearly likelier in toxic texts, with the differences of the two smoothed log-likelihoods."""
    counted = [_counted(texts, letters, order) for texts in (ordinary, toxic)]
    known = np.unique(np.concatenate([c[0] for c in counted]))
    if not len(known):
        return np.zeros(1, np.uint64), np.zeros(2)
    _, at = np.unique(np.concatenate([c[2] for c in counted]), return_index=True)
    endings = np.concatenate([c[3] for c in counted])[at]
    shared = np.bincount(_lookup(known, endings), minlength=len(known) + 1)[:-1] + 0.5
    shared /= shared.sum()
    logs, counts = [], []
    for found, count, _, _ in counted:
        own = np.zeros(len(known))
        own[_lookup(known, found)] = count
        freed = np.minimum(own, DISCOUNT)
        logs.append(np.log((own - freed + max(freed.sum(), 1.0) * shared) / max(own.sum(), 1.0)))
        counts.append(own)
    gains = logs[1] - logs[0]
    share = (counts[0] + counts[1]) / max(1, len(ordinary) + len(toxic))
    error = np.sqrt(1 / (share * max(1, len(ordinary))) + 1 / (share * max(1, len(toxic))))
    clear = np.flatnonzero(gains > np.maximum(MARGIN, ERRORS * error))
    return (known[clear], np.append(gains[clear], 0.0)) if len(clear) else (np.zeros(1, np.uint64), np.zeros(2))


def _fit_curve(ratios: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic curve through labelled ratios, by Newton's method.

    A kind of expression whose evidence would lower scores is noise and gets the slope 0.
    """
    scale = np.maximum(1e-9, ratios.std(axis=0))
    used = np.arange(ratios.shape[1])
    while True:
        x = np.column_stack([ratios[:, used] / scale[used], np.ones(len(ratios))])
        beta = np.zeros(len(used) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(len(beta)) * 1e-2
            beta += np.clip(np.linalg.solve(hessian, x.T @ (weights * (toxic - p)) - 1e-2 * beta), -5, 5)
        if np.all(beta[:-1] >= 0):
            slopes = np.zeros(ratios.shape[1])
            slopes[used] = beta[:-1] / scale[used]
            return slopes, float(beta[-1])
        used = np.delete(used, np.argmin(beta[:-1]))


def fit(ordinary: pa.Array, toxic: pa.Array, shares: tuple[float, float]) -> ClassModels:
    """Count three quarters of each class's texts; the rest set the curve that turns ratios into a score.

    ``shares`` are the classes' sizes among all labels, to which the rest is weighted.
    Without texts of both classes every text scores below one half.
    """
    texts = [without_copies(t) for t in (ordinary, toxic)]
    counted = [t.slice(0, len(t) * 3 // 4) for t in texts]
    models = ClassModels([train(*counted, *kind) for kind in KINDS], np.zeros(len(KINDS)))
    held = [t.slice(len(t) * 3 // 4) for t in texts]
    if not min(map(len, held)):
        return models
    labels = np.repeat([0, 1], [len(t) for t in held])
    weights = np.repeat([share / len(t) for share, t in zip(shares, held)], [len(t) for t in held])
    models.slopes, models.offset = _fit_curve(np.concatenate([models.ratios(t) for t in held]), labels, weights * len(labels) / weights.sum())
    return models


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
                   per_class: int = 4000) -> ClassModels:
    """Train on up to ``per_class`` labelled texts of each class, chosen by a hash of their ids.

    Only the chosen ids are sent to the documents, so no text is exchanged.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, F.col(label).alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    parts = []
    for k in (0, 1):
        chosen = known.where(F.col("label") == k).orderBy(F.xxhash64(doc_id), doc_id).limit(per_class).select(doc_id)
        found = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id, "left_semi").where(F.col(text).isNotNull())
        parts.append(pa.array([r[0] for r in sorted(found.select(text, F.xxhash64(doc_id)).collect(), key=lambda r: r[1])], pa.string()))
    return fit(*parts, (sizes.get(0, 0), sizes.get(1, 0)))


def toxicity(docs: DataFrame, models: ClassModels, text: str = "text") -> Column:
    """Score from 0 to 1 of each text of ``docs``; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return F.arrow_udf(lambda texts: pa.array(shared.value.scores(texts)), "double")(text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = learn_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, models).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
