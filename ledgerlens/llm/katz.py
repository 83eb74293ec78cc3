"""Word-pair language model with Katz backoff: counted, stored and evaluated as Spark tables.

A pair seen ``c`` times has the Good-Turing discounted probability ``d(c) c / (c(context) + 0.5)``.
What the discounts free goes to the context's other words in proportion to their own
probability, scaled so that each context sums to exactly one. The log-probability of
a text is a sum over its words of ``weight(context) + word``, corrected by
``pair - weight - word`` wherever the pair is in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import release_shuffles, saved, saved_for_a_while
from ledgerlens.llm.text_arrays import LOWER, blocks, mix, slice_hashes, words

END, START = np.uint64(0x1B873593CC9E2D51), np.uint64(0x85EBCA6BE6546B64)
#: Counts above this are reliable and keep their full probability.
DISCOUNTED = 5
#: Words with at least this share of all tokens go to every task; there cannot be more than its inverse.
COMMON_SHARE = 2.0 ** -17
MAP_BITS = 28
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, token and text number of every token: each text's lower-cased words, then one end."""
    data = LOWER[data]
    starts, ends, text = words(data, offsets)
    count = len(offsets) - 1
    token = np.empty(len(starts) + count, np.uint64)
    owner = np.empty(len(token), np.int64)
    last = np.cumsum(np.bincount(text, minlength=count)) + np.arange(count)
    token[last], owner[last] = END, np.arange(count)
    place = np.arange(len(starts)) + text
    token[place], owner[place] = slice_hashes(data, starts, ends), text
    context = np.append(START, token[:-1]) if len(token) else token
    context[np.append(0, last[:-1] + 1)[:count]] = START
    return context, token, owner


def pair_key(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(mix(context * _ODD) + token)


def _token_runs(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts and tokens of about ``size`` bytes of text at a time."""
    for batch in batches:
        for *_, data, offsets in blocks(batch.column(0), size):
            yield tokens(data, offsets)[:2]


def _tally(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the given columns, told apart by the first, with how often each occurs."""
    _, at, count = np.unique(columns[0], return_index=True, return_counts=True)
    return [c[at] for c in columns], count


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, token in _token_runs(batches):
        (word,), count = _tally([token])
        yield pa.RecordBatch.from_arrays([_long(word), pa.array(count)], names=["word", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for context, token in _token_runs(batches):
        (_, context, token), count = _tally([pair_key(context, token), context, token])
        yield pa.RecordBatch.from_arrays([_long(context), _long(token), pa.array(count)], names=["context", "word", "n"])


@dataclass
class Model:
    """``words`` (key, count, log_p, log_weight) and ``pairs`` (key, gain), stored by key; totals of the training tokens."""

    words: DataFrame
    pairs: DataFrame
    total: int
    kinds: int

    @property
    def unknown(self) -> float:
        """Log-probability of a word that no training text holds."""
        return float(np.log10(0.5 / (self.total + 0.5 * (self.kinds + 1))))


def discounts(seen: list[int]) -> list[float]:
    """Good-Turing discount of counts 1 to DISCOUNTED from the numbers of pairs seen 1, 2, ... times.

    Where the numbers do not fall as they should, as in tiny corpora, half a count is taken off instead.
    """
    out = []
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED] / max(seen[0], 1)
    for c in range(1, DISCOUNTED + 1):
        ratio = (c + 1) * seen[c] / max(c * seen[c - 1], 1)
        value = (ratio - rest) / (1 - rest) if rest < 1 else 0.0
        out.append(value if 0 < value < 1 else 1 - 0.5 / c)
    return out


def train(texts: DataFrame) -> Model:
    """Count the words and word pairs of the ``text`` column and store the smoothed tables."""
    spark = texts.sparkSession
    counted = saved(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "katz_words")
    total, kinds = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    release_shuffles(spark)
    log_p = F.log10((F.col("n") + 0.5) / (total + 0.5 * (kinds + 1)))
    known = counted.select("word", F.col("n").alias("count"), log_p.alias("log_p"))
    # Blocks are tallied already; dealing them out first spares Spark a second, nearly fruitless tally before the exchange.
    pairs = texts.select("text").mapInArrow(_count_pairs, "context long, word long, n long")
    pairs = pairs.repartition("context", "word").groupBy("context", "word").agg(F.sum("n").alias("n"))
    start = START.view(np.int64).item()
    with saved_for_a_while(pairs.join(known.select("word", F.col("log_p").cast("float")), "word"), "katz_counts") as pairs:
        release_shuffles(spark)
        *seen, begun = pairs.agg(*(F.count_if(F.col("n") == c) for c in range(1, DISCOUNTED + 2)),
                                 F.coalesce(F.sum(F.when(F.col("context") == start, F.col("n"))), F.lit(0))).first()
        part = F.col("n") * F.lit(1.0)
        for c, discount in enumerate(discounts(seen), 1):
            part = F.when(F.col("n") == c, c * discount).otherwise(part)
        contexts = known.select(F.col("word").alias("context"), F.col("count").alias("times")).union(
            spark.createDataFrame([(start, begun)], "context long, times long"))
        taken = pairs.groupBy("context").agg(F.sum(part).alias("part"), F.sum(F.pow(F.lit(10.0), "log_p")).alias("others"))
        # Half a count more in every context keeps something free even where no pair is discounted.
        free = 1 - F.col("part") / (F.col("times") + 0.5)
        weights = contexts.join(taken, "context").select("context", "times", F.log10(free / (1 - F.col("others"))).alias("log_weight"))
        weights = saved(weights, "katz_weights")
        release_shuffles(spark)
        gain = F.log10(part / (F.col("times") + 0.5)) - F.col("log_weight") - F.col("log_p")
        key = F.arrow_udf(lambda context, word: _long(pair_key(context.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64))), "bigint")
        stored = saved(pairs.join(weights, "context").select(key("context", "word").alias("key"), gain.cast("float").alias("gain")), "katz_pairs")
    release_shuffles(spark)
    every = known.select("word", "count", "log_p").union(spark.createDataFrame([(start, 0, 0.0)], "word long, count long, log_p double"))
    every = every.join(weights.select(F.col("context").alias("word"), "log_weight"), "word", "left")
    model = Model(saved(every.select(F.col("word").alias("key"), "count", "log_p", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight")), "katz_words"), stored, total, kinds)
    release_shuffles(spark)
    return model


def _pair_map(pairs: DataFrame) -> np.ndarray:
    """A bit map of fixed size, set for every pair of the model; it only spares the exchange pairs that are not in it."""
    low = MAP_BITS - 6

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column(0).to_numpy() & ((1 << MAP_BITS) - 1)
            for k in np.unique(place >> low).tolist():
                bits.setdefault(k, np.zeros(1 << low, bool))[place[place >> low == k] & ((1 << low) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(bits), pa.int32()), pa.array([np.packbits(b).tobytes() for b in bits.values()], pa.binary())], names=["slice", "bits"])

    piece = F.shiftright(F.col("key").bitwiseAND(F.lit((1 << MAP_BITS) - 1)), low)
    whole = np.zeros((64, 1 << low >> 3), np.uint8)
    for row in pairs.select("key").repartition(64, piece).mapInArrow(fill, "slice int, bits binary").collect():
        whole[row[0]] = np.frombuffer(row[1], np.uint8)
    return whole.ravel()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10) for every row of ``docs`` (``id``, ``text``).

    Common words are summed where the text is read. The rest of a text's words and
    pairs meet the stored tables by key, once per text, and their sums come back. Rows
    that share an id are scored one by one.
    """
    docs = docs.select("id", F.xxhash64("id", "text").alias("row"), "text")
    common = model.words.where((F.col("count") >= model.total * COMMON_SHARE) | (F.col("count") == 0)).orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((*(common[c].to_numpy() for c in ("key", "log_p", "log_weight")), _pair_map(model.pairs)))
    release_shuffles(docs.sparkSession)

    def looked_up(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = shared.value[0]
        at = np.minimum(np.searchsorted(keys, token.view(np.int64)), len(keys) - 1)
        return at, keys[at] == token.view(np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, log_p, log_weight, _ = shared.value
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(2)):
                context, token, text = tokens(data, offsets)
                at, here = looked_up(token)
                before, ready = looked_up(context)
                sums = [np.bincount(text, w, last - first) for w in (np.ones(len(text)), here, np.where(here, log_p[at], 0), np.where(ready, log_weight[before], 0))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, last - first) for c in (0, 1)), *(pa.array(s) for s in sums)], names=["id", "row", "tokens", "known", "base", "weight"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value[3]
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                context, token, text = tokens(data, offsets)
                rare = ~looked_up(token)[1]
                pair = pair_key(context, token)
                place = (pair & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
                hit = (bits[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
                for kind, key, owner in ((0, token[rare], text[rare]), (1, pair[hit], text[hit])):
                    _, one, count = np.unique(mix(key + mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(rows[first + owner[one]]), _long(key[one]), pa.array(count.astype(np.int32)), pa.array(np.full(len(one), bool(kind)))],
                                                     names=["row", "key", "n", "pair"])

    local = docs.mapInArrow(read, "id long, row long, tokens double, known double, base double, weight double")
    rows = docs.select("row", "text").mapInArrow(rest, "row long, key long, n int, pair boolean")
    # Every word is the context of exactly one token, so its weight counts as often as the word occurs.
    words_met = rows.where("not pair").join(model.words, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("known_rare"),
        F.sum(F.col("n") * F.coalesce("log_p", F.lit(model.unknown))).alias("base_rare"),
        F.sum(F.col("n") * F.coalesce("log_weight", F.lit(0.0))).alias("weight_rare"))
    pairs_met = rows.where("pair").join(model.pairs, "key").groupBy("row").agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))

    # Rows equal in id and text were summed together, so each takes its share.
    copies = F.count("*").over(Window.partitionBy("row"))

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name) / copies, F.lit(0.0))

    base = F.col("base") + or_zero("base_rare")
    return local.join(words_met, "row", "left").join(pairs_met, "row", "left").select(
        "id", F.col("tokens").cast("long").alias("n_tokens"), F.round(F.col("known") + or_zero("known_rare")).cast("long").alias("n_known"),
        base.alias("base_score"), (base + F.col("weight") + or_zero("weight_rare") + or_zero("gain")).alias("score"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out))
    scored = score(docs.withColumnRenamed("doc_id", "id"), model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
