"""Remove passages that an earlier document already holds, wherever 50 bytes in a row repeat.

Every 50-byte string holds an anchor: the 24 bytes in it with the smallest hash.
Equal strings share their anchor, so only the surroundings of anchors that occur in
several documents can repeat. These surroundings are gathered by anchor, and each
gathering is searched with a suffix array built by induced sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.suffixes import suffix_array
from ledgerlens.llm.tables import release_shuffles, saved
from ledgerlens.llm.text_arrays import blocks, mix

LENGTH = 50
ANCHOR = 24
STARTS = LENGTH - ANCHOR + 1
#: Anchors are told apart by 48 bits: a clash costs work, never a wrong result.
_KEPT = np.uint64((1 << 48) - 1)
#: Bits of the map that spares surroundings of unrepeated anchors the exchange.
MAP_BITS = 28
GATHERED = 1 << 22


def _loads(data: np.ndarray, count: int) -> list[np.ndarray]:
    """``count`` numbers of eight bytes each, side by side from every position on that leaves room for all."""
    n = len(data) - 8 * count + 1
    whole = np.lib.stride_tricks.as_strided(np.ascontiguousarray(data), (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    return [whole[8 * i:8 * i + n] for i in range(count)]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` values in a row."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:n], values[width - reach:width - reach + n])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, position and text number of the anchors of all 50-byte strings within texts."""
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing
    hashes = np.uint64(0)
    for part in _loads(data, ANCHOR // 8):
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    least = _sliding(hashes, STARTS, np.minimum)
    # Strings that would run past the end of their text have no anchor.
    inside = np.ones(len(least) + LENGTH, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    least = np.where(inside[:len(least)], least, np.uint64(0))
    around = np.concatenate([np.zeros(STARTS - 1, np.uint64), least, np.zeros(STARTS - 1, np.uint64)])
    # No string around a position has a larger least hash, so the largest tells whether the position is one's anchor.
    chosen = _sliding(around, STARTS, np.maximum)[:len(hashes)] == hashes
    at = np.flatnonzero(chosen)
    return mix(hashes[at]) & _KEPT, at, np.searchsorted(offsets, at, "right") - 1


def repeated(surroundings: list[bytes], docs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(index, first, last) of runs of strings in ``surroundings`` that one of a smaller document also holds."""
    sizes = np.array([len(s) + 1 for s in surroundings])
    # Ones part the surroundings and zero ends them all; UTF-8 never uses the largest byte values, so two can be added to each.
    raw = np.frombuffer(b"\0".join(surroundings) + b"\0" * (LENGTH + 1), np.uint8)
    ends = np.cumsum(sizes) - 1
    text = np.minimum(raw[:ends[-1] + 2], 253) + np.uint8(2)
    text[ends], text[-1] = 1, 0
    order = suffix_array(text)[1:]
    owner = np.searchsorted(ends, order)
    whole = order + LENGTH <= ends[np.minimum(owner, len(ends) - 1)]
    order, owner = order[whole], owner[whole]
    if not len(order):
        return
    # Common prefixes of neighbours in the suffix array, kept by whether they reach the full length.
    same = np.ones(len(order) - 1, bool)
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        load = np.lib.stride_tricks.sliding_window_view(raw, 8)[order + step].copy().view(np.uint64).ravel()
        same &= load[1:] == load[:-1]
    starts = np.flatnonzero(np.append(True, ~same))
    first = np.minimum.reduceat(docs[owner], starts)
    covered = np.zeros(len(text) + 1, bool)
    covered[order[docs[owner] > np.repeat(first, np.diff(np.append(starts, len(order))))]] = True
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=np.int8(0)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        k = int(np.searchsorted(ends, a))
        start = int(ends[k] - sizes[k] + 1)
        yield k, a - start, b - 1 - start + LENGTH


def _covered(around: pa.Array, anchor: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last byte of the repeated runs in each row's surroundings.

    Equal surroundings are searched once, for the smallest document that has them; in
    all other documents they repeat as a whole.
    """
    coded = around.dictionary_encode()
    code, texts = coded.indices.to_numpy(), coded.dictionary
    least = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(least, code, ids)
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]).astype(np.int64)
    copies = np.flatnonzero(ids > least[code])
    # Only anchors with several different surroundings have anything left to compare.
    of_text = np.zeros(len(texts), np.int64)
    of_text[code] = anchor
    _, group, count = np.unique(of_text, return_inverse=True, return_counts=True)
    open_texts = np.flatnonzero(count[group] > 1)
    found = np.array(list(repeated(texts.take(pa.array(open_texts)).to_pylist(), least[open_texts])) if len(open_texts) else [], np.int64).reshape(-1, 3)
    runs = open_texts[found[:, 0]]
    firsts = np.flatnonzero(ids == least[code])
    firsts = firsts[np.argsort(code[firsts], kind="stable")]
    low, high = np.searchsorted(code[firsts], runs), np.searchsorted(code[firsts], runs, "right")
    times = high - low
    rows = firsts[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
    return (np.concatenate([copies, rows]), np.concatenate([np.zeros(len(copies), np.int64), np.repeat(found[:, 1], times)]),
            np.concatenate([sizes[code[copies]], np.repeat(found[:, 2], times)]))


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column(0)):
            key, _, text = anchors(data, offsets)
            single = np.unique(mix(key) + text.astype(np.uint64), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(key[single].view(np.int64))], names=["anchor"])


def _anchor_map(repeats: DataFrame) -> np.ndarray:
    """A bit map of fixed size that is set for every repeated anchor, put together from slices."""
    slices = 64
    low = MAP_BITS - 6

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column(0).to_numpy() & ((1 << MAP_BITS) - 1)
            for k in np.unique(place >> low).tolist():
                bits.setdefault(k, np.zeros(1 << low, bool))[place[place >> low == k] & ((1 << low) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(bits), pa.int32()), pa.array([np.packbits(b).tobytes() for b in bits.values()], pa.binary())],
                                         names=["slice", "bits"])

    piece = F.shiftright(F.col("anchor").bitwiseAND(F.lit((1 << MAP_BITS) - 1)), low)
    rows = repeats.repartition(slices, piece).mapInArrow(fill, "slice int, bits binary").collect()
    whole = np.zeros((slices, 1 << low >> 3), np.uint8)
    for row in rows:
        whole[row[0]] = np.frombuffer(row[1], np.uint8)
    return whole.ravel()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id``, ``mark``, ``start`` and ``end`` of repeated byte runs of ``docs`` (``id``, ``mark``, ``text``); runs may overlap.

    ``mark`` is an integer that tells apart different texts under one id.
    """
    keys = docs.select("text").mapInArrow(_anchor_keys, "anchor long")
    repeats = saved(keys.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors")
    release_shuffles(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_anchor_map(repeats))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, data, offsets in blocks(batch.column(2)):
                key, at, text = anchors(data, offsets)
                place = (key & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
                hit = (shared.value[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
                key, at, text = key[hit], at[hit], text[hit]
                start = np.maximum(at - STARTS + 1, offsets[text])
                end = np.minimum(at + LENGTH, offsets[text + 1])
                size = end - start
                ends = np.cumsum(size)
                joined = data[np.repeat(start - ends + size, size) + np.arange(size.sum())]
                around = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(joined)])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[first + text]), pa.array(marks[first + text]), pa.array(start - offsets[text]), around],
                                                 names=["anchor", "id", "mark", "start", "around"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            ids, start = table.column("id").to_numpy(), table.column("start").to_numpy()
            row, first, last = _covered(table.column("around").combine_chunks(), table.column("anchor").to_numpy(), ids)
            mark = table.column("mark").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(mark), pa.array(start[row] + first), pa.array(start[row] + last)],
                                             names=["id", "mark", "start", "end"])

    around = docs.select("id", "mark", "text").mapInArrow(gather, "anchor long, id long, mark int, start long, around binary")
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "id long, mark int, start long, end long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of batches, cut only between anchors, of about ``GATHERED`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, GATHERED // 100)
        for i in range(0, len(batch), step):
            part = batch.slice(i, step)
            key = part.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if held and (cut or held[-1].column(0)[-1].as_py() != key[0]) and sum(map(len, held)) + cut >= step:
                yield pa.Table.from_batches([*held, part.slice(0, cut)])
                held, part = [], part.slice(cut)
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


_REST = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text after its spans are cut out."""
    out = []
    for text, cuts in zip(texts, spans):
        data = (text.as_py() or "").encode()
        kept, at, runs = [], 0, 0
        for cut in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
            if cut[0] > at or not runs:
                kept.append(data[at:cut[0]])
                runs += 1
            at = max(at, cut[1])
        kept.append(data[at:])
        left = b"".join(kept)
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": runs, "kept": left})
    return pa.array(out, _REST)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (UTF-8 bytes) for every row of ``docs``.

    A byte goes if a 50-byte string around it also starts in a document with a smaller
    id, judged on the texts as given. Null texts count as empty. Ids must be whole
    numbers. Rows that share an id do not repeat each other, and each is cut by its own text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.hash(text).alias("mark"))
    # The surroundings fill more disk than the texts, so they go before the texts are exchanged.
    spans = saved(repeated_spans(docs).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated_spans")
    release_shuffles(docs.sparkSession)
    rest = F.arrow_udf(_without, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")("text", "spans")
    return docs.join(spans, ["id", "mark"], "left").select(F.col("id").alias("doc_id"), rest.alias("rest")).select("doc_id", "rest.*")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats from earlier documents in every document, and the digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
