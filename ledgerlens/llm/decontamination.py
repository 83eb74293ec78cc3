"""Find benchmark passages in documents, also lightly edited ones.

A passage within ``k`` edits of an item holds at least one of the item's ``k + 1``
equal pieces unchanged, so pieces found in a text mark every window worth a look.
Each window of the item's size is embedded by the CGK random walk, under which
texts a few edits apart agree at most positions. Windows that agree with their item
on a sample of positions, in one of several repetitions, are verified by exact edit
distance. Items too short to bear an edit are looked up by hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import numbered
from ledgerlens.llm.text_arrays import LOWER, SPACE, blocks, slice_hashes

PAD = 32
#: Bytes of a piece that are compared at once.
LOAD = 8
#: Items of fewer bytes are only found unedited.
SHORT = 4 * LOAD
#: Windows that walk side by side.
WINDOWS = 512
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NORMAL = np.where(SPACE, np.uint8(PAD), LOWER)


def walks(rows: np.ndarray, lengths: np.ndarray, turns: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The symbols that CGK walks write at ``steps`` (rows, repetitions, samples) for rows of padded bytes.

    At step ``j`` a walk writes its current byte and moves on if ``turns[repetition, j, byte]``;
    past the end of a row it writes padding. All repetitions walk side by side.
    """
    repetition, line = np.arange(len(turns))[:, None], np.arange(len(rows))
    rows = np.concatenate([np.where(np.arange(rows.shape[1]) < lengths[:, None], rows, np.uint8(0)), np.zeros((len(rows), 1), np.uint8)], axis=1)
    at = np.zeros((len(turns), len(rows)), np.int64)
    written = np.empty((int(steps.max(initial=-1)) + 1, *at.shape), np.uint8)
    for j in range(len(written)):
        written[j] = rows[line, at]
        at += turns[repetition, j, written[j]]
        np.minimum(at, rows.shape[1] - 1, out=at)
    return written[steps, repetition[None], line[:, None, None]]


def edits_within(item: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score, 0
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (full & ~(across | up)), up & across
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        across = equal | down
        up, down = minus | (full & ~(across | plus)), plus & across
        best = min(best, (score, end))
    return best


@dataclass
class Items:
    """Benchmark items, their pieces by first bytes, and the sampled walks of each repetition."""

    ids: list[list[int]]    # of all items with the same text
    texts: list[bytes]
    edits: np.ndarray
    firsts: np.ndarray      # sorted first bytes of the pieces
    lasts: np.ndarray       # last bytes of the same pieces
    gaps: np.ndarray        # from a piece's first to its last bytes
    owners: np.ndarray
    places: np.ndarray
    turns: np.ndarray       # (repetitions, steps, 256)
    steps: np.ndarray       # (items, repetitions, samples): the sampled steps
    written: np.ndarray     # what the items' own walks write there
    filter: np.ndarray      # bitmap over the spread first bytes


def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.lib.stride_tricks.as_strided(np.ascontiguousarray(data).view(), (max(0, len(data) - LOAD + 1), LOAD), (1, 1)).copy().view(np.uint64).ravel()


def distinct(ids: list[list[int]], texts: list[str]) -> dict[bytes, list[int]]:
    """The ids of every text, as it is compared; blank texts are left out."""
    out: dict[bytes, list[int]] = {}
    for own, text in zip(ids, texts):
        data = _NORMAL[np.frombuffer(text.encode(), np.uint8)]
        if (data != PAD).any():
            out.setdefault(data.tobytes(), []).extend(own)
    return out


def prepare(items: dict[bytes, list[int]], edit_share: float = 0.08, repetitions: int = 96, samples: int = 4, seed: int = 5) -> Items | None:
    """Cut the items of at least ``SHORT`` bytes into pieces and draw their walks."""
    chosen = [(own, np.frombuffer(t, np.uint8)) for t, own in items.items() if len(t) >= SHORT]
    if not chosen:
        return None
    pieces = []
    edits = np.array([min(int(edit_share * len(t)), len(t) // LOAD - 1) for _, t in chosen])
    for owner, (_, t) in enumerate(chosen):
        cuts = np.linspace(0, len(t), edits[owner] + 2).astype(int)
        loads = _loads(t)
        pieces += [(loads[a], loads[b - LOAD], b - LOAD - a, owner, a) for a, b in zip(cuts, cuts[1:])]
    firsts, lasts, gaps, owners, places = (np.array(column) for column in zip(*pieces))
    order = np.argsort(firsts, kind="stable")
    rng = np.random.default_rng(seed)
    longest = max(len(t) for _, t in chosen)
    known = np.zeros(1 << 20, bool)
    known[(firsts * _SPREAD) >> np.uint64(44)] = True
    sizes = np.array([len(t) for _, t in chosen])
    rows = np.zeros((len(chosen), longest), np.uint8)
    for row, (_, t) in zip(rows, chosen):
        row[:len(t)] = t
    # A walk moves on at about every second step, so it takes two steps a byte to see the whole item.
    turns = rng.integers(0, 2, (repetitions, 2 * longest, 256), dtype=np.int8)
    steps = (rng.random((len(chosen), repetitions, samples)) * 2 * sizes[:, None, None]).astype(np.int64)
    return Items([i for i, _ in chosen], [t.tobytes() for _, t in chosen], edits, firsts[order], lasts[order], gaps[order],
                 owners[order], places[order], turns, steps, walks(rows, sizes, turns, steps), known)


def windows(items: Items, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (text, item, start) of every window that holds a piece of an item in its place."""
    loads = _loads(data)
    at = np.flatnonzero(items.filter[(loads * _SPREAD) >> np.uint64(44)])
    low = np.searchsorted(items.firsts, loads[at])
    count = np.searchsorted(items.firsts, loads[at], "right") - low
    piece = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = np.repeat(at, count)
    last = at + items.gaps[piece]
    same = last < len(loads)
    same[same] = loads[last[same]] == items.lasts[piece[same]]
    at, piece, last = at[same], piece[same], last[same]
    text = np.searchsorted(offsets, at, "right") - 1
    whole = last + LOAD <= offsets[text + 1]
    found = np.stack([text, items.owners[piece], at - items.places[piece]], axis=1)[whole]
    return np.unique(found, axis=0)


def passages(items: Items, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(text, item id, start, end, edits) of the best match of each item in each text."""
    data = _NORMAL[data]
    found = windows(items, data, offsets)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for i in range(0, len(found), WINDOWS):
        text, owner, start = found[i:i + WINDOWS].T
        size = np.array([len(t) for t in items.texts])[owner]
        start = np.maximum(start, offsets[text])
        length = np.minimum(start + size, offsets[text + 1]) - start
        rows = data[np.minimum(start[:, None] + np.arange(size.max()), len(data) - 1)]
        agree = walks(rows, length, items.turns, items.steps[owner]) == items.written[owner]
        for k in np.flatnonzero(agree.all(axis=2).any(axis=1)).tolist():
            slack, low, high = int(items.edits[owner[k]]), int(offsets[text[k]]), int(offsets[text[k] + 1])
            first, last = max(int(start[k]) - slack, low), min(int(start[k] + size[k]) + slack, high)
            edits, end = edits_within(items.texts[owner[k]], data[first:last].tobytes())
            if edits <= slack:
                match = edits, first + max(0, end - int(size[k])) - low, first + end - low
                for item in items.ids[owner[k]]:
                    pair = int(text[k]), item
                    best[pair] = min(best.get(pair, match), match)
    return [(text, item, start, end, edits) for (text, item), (edits, start, end) in sorted(best.items())]


def prepare_short(items: dict[bytes, list[int]]) -> dict[int, tuple[np.ndarray, list[list[int]]]]:
    """The sorted hashes and the ids of the items under ``SHORT`` bytes, by length."""
    out = {}
    for size in sorted({len(t) for t in items if len(t) < SHORT}):
        texts = [t for t in items if len(t) == size]
        starts = np.arange(len(texts)) * size
        hashes = slice_hashes(np.frombuffer(b"".join(texts), np.uint8), starts, starts + size)
        order = np.argsort(hashes)
        out[size] = hashes[order], [items[texts[k]] for k in order]
    return out


def short_passages(short: dict[int, tuple[np.ndarray, list[list[int]]]], data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(text, item id, start, end, 0) of the first place of each short item in each text."""
    data, found = _NORMAL[data], []
    for size, (hashes, ids) in short.items():
        starts = np.arange(len(data) - size + 1)
        own = slice_hashes(data, starts, starts + size)
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        starts = np.flatnonzero(hashes[at] == own)
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + size <= offsets[text + 1]
        starts, text = starts[whole], text[whole]
        _, one = np.unique(text * len(hashes) + at[starts], return_index=True)
        for row, owner, start in zip(text[one].tolist(), at[starts[one]].tolist(), (starts - offsets[text])[one].tolist()):
            found += [(row, item, start, start + size, 0) for item in ids[owner]]
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
                  item_text: str = "text", at_once: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` (UTF-8 bytes, about) and ``edits`` of each item found in each document.

    Letters A-Z match in either case and any white space matches any other. Items with
    equal texts are all reported. Items under ``SHORT`` bytes match without edits, also
    inside words; leave them out of ``benchmark`` if chance matches must not count. Up to
    ``at_once`` texts are sent to the tasks; more take further passes over the
    documents. Null and blank texts hold nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, start long, end long, edits int"
    out = spark.createDataFrame([], schema)
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    items = items.groupBy("text").agg(F.collect_list(F.struct("id")).alias("same"))
    slices = -(-items.count() // at_once)
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).orderBy("text").collect()
        texts = distinct([[s.id for s in r.same] for r in rows], [r.text for r in rows])
        if not texts:
            continue
        shared = spark.sparkContext.broadcast((prepare(texts), prepare_short(texts)))

        def search(batches, shared=shared):
            long, short = shared.value
            for batch in batches:
                ids, found = batch.column(0), []
                for first, _, data, offsets in blocks(batch.column(1)):
                    here = (passages(long, data, offsets) if long else []) + short_passages(short, data, offsets)
                    found += [(ids[first + row].as_py(), *rest) for row, *rest in here]
                columns = list(zip(*found)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "start", "end", "edits"])

        out = out.union(docs.mapInArrow(search, schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, each judged by its own text; ids may repeat."""
    rows, key = numbered(docs)
    holding = find_passages(rows, benchmark, doc_id=key).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(holding, key, "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
