"""Stretches of a text in which the same few words repeat over and over.

A run of period q that starts at word s and is L words long is the same as a
maximal pair: the words from s on and those from s + q on agree for exactly L - q
words, and the words before the two places differ. Such pairs are read off the tree
of common prefixes of the text's suffixes, from the longest prefix down. Whenever
two subtrees meet, their places are neighbours in word order exactly where a pair
has the smallest period, so only neighbours are looked at.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import blocks, mix, slice_hashes, words

#: A run holds its period at least this often, and at least this many words.
LEAST_TURNS, LEAST_WORDS = 4, 6
MOST_ROUNDS = 30
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _suspects(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word may lie in a run or beside one; most prose is ruled out here.

    In a run of period q, at least ``(LEAST_TURNS - 1) q`` words in a row have an equal word at most q
    words before them. Stretches of such words are narrowed until none has to go; stopping early
    only leaves more to search.
    """
    keyed = mix(word + mix(text.astype(np.uint64)))
    order = np.argsort(keyed, kind="stable")
    again = np.flatnonzero(keyed[order][1:] == keyed[order][:-1])
    alive, back = order[again + 1], order[again + 1] - order[again]
    place = np.argsort(alive)
    alive, back = alive[place], back[place]
    for _ in range(MOST_ROUNDS):
        if not len(alive):
            break
        first = np.flatnonzero(np.append(True, np.diff(alive) != 1))
        last = np.append(first[1:], len(alive))
        size = np.repeat(last - first, last - first)
        keep = (back * (LEAST_TURNS - 1) <= size) & (size >= LEAST_WORDS - 1)
        if keep.all():
            break
        alive, back = alive[keep], back[keep]
    change = np.zeros(len(word) + 1, np.int64)
    if len(alive):
        first = np.flatnonzero(np.append(True, np.diff(alive) != 1))
        last = np.append(first[1:], len(alive)) - 1
        start, end = alive[first], alive[last] + 1
        # The first period of a run lies before its stretch; one more word on each side shows where it ends.
        begin = np.searchsorted(text, text[start])
        np.add.at(change, np.maximum(begin, start - (end - start) // (LEAST_TURNS - 1) - 1), 1)
        np.add.at(change, np.minimum(np.searchsorted(text, text[start], "right"), end + 1), -1)
    return np.cumsum(change[:-1]) > 0


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix in sorted order, and how many symbols each shares with the next one.

    The last symbol must occur once. Ranks of substrings of doubling length give both.
    """
    n = len(symbols)
    levels = [np.unique(symbols, return_inverse=True)[1]]
    while levels[-1].max() < n - 1:
        width = 1 << (len(levels) - 1)
        later = np.zeros(n, np.int64)
        later[:-width] = levels[-1][width:] + 1
        levels.append(np.unique(levels[-1] * (n + 1) + later, return_inverse=True)[1])
    order = np.argsort(levels[-1])
    shared = np.zeros(n - 1, np.int64)
    for i in range(len(levels) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        inside = np.flatnonzero(np.maximum(a, b) < n)
        shared[inside[levels[i][a[inside]] == levels[i][b[inside]]]] += 1 << i
    return order, shared


def maximal_pairs(symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run among ``symbols``; its last symbol must occur once.

    A run may also come up with a multiple of its period.
    """
    order, shared = _sorted_suffixes(symbols)
    left = [-1, *symbols[:-1].tolist()]
    meets = np.flatnonzero(shared >= LEAST_WORDS - 1)
    meets = meets[np.argsort(-shared[meets], kind="stable")]
    order = order.tolist()
    # Subtrees are stretches of the sorted suffixes; each is found by its first and by its last.
    firsts: dict[int, tuple[int, int, list[int]]] = {}
    lasts: dict[int, tuple[int, int, list[int]]] = {}
    for i, common in zip(meets.tolist(), shared[meets].tolist()):
        a = lasts.pop(i, None) or (i, i, [order[i]])
        b = firsts.pop(i + 1, None) or (i + 1, i + 1, [order[i + 1]])
        few, many = sorted((a[2], b[2]), key=len)
        for place in few:
            k = bisect_left(many, place)
            for other in many[max(0, k - 1):k + 1]:
                start, period = min(place, other), abs(place - other)
                if period * (LEAST_TURNS - 1) <= common and period + common >= LEAST_WORDS and left[place] != left[other]:
                    yield start, period + common, period
        if len(few) < 8:
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        firsts[a[0]] = lasts[b[1]] = (a[0], b[1], many)


def _found(word: np.ndarray, text: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by text number, ordered by start and period; starts count from the text's first word."""
    inside = np.flatnonzero(_suspects(word, text))
    if not len(inside):
        return {}
    # A symbol of its own ends each stretch, so that nothing common runs across two of them.
    new = (np.diff(inside) != 1) | (np.diff(text[inside]) != 0)
    stretch = np.append(0, np.cumsum(new))
    spot = np.arange(len(inside)) + stretch
    codes = np.unique(word[inside], return_inverse=True)[1]
    symbols = np.arange(len(inside) + stretch[-1] + 1) + len(codes)
    symbols[spot] = codes
    place = np.zeros(len(symbols), np.int64)
    place[spot] = inside
    least: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(symbols):
        key = int(place[start]), length
        least[key] = min(period, least.get(key, period))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (start, length), period in least.items():
        runs.setdefault(int(text[start]), []).append((start - int(np.searchsorted(text, text[start])), length, period))
    return {i: sorted(r, key=lambda run: (run[0], run[2])) for i, r in runs.items()}


def _collapsed(own: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are in no run after its first period."""
    change = np.zeros(len(own) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _search(texts: pa.Array) -> pa.Array:
    counts, lists, collapsed = [], [], []
    for first, last, data, offsets in blocks(texts):
        starts, ends, text = words(data, offsets)
        runs = _found(slice_hashes(data, starts, ends), text)
        raw = data.tobytes()
        for i in range(last - first):
            own = raw[offsets[i]:offsets[i + 1]].split()
            found = runs.get(i, [])
            counts.append(len(own))
            lists.append([dict(zip(("start", "length", "period"), run)) for run in found])
            collapsed.append(b" ".join(_collapsed(own, found) if found else own))
    columns = [pa.array(counts, pa.int64()), pa.array(lists, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])


def find_runs(text: str) -> Column:
    """``n_words``, ``runs`` and the ``collapsed`` text of a text column; a null text counts as empty.

    Words are separated by ASCII white space and numbered from 0. A run keeps its smallest
    period for four turns and six words or more, and no word beside it goes on with it.
    The collapsed text keeps the first period of each run, its words one blank apart.
    """
    return F.arrow_udf(_search, RESULT)(text)


def run_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: how many runs, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length for its period; of equal ones the first counts.
    """
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    found = docs.select(F.col(doc_id).alias("doc_id"), find_runs(text).alias("found")).select("doc_id", "found.*")
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digests = [F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")]
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), *digests)
    return found.select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
