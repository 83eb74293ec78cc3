"""Suffix arrays by induced sorting, one whole character bucket at a time."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.text_arrays import slice_hashes


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix is."""
    step = np.sign(np.diff(text.astype(np.int16)))
    # A run of equal characters takes the type of the step that ends it.
    ends = np.where(step != 0, np.arange(len(step)), len(step))
    ends = np.minimum.accumulate(ends[::-1])[::-1]
    return np.append(np.append(step, -1)[ends] < 0, True) ^ np.append(np.ones(len(step), bool), False)


def _dealt(parts: list[list[np.ndarray]], found: np.ndarray, text: np.ndarray) -> None:
    """Append suffixes to the bucket of their first character, keeping their order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    ends = np.cumsum(counts)
    for c in np.flatnonzero(counts).tolist():
        parts[c].append(found[order[ends[c] - counts[c]:ends[c]]])


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    empty = np.zeros(0, np.int64)
    starts: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger, smaller, hold = ([[] for _ in range(256)] for _ in range(3))
    _dealt(starts, seeds, text)
    for upward in (True, False):
        wanted = small if not upward else ~small
        mine = larger if upward else smaller
        for c in range(256) if upward else range(255, -1, -1):
            waiting, hold[c] = hold[c], []
            part = np.concatenate(waiting) if waiting else empty
            fixed = np.concatenate(starts[c] or [empty]) if upward else np.concatenate(larger[c] or [empty])[::-1]
            while len(part) or len(fixed):
                if len(part):
                    mine[c].append(part)
                else:
                    part, fixed = fixed, empty
                before = part[part > 0] - 1
                before = before[wanted[before]]
                own = text[before] == c
                _dealt(hold, before[~own], text)
                part = before[own]
    pieces = [piece for c in range(256) for piece in (*larger[c], *(p[::-1] for p in smaller[c][::-1]))]
    return np.concatenate([np.array([len(text) - 1]), *pieces])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order; its last byte must be smaller than all others.

    Suffixes are classed as smaller or larger than their successor. The substrings
    between leftmost smaller suffixes are sorted by one induction and named; suffixes
    of the string of names are sorted by pairing names of growing length; a second
    induction orders everything else in linear time.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _smaller(text)
    marks = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(marks) > 1:
        order = _induced(text, small, marks)
        is_mark = np.zeros(n, bool)
        is_mark[marks] = True
        order = order[is_mark[order]]
        place = np.searchsorted(marks, order)
        ends = np.minimum(np.append(marks[1:], n - 1) + 1, n)
        hashes, sizes = slice_hashes(text, marks, ends)[place], (ends - marks)[place]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1]))
        names = np.empty(len(marks), np.int64)
        names[place] = np.cumsum(new)
        width = 1
        while names.max() < len(names):
            later = np.zeros_like(names)
            later[:-width] = names[width:]
            pair = names * (len(names) + 1) + later
            place = np.argsort(pair, kind="stable")
            names[place] = np.cumsum(np.append(True, pair[place][1:] != pair[place][:-1]))
            width *= 2
        marks = marks[np.argsort(names)]
    return _induced(text, small, marks)
