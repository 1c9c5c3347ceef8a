"""Suffix arrays of byte strings by induced sorting, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _later(flags: np.ndarray) -> np.ndarray:
    """For each place the first flagged place from there on; the length if there is none."""
    places = np.where(flags, np.arange(len(flags)), len(flags))
    return np.minimum.accumulate(places[::-1])[::-1]


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later (the empty one is smallest)."""
    step = np.append(data[1:].astype(np.int16), -1) - data
    return step[_later(step != 0)] > 0


def _equal_pieces(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the strings of the given ``sizes`` at ``a`` and ``b`` are equal."""
    equal, open_rows, offset = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(open_rows):
        same = data[a[open_rows] + offset] == data[b[open_rows] + offset]
        equal[open_rows[~same]] = False
        offset += 1
        open_rows = open_rows[same & (sizes[open_rows] > offset)]
    return equal


def _ranked(names: np.ndarray, spans: int) -> np.ndarray:
    """Rank the suffixes of ``names`` by their first ``spans`` names: pairs of names become names, recursively."""
    count = int(names.max(initial=-1)) + 1
    if count == len(names) or spans <= 1:
        return names

    def rank(names: np.ndarray, width: int) -> np.ndarray:
        following = np.zeros(len(names), np.int64)
        following[:-width or None] = names[width:] + 1
        pairs = names.astype(np.int64) * (len(names) + 2) + following
        order = np.argsort(pairs)
        new = np.append(False, pairs[order[1:]] != pairs[order[:-1]])
        out = np.empty(len(names), np.int64)
        out[order] = np.cumsum(new)
        if out[order[-1]] == len(names) - 1 or 2 * width >= min(spans, len(names)):
            return out
        return rank(out, 2 * width)

    return rank(names, 1)


def _induce(data: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of ``seeds``, the leftmost smaller suffixes.

    A first pass from the smallest byte up places each suffix larger than its
    successor right after that successor is met; a second pass from the largest
    byte down places the others.  Each step takes all suffixes of one bucket.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(suffixes: np.ndarray, kind: bool, current: int) -> np.ndarray:
        """Deal the predecessors of ``suffixes`` to their buckets; return those of the current one."""
        found = suffixes[suffixes > 0] - 1
        found = found[rising[found] == kind]
        signs = data[found]
        order = np.argsort(signs, kind="stable")
        found, signs = found[order], signs[order]
        cuts = np.flatnonzero(np.append(True, signs[1:] != signs[:-1])) if len(signs) else []
        own = found[:0]
        for a, b in zip(cuts, [*cuts[1:], len(signs)]):
            buckets[signs[a]].append(found[a:b])
            if signs[a] == current:
                own = found[a:b]
        return own

    starts = np.searchsorted(data[seeds], np.arange(257))
    if not rising[len(data) - 1]:
        buckets[data[-1]].append(np.array([len(data) - 1]))
    for sign in range(256):
        wave = np.concatenate(buckets[sign]) if buckets[sign] else seeds[:0]
        while len(wave):
            wave = place(wave, False, sign)
        place(seeds[starts[sign]:starts[sign + 1]], False, -1)
    falling = [np.concatenate(b) if b else seeds[:0] for b in buckets]
    buckets = [[] for _ in range(256)]
    parts = []
    for sign in reversed(range(256)):
        wave = np.concatenate(buckets[sign]) if buckets[sign] else seeds[:0]
        while len(wave):
            wave = place(wave, True, sign)
        place(falling[sign][::-1], True, -1)
        parts += [*buckets[sign], falling[sign][::-1]]
    return np.concatenate(parts)[::-1]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The starts of the suffixes of ``data`` (bytes), sorted by at least their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    rising = smaller_than_next(data)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(leftmost) > 1:
        # Sort the substrings between leftmost smaller suffixes by inducing from any order, and name them.
        order = _induce(data, rising, leftmost[np.argsort(data[leftmost], kind="stable")])
        is_leftmost = np.zeros(len(data), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        number = np.searchsorted(leftmost, order)
        sizes = np.append(np.diff(leftmost) + 1, len(data) - leftmost[-1])
        a, b = number[:-1], number[1:]
        equal = sizes[a] == sizes[b]
        equal[(a == len(leftmost) - 1) | (b == len(leftmost) - 1)] = False
        check = np.flatnonzero(equal)
        equal[check] = _equal_pieces(data, leftmost[a[check]], leftmost[b[check]], sizes[a[check]])
        names = np.empty(len(leftmost), np.int64)
        names[number] = np.cumsum(np.append(0, ~equal))
        leftmost = leftmost[np.argsort(_ranked(names, depth // 2 + 1), kind="stable")]
    return _induce(data, rising, leftmost)


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, breaks: np.ndarray, limit: int) -> np.ndarray:
    """Per start in the data, the common prefix with the suffix sorted just before it (the permuted array).

    Where that suffix moves on by one with the start, over equal bytes, the
    prefix shortens by one; all others are compared, up to ``limit`` bytes.  ``breaks`` are starts
    to compare in any case, at most ``limit`` apart from what depends on them.
    """
    before = np.full(len(data), -1)
    before[suffixes[1:]] = suffixes[:-1]
    compared = np.append(True, before[1:] != before[:-1] + 1) | (before < 0)
    compared[1:] |= (before[:-1] < 0) | (data[:-1] != data[before[1:] - 1])
    compared[breaks] = True
    starts = np.flatnonzero(compared)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    lengths = np.zeros(len(starts), np.int64)
    rows = np.flatnonzero(before[starts] >= 0)
    for offset in range(0, limit, 8):
        a, b = starts[rows] + offset, before[starts[rows]] + offset
        inside = np.maximum(a, b) < len(data)
        rows, a, b = rows[inside], a[inside], b[inside]
        if not len(rows):
            break
        same = words[a] == words[b]
        whole = same.all(1)
        lengths[rows] = offset + np.where(whole, 8, same.argmin(1))
        rows = rows[whole]
    lengths = np.minimum(lengths, len(data) - np.maximum(starts, before[starts]))
    own = np.cumsum(compared) - 1
    return np.maximum(lengths[own] - (np.arange(len(data)) - starts[own]), 0)
