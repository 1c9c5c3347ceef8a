"""Splitting texts into pre-tokens, the units that byte-pair merges never cross.

The splitters work on whole slices of texts as arrays of code points and
return the pre-tokens dictionary-encoded, so that whatever is done per
pre-token is done once for each distinct one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import repeat
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, SPACE = range(4)
#: English contraction endings that stay with their apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """The class of every Unicode code point, as the tokenizer libraries see it: letter, number, white space or other."""
    every = "".join(map(chr, [*range(0xD800), *([0] * 0x800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    # Unicode grows, and not every library knows its newest letters and numbers: ask a splitter about those.
    for kind, mate in ((LETTER, "a"), (NUMBER, "1")):
        new = [i for i in np.flatnonzero(classes == kind).tolist() if category(chr(i)) == "Cn"]
        pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str("".join([mate + chr(i) + "\n" for i in new]))
        begins = {start for _, (start, _) in pieces}
        classes[[i for n, i in enumerate(new) if 3 * n + 1 in begins]] = OTHER
    return classes


def binary_values(column: pa.BinaryArray) -> list[bytes]:
    """The values of a binary column without nulls, cut from its buffer (many times faster than ``to_pylist``)."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].tolist() if len(column) else []
    data = data.to_pybytes() if data else b""
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class Pretokens:
    """The pre-tokens of a slice: distinct values, their codes in order, and each text's range of codes."""

    def __init__(self, texts: list[str], points: np.ndarray, starts: np.ndarray, first: np.ndarray):
        """``starts``: whether a pre-token starts at a code point; ``first``: each text's first code point."""
        data = "".join(texts).encode()
        at = np.flatnonzero(starts)
        if len(data) == len(points):
            offsets = at
        else:
            width = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
            offsets = (np.cumsum(width, dtype=np.int32) - width)[at]
        offsets = np.append(offsets, len(data)).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        encoded = values.dictionary_encode()
        self.distinct: list[bytes] = binary_values(encoded.dictionary)
        self.codes: np.ndarray = encoded.indices.to_numpy(zero_copy_only=False)
        self.bounds: np.ndarray = np.searchsorted(at, first)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text the sum of ``values``, given per distinct pre-token."""
        sums = np.concatenate([[0], np.cumsum(values[self.codes], dtype=np.int64)])
        return np.diff(sums[self.bounds])

    def joined(self, values: list[bytes]) -> list[bytes]:
        """Per text the concatenation of ``values``, given per distinct pre-token."""
        codes, bounds = self.codes.tolist(), self.bounds.tolist()
        return [b"".join(map(values.__getitem__, codes[a:b])) for a, b in zip(bounds, bounds[1:])]

    def joined_ids(self, values: list[bytes]) -> list[bytes]:
        """Like :meth:`joined`, for values that are runs of 32-bit ids (several times faster)."""
        ids = np.frombuffer(b"".join(values), "<u4")
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        shift, counts = (np.cumsum(sizes) - sizes)[self.codes], sizes[self.codes]
        ends = np.cumsum(np.append(0, counts))
        shift -= ends[:-1]  # from an id's place in the texts to its place in the values
        data = ids[np.repeat(shift, counts) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[self.bounds]).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in a row, and where each text starts (and the last ends)."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *map(len, texts)])


def split_words(texts: list[str]) -> Pretokens:
    """Split as byte-level vocabularies do: runs of letters, numbers or other signs, each with one blank before it.

    Equal to matching
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    points, first = code_points(texts)
    return Pretokens(texts, points, word_starts(points, first), first)


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a pre-token of :func:`split_words` starts at each code point; ``first`` is where the texts start."""
    if not len(points):
        return np.zeros(0, bool)
    kinds = character_classes()[points]
    opens = np.zeros(len(points) + 1, bool)
    opens[first] = True
    starts = opens[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    changed = starts.copy()
    # The last white space before a word leaves its run; a blank joins the word.
    after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~opens[1:-1]) + 1
    starts[after - 1] = True
    starts[after] = points[after - 1] != 0x20
    # An apostrophe that begins a pre-token takes a contraction ending with it.
    marks = np.flatnonzero((points == 0x27) & changed & starts)
    padded = np.append(points, [0, 0])
    taken = np.zeros(len(marks), bool)
    for ending in ENDINGS:
        fits = ~taken & ~opens[np.minimum(marks + 1, len(points))]
        for place, sign in enumerate(ending, 1):
            fits &= padded[marks + place] == ord(sign)
        if len(ending) == 2:
            fits &= ~opens[np.minimum(marks + 2, len(points))]
        taken |= fits
        found = marks[fits]
        starts[found + 1] = False
        end = found + 1 + len(ending)
        starts[end[end < len(points)]] = True
    return starts


class Memo:
    """Results per distinct pre-token, kept by a worker across batches.

    Up to ``entries`` results are held in two generations; when the younger is
    full the older goes, so pre-tokens that keep coming back are never lost.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], entries: int = 1_000_000):
        self.compute, self.entries = compute, entries
        self.known, self.older = {}, {}

    def of(self, values: list[bytes]) -> list:
        """The results of distinct ``values``."""
        if 2 * (len(self.known) + len(values)) > self.entries:
            self.known, self.older = {}, self.known
        nothing = object()
        found = list(map(self.known.get, values, repeat(nothing)))
        missing = [i for i, result in enumerate(found) if result is nothing]
        for i in missing:
            found[i] = self.older.get(values[i], nothing)
        unseen = [i for i in missing if found[i] is nothing]
        for i, result in zip(unseen, self.compute([values[i] for i in unseen])):
            found[i] = result
        self.known.update((values[i], found[i]) for i in missing)
        return found
