"""Whole licence texts in documents, found by the relative positions of their rare words."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from typing import NamedTuple

#: The phrases without which a text is another licence or version, by the name of its file in ``license_files``.
KEY_PHRASES = {
    "apache-2.0": ["terms and conditions for use reproduction and distribution"],
    "artistic-1.0": ["the conditions under which a package may be copied"],
    "bsd-2-clause": ["redistributions in binary form must reproduce the above copyright notice"],
    "bsd-3-clause": ["redistributions in binary form must reproduce the above copyright notice",
                     "endorse or promote products derived from this software"],
    "cc0-1.0": ["cc0 1 0 universal"],
    "gfdl-1.2": ["gnu free documentation license version 1 2"],
    "gfdl-1.3": ["gnu free documentation license version 1 3"],
    "gpl-1.0": ["gnu general public license version 1"],
    "gpl-2.0": ["gnu general public license version 2"],
    "gpl-3.0": ["gnu general public license version 3"],
    "isc": ["distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-2.0": ["gnu library general public license version 2"],
    "lgpl-2.1": ["gnu lesser general public license version 2 1"],
    "lgpl-3.0": ["gnu lesser general public license version 3"],
    "mit": ["permission is hereby granted free of charge", "this permission notice shall be included"],
    "mpl-1.1": ["mozilla public license version 1 1"],
    "mpl-2.0": ["mozilla public license version 2 0"],
    "unlicense": ["free and unencumbered software released into the public domain"],
    "zlib": ["altered source versions must be plainly marked as such"],
}


def license_text(label: str) -> str:
    """The text of a licence."""
    return (Path(__file__).with_name("license_files") / f"{label}.txt").read_text(encoding="utf-8")


class Found(NamedTuple):
    """A licence text in a document: words ``start`` to ``end``, and the share of its rare words in place."""

    start: int
    end: int
    label: str
    share: float


class LicenseTextIndex:
    """Postings (licence, position) of the rarest word of every ``piece`` words of each licence text.

    A document holds a text where ``share`` of its posted words stand in
    nearly the same relative positions: names put in and words left out may
    shift them by ``drift`` of the text's length, 20 words at least.
    """

    def __init__(self, texts: dict[str, list[bytes]], phrases: dict[str, list[list[bytes]]],
                 rarity: dict[bytes, float], piece: int = 16, share: float = 0.75, drift: float = 0.03):
        self.share = share
        self.lengths = {label: len(words) for label, words in texts.items()}
        self.drift = {label: max(20, int(drift * n)) for label, n in self.lengths.items()}
        self.phrases = {label: [b" %s " % b" ".join(p) for p in phrases[label]] for label in texts}
        self.postings: dict[bytes, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
        for label, words in texts.items():
            for first in range(0, len(words), piece):
                rarest = max(range(first, min(first + piece, len(words))), key=lambda i: (rarity[words[i]], -i))
                self.postings[words[rarest]][label].append(rarest)
        self.postings = {word: dict(held) for word, held in self.postings.items()}
        self.posted = Counter(label for held in self.postings.values() for label, at in held.items() for _ in at)

    def scan(self, words: list[bytes]) -> list[Found]:
        """The licence texts among ``words``; of texts that overlap, the one with most words in place."""
        present = Counter()
        for word in self.postings.keys() & words:
            for label, at in self.postings[word].items():
                present[label] += len(at)
        likely = {label for label, n in present.items() if n >= self.share * self.posted[label]}
        if not likely:
            return []
        offsets = defaultdict(list)
        for place, word in enumerate(words):
            for label, at in self.postings.get(word, {}).items():
                if label in likely:
                    offsets[label].extend([(place - position, position) for position in at])
        found = [(n, text) for label, hits in offsets.items() for n, text in self._aligned(label, sorted(hits))
                 if self._holds(words[max(0, text.start):text.end], label)]
        kept: list[Found] = []
        for _, text in sorted(found, key=lambda x: (-x[0], x[1])):
            if not any(self._same_place(text, other) for other in kept):
                kept.append(text)
        return sorted(kept)

    @staticmethod
    def _same_place(one: Found, other: Found) -> bool:
        shared = min(one.end, other.end) - max(one.start, other.start)
        return 2 * shared > min(one.end - one.start, other.end - other.start)

    def _aligned(self, label: str, hits: list[tuple[int, int]]):
        """The places where enough posted words meet within the drift, each with their number."""
        need, window, left, best = self.share * self.posted[label], Counter(), 0, None
        for offset, position in hits:
            window[position] += 1
            while hits[left][0] < offset - self.drift[label]:
                gone = hits[left][1]
                window[gone] -= 1
                if not window[gone]:
                    del window[gone]
                left += 1
            if len(window) < need:
                if best:
                    yield best
                best = None
            elif not best or len(window) > best[0]:
                best = len(window), Found(hits[left][0], offset + self.lengths[label], label,
                                          len(window) / self.posted[label])
        if best:
            yield best

    def _holds(self, words: list[bytes], label: str) -> bool:
        text = b" %s " % b" ".join(words)
        return all(phrase in text for phrase in self.phrases[label])
