"""Licence names, notices and whole licence texts, found through the rarest words of each."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.license_texts import KEY_PHRASES, LicenseTextIndex, license_text
from sitelab.llm.texts import map_batches, map_texts, table, text_slices

#: Short names whose words must stand side by side, and the label each gives.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices: label, wording, and the phrases without which the wording is another licence.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["public license version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["public license version 3"]),
    ("lgpl", "licensed under the gnu lesser general public license version", ["lesser general public license"]),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", ["affero general public license"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ["permission is hereby granted free of charge"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ["redistribution and use in source and binary forms"]),
]

#: The notice that the Free Software Foundation recommends: label, licence and version (the label lgpl has none).
FOUNDATION_NOTICES = [
    ("gpl-2.0", "gnu general public license", "version 2"),
    ("gpl-3.0", "gnu general public license", "version 3"),
    ("lgpl", "gnu lesser general public license", "version"),
    ("agpl-3.0", "gnu affero general public license", "version 3"),
]
NOTICES += [(label, f"{name} as published by the free software foundation {version}", [name, f"foundation {version}"])
            for label, name, number in FOUNDATION_NOTICES for version in (number, f"either {number}")]

#: Titles with a version, which must stand word for word, and the label each gives.
TITLES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license version": "lgpl",
    "gnu affero general public license version 3": "agpl-3.0",
    "mozilla public license version 2 0": "mpl-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
}

#: Words are runs of ASCII letters, digits and bytes of other scripts, in lower case.
WORD_SIGNS = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text."""
    return text.encode().translate(WORD_SIGNS).split()


@dataclass(frozen=True)
class Template:
    """A licence wording; ``share`` of its words, weighted by rarity, must stand in place."""

    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[bytes, ...], ...]
    share: float
    is_name: bool


def templates() -> list[Template]:
    """The names and titles, to be met word for word, and the notices, of which a few words may differ."""
    names = [Template(label, tuple(words_of(name)), (), 1.0, True) for name, label in NAMES.items()]
    names += [Template(label, tuple(words_of(title)), (tuple(words_of(title)),), 1.0, False)
              for title, label in TITLES.items()]
    return names + [Template(label, tuple(words_of(text)), tuple(tuple(words_of(p)) for p in phrases), 0.75, False)
                    for label, text, phrases in NOTICES]


class RareWordIndex:
    """Postings (template, position) of each template's rarest words.

    A name or title is posted under its rarest word, which every place of it
    holds.  A notice is posted under so many of its rarest words that two of
    them stand in place wherever its wording is close enough.
    """

    def __init__(self, known: list[Template], rarity: dict[bytes, float]):
        self.known, self.rarity = known, rarity
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(known):
            order = sorted(range(len(template.words)), key=lambda i: (-rarity[template.words[i]], i))
            for position in order[:self._posted([rarity[template.words[i]] for i in order], template.share)]:
                self.postings[template.words[position]].append((number, position))

    @staticmethod
    def _posted(weights: list[float], share: float) -> int:
        """How many of the falling ``weights`` to post, so that a wording with one of them or none has too small a share."""
        if share == 1:
            return 1
        missing = accumulate(weights[1:])
        return 2 + next((i for i, m in enumerate(missing) if m > (1 - share) * sum(weights)), len(weights))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, str, float]]]:
        """The places and labels of names; those of all statements, with their share of words in place."""
        if self.postings.keys().isdisjoint(words):
            return [], []
        starts = Counter((number, place - position) for place, word in enumerate(words) if word in self.postings
                         for number, position in self.postings[word])
        names, statements = [], []
        for (number, start), met in starts.items():
            template = self.known[number]
            if start < 0 or met < 2 and template.share < 1:
                continue
            there = words[start:start + len(template.words)]
            if template.is_name:
                if tuple(there) == template.words:
                    names.append((start, template.label))
                    statements.append((start, template.label, 1.0))
                continue
            weights = [self.rarity[w] for w in template.words]
            share = sum([x for x, a, b in zip(weights, template.words, there) if a == b]) / sum(weights)
            if share >= template.share and all(self._holds(there, p) for p in template.phrases):
                statements.append((start, template.label, share))
        return names, statements

    @staticmethod
    def _holds(words: list[bytes], phrase: tuple[bytes, ...]) -> bool:
        return any(tuple(words[i:i + len(phrase)]) == phrase for i in range(len(words) - len(phrase) + 1))


def word_rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each word of ``vocabulary`` over all ``docs``."""
    def count(batches):
        held, total = dict.fromkeys(vocabulary, 0), 0
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                total += 1
                for word in vocabulary.intersection(words_of(text or "")):
                    held[word] += 1
        yield pa.RecordBatch.from_pydict({"word": [*held, b""], "n": pa.array([*held.values(), total], pa.int64())})

    rows = map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in rows.collect()}  # one row per licence word
    return {w: math.log((1 + found.get(b"", 0)) / (1 + found.get(w, 0))) + 1e-6 for w in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence names, notices and whole licence texts in every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (word numbers where the first and last of
    them start, else null), ``base_labels``, ``labels`` (those of notices and
    licence texts too; both sorted and comma-joined) and ``score`` (the best
    share of a wording in place, 0 without any).  Notices inside a whole
    licence text are part of it and give no label of their own.  A null text
    has no words.  Repeated rows each get their row; other columns are ignored.
    """
    known = templates()
    texts = {label: words_of(license_text(label)) for label in KEY_PHRASES}
    rarity = word_rarity(docs, {w for t in known for w in t.words}.union(*texts.values()))
    index = RareWordIndex(known, rarity)
    whole = LicenseTextIndex(texts, {x: list(map(words_of, p)) for x, p in KEY_PHRASES.items()}, rarity)

    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        rows = []
        for text in texts:
            words = words_of(text)
            names, statements = index.scan(words)
            found = whole.scan(words)
            places, base = [p for p, _ in names], {x for _, x in names}
            shares = [(x, share) for start, x, share in statements
                      if x in base or not any(f.start <= start < f.end for f in found)]
            shares += [(f.label, f.share) for f in found]
            rows.append((len(words), len(names), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted({x for x, _ in shares})),
                         max((share for _, share in shares), default=0.0)))
        columns = zip(*rows) if rows else [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        fields = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return {f: pa.array(c, k) for f, c, k in zip(fields, columns, kinds)}

    return map_texts(docs, work, "n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
