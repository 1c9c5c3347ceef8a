"""Language mixtures and document fingerprints against plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import re
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelab.llm import fingerprints, language

ENGLISH = "the quick brown fox jumps over the lazy dog and then it sleeps under the old tree by the river "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und schläft dann unter dem alten baum am fluss "


def _grams(text: str, size: int) -> list[int]:
    """The hashed trigrams of a text, signs between words taken as one blank."""
    data = b" " + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).strip() + b" "
    grams = [data[i:i + 3] for i in range(len(data) - 2) if data[i + 1] != 32]
    return [(int.from_bytes(g, "big") * 2654435761 % 2**32 >> 16) % size for g in grams]


def test_mixtures_have_the_highest_likelihood(spark):
    size = 512
    examples = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (ENGLISH[:50], "en")]
    model = language.train_language_model(spark.createDataFrame(examples, "text string, lang string"), size)
    model.rounds = 400
    plain = []
    for name in ("de", "en"):
        counts = np.full(size, 0.5)
        for text, lang in examples:
            for gram in _grams(text, size) if lang == name else []:
                counts[gram] += 1
        plain.append(counts / counts.sum())
    assert np.allclose(model.probabilities, plain, rtol=1e-5)
    texts = [ENGLISH, GERMAN * 2, ENGLISH * 4 + GERMAN * 2, GERMAN * 5 + ENGLISH * 4, "the fuchs", "12, dog!"]
    for text, found in zip(texts, model.mixtures(texts)):
        grams = _grams(text, size)
        reached = {p: sum(log(p * plain[0][g] + (1 - p) * plain[1][g]) for g in grams) for p in np.linspace(0, 1, 401)}
        single = max((0.0, 1.0), key=reached.get)
        best = max(reached, key=reached.get)
        gain = reached[best] - reached[single]
        want = best if gain > model.penalty * log(len(grams) + 1) else single
        assert found[0] == pytest.approx(want, abs=0.01), text


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _fingerprint(text: str) -> str:
    sections = [[_md5(p) for p in re.findall(fingerprints.PARAGRAPH, s)] for s in re.split(r"(?<=\n)", text)]
    root = _md5("".join(_md5("".join(s)) for s in sections))
    return root + ":" + ";".join(",".join(p[:8] for p in s) for s in sections)


def _likeness(a: str, b: str) -> float:
    if a.split(":")[0] == b.split(":")[0]:
        return 1.0
    x, y = (set(re.split("[,;]", p.split(":")[1])) for p in (a, b))
    return min(0.9999, 2 * len(x & y) / (len(x) + len(y)))


def test_fingerprints_and_likeness_equal_plain_python(corpus):
    texts = [f"Line {i} one. Two {i % 3}!\nThird, and more words to follow it. " * (i % 4 + 1) for i in range(30)]
    texts += [None, "", "\n\n", "x" * 300, "é 漢字 🙂.\nThird, and more words", texts[4], "a\n"]
    ordered = [t or "" for t in reversed(texts)]
    found = fingerprints.compare_with_edits(corpus(texts)).orderBy(F.desc("doc_id")).collect()
    for row, text, following in zip(found, ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 3
        own, edited, other = map(_fingerprint, (text, text[:len(text) - cut] + following[:cut], following))
        assert (row.fingerprint, row.edited_fingerprint) == (own, edited)
        assert row.near_edited == pytest.approx(_likeness(own, edited))
        assert row.near_next == pytest.approx(_likeness(own, other))
