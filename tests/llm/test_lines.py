"""Lines that documents share, against a plain version over the whole corpus."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from sitelab.llm import lines


def plain(texts, min_chars=20, min_docs=3):
    """Lines before dropping, dropped lines and the text that stays, per row of ``(doc_id, text)``."""
    def key(line):
        line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    holders = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in texts:
        own = (text or "").split("\n")
        stay = [x for x in own if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == (-1 if doc is None else doc)]
        out.append((doc, len(own), len(own) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def shared_lines():
    """Made-up pages: few different lines in many cases and with many blanks, so that most of them repeat."""
    pick = random.Random(3)
    pool = ["All rights reserved by the owner", "ALL RIGHTS reserved by the owner\t", " Überall ÄÖ Zwanzig Zeichen! ",
            "überall ÄÖ zwanzig zeichen!", "überall äö zwanzig zeichen!", "short", "", "\r", "exactly twenty signs",
            "nineteen signs long", "one line\x0bof its own kind\x0c", " not a plain blank at its ends"]
    return ["\n".join(pick.choices(pool, k=pick.randint(0, 9))) for _ in range(60)]


def test_lines_equal_a_plain_version(corpus, shared_lines):
    long = "\n".join(f"line number {i % 150} of a long text" for i in range(1000))
    texts = [*shared_lines, None, "", "\n", long, long + "\nend", "x\n" + long]
    assert rows(lines.drop_repeated_lines(corpus(texts))) == plain(list(enumerate(texts)))


def test_repeated_and_missing_ids(spark):
    notice = "a notice that stands in every one of these texts"
    given = [(5, notice), (5, notice), (5, f"{notice}\n{notice}\nother"), (None, notice), (None, f"more\n{notice}"), (4, notice)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in given], "doc_id long, text string, keep string")
    assert rows(lines.drop_repeated_lines(docs)) == plain(given)
    assert rows(lines.drop_repeated_lines(docs.where("doc_id = 5"))) == plain([r for r in given if r[0] == 5])
    assert rows(lines.drop_repeated_lines(docs.where("false"))) == []


def test_rare_and_frequent_lines_are_judged_alike(corpus, shared_lines, monkeypatch):
    found = []
    for share in (0.9, 0.001):  # no line is frequent; every line is
        monkeypatch.setattr(lines, "SHARE", share)
        found.append(rows(lines.drop_repeated_lines(corpus(shared_lines))))
    assert found[0] == found[1] == plain(list(enumerate(shared_lines)))


def test_bitmaps_name_only_words_that_lose_lines(corpus):
    line = "a line that stands in three documents"
    texts = ["\n".join([*(f"{i}" for i in range(200)), line])] * 2 + [line]
    maps = lines.keep_bitmaps(corpus(texts)).collect()
    assert sorted(m.doc_id for m in maps) == [0, 1]
    assert all([tuple(w) for w in m.keep] == [(200 // 64, ~(1 << 200 % 64))] for m in maps)
