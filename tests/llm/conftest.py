"""Small corpora for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, fingerprint string"
ODD = [None, "", " ", "\n\n", "a", "'s", "x" * 5000, "é" * 700, "漢字 かな 🙂", "don't  stop\n\n now's 12½", "The same.",
       "The same.", "▁a <s> <|endoftext|> b", "\x00 nul", "word " * 3000]


@pytest.fixture
def corpus(spark):
    """A DataFrame of texts with rising ids, and columns whose names the operators use themselves."""
    def make(texts):
        rows = [(i, t, None, None, None, 7, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_rows(corpus):
    """Odd texts, a repeated row and a row without an id."""
    rows = corpus(ODD)
    return rows.union(rows.where("doc_id = 9")).union(rows.where("doc_id = 8").selectExpr(
        "cast(null as long)", *rows.columns[1:]))


@pytest.fixture(scope="session")
def tokenizer():
    """The path of a tokenizer file by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def noise():
    """Random texts over signs that splitters treat differently."""
    pick = random.Random(7)
    return ["".join(pick.choices(" '  \n\tstrevmld''a1.é漢", k=pick.randint(0, 40))) for _ in range(400)]
