"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sitelab.llm.vector_codes import compress_vectors, nearest, with_label_errors

SCHEMA = "code int, vec_id long, embedding array<float>, label int, error string"


def plain(vectors, parts=8, entries=16, rounds=6):
    """``(vec_id, code, error)`` of every usable vector, and the codebooks."""
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v in vectors
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[list(v[p]) for _, v in cut[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            won = [best(v[p], books[p])[1] for _, v in cut]
            for n in range(len(books[p])):
                own = [v[p] for (_, v), w in zip(cut, won) if w == n]
                if own:
                    books[p][n] = [sum(c) // len(own) for c in zip(*own)]
    out = []
    for i, v in cut:
        found = [best(v[p], books[p]) for p in range(parts)]
        out.append((i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)))
    return sorted(out), books


def compressed(spark, vectors, **settings):
    frame = spark.createDataFrame([(1, i, v, None, "x") for i, v in vectors], SCHEMA).repartition(3)
    codes, books = compress_vectors(frame, **settings)
    return sorted((r.vec_id, r.code, r.error) for r in codes.collect()), books.tolist()


def test_codes_equal_a_plain_version(spark):
    pick = random.Random(1)
    vectors = [(i, [pick.gauss(0, 0.1) for _ in range(16)]) for i in range(300)]
    vectors += [(300 + i, v) for i, (_, v) in enumerate(vectors[:40])]
    vectors += [(900, None), (901, [None] * 16), (902, [math.nan] + [0.0] * 15), (903, [math.inf] * 16), (-5, [0.0] * 16)]
    assert compressed(spark, vectors) == plain(vectors)


def test_ties_and_entries_that_win_nothing(spark):
    vectors = [(i, [float(i % 3), -float(i % 2), 0.5, 0.5]) for i in range(40)]
    assert compressed(spark, vectors, parts=2) == plain(vectors, parts=2)


def test_few_and_no_vectors(spark):
    vectors = [(7, [1.0, 2.0]), (3, [0.0, -1.0])]
    assert compressed(spark, vectors, parts=2) == plain(vectors, parts=2)
    assert compressed(spark, [(1, None)])[0] == []
    with pytest.raises(ValueError, match="one length"):
        compressed(spark, [(1, [1.0, 2.0]), (2, [1.0])], parts=1)


def test_known_distances_give_the_same_entries_as_full_scans():
    pick = np.random.default_rng(5)
    for _ in range(200):
        parts, before = pick.integers(-3, 4, (50, 2)), pick.integers(-3, 4, (6, 2))
        moved = pick.random(6) < 0.4
        after = np.where(moved[:, None], pick.integers(-3, 4, (6, 2)), before)
        blank, everything = np.zeros(50, np.int64), np.ones(6, bool)
        last = nearest(parts, before, everything, blank, blank)
        for got, want in zip(nearest(parts, after, moved, *last), nearest(parts, after, everything, blank, blank)):
            assert (got == want).all()


def test_label_errors(spark, monkeypatch):
    rows = [(1, 5, "00", 3), (2, 5, "00", 4), (3, None, "00", 1), (4, None, "01", 1), (5, 6, "01", 0)]
    codes = spark.createDataFrame(rows, "vec_id long, label int, code string, error long")
    for share in (0.001, 0.3, 1):
        monkeypatch.setattr("sitelab.llm.vector_codes.SHARE", share)
        assert sorted((r.vec_id, r.label_error) for r in with_label_errors(codes).collect()) == [
            (1, 7), (2, 7), (3, 2), (4, 2), (5, 0)]
