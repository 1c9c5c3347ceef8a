"""Repeated passages, near-duplicates and their helpers against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from sitelab.llm import repeats, simhash
from sitelab.llm.components import connected_components
from sitelab.llm.suffixes import common_prefixes, suffix_array
from sitelab.llm.texts import keyed


def test_suffix_array_and_common_prefixes():
    pick = random.Random(3)
    for signs in (b"ab", b"a", bytes(range(256))):
        for size in (1, 2, 30, 150):
            text = bytes(pick.choices(signs, k=size // 3 + 1)) * 3
            data = np.frombuffer(text, np.uint8)
            order = suffix_array(data, 2 * len(text))
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            found = common_prefixes(data, order, np.array([0]), 4096)
            for a, b in zip(order[:-1], order[1:]):
                same = next((k for k in range(len(text)) if text[a + k:a + k + 1] != text[b + k:b + k + 1]
                             or b + k >= len(text)), 0)
                assert found[b] == same


def kept_by_brute_force(texts, length):
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        yield int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_equal_brute_force(corpus, crowd):
    pick = random.Random(5)
    def word(n):
        return "".join(pick.choices("abcdé \n", k=n))

    passages = [word(n) for n in (150, 199, 200, 201, 500)]
    texts = ["".join(pick.choice(passages)[pick.choice((0, 3)):] if pick.random() < 0.5 else word(pick.randint(0, 300))
                     for _ in range(pick.randint(0, 4))) for _ in range(40)]
    texts += ["a" * 900, "ab" * 700, "a" * 199, "b" * 200, "", None, texts[3], texts[3], "xyz" * 1000]
    found = repeats.remove_repeats(corpus(texts), crowd=crowd).orderBy("doc_id").collect()
    want = kept_by_brute_force([(t or "").encode() for t in texts], 200)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == list(want)


def test_repeats_of_odd_rows(odd_rows):
    assert repeats.remove_repeats(odd_rows).count() == odd_rows.count()
    assert repeats.remove_repeats(odd_rows.where("false")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (200, 201), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}


def fingerprint(text):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(corpus, odd_rows):
    pick = random.Random(9)
    texts = [None, "", "One", "one", "two words"]
    for _ in range(12):
        words = [str(pick.randint(0, 99)) for _ in range(300)]
        for _ in range(6):
            words[pick.randrange(300)] = "x"
            texts.append(" ".join(words))
    prints = [fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    found = simhash.near_duplicates(corpus(texts)).orderBy("doc_id").collect()
    assert [(int(r.fingerprint, 16), r.component_id) for r in found] == list(zip(prints, group))
    assert len(set(group)) < len(texts) - 12
    assert simhash.near_duplicates(odd_rows).count() == odd_rows.count()
    assert simhash.near_duplicates(odd_rows.where("false")).count() == 0


def test_one_of_each_is_kept_whatever_the_ids(spark):
    texts = ["one small text about rivers", "another text on mountains and snow", "a third that speaks of the sea"]
    rows = [(None, t) for t in texts] + [(None, texts[0].upper()), (7, "first under a shared id"),
                                         (7, "second text with the same id"), (8, "First under a shared ID"),
                                         (9, texts[1]), (9, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 5
    assert {(7, "first under a shared id"), (7, "second text with the same id"), (9, texts[1])} < {*kept}
    assert (None, texts[2]) in kept
    assert [t.lower() for i, t in kept if i is None and t != texts[2]] == [texts[0]]


def test_texts_without_ids_stay_apart(spark):
    texts = spark.range(300_000).selectExpr("cast(null as long) as doc_id", "cast(id as string) as text")
    assert keyed(texts).select("text_key").distinct().count() == 300_000
