"""Alignment of two tokenizers against a plain version that uses the libraries alone."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sitelab.llm import alignment
from sitelab.llm.token_files import byte_alphabet


@pytest.fixture(scope="module")
def plain(tokenizer):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, digest)`` of every text of a corpus."""
    first = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = {sign: bytes([b]) for b, sign in byte_alphabet().items()}

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False)
        a = [(i, b"".join(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode() else ([], [])

    def align(texts):
        aligned = []
        for text in texts:
            a, b = tokens(text) if text else ([], [])
            ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
            groups, at = [], [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                to = [side.index(end) + 1 for side in ends]
                groups.append(([i for i, _ in a[at[0]:to[0]]], [i for i, _ in b[at[1]:to[1]]]))
                at = to
            aligned.append((len(a), len(b), groups))
        links = [[(i, j) for x, y in groups for i in x for j in y] for _, _, groups in aligned]
        counts = Counter(pair for own in links for pair in set(own))
        best = defaultdict(int)
        for (i, _), n in counts.items():
            best[i] = max(best[i], n)
        for (n_a, n_b, groups), own in zip(aligned, links):
            written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            yield (n_a, n_b, len(groups), len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own),
                   hashlib.sha256(written.encode()).hexdigest() if groups else "")

    return lambda texts: list(align(texts))


def aligned(docs, tokenizer):
    rows = alignment.align_tokenizers(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    return rows


def test_alignment_equals_a_plain_version(corpus, odd_rows, noise, plain, tokenizer):
    pick = random.Random(2)
    words = "unbelievably tokenisation straße naïve 東京都 привет 12345 … don't http://x.y/z_1 \n \t".split(" ")
    prose = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(80)]
    for docs in (corpus([*noise, *prose]).repartition(4), odd_rows):
        given = docs.collect()
        want = Counter((r.doc_id, *x) for r, x in zip(given, plain([r.text for r in given])))
        assert Counter(map(tuple, aligned(docs, tokenizer))) == want


def test_several_tables_and_small_blocks_give_the_same(corpus, odd_rows, noise, tokenizer, monkeypatch):
    docs = corpus(noise[:100]).union(odd_rows)
    whole = Counter(map(tuple, aligned(docs, tokenizer)))
    monkeypatch.setattr(alignment, "TABLE_PAIRS", 300)
    monkeypatch.setattr(alignment, "HELD_PAIRS", 5)
    monkeypatch.setattr(alignment, "CHUNK", 16)
    assert Counter(map(tuple, aligned(docs, tokenizer))) == whole
    assert aligned(docs.where("false"), tokenizer) == []


def test_perfect_table_finds_its_keys_alone():
    keys = np.random.default_rng(1).choice(1 << 31, 20_000, replace=False)
    hashed = alignment.PerfectTable(keys[:10_000])
    assert sorted(hashed.find(keys[:10_000])) == list(range(10_000))
    assert (hashed.keys[hashed.find(keys[:10_000])] == keys[:10_000]).all()
    assert (hashed.find(keys[10_000:]) == -1).all()
    assert alignment.PerfectTable(keys[:0]).find(keys[:3]).tolist() == [-1] * 3
