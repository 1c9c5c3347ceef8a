"""Token counts, byte-level BPE and token files against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from sitelab.llm import byte_bpe, token_counts, token_files
from sitelab.llm.pretokens import Memo, split_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def by_text(frame, source, column):
    texts = {r.doc_id: r.text or "" for r in source.collect()}
    return [(texts[r.doc_id], r[column]) for r in frame.collect()]


def test_counts_equal_the_library(corpus, odd_rows, noise, tokenizer):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for docs in (corpus(noise), odd_rows):
        found = by_text(token_counts.count_tokens(docs, path), docs, "n_tokens")
        assert len(found) == docs.count()
        assert all(n == len(library.encode(t)) for t, n in found)


def test_ids_equal_the_library_and_decode(corpus, odd_rows, noise, tokenizer):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.ByteBPE.from_file(path).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for docs in (corpus(noise), odd_rows):
        encoded = byte_bpe.encode_texts(docs, path)
        assert all(ids == library.encode_ordinary(t) for t, ids in by_text(encoded, docs, "token_ids"))
        assert all(bytes(b) == t.encode() for t, b in by_text(byte_bpe.decode_ids(encoded, path), docs, "decoded"))
        digests = by_text(byte_bpe.round_trip(docs, path), docs, "decoded_sha256")
        assert all(d == hashlib.sha256(t.encode()).hexdigest() for t, d in digests)


def test_perfect_hash_has_one_slot_per_key():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(len(keys)))
    assert [table.find(k) for k in keys] == list(range(len(keys)))
    assert table.find(b"none") == -1 == byte_bpe.PerfectHash([]).find(b"")


def test_memo_keeps_what_comes_back():
    asked = []
    memo = Memo(lambda values: asked.extend(values) or [v * 2 for v in values], entries=12)
    for i in range(20):
        batch = [b"the", b"of", b"%d" % i]
        assert memo.of(batch) == [v * 2 for v in batch]
    assert asked.count(b"the") == asked.count(b"of") == 1 and len(asked) == 22
    assert len(memo.known) + len(memo.older) <= 12


def test_memo_looks_known_values_up_once():
    class Value(bytes):
        hashed = 0

        def __hash__(self):
            Value.hashed += 1
            return super().__hash__()

    memo = Memo(lambda values: [len(v) for v in values])
    values = [Value(b"%d" % i) for i in range(100)]
    memo.of(values)
    Value.hashed = 0
    assert memo.of(values) == [len(v) for v in values] and Value.hashed == len(values)


def test_ids_join_like_other_values(noise):
    for texts in ([], [""], ["", *noise, ""]):
        parts = split_words(texts)
        values = [np.arange(len(p) % 4, dtype="<u4").tobytes() for p in parts.distinct]  # some pre-tokens have no ids
        assert parts.joined_ids(values) == parts.joined(values)


def test_token_files_hold_the_stream_in_order(spark, corpus, noise, tokenizer, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*noise, None, "", "a <|endoftext|> b"]
    token_files.write_token_files(corpus(texts).repartition(5), path, str(tmp_path / "ids"))
    start = 0
    for row, text in zip(token_files.token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = token_files.read_token_files(spark, str(tmp_path / "ids")).where("doc_id = 3").collect()
    assert [r.ids[-1] for r in one] == [0]


def test_empty_tables(spark, corpus, tokenizer, tmp_path):
    none = corpus(["a"]).where("false")
    assert token_counts.count_tokens(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert byte_bpe.encode_texts(none, tokenizer("byte_bpe_multi_50k.tiktoken")).count() == 0
    token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"), str(tmp_path / "ids"))
    assert token_files.token_index(spark, str(tmp_path / "ids")).count() == 0


def test_every_character_is_split_as_by_the_libraries(tokenizer):
    # Beside a letter, a digit and a contraction, in texts of many lines.
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["\n".join([f"a{c}1{c}'s" for c in map(chr, points[i:i + 5000])]) for i in range(0, len(points), 5000)]
    ours = byte_bpe.ByteBPE.from_file(tokenizer("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    for i in range(0, len(texts), 40):
        want = [np.array(ids, "<u4").tobytes() for ids in library.encode_ordinary_batch(texts[i:i + 40])]
        assert ours.encode(texts[i:i + 40]) == want
    splitter = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).pre_tokenizer
    for text in texts:
        parts = split_words([text])
        sizes = [len(parts.distinct[c].decode()) for c in parts.codes]
        assert [b - a for _, (a, b) in splitter.pre_tokenize_str(text)] == sizes


def test_documents_that_share_an_id_start_at_their_own_place(spark, corpus, tokenizer, tmp_path):
    docs = corpus(["one", "two words", None, "three more words"]).selectExpr(
        "if(doc_id = 2, null, 7L) as doc_id", "text")
    token_files.write_token_files(docs.repartition(3), tokenizer("byte_bpe_50k.json"), str(tmp_path / "ids"))
    index = sorted(token_files.token_index(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert index[0].doc_id is None and {r.doc_id for r in index[1:]} == {7}
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:i]) for i in range(4)]
