"""Byte-level BPE: encoding texts to token ids and decoding ids to bytes."""

from __future__ import annotations

import base64
import heapq
import os
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.pretokens import Memo, split_words
from sitelab.llm.texts import map_batches, map_texts, table


#: Pre-tokens whose ids a worker remembers.
KNOWN = 400_000


class PerfectHash:
    """A minimal perfect hash of byte strings: every key has a slot of its own among ``len(keys)`` slots.

    Keys fall into small buckets; each bucket, the largest first, takes the
    first seed that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.seeds = [0] * (self.size // 3 + 1)
        self.slots: list[int] = [-1] * self.size
        self.keys = keys
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % len(self.seeds), []).append(i)
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            seed = 0
            while True:
                places = {self._slot(hashes[i], seed) for i in members}
                if len(places) == len(members) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self.slots[self._slot(hashes[i], seed)] = i

    def _slot(self, h: int, seed: int) -> int:
        return ((h ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """The index of ``key`` among the keys, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        i = self.slots[self._slot(h, self.seeds[h % len(self.seeds)])]
        return i if i >= 0 and self.keys[i] == key else -1


class ByteBPE:
    """A vocabulary of ranked byte strings: the pair whose union ranks lowest merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [i.to_bytes(4, "little") for i in ranks.values()]
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.memo = Memo(lambda pretokens: list(map(self.encode_pretoken, pretokens)), KNOWN)

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a rank file: lines of a base64 byte string and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines) if a})

    def encode_pretoken(self, pretoken: bytes) -> bytes:
        """The ids of one pre-token as little-endian unsigned 32-bit integers."""
        found = self.whole.find(pretoken)
        return self.ids[found] if found >= 0 else self.merge(pretoken)

    def merge(self, pretoken: bytes) -> bytes:
        """Merge the linked bytes of a pre-token, always the lowest and then leftmost pair of a heap."""
        rank, n = self.ranks.get, len(pretoken)
        after = list(range(1, n + 2))  # part i is pretoken[i:after[i]]; 0: merged into another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(pretoken[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (r := rank(pretoken[i:after[end]])) is not None:
                heapq.heappush(heap, (r, i, after[end]))
            if i and (r := rank(pretoken[before[i]:end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        parts, i = [], 0
        while i < n:
            parts.append(self.ranks[pretoken[i:after[i]]].to_bytes(4, "little"))
            i = after[i]
        return b"".join(parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = split_words(texts)
        return parts.joined_ids(self.memo.of(parts.distinct))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(path: str) -> ByteBPE:
    """The vocabulary of a rank file, read once per worker."""
    return ByteBPE.from_file(path)


def encode_texts(docs: DataFrame, rank_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text as token ids: ``doc_id``, the columns of ``keep``, ``token_ids`` (array of int).

    Ids equal those of the tiktoken library without special tokens.  A null
    text has no ids; repeated rows each get their row; an empty table gives an
    empty result; columns not named in ``keep`` are ignored.  Every worker
    reads ``rank_file``, so it must exist on each machine.
    """
    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        ids = vocabulary(rank_file).encode(texts)
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return {"token_ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))}

    return map_texts(docs, work, "token_ids array<int>", keep)


def decode_ids(encoded: DataFrame, rank_file: str, column: str = "token_ids") -> DataFrame:
    """``doc_id`` and ``decoded`` (binary): the bytes that each row's ids stand for; null ids give none."""
    def run(batches):
        decode = vocabulary(rank_file).decode
        for batch in batches:
            rows = [decode(np.array(ids or [], "<u4").tobytes()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "decoded": pa.array(rows, pa.binary())})

    kept = encoded.select("doc_id", column)
    return map_batches(kept, run, f"doc_id {dict(kept.dtypes)['doc_id']}, decoded binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (over the
    decoded bytes).  Odd rows are treated as by :func:`encode_texts`.
    """
    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        bpe = vocabulary(rank_file)
        ids = bpe.encode(texts)
        return {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": [sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [sha256(bpe.decode(i)).hexdigest() for i in ids]}

    return map_texts(docs, work, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte vocabulary."""
    return round_trip(table(spark, data_dir, "documents"), rank_file or multilingual_ranks())


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as token ids with its languages and sources, ready for training."""
    encoded = encode_texts(docs, multilingual_ranks(), keep=("lang", "source"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def multilingual_ranks() -> str:
    """The multilingual rank file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
