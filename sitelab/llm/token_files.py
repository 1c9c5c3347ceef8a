"""Tokenised corpora as ORC files with row indexes and Bloom filters on document ids."""

from __future__ import annotations

import os
import zlib
from codecs import charmap_decode
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelab.llm.pretokens import Memo, split_words
from sitelab.llm.texts import map_batches, map_texts, table
from sitelab.session import fresh_path, output_root


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class LibraryEncoder:
    """A byte-level tokenizer of the tokenizers library, asked once per distinct pre-token.

    Texts that hold one of the vocabulary's special strings go to the library
    whole, which gives those strings ids of their own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.signs = "".join(byte_alphabet()[b] for b in range(256))
        self.ids = [i.to_bytes(4, "little") for i in range(1 + max(self.library.get_vocab().values()))]
        self.memo = Memo(lambda pretokens: list(map(self.one, pretokens)))

    def one(self, pretoken: bytes) -> bytes:
        """The ids of one pre-token, by the library's model alone."""
        tokens = self.model.tokenize(charmap_decode(pretoken, None, self.signs)[0])
        return b"".join([self.ids[t.id] for t in tokens])

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        special = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        plain = list(texts)
        for i in special:
            plain[i] = ""
        parts = split_words(plain)
        ids = parts.joined_ids(self.memo.of(parts.distinct))
        for i, found in zip(special, self.whole([texts[i] for i in special])):
            ids[i] = found
        return ids


@cache
def encoder(path: str) -> LibraryEncoder:
    """The encoder of a tokenizer file, built once per worker."""
    return LibraryEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the ids as ORC files under ``path``.

    Rows (``doc_id``, ``position``, ``ids``) stand in ascending ``doc_id``
    order within and across the files, nulls first; ``position`` rises from
    row to row over all files.  ORC stores the ids with integer run-length
    encoding, splits files by stripe for parallel reads, and prunes stripes
    and row groups by the range and the Bloom filter of ``doc_id``.

    A null or empty text is the end id alone; repeated rows are all written;
    an empty table gives files without rows; other columns are not stored.
    """
    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        ids = [i + end_id.to_bytes(4, "little") for i in encoder(tokenizer_file).encode(texts)]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.withColumn("position", F.monotonically_increasing_id())
    (map_texts(ordered, work, "ids array<int>", ("position",)).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; filters on ``doc_id`` skip stripes that cannot hold a match."""
    return spark.read.schema("doc_id long, position long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream that the files hold.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (over the ids as little-endian unsigned
    32-bit integers).  Documents that share an id, or have none, each start
    at their own place.  Offsets come from one total per part of the stream
    that a task wrote, so no task sees more than the short rows of one part.
    """
    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            data, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "position": batch.column(2),
                "n_tokens": pa.array(np.diff(ends), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    rows = read_token_files(spark, path).select("doc_id", "ids", "position")
    rows = map_batches(rows, run, "doc_id long, position long, n_tokens long, ids_crc32 long")
    # The high bits of a position number the task that wrote the row.
    rows = rows.withColumn("part", F.shiftright("position", 33))
    index_path = fresh_path(output_root(spark), "token_index")
    rows.write.parquet(index_path)
    rows = spark.read.parquet(index_path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # one row per task that wrote
             .select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base")))
    within = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files and return the index read back from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_path(output_root(spark), "token_files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file, path)
    return token_index(spark, path)
