"""Removal of long passages that occur more than once in a corpus.

Every window of ``length`` bytes is led by the smallest hash of the short
strings inside it, so equal windows have equal leaders.  Windows in a row with
one leader form a segment.  Only segments whose leader occurs again can hold
repeats; equal ones are recognised by their digests, and different ones that
share a leader are compared in suffix arrays, one per shard of leaders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.components import stored
from sitelab.llm.suffixes import common_prefixes, suffix_array
from sitelab.llm.texts import (as_before, keyed, map_batches, table, text_key, text_slices, whole_groups,
                               with_others)

#: Bytes of the strings whose hashes lead a window.
GRAM = 32
#: Windows in a segment at most.
LONGEST = 512
#: Bytes of text hashed at once.
HASHED_BYTES = 1 << 20
#: Bytes of segments per suffix array, which takes over 100 times as much memory; those of one leader stay together.
SHARD_BYTES = 1 << 18
#: Leaders with more bytes of different segments than this are compared window by window instead.
CROWD = 1 << 20


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``GRAM`` bytes, from hashes of 8, 16 and 32 bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.empty(len(data), np.uint64)
    for offset in range(8):
        own = len(range(offset, len(data), 8))
        hashes[offset::8] = padded[offset:offset + 8 * ((len(padded) - offset) // 8)].view("<u8")[:own]
    width = 8
    while width < GRAM:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-width] * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes = hashes * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling widths."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, leader and inner repeats of the segments of texts in a row that end at ``ends``.

    A segment can hold one window twice only if its leader goes on after the
    string that it is the hash of has left the windows.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = gram_hashes(data)
    leaders = smallest_in_windows(hashes, length - GRAM + 1)[:len(data) - length + 1]
    goes_on = np.append((hashes[:len(leaders)] == leaders)[:-1] & (leaders[1:] == leaders[:-1]), False)
    new = np.append(True, leaders[1:] != leaders[:-1])
    outside = np.zeros(len(leaders) + 1, np.int32)  # windows that would run into the next text
    np.add.at(outside, np.clip(ends - length + 1, np.append(0, ends[:-1]), len(leaders)), 1)
    np.add.at(outside, np.minimum(ends, len(leaders)), -1)
    valid = np.cumsum(outside[:-1]) == 0
    new[ends[ends < len(new)]] = True
    new[1:] |= valid[1:] != valid[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(leaders)))
    starts, sizes = starts[valid[starts]], sizes[valid[starts]]
    parts = (sizes + LONGEST - 1) // LONGEST  # runs of one leader over and over are cut
    own = np.repeat(np.arange(len(starts)), parts)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = starts[own] + nth * LONGEST
    sizes = np.minimum(sizes[own] - nth * LONGEST, LONGEST)
    so_far = np.append(0, np.cumsum(goes_on))
    return starts, sizes, leaders[starts], so_far[starts + sizes] > so_far[starts]


def _segment_rows(length: int):
    """Rows of segments for batches of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=HASHED_BYTES):
            texts = pc.fill_null(part.column("text").cast(pa.binary()), b"")
            text = b"".join(texts.to_pylist())
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            starts, windows, leaders, inner = segments(np.frombuffer(text, np.uint8), ends, length)
            stops = (starts + windows + length - 1).tolist()
            digest = xxhash.xxh3_64_intdigest
            digests = np.array([digest(text[a:b]) for a, b in zip(starts.tolist(), stops)], np.uint64)
            row = np.searchsorted(ends, starts, "right")
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(row)),
                "text_key": part.column("text_key").take(pa.array(row)),
                "start": pa.array(starts - (ends - sizes)[row], pa.int32()), "windows": pa.array(windows, pa.int32()),
                "leader": leaders.view(np.int64), "digest": digests.view(np.int64), "inner": pa.array(inner)})
    return run


def _packed(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The documents with compressed texts, which halves what a shuffle moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for part in text_slices(batches):
            data = [compress(t or b"") for t in part.column("text").cast(pa.binary()).to_pylist()]
            others = {n: part.column(n) for n in part.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(others | {"packed": pa.array(data, pa.binary())})

    rows = docs.select(*keep, "doc_id", "text", text_key().alias("text_key"))
    types = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes if n != "text")
    return map_batches(rows, run, f"{types}, packed binary")


def _of_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found`` (one row per document) to its documents, rows without an id included."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    return docs.join(found, docs.doc_id.eqNullSafe(found.found_id) & (docs.text_key == found.found_key),
                     how).drop("found_id", "found_key")


def _repeats_in_shards(length: int):
    """For sorted segments: the runs of windows that occur elsewhere in their shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = text_slices(batches, "bytes", SHARD_BYTES // 4)
        for shard in whole_groups(small, ("leader",), SHARD_BYTES, lambda batch: batch.nbytes):
            texts = shard.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            starts = np.cumsum([0, *map(len, texts)])
            windows = np.diff(starts) - length + 1
            order = suffix_array(data, length)
            shared = common_prefixes(data, order, starts[:-1], length + 2 * LONGEST)[order] >= length
            group = np.cumsum(~shared)
            place = np.searchsorted(starts, order, "right") - 1
            whole = order - starts[place] < windows[place]  # starts of windows that end in their segment
            often = np.bincount(group[whole], minlength=len(order) + 1) > 1
            repeated = np.zeros(len(data) + 1, np.int8)
            repeated[order[whole & often[group]]] = 1
            yield _run_rows(shard, starts, repeated)

    def _run_rows(shard: pa.Table, starts: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(repeated)
        row = np.searchsorted(starts, at, "right") - 1
        new = np.append(True, (np.diff(at) > 1) | (np.diff(row) > 0)) if len(at) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1 if len(first) else first
        row = row[first]
        columns = {k: shard.column(k).combine_chunks().take(pa.array(row)) for k in ("leader", "digest")}
        return pa.RecordBatch.from_pydict(columns | {
            "from": pa.array(at[first] - starts[row], pa.int32()), "to": pa.array(at[last] + 1 - starts[row], pa.int32())})
    return run


def _segment_bytes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of ``wanted`` segments, cut from their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for packed, cuts in zip(batch.column("packed"), batch.column("cuts")):
                text, cuts = expand(packed.as_py()), cuts.as_py()
                yield pa.RecordBatch.from_pydict({
                    "leader": pa.array([c["leader"] for c in cuts], pa.int64()),
                    "digest": pa.array([c["digest"] for c in cuts], pa.int64()),
                    "bytes": pa.array([text[c["start"]:c["start"] + c["windows"] + length - 1] for c in cuts],
                                      pa.binary())})

    cuts = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "windows", "leader", "digest")).alias("cuts"))
    rows = _of_documents(_packed(docs), cuts, "inner").dropDuplicates(["doc_id", "text_key"])
    return map_batches(rows.select("packed", "cuts"), run, "leader long, digest long, bytes binary")


def _repeats_by_window(crowded: DataFrame, length: int) -> DataFrame:
    """For segments of crowded leaders: the windows that occur in more than one place, by counting their digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "bytes"):
            for leader, digest, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                windows = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(len(text) - length + 1)]
                yield pa.RecordBatch.from_pydict({
                    "leader": pa.array([leader] * len(windows), pa.int64()),
                    "digest": pa.array([digest] * len(windows), pa.int64()),
                    "from": pa.array(range(len(windows)), pa.int32()), "window": pa.array(windows, pa.binary())})

    windows = map_batches(crowded, run, "leader long, digest long, `from` int, window binary")
    often = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(often, "window").select("leader", "digest", "from", (F.col("from") + 1).alias("to"))


def repeated_spans(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """The byte ranges of every document that strings occurring more than once cover.

    Returns ``doc_id``, ``text_key`` and ``spans`` (pairs of start and end,
    unordered, overlapping), only for documents with any.
    """
    parts = map_batches(keyed(docs), _segment_rows(length),
                        f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, start int, windows int, "
                        "leader long, digest long, inner boolean")
    parts = stored(parts, "segments")
    place = F.struct("doc_id", "text_key", "start", "windows")
    kinds = parts.groupBy("leader", "digest").agg(F.count("*").alias("places"), F.min(place).alias("place"),
                                                   F.max("inner").alias("inner"))
    leaders = kinds.groupBy("leader").agg(F.count("*").alias("versions"), F.sum("places").alias("all_places"),
                                          F.max("inner").alias("any_inner"),
                                          F.sum(F.col("place.windows") + (length - 1)).alias("size"))
    leaders = leaders.where("all_places > 1 or any_inner").select("leader", "versions", "size")
    kinds = stored(kinds.join(leaders, "leader"), "repeated_segments")

    # Equal segments repeat as a whole; of different ones with one leader, windows are compared.
    whole = kinds.where("places > 1").select("leader", "digest", F.lit(0).alias("from"),
                                             F.col("place.windows").alias("to"))
    mixed = kinds.where("versions > 1 or (inner and places = 1)").select("leader", "digest", "place.*", "size")
    crowded = _segment_bytes(docs, mixed.where(F.col("size") > crowd), length)
    mixed = _segment_bytes(docs, mixed.where(F.col("size") <= crowd), length)
    shards = mixed.repartition("leader").sortWithinPartitions("leader")
    found = map_batches(shards, _repeats_in_shards(length), "leader long, digest long, `from` int, `to` int")
    if kinds.where(F.col("size") > crowd).limit(1).count():
        found = found.union(_repeats_by_window(crowded, length))
    found = stored(whole.union(found), "repeated_windows")

    start = F.col("start") + F.col("from")
    end = F.col("start") + F.col("to") + (length - 1)
    return (parts.join(found, ["leader", "digest"]).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct(start.alias("a"), end.alias("b"))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 200, keep: tuple[str, ...] = (), crowd: int = CROWD) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes (64 or more) that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are
    judged on the input, so every copy of a passage goes.  Returns the columns
    of ``keep``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept`` (the remaining bytes, which may end in part of a
    character).

    Null and shorter texts are kept whole (null as empty).  Repeated rows are
    copies of one another and lose all their long strings.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, spans in zip(batch.column("packed"), batch.column("spans")):
                text, kept, at, runs = expand(packed.as_py()), [], 0, 0
                for a, b in sorted((s["a"], s["b"]) for s in spans.as_py() or ()):
                    runs += a > at or not runs
                    if a > at:
                        kept.append(text[at:a])
                    at = max(at, b)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), runs, kept))
            sizes, removed, runs, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in (*keep, "doc_id")} | {
                "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    rows = _of_documents(_packed(docs, keep), repeated_spans(docs, length, crowd), "left")
    types = ", ".join(f"`{n}` {dict(docs.dtypes)[n]}" for n in (*keep, "doc_id"))
    return map_batches(rows, run, f"{types}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return (remove_repeats(table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without their repeated passages; characters cut in half go too.

    Documents of repeated passages alone, with nothing but white space
    between, go as a whole.
    """
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.regexp_replace(whole, "\uFFFD", ""))
    rows = remove_repeats(with_others(docs), keep=("others",)).withColumn("text", text)
    rows = rows.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return as_before(rows, docs.columns, n_chars="cast(length(text) as long)")
