"""Compression of vectors to short codes: each part of a vector becomes the number of a codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.components import stored
from sitelab.llm.texts import map_batches, table

#: Vectors whose distances to all entries are held at once.
BLOCK = 4096
#: Labels that hold more than this share of all vectors are joined apart; there are at most ``1 / SHARE`` of them.
SHARE = 0.001

Codebooks = np.ndarray
"""Entries by part, number and place within the part, as integers."""


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Every usable vector as integers ``floor(scale * x)``: ``vec_id``, ``label`` and ``vector`` (packed 64-bit integers).

    Vectors that are null, or hold null or non-finite components, are left
    out, and so are those with components so large that squared distances
    would not fit 64 bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            kept, packed = [], []
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            numbers = pc.list_flatten(lists).cast(pa.float64())
            values = np.floor(pc.fill_null(numbers, np.nan).to_numpy(zero_copy_only=False) * scale)
            ends = np.cumsum(sizes)
            for row in np.flatnonzero(sizes):
                own = values[ends[row] - sizes[row]:ends[row]]
                if (np.abs(own) <= isqrt((2**63 - 1) // len(own)) // 2).all():  # never true of NaN
                    kept.append(row)
                    packed.append(own.astype("<i8").tobytes())
            place = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0).take(place), "label": batch.column(1).take(place),
                                              "vector": pa.array(packed, pa.binary())})

    rows = vectors.select("vec_id", "label", column)
    types = dict(rows.dtypes)
    return map_batches(rows, run, f"vec_id {types['vec_id']}, label {types['label']}, vector binary")


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``parts`` to every one of ``entries``."""
    apart = parts[:, None, :] - entries[None]
    return np.einsum("nke,nke->nk", apart, apart)


def nearest(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
            errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``parts`` and its squared distance, the lower number among equals.

    ``codes`` and ``errors`` are those of the last round.  Rows whose entry has
    not moved since compare that known distance with the moved entries alone:
    they beat the other ones before, and still do.  All other rows compare
    every entry.
    """
    codes, errors = codes.copy(), errors.copy()
    active = np.flatnonzero(moved)
    still = ~moved[codes]
    if len(active) and still.any():
        rows = np.flatnonzero(still)
        apart = distances(parts[rows], entries[active])
        best = apart.argmin(1)
        least, number = apart[np.arange(len(rows)), best], active[best]
        wins = (least < errors[rows]) | ((least == errors[rows]) & (number < codes[rows]))
        codes[rows[wins]], errors[rows[wins]] = number[wins], least[wins]
    rows = np.flatnonzero(~still)
    if len(rows):
        apart = distances(parts[rows], entries)
        codes[rows] = apart.argmin(1)
        errors[rows] = apart[np.arange(len(rows)), codes[rows]]
    return codes, errors


def assign(vectors: DataFrame, books: Codebooks, moved: np.ndarray) -> DataFrame:
    """One round: every vector with its new ``codes`` and ``errors``, and each task's sums for the next codebooks.

    A row of sums has no vector; its ``sums`` hold, for every entry, the sum of
    the parts that it won and their number.
    """
    count, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, width + 1), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                rows, known = batch.num_rows, batch.column(3)
                data = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<i8").reshape(rows, count, width)
                if known.null_count:
                    codes, errors = np.zeros((rows, count), np.int64), np.zeros((rows, count), np.int64)
                else:
                    codes = np.frombuffer(b"".join(known.to_pylist()), "<u2").reshape(rows, count).astype(np.int64)
                    errors = np.frombuffer(b"".join(batch.column(4).to_pylist()), "<i8").reshape(rows, count)
                found = [nearest(data[:, p], books[p], moved[p], codes[:, p], errors[:, p]) for p in range(count)]
                for p, (own, _) in enumerate(found):
                    np.add.at(sums[p, :, :width], own, data[:, p])
                    sums[p, :, width] += np.bincount(own, minlength=entries)
                codes = np.stack([c for c, _ in found], 1).astype("<u2")
                errors = np.stack([e for _, e in found], 1).astype("<i8")
                yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("vec_id", "label", "vector")} | {
                    "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "errors": pa.array([e.tobytes() for e in errors], pa.binary()),
                    "sums": pa.nulls(rows, pa.list_(pa.int64()))})
        yield pa.RecordBatch.from_pydict({
            "vec_id": pa.nulls(1, types[0]), "label": pa.nulls(1, types[1]), **{
                n: pa.nulls(1, pa.binary()) for n in ("vector", "codes", "errors")},
            "sums": pa.array([sums.ravel()], pa.list_(pa.int64()))})

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(vectors.schema[n].dataType) for n in ("vec_id", "label")]
    names = dict(vectors.dtypes)
    return map_batches(vectors.select("vec_id", "label", "vector", "codes", "errors"), run,
                       f"vec_id {names['vec_id']}, label {names['label']}, vector binary, codes binary, errors binary, "
                       "sums array<long>")


def moved_entries(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts that they won; the others stay."""
    totals = (assigned.where("sums is not null").select(F.posexplode("sums")).groupBy("pos")
              .agg(F.sum("col").alias("total")).collect())  # one number per component of the codebooks
    count, entries, width = books.shape
    sums = np.zeros(count * entries * (width + 1), np.int64)
    for row in totals:
        sums[row["pos"]] = row["total"]
    sums = sums.reshape(count, entries, width + 1)
    number = sums[:, :, width:]
    return np.where(number > 0, sums[:, :, :width] // np.maximum(number, 1), books)


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and give each vector its code.

    Components become integers ``floor(scale * x)``, and vectors are cut into
    ``parts`` equal parts with a codebook each.  The codebooks start as the
    vectors with the ``entries`` smallest ids and are refined ``rounds`` times.
    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits per part)
    and ``error`` (the squared distances summed over the parts), and the final
    codebooks.  All arithmetic is exact, so every run gives the same result.

    Every round reads the vectors with their last codes and distances and
    writes them with the new ones, so a lost executor costs one round's tasks.

    Vectors that are null, hold null or non-finite components, or are too
    large for exact distances in 64 bits get no row.  Repeated vectors each
    count; fewer vectors than ``entries`` make shorter codebooks; no vector at
    all gives an empty result.  All vectors must have one length, a multiple
    of ``parts``.  Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256, which two hexadecimal digits can name")
    rows = stored(whole_vectors(vectors, column, scale), "vectors")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        empty = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    size = len(first[0]["vector"]) // 8
    if size % parts or rows.where(F.octet_length("vector") != 8 * size).limit(1).count():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    books = np.array([np.frombuffer(r["vector"], "<i8") for r in first]).reshape(len(first), parts, -1).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    rows = rows.select("*", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("binary").alias("errors"))
    for last in [False] * rounds + [True]:
        assigned = stored(assign(rows, books, moved), "assigned_vectors")
        rows = assigned.where("sums is null").drop("sums")
        if not last:
            new = moved_entries(assigned, books)
            moved, books = (new != books).any(2), new
    return coded(rows), books


def coded(rows: DataFrame) -> DataFrame:
    """Codes in hexadecimal digits and summed errors of assigned vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c, "<u2").astype(np.uint8).tobytes().hex() for c in batch.column(2).to_pylist()]
            errors = [int(np.frombuffer(e, "<i8").sum()) for e in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "label": batch.column(1),
                                              "code": pa.array(codes, pa.string()), "error": pa.array(errors, pa.int64())})

    names = dict(rows.dtypes)
    return map_batches(rows.select("vec_id", "label", "codes", "errors"), run,
                       f"vec_id {names['vec_id']}, label {names['label']}, code string, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; those without one count as one label.

    Frequent labels, of which there can be few, are joined where their vectors
    lie; the vectors of all others are dealt by label.
    """
    codes = stored(codes, "vector_codes")
    totals = stored(codes.groupBy("label").agg(F.count("*").alias("vectors"), F.sum("error").alias("label_error")),
                    "label_errors").withColumnRenamed("label", "own")
    often = F.col("vectors") > SHARE * codes.count()
    same = F.col("label").eqNullSafe(F.col("own"))
    frequent = F.broadcast(totals.where(often))  # at most 1 / SHARE rows
    near = codes.join(frequent, same)
    rest = codes.join(frequent, same, "left_anti").join(totals.where(~often), same)
    return near.union(rest).drop("own", "vectors")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error",
                                           F.lit(digest).alias("codebooks_sha256"))
