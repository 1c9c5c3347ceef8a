"""Helpers shared by the corpus operators: input columns, batches of bounded size, file paths."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that a task holds at once; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def on_executors(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, so that it need not be installed there."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    if not any(f.endswith(f"/{package.name}-package.zip") for f in context.listFiles):
        archive = f"{tempfile.mkdtemp(prefix='package-')}/{package.name}-package"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand on the executors."""
    on_executors(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows that hold about ``most`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], least: int,
                 measure: Callable[[pa.RecordBatch], int] = len) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows (the last may be shorter) that never part rows of equal ``keys``.

    The batches must be sorted so that equal keys stand together.  Another
    ``measure`` of a batch, such as its bytes, can take the place of its rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(measure, held)) < least:
            continue
        ready = pa.Table.from_batches(held)
        last = [ready.column(k)[-1].as_py() for k in keys]
        same = np.logical_and.reduce([ready.column(k).to_numpy() == v for k, v in zip(keys, last)])
        cut = int(np.argmax(same))  # where the last group, which may go on, begins
        if cut:
            yield ready.slice(0, cut)
        held = ready.slice(cut).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def map_texts(docs: DataFrame, work: Callable[[list[str], pa.RecordBatch], dict], schema: str,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``work`` to slices of ``docs`` (``doc_id``, ``text``, ``extra``) without a shuffle.

    ``work`` gets the slice's texts (null as empty) and the slice itself, and
    returns the new columns by name; ``doc_id`` and ``extra`` are passed on.
    Other columns of ``docs`` are not read.
    """
    names = ("doc_id", *extra)
    kept = docs.select(*dict.fromkeys([*names, "text"]))
    types = dict(kept.dtypes)
    full = ", ".join([*(f"`{n}` {types[n]}" for n in names), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text").cast(pa.string()), "").to_pylist()
            columns = {n: part.column(n) for n in names} | work(texts, part)
            yield pa.RecordBatch.from_pydict(columns)

    return map_batches(kept, run, full)


def with_others(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column ``others`` of all the others, whose names then can't meet working columns."""
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    fields = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(names)]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *fields).alias("others"))


def as_before(rows: DataFrame, columns: list[str], **new: str) -> DataFrame:
    """Undo :func:`with_others`; ``new`` maps some of the former ``columns`` to expressions that replace them."""
    places = {name: f"others.c{i}" for i, name in enumerate(c for c in columns if c not in ("doc_id", "text"))}
    return rows.select(*(F.expr(new.get(c) or places.get(c, c)).alias(c) for c in columns))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and :func:`text_key`, so that rows repeating an id with other text stay apart."""
    return docs.select("doc_id", "text", text_key().alias("text_key"))


def text_key() -> Column:
    """A hash of the text, of 64 bits: many texts may have no id, and none may pass for another."""
    return F.xxhash64("text")
