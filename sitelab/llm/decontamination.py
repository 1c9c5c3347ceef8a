"""Benchmark passages in training documents, found by winnowed word fingerprints.

All steps are DataFrame operations; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelab.llm.components import stored
from sitelab.llm.texts import keyed, table, text_key
from sitelab.operators.lookups import small_lookup

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text column: ASCII letters in lower case, digits and all signs beyond ASCII."""
    column = F.col(text)
    ascii_only = F.octet_length(column) == F.length(column)
    lowered = F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, UPPER, UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def runs_of(items: str, length: int, make) -> Column:
    """``make`` applied to every run of ``length`` neighbours of an array column."""
    count = F.size(items) - length + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(F.slice(items, i, length)))


def joined_words(run: Column) -> Column:
    """The words of a run as one text."""
    return F.array_join(run, " ")


def with_fingerprints(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``fingerprints``: for each window length the smallest hash in every window, repeats left out.

    A window of ``length`` words holds ``length - k + 1`` runs of ``k`` words,
    and the smallest of their hashes stands for it.  Two texts that share a
    window share its fingerprint, wherever it stands.
    """
    parts = []
    for length in lengths:
        k = (length + 1) // 2
        rows = rows.withColumn(f"grams_{length}", runs_of("words", k, lambda g, n=length: F.xxhash64(F.lit(n), g)))
        parts.append(F.array_distinct(runs_of(f"grams_{length}", length - k + 1, F.array_min)))
    empty = F.array().cast("array<bigint>")
    return (rows.withColumn("fingerprints", F.concat(empty, *parts))
            .drop(*(f"grams_{length}" for length in lengths)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """How much of every document repeats passages of ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  A document's word is hit if it lies in any occurrence of a window.
    Documents that share a fingerprint with an item are compared with the
    items' windows word for word, so the result is exact.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit`` and ``items``: the ids, as sorted strings, of the items with
    occurring windows.  Null and empty texts
    have no words, on either side.  Rows equal in id and text count as one
    document; items without an id hit words but are not listed; other columns
    are ignored.
    """
    key = ["doc_id", "text_key"]
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most ``window`` numbers
    known = with_fingerprints(items, lengths).select(F.explode("fingerprints").alias("known")).distinct()

    counted = with_fingerprints(keyed(docs).select(*key, words("text").alias("words")), lengths)
    shared = (counted.select(*key, F.size("words").cast("long").alias("n_words"),
                             F.explode_outer("fingerprints").alias("fingerprint"))
              .join(small_lookup(known), F.col("fingerprint") == F.col("known"), "left")
              .groupBy(*key).agg(F.max("n_words").alias("n_words"), F.count("known").alias("shared")))
    shared = stored(shared, "shared_fingerprints")

    # Extend the shared fingerprints to whole windows in the documents that have any.
    near = shared.where("shared > 0").select(*(F.col(k).alias(f"near_{k}") for k in key))
    texts = keyed(docs)
    texts = texts.join(near, F.col("doc_id").eqNullSafe(F.col("near_doc_id"))
                       & (F.col("text_key") == F.col("near_text_key")), "left_semi").dropDuplicates(key)
    texts = texts.select(*key, words("text").alias("words"))
    hits = None
    for length in lengths:
        own = (items.where(F.col("length") == length)
               .select("item_id", F.explode(runs_of("words", length, joined_words)).alias("item_window")).distinct())
        found = (texts.select(*key, F.posexplode(runs_of("words", length, joined_words)).alias("start", "words_there"))
                 .join(small_lookup(own), F.col("words_there") == F.col("item_window"))
                 .select(*key, "start", (F.col("start") + length).alias("end"), "item_id"))
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return shared.select(*key, "n_words", F.lit(0).cast(T.LongType()).alias("n_hit"),
                             F.array().cast("array<string>").alias("items"))
    return _summed(shared, stored(hits, "benchmark_hits"), key)


def _summed(shared: DataFrame, hits: DataFrame, key: list[str]) -> DataFrame:
    """Per document the words under its hits, each counted once, and the items hit."""
    earlier = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy(*key, "start").agg(F.max("end").alias("end"))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    covered = spans.select(*key, fresh.alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    items = (hits.select(*key, F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy(*key).agg(F.sort_array(F.collect_list("item")).alias("items")))
    out = shared
    for part, value in ((covered, "n_hit"), (items, "items")):
        part = part.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), value)
        out = out.join(part, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                       & (F.col("text_key") == F.col("hit_key")), "left").drop("hit_id", "hit_key")
    return out.select(*key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """Whether at least one word in twenty repeats a benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that do not repeat the benchmark, each judged by its own text whatever its id."""
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    bad = found.where(is_contaminated()).select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    return docs.join(bad, docs.doc_id.eqNullSafe(bad.bad_id) & (text_key() == bad.bad_key), "left_anti")
