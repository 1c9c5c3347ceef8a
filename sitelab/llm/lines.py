"""Removal of lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelab.llm.components import stored
from sitelab.llm.texts import table, text_key

#: White space that does not tell lines apart at their ends.
BLANKS = " \t\n\x0b\f\r"
#: Hashes that hold more than this share of all lines are counted apart; there are at most ``1 / SHARE`` of them.
SHARE = 0.001
#: Lines per word of a bitmap.
WORD = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, and with A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    # Lower-casing a text of ASCII signs alone is many times faster than translating signs one by one.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, upper, upper.lower()))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line whose key has at least ``min_chars`` code points: its document, place and a hash of 128 bits."""
    lines = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(split_lines(F.col("text"))))
    lines = lines.select("doc_id", "text_key", F.col("pos").alias("place"), line_key(F.col("col")).alias("key"))
    return lines.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "text_key", "place")


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines to drop: those found in ``min_docs`` documents or more, but for the largest ``doc_id`` holding them.

    The lines are dealt to ranges of their hashes and sorted there by document
    and place, so each line's first occurrence streams by before the others.
    The few hashes that hold a large share of all lines would not fit one
    range; they are found first and summed up where their lines lie.
    """
    line = ["hash", "check"]
    frequent = (lines.freqItems(["hash"], SHARE).select(F.explode("hash_freqItems").alias("hash")))
    frequent = stored(frequent, "frequent_lines")  # at most 1 / SHARE rows
    often = lines.join(F.broadcast(frequent), "hash", "left_semi")
    totals = often.groupBy(*line).agg(F.count_distinct(F.struct("doc_id")).alias("documents"),
                                      F.max("doc_id").alias("keeper")).where(F.col("documents") >= min_docs)
    dropped = often.join(F.broadcast(totals), line).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))

    ranges = lines.join(F.broadcast(frequent), "hash", "left_anti").repartitionByRange(*line)
    group = Window.partitionBy(*line)
    nth = F.dense_rank().over(group.orderBy(F.col("doc_id").desc_nulls_last()))
    streamed = ranges.withColumn("nth", nth).withColumn("documents", F.max("nth").over(group))
    later = streamed.where((F.col("nth") > 1) & (F.col("documents") >= min_docs))
    place = ["doc_id", "text_key", "place"]
    return dropped.select(*place).union(later.select(*place))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of each document stay, as compressed bitmaps: ``doc_id``, ``text_key`` and ``keep``.

    ``keep`` holds the 64-bit words (``word``, ``bits``) in which some line
    goes, in order; lines of all other words stay.  Documents that lose no
    line have no row.
    """
    lines = stored(line_hashes(docs, min_chars), "line_hashes")
    bit = F.expr(f"shiftleft(1L, cast(place % {WORD} as int))")
    words = (repeated_lines(lines, min_docs).distinct()
             .groupBy("doc_id", "text_key", F.expr(f"cast(place div {WORD} as int)").alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except where the largest ``doc_id`` holds them.

    Lines are compared without white space at their ends and without the case
    of A-Z; lines with fewer than ``min_chars`` code points always stay.
    Returns ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and
    ``text``, the lines that stay.

    A null or empty text is one empty line.  Rows that repeat an id count as
    one document, and as the largest one all keep the line; rows without an id
    together count as the smallest document.  An empty table gives an empty
    result; other columns are ignored.  One line is never split, so a task
    needs memory for the longest text.
    """
    words = F.col("keep")

    def spread(word: Column, i: Column) -> Column:
        """A word behind the words left out before it, so that a line finds its bit by its place alone."""
        gap = word["word"] - F.when(i > 0, F.get(words, i - 1)["word"] + 1).otherwise(0)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), gap), F.array(word["bits"]))

    maps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("mapped_id"), F.col("text_key").alias("mapped_key"), F.flatten(F.transform(words, spread)).alias("words"))
    texts = docs.select("doc_id", text_key().alias("text_key"), split_lines(F.col("text")).alias("lines"))
    both = texts.join(maps, F.col("doc_id").eqNullSafe(F.col("mapped_id")) & (F.col("text_key") == F.col("mapped_key")),
                      "left")
    stays = F.expr(f"filter(lines, (x, i) -> coalesce(shiftright(get(words, i div {WORD}), i % {WORD}) & 1, 1) = 1)")
    kept = F.when(F.col("words").isNull(), F.col("lines")).otherwise(stays)
    dropped = F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + WORD - F.bit_count(w))
    return both.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(dropped, F.lit(0)).alias("n_dropped"), F.array_join(kept, "\n").alias("text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that it shares with others."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
