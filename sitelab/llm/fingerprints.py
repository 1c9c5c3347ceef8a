"""Document fingerprints: Merkle trees whose roots test equality and whose branches locate edits.

All steps are DataFrame operations; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelab.llm.texts import table

#: A section ends with its line; a paragraph inside it ends with its sentence, or after 80 signs without an end.
SECTION_END = r"(?<=\n)"
PARAGRAPH = r"[^.!?\n]{1,80}[.!?\n]*|[.!?\n]+"
#: Buckets of neighbouring documents per shuffle partition.
BUCKETS_PER_PARTITION = 4


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the Merkle fingerprint of column ``text`` (null as empty) as string column ``name``.

    Paragraphs are hashed, a section's hash is that of its paragraphs' hashes,
    and the root is the hash of the sections'.  The fingerprint holds the root
    and, after a colon, the start of every paragraph's hash: commas part
    paragraphs, semicolons sections.
    """
    tree = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END),
                       lambda s: F.transform(F.regexp_extract_all(s, F.lit(PARAGRAPH), F.lit(0)), F.md5))
    root = F.md5(F.array_join(F.transform("tree_", lambda s: F.md5(F.array_join(s, ""))), ""))
    leaves = F.array_join(F.transform("tree_", lambda s: F.array_join(F.transform(s, lambda p: F.left(p, F.lit(8))),
                                                                      ",")), ";")
    return rows.withColumn("tree_", tree).withColumn(name, F.concat(root, F.lit(":"), leaves)).drop("tree_")


def paragraph_hashes(fingerprint: str | Column) -> Column:
    """The paragraph hashes that a fingerprint holds, in order."""
    return F.split(F.substring_index(fingerprint, ":", -1), "[,;]")


def likeness(a: str, b: str) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal roots, else the share of common paragraphs."""
    x, y = F.array_distinct(paragraph_hashes(a)), F.array_distinct(paragraph_hashes(b))
    common = 2 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(
        F.least(common, F.lit(0.9999)))


def edited_sections(a: str, b: str) -> Column:
    """The numbers, from 0, of the sections of fingerprint ``a`` that do not occur in ``b``."""
    own, other = (F.split(F.substring_index(x, ":", -1), ";") for x in (a, b))
    numbered = F.transform(own, lambda s, i: F.when(~F.array_contains(other, s), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def with_next(rows: DataFrame, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the next row in descending order of ``doc_id``; the first row follows the last.

    Rows are dealt to buckets of neighbouring ids by quantiles of ``doc_id``,
    and each bucket also gets the first row of the next one, so the order is
    followed across all rows without bringing them together.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = min(65_536, partitions * BUCKETS_PER_PARTITION)
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / count for i in range(count)], 0.25 / count))) or [0.0]
    bounds = [int(b) for b in bounds]
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    limits = F.lit(bounds).cast("array<bigint>")
    search = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(limits, at + step) <= F.col("doc_id"), at + step).otherwise(at))
    dealt = rows.withColumn("bucket_", search).withColumn("last_", F.lit(0))

    firsts = dealt.groupBy("bucket_").agg(F.max("doc_id").alias("first_id"))  # one row per bucket
    numbers = sorted(r.bucket_ for r in firsts.select("bucket_").collect())
    before = F.create_map(*[F.lit(x) for pair in zip(numbers, numbers[1:] + numbers[:1]) for x in pair]) \
        if numbers else F.create_map(F.lit(0), F.lit(0))
    firsts = F.broadcast(firsts.withColumnRenamed("bucket_", "of_"))
    heads = dealt.join(firsts, (F.col("bucket_") == F.col("of_")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    heads = (heads.withColumn("bucket_", before[F.col("bucket_")]).withColumn("last_", F.lit(1))
             .select(dealt.columns))
    order = Window.partitionBy("bucket_").orderBy("last_", F.desc("doc_id"), *columns)
    return (dealt.union(heads).withColumns({prefix + c: F.lead(c).over(order) for c in columns})
            .where("last_ = 0").drop("bucket_", "last_"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose last third comes from the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited copy and to the next document).  The last ``n_chars // 3`` code
    points give way to the first as many, or all, of the next text in
    descending order of ``doc_id``; the first document follows the last.

    Null texts count as empty.  Rows without an id come after all others;
    repeated rows follow one another; other columns are ignored.
    """
    rows = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    rows = with_next(rows, ["text", "fingerprint"])
    size = F.length("text")
    moved = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("text", size - moved), F.left("next_text", moved))
    rows = rows.withColumn("edited", edited).withColumn("n_chars", size.cast("long"))
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint",
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return compare_with_edits(table(spark, data_dir, "documents"))
