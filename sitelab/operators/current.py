"""Current results: one row per test and analyte, the latest delivery winning.

Labs deliver a result again in a later load when qualifiers change, and some
loads repeat rows exactly.  The current row of a key (site, test, normalised
CAS number) is the one with the latest ``load_date``; ties go to the highest
``ebatch``; rows still tied are exact repeats and collapse.

Plan: rows are hash partitioned on (site, test) and a ``row_number`` window
over the full key keeps the newest row.  Partitioning on (site, test) already
clusters the full key, so the window adds no exchange, and the reports that
join current results to their tests on (site, test) reuse the same
partitioning instead of shuffling the largest table a second time.  A test
has a few dozen analytes, so no partition holds a hot group even when one
site or analyte holds a third of all rows.

The window orders only by ``load_date`` and ``ebatch``: rows still tied are
exact repeats, so any of them is the answer.  Keeping other columns out of
the ordering lets Spark prune every column a report does not use through the
window, so a report reading three qualifier columns does not read the long
comments and texts of the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelab.operators.lookups import MAX_BROADCAST_ROWS

RESULT_KEY = ("facility_id", "test_id", "cas_rn")
# Rows that one task sorts: a few hundred MB.
ROWS_PER_TASK = 2_000_000


def recency(key: tuple[str, ...] = RESULT_KEY, order: tuple[str, ...] = ("load_date", "ebatch"),
            tie_breakers: tuple[str, ...] = ()) -> Column:
    """The number of a row among those of its key, 1 for the newest by ``order`` (descending)."""
    return F.row_number().over(Window.partitionBy(*key).orderBy(
        *[F.col(c).desc_nulls_last() for c in order], *[F.col(c).asc_nulls_first() for c in tie_breakers]))


def latest_per_key(df: DataFrame, key: tuple[str, ...] = RESULT_KEY,
                   order: tuple[str, ...] = ("load_date", "ebatch"),
                   tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Keep the newest row per key, newest by ``order`` (descending).

    ``tie_breakers`` (ascending) decide between rows that tie on ``order``;
    none are needed when such rows are exact repeats.
    """
    if key[:2] == ("facility_id", "test_id"):
        df = df.repartition("facility_id", "test_id")
    return _newest(df, key, order, tie_breakers)


def _newest(df: DataFrame, key: tuple[str, ...], order: tuple[str, ...] = ("load_date", "ebatch"),
            tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    return df.withColumn("_rn", recency(key, order, tie_breakers)).where(F.col("_rn") == 1).drop("_rn")


def current_results(results: DataFrame) -> DataFrame:
    """Current rows of a normalised ``lab_result`` table (see module doc)."""
    return latest_per_key(results)


def current_results_of(results: DataFrame, tests: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The current results of ``tests`` (``facility_id``, ``test_id``) alone.

    The test is part of a result's key, so the results of other tests go
    before the latest load is picked.  Up to ``max_rows`` tests are broadcast,
    and only their results are shuffled; more tests meet the results in the
    partitioning that the pick needs anyway.
    """
    keys = tests.select("facility_id", "test_id")
    if keys.limit(max_rows + 1).count() <= max_rows:
        return latest_per_key(results.join(F.broadcast(keys), ["facility_id", "test_id"], "left_semi"))
    dealt = results.repartition("facility_id", "test_id")
    return _newest(dealt.join(keys, ["facility_id", "test_id"], "left_semi"), RESULT_KEY)


def dealt_by_size(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` partitioned by ``key`` into parts of about ``ROWS_PER_TASK`` rows, so sorts take the same memory at any size.

    The rows are counted first, which for a stored table reads no column.
    """
    parts = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *key)


def result_versions(results: DataFrame) -> DataFrame:
    """Every delivered version of a result with the version that replaced it.

    A load holds one version of a result, however often it repeats the row, so
    key, load and the validator's qualifiers are all that is read.  Versions of
    a key are ordered by ``load_date`` then ``ebatch``; ``lead`` pairs each with
    the next one.  Repeats of a version stand together, and only the last of
    them is followed by another version, so one sort finds versions and pairs.
    """
    version = ("load_date", "ebatch", "validator_qualifiers")
    rows = dealt_by_size(results.select(*RESULT_KEY, *version), "facility_id", "test_id")
    following = F.lead(F.struct(*version)).over(Window.partitionBy(*RESULT_KEY).orderBy(*version))
    return (
        rows.withColumn("_next", following)
        .where(~F.col("_next").eqNullSafe(F.struct(*version)))
        .select(*RESULT_KEY, *version, F.col("_next.ebatch").alias("new_ebatch"),
                F.col("_next.load_date").alias("new_load_date"),
                F.col("_next.validator_qualifiers").alias("new_validator"),
                F.when(F.col("_next").isNotNull(), True).alias("_has_next"))
    )
