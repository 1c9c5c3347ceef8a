"""Lab deliveries: rows that reports can't use, changes between releases, and summaries kept per load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import norm
from sitelab.functions.numbers import is_plain_number
from sitelab.operators.current import RESULT_KEY
from sitelab.operators.lookups import small_lookup
from sitelab.operators.results import unit_key
from sitelab.session import fresh_path, output_root
from sitelab.sources.tables import SiteData

# Samples that belong to a location: primaries and field duplicates.
LOCATED_TYPES = ("N", "FD")
# What a release may change in a result, compared in this order; codes without regard to case and trailing blanks.
COMPARED = ("result_text", "result_numeric", "result_unit", "detect_flag", "lab_qualifiers", "validator_qualifiers",
            "interpreted_qualifiers", "validated_yn")


def _lacks_value() -> Column:
    """Whether a delivered result has no detect flag, or no number to report under it."""
    def number(col: str) -> Column:
        return F.coalesce(is_plain_number(col), F.lit(False))

    flag = norm("detect_flag")
    detect = F.col("result_numeric").isNotNull() | number("result_text")
    other = number("reporting_detection_limit") | number("result_text")
    return ~F.coalesce(F.when(flag == "Y", detect).when(flag == "N", other), F.lit(False))


def judged_deliveries(data: SiteData) -> DataFrame:
    """Every delivered result row as it came, with ``reasons``: why reports can't use it, else NULL.

    In order: ``NO_LOAD`` (its load is unknown), ``NO_ANALYTE``, ``NO_TEST``,
    ``NO_SAMPLE`` (the test names no sample of the site), ``NO_LOCATION`` (a
    primary or field duplicate without a location of the site) and
    ``NO_VALUE`` (no detect flag, or no number that goes with it).

    Tests meet their samples and locations first, so the result rows are
    shuffled once, to their tests.
    """
    locations = data.table("sampling_location").select("facility_id", "sys_loc_code", F.lit(True).alias("placed"))
    samples = (data.table("field_sample").select("facility_id", "sample_id", "sample_type_code", "sys_loc_code")
               .join(locations.distinct(), ["facility_id", "sys_loc_code"], "left"))
    lost = F.col("sample_type_code").isin(*LOCATED_TYPES) & F.col("placed").isNull()
    samples = samples.groupBy("facility_id", "sample_id").agg(F.max(F.coalesce(lost, F.lit(False))).alias("lost"))
    tests = (data.table("lab_test").select("facility_id", "test_id", "sample_id").distinct()
             .join(samples, ["facility_id", "sample_id"], "left")
             .groupBy(F.col("facility_id").alias("_site"), F.col("test_id").alias("_test"))
             .agg(F.max("lost").alias("_lost")))
    loads = small_lookup(data.table("edd_load").select(F.col("ebatch").alias("_load")).distinct())
    analytes = small_lookup(data.table("analyte_ref").select(F.col("cas_rn").alias("_analyte")).distinct())

    rows = data.raw("lab_result")
    joined = (rows.join(analytes, norm("cas_rn") == F.col("_analyte"), "left")
              .join(loads, F.col("ebatch") == F.col("_load"), "left")
              .join(tests, (F.col("facility_id") == F.col("_site")) & (F.col("test_id") == F.col("_test")), "left"))
    found = F.col("_test").isNotNull()
    reasons = F.concat_ws(
        ",", F.when(F.col("_load").isNull(), "NO_LOAD"), F.when(F.col("_analyte").isNull(), "NO_ANALYTE"),
        F.when(~found, "NO_TEST"), F.when(found & F.col("_lost").isNull(), "NO_SAMPLE"),
        F.when(F.col("_lost"), "NO_LOCATION"), F.when(_lacks_value(), "NO_VALUE"))
    return joined.select(*rows.columns, F.when(reasons != "", reasons).alias("reasons"))


def quarantine_deliveries(data: SiteData, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the delivered results that reports can use and those they can't as two tables, and return both.

    Each row is judged once (``judged_deliveries``) and written once, so the
    two tables together are exactly the delivered rows, repeats included.  The
    quarantined table also has ``reasons``.
    """
    rows = judged_deliveries(data)
    path = fresh_path(root or output_root(data.spark), "judged_results")
    rows.withColumn("quarantined", F.col("reasons").isNotNull()).write.partitionBy("quarantined").parquet(path)
    written = data.spark.read.schema(f"{_ddl(rows)}, quarantined boolean").parquet(path)
    accepted = written.where("not quarantined").drop("quarantined", "reasons")
    return accepted, written.where("quarantined").drop("quarantined")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def write_release(results: DataFrame, name: str, buckets: int | None = None,
                  root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write current results as a release that ``release_differences`` can compare with others.

    Returns the release and its digests.  The release is partitioned into
    ``buckets`` by a hash of the result key, by default as many as the session
    has shuffle partitions; releases to compare need equally many.  A digest
    sums up two hashes of all rows of a bucket, whatever their order.  Rejected
    results (validator's qualifier R) and results other than targets are not
    released.
    """
    spark = results.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    released = results.where((F.col("result_type_code") == "TRG")
                             & (F.coalesce("validator_qualifiers", F.lit("")) != "R")).select(*RESULT_KEY, *COMPARED)
    bucket = F.pmod(F.xxhash64(*RESULT_KEY), F.lit(buckets)).cast("int")
    path = fresh_path(root or output_root(spark), f"releases/{name}")
    released.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/results")
    rows = spark.read.schema(f"{_ddl(released)}, bucket int").parquet(f"{path}/results")
    # A hash skips NULLs, so their places are hashed too.
    gaps = [F.col(c).isNull() for c in COMPARED]
    hashes = [F.xxhash64(F.lit(seed), *RESULT_KEY, *COMPARED, *gaps).cast("decimal(38,0)") for seed in (1, 2)]
    digests = rows.groupBy("bucket").agg(F.count("*").alias("results"), *[
        F.sum(h).alias(f"digest_{i}") for i, h in enumerate(hashes)])
    digests.write.parquet(f"{path}/digests")
    return rows, spark.read.schema(digests.schema).parquet(f"{path}/digests")


def release_differences(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The results that two releases (``write_release``) don't share, and in which columns they differ.

    ``change`` is ``ADDED``, ``REMOVED`` or ``CHANGED``; ``changed_columns``
    lists the differing columns of changed results.  Only buckets whose digests
    differ are read.
    """
    names = ["results", "digest_0", "digest_1"]
    before, after = (side[1].select("bucket", F.struct(*names).alias(alias))
                     for side, alias in ((old, "was"), (new, "is")))
    differing = before.join(after, "bucket", "full").where(~F.col("was").eqNullSafe(F.col("is"))).select("bucket")
    buckets = [r.bucket for r in differing.collect()]  # at most the number of buckets
    was, now = (side[0].where(F.col("bucket").isin(buckets)) for side in (old, new))
    was = was.select(*RESULT_KEY, F.struct(*COMPARED).alias("was"))
    now = now.select(*RESULT_KEY, F.struct(*COMPARED).alias("is"))
    both = was.join(now, list(RESULT_KEY), "full").where(~F.col("was").eqNullSafe(F.col("is")))
    change = F.when(F.col("was").isNull(), "ADDED").when(F.col("is").isNull(), "REMOVED").otherwise("CHANGED")
    columns = F.concat_ws(",", *[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"is.{c}")), c) for c in COMPARED])
    return both.select(*RESULT_KEY, change.alias("change"),
                       F.when(change == "CHANGED", columns).alias("changed_columns"))


SUMMARY_KEY = ("facility_id", "cas_rn", "unit")
# Values per level of a quantile sketch: the rank error stays well below 1%.
SKETCH_SIZE = 1000


def summarise_loads(delivered: DataFrame, path: str) -> None:
    """Add one summary per load, year, site, analyte and unit of detected target values to the table at ``path``.

    A summary holds the number of values, the largest one and a quantile
    sketch.  Exact repeats within a load count once.  Only the ``delivered``
    loads are read, and nothing summarised earlier.
    """
    values = delivered.where((F.col("result_type_code") == "TRG") & (F.col("detect_flag") == "Y")
                             & F.col("result_numeric").isNotNull()).distinct()
    keys = ["ebatch", F.year("load_date").alias("load_year"), "facility_id", "cas_rn",
            unit_key("result_unit").alias("unit")]
    (values.groupBy(*keys)
     .agg(F.count("*").alias("n"), F.max("result_numeric").alias("max_value"),
          F.kll_sketch_agg_double("result_numeric", F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.mode("append").parquet(path))


def stored_quantiles(summaries: DataFrame) -> DataFrame:
    """Percentiles of detected values as of the end of each year, from the summaries of loads alone.

    One row per site, analyte, unit and year in which values arrived, over all
    values loaded until then.  The loads of a year are merged first; each year
    then merges those before it, a few dozen sketches.
    """
    years = summaries.groupBy(*SUMMARY_KEY, "load_year").agg(
        F.sum("n").alias("n"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    asked = years.select(*SUMMARY_KEY, F.col("load_year").alias("as_of_year"))
    so_far = asked.join(years, list(SUMMARY_KEY)).where(F.col("load_year") <= F.col("as_of_year"))
    merged = so_far.groupBy(*SUMMARY_KEY, "as_of_year").agg(
        F.sum("n").alias("n"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    ranks = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    return merged.select(*SUMMARY_KEY, "as_of_year", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()], "max_value")
