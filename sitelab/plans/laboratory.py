"""Laboratory reports: delivery summary, method lists, qualifier labels and
radiochemistry duplicate validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import code_set
from sitelab.functions.dates import us_date, year_range
from sitelab.functions.labels import reporting_qualifier
from sitelab.functions.numbers import group_thousands, round_to_figures, significant_figures
from sitelab.operators.current import current_results, current_results_of
from sitelab.operators.lookups import reference_lookup, small_lookup
from sitelab.operators.pairing import family_code, pair_primary_duplicate, uncertainty_columns
from sitelab.operators.results import (
    GENERIC_FACTORS,
    LIMIT_COLUMNS,
    precision_columns,
    substituted_value,
    unit_factor,
    value_text,
)
from sitelab.operators.scopes import compound_group_table, match_analyte_scope, restrict_samples, task_list_or_all
from sitelab.sources.tables import SiteData

# Sample types that take part in radiochemistry duplicate validation.
RAD_SAMPLE_TYPES = ["N", "FD", "LCS", "LCSD", "MS", "SD", "LR", "BS", "BD", "LB"]


def sdg_summary(data: SiteData, facility_id: int, task_codes=None) -> DataFrame:
    """Field samples per delivery day, SDG and matrix, with the first sample date.

    A sample is paired with each distinct SDG of its tests (untested samples
    keep one NULL SDG), so tests do not inflate counts, and with its load.
    """
    samples = task_list_or_all(data.table("field_sample", facility_id), facility_id, task_codes).select(
        "facility_id", "sample_id", "matrix_code", "sample_date", "ebatch")
    sdgs = data.table("lab_test", facility_id).select("facility_id", "sample_id", "lab_sdg").distinct()
    loads = data.table("edd_load").select("ebatch", "edd_date")
    joined = samples.join(sdgs, ["facility_id", "sample_id"], "left").join(loads, "ebatch", "left")
    return (
        joined.groupBy(
            F.coalesce(us_date("edd_date"), F.lit("--")).alias("edd_load_date"),
            F.coalesce(F.col("lab_sdg"), F.lit("no data")).alias("lab_sdg"),
            F.col("matrix_code").alias("matrix"),
        )
        .agg(F.min("sample_date").alias("_first"), F.count(F.lit(1)).alias("sample_count"))
        .select(us_date("_first").alias("sample_date"), "edd_load_date", "lab_sdg", "sample_count", "matrix")
    )


def _scoped_sample_tests(data: SiteData, facility_id: int, task_codes, sdgs, sample_types) -> DataFrame:
    samples = restrict_samples(data.table("field_sample", facility_id), task_codes, sample_types)
    sdg_list = code_set(sdgs)
    tests = data.table("lab_test", facility_id)
    tests = tests.where(F.col("lab_sdg").isNotNull() if sdg_list is None else F.col("lab_sdg").isin(sdg_list))
    return samples.join(tests.drop("ebatch"), ["facility_id", "sample_id"])


def methods_summary(data: SiteData, facility_id: int, task_codes=None, sdgs=None, sample_types=None) -> DataFrame:
    """Distinct samples and lab sample ids in scope, each with all its test methods.

    The method list covers every test of the sample, whatever its SDG:
    distinct methods, sorted, joined by ``', '``.
    """
    scoped = _scoped_sample_tests(data, facility_id, task_codes, sdgs, sample_types)
    methods = data.table("lab_test", facility_id).groupBy("facility_id", "sample_id").agg(
        F.array_join(F.array_sort(F.collect_set("analytic_method")), ", ").alias("methods"))
    return scoped.join(methods, ["facility_id", "sample_id"]).select(
        F.col("sys_sample_code").alias("sample_id"),
        F.col("sample_type_code").alias("sample_type"),
        "lab_sample_id",
        us_date("sample_date").alias("sample_collection_date"),
        F.col("matrix_code").alias("matrix"),
        "methods",
    ).distinct()


def qualifier_summary(data: SiteData, facility_id: int, compound_groups: Mapping[str, Iterable[str]],
                      limit_type: str | None = "RL", task_codes=None, sdgs=None, sample_types=None) -> DataFrame:
    """Lab-reported and validated labels of target results, by compound group.

    The value is the chosen limit (RL or MDL) for a non-detect, the result
    text (else that limit) for a detect, with thousands separators.  Any other
    limit type, NULL included, names no limit: non-detects then have NULL
    labels and detects keep their text.  A NULL detect flag gives NULL labels.
    A method in two compound groups gives two rows.
    """
    code = (limit_type or "").strip().upper()
    scoped = _scoped_sample_tests(data, facility_id, task_codes, sdgs, sample_types).select(
        "facility_id", "test_id", "sys_sample_code", "lab_sample_id", "sample_date", "matrix_code",
        "analytic_method", "fraction")
    results = current_results_of(data.table("lab_result", facility_id), scoped).where(F.col("result_type_code") == "TRG")
    analytes = reference_lookup(data, "analyte_ref", data.table("analyte_ref").select("cas_rn", "chemical_name"))
    pairs = sum(len(list(g)) for g in compound_groups.values())
    groups = small_lookup(compound_group_table(data.spark, compound_groups), bound=pairs)
    joined = results.join(scoped, ["facility_id", "test_id"]).join(analytes, "cas_rn").join(groups, "analytic_method")

    limit = F.col(LIMIT_COLUMNS[code]) if code in ("RL", "MDL") else F.lit(None).cast("string")
    flag = F.col("detect_flag")
    value = F.when(flag == "N", limit).when(flag == "Y", F.coalesce(F.col("result_text"), limit))
    value = group_thousands(value)
    lab_letter = (F.when(F.contains(F.col("lab_qualifiers"), F.lit("J")), F.lit("J"))
                  .when(flag == "N", F.lit("U")).otherwise(F.lit("")))
    nv = F.when(F.col("validated_yn") == "N", F.lit("[nv]")).otherwise(F.lit(""))
    return joined.select(
        F.col("sys_sample_code").alias("sample_id"),
        "lab_sample_id",
        us_date("sample_date").alias("sample_collection_date"),
        F.col("matrix_code").alias("matrix"),
        "compound_group", "analytic_method", "fraction", "chemical_name",
        F.concat(value, F.lit(" "), lab_letter).alias("lab_result"),
        F.concat(value, F.lit(" "), F.coalesce(F.col("interpreted_qualifiers"), F.lit("")), nv)
        .alias("validated_result"),
        "approval_a", "result_unit",
    )


def rad_results(data: SiteData, facility_id: int | None, analyte_groups=None, cas_rns=None,
                year: int | None = None, sample_types: list[str] | None = None,
                require_analysis_batch: bool = True, method_scope: DataFrame | None = None) -> DataFrame:
    """Current radiochemistry results joined to their tests and samples.

    ``method_scope`` (``analytic_method, cas_rn, fraction`` rows) further keeps
    only results whose method, analyte and fraction it lists, a fraction
    other than ``D`` counting as total (``match_analyte_scope``).
    """
    samples = data.table("field_sample", facility_id)
    if year is not None:
        samples = samples.where(year_range("sample_date", year))
    if sample_types is not None:
        samples = samples.where(F.col("sample_type_code").isin(sample_types))
    tests = data.table("lab_test", facility_id).select(
        "facility_id", "test_id", "sample_id", "analytic_method", "fraction")
    if require_analysis_batch:
        batches = data.table("test_batch_link", facility_id).where(F.col("test_batch_type") == "ANALYSIS")
        tests = tests.join(batches.select("facility_id", "test_id"), ["facility_id", "test_id"], "left_semi")
    analytes = data.table("analyte_ref")
    groups, cas = code_set(analyte_groups), code_set(cas_rns)
    if groups is not None or cas is not None:
        cond = F.lit(False)
        if groups:
            cond = cond | F.col("analyte_group").isin(groups)
        if cas:
            cond = cond | F.col("cas_rn").isin(cas)
        analytes = analytes.where(cond)
    analytes = reference_lookup(data, "analyte_ref", analytes.select("cas_rn", "chemical_name"))
    # The analyte is part of a result's key, so other analytes can go before the latest load is picked.
    delivered = data.table("lab_result", facility_id).join(analytes.select("cas_rn"), "cas_rn", "left_semi")
    scoped_tests = tests.join(samples.drop("ebatch"), ["facility_id", "sample_id"])
    results = current_results_of(delivered, scoped_tests)
    joined = (
        results.join(analytes, "cas_rn")
        .join(scoped_tests, ["facility_id", "test_id"])
    )
    return joined if method_scope is None else match_analyte_scope(joined, method_scope)


def rad_duplicate_validation(data: SiteData, facility_id: int, year: int, analyte_groups=("RAD",), cas_rns=None,
                             limit_type: str | None = "RL", location_codes=None,
                             method_scope: DataFrame | None = None, target_unit: str | None = None,
                             factors: Iterable[tuple] = GENERIC_FACTORS,
                             numerator: str = "primary") -> DataFrame:
    """Radiochemistry primaries paired with lab-duplicate uncertainties, flagged at 1.96.

    Detects report ``result_numeric`` rounded to the significant figures of
    their text; non-detects the chosen limit (RL falls back to the text).
    With a ``target_unit`` every value is converted and then rounded to the
    significant figures of the text it came from; a unit without a factor
    gives NULL.  ``numerator`` is that of ``uncertainty_columns``.
    """
    rows = rad_results(data, facility_id, analyte_groups, cas_rns, year, RAD_SAMPLE_TYPES,
                       method_scope=method_scope)
    locs = code_set(location_codes)
    if locs is not None:
        rows = rows.where(F.col("sys_loc_code").isin(locs))
    rows = precision_columns(rows)
    detect_value = F.when(F.col("figures").isNotNull(), F.col("rounded")).otherwise(F.col("result_numeric"))
    rows = rows.withColumn("_value", F.when(F.col("detect_flag") == "Y", detect_value).otherwise(
        substituted_value(limit_type)))
    if target_unit is not None:
        factor = unit_factor(F.col("result_unit"), F.lit(target_unit), F.col("cas_rn"), factors)
        rows = rows.withColumn("_value", factor * F.when(
            F.col("detect_flag") == "Y", F.col("result_numeric")).otherwise(F.col("_value")))
        figures = significant_figures(value_text(limit_type))
        rows = rows.withColumn("_figures", figures).withColumn("_value", F.when(
            F.col("_figures").isNotNull(), round_to_figures("_value", "_figures")).otherwise(F.col("_value")))
    qual = reporting_qualifier(with_lab_j=False)
    pairs = pair_primary_duplicate(
        rows.withColumn("family", family_code()), ["facility_id", "family", "sample_date", "chemical_name"],
        value="_value", extra={"primary_qual": qual})
    flagged = uncertainty_columns(pairs, numerator=numerator)
    return flagged.select(
        F.col("family").alias("sample_id"), "sample_date", "chemical_name",
        F.col("primary_value").alias("primary_result"), "primary_qual",
        F.concat(F.lit("+/-"), F.col("primary_tpu")).alias("primary_tpu"),
        F.concat(F.lit("+/-"), F.col("dup_tpu")).alias("lab_dup_tpu"),
        F.col("sum_sq").alias("ld_sum_of_sqs"),
        F.col("root").alias("ld_sqrt_of_sum"),
        F.col("stat").alias("ld_stat_error"),
        F.col("flag").alias("ld_qual"),
    )


def pair_primary_duplicate_all(data: SiteData) -> DataFrame:
    """Primary value and TPU with the lab duplicate's TPU for every site.

    Only samples of families that have a lab duplicate of the same time meet
    their results; the others could not give a pair.
    """
    results = current_results(data.table("lab_result"))
    tests = data.table("lab_test").select("facility_id", "test_id", "sample_id")
    samples = data.table("field_sample").select(
        "facility_id", "sample_id", "sample_type_code", "sample_date", family_code().alias("family"))
    moment = ["facility_id", "family", "sample_date"]
    replicates = samples.where(F.col("sample_type_code") == "LR").select(*moment)
    samples = samples.where(F.col("sample_type_code").isin("N", "LR")).join(replicates, moment, "left_semi")
    rows = results.join(tests.join(samples, ["facility_id", "sample_id"]), ["facility_id", "test_id"])
    return pair_primary_duplicate(rows, ["facility_id", "family", "sample_date", "cas_rn"]).select(
        "facility_id", "family", "sample_date", "cas_rn", "primary_value", "primary_tpu", "dup_tpu")


def uncertainty_flag(pairs: DataFrame) -> DataFrame:
    """The statistic and flag of each primary and duplicate pair."""
    return uncertainty_columns(pairs).select(
        "facility_id", "family", "sample_date", "cas_rn", "sum_sq", "root", "stat", "flag")

