"""Reportable results and the charting, screening and export jobs built on them.

``reportable_results`` is the standard long table: current target results
of scoped samples, with the number to report (limit substituted for
non-detects), that number in a target unit, and the qualifier to print.
Trend charts, waste screening, statistics and exchange exports, discharge
monitoring and action-level screening are projections of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import code_set
from sitelab.functions.dates import in_window, year_range
from sitelab.functions.labels import reporting_qualifier, template_label
from sitelab.functions.numbers import text_to_number
from sitelab.operators.coordinates import attach_coordinates
from sitelab.operators.current import current_results, current_results_of
from sitelab.operators.lookups import reference_lookup, small_lookup
from sitelab.operators.results import GENERIC_FACTORS, LIMIT_COLUMNS, limit_type_code, unit_factor
from sitelab.operators.scopes import depth_filter, fraction_key, in_groups_or_codes
from sitelab.sources.sinks import write_delimited
from sitelab.sources.tables import SiteData

REPORT_RESULT_COLUMNS = [
    "facility_id", "sys_loc_code", "sys_sample_code", "sample_type_code", "sample_date", "matrix_code",
    "task_code", "test_id", "analytic_method", "fraction", "cas_rn", "chemical_name", "analyte_group",
    "detect_flag", "raw_value", "report_value", "report_unit", "reporting_qualifier", "result_error_delta",
]


def report_raw_value(limit_type: str | None = "RL") -> Column:
    """Detect: ``result_numeric``, else its text as a number.  Non-detect: the
    chosen limit as a number, else the text's (RL, MDL); PQL has no fallback."""
    code = limit_type_code(limit_type)
    text_num = text_to_number("result_text")
    limit = text_to_number(LIMIT_COLUMNS[code])
    if code != "PQL":
        limit = F.coalesce(limit, text_num)
    flag = F.col("detect_flag")
    return F.when(flag == "Y", F.coalesce(F.col("result_numeric"), text_num)).when(flag == "N", limit)


def _in(col: str, codes) -> Column | None:
    codes = code_set(codes)
    if codes is None:
        return None
    return F.col(col).isin(codes) if codes else F.lit(False)


def scoped_samples(data: SiteData, facility_id: int | None, *, sample_types=None, matrix_codes=None,
                   task_codes=None, start=None, end=None, min_depth=None, max_depth=None, subfacility_codes=None,
                   location_groups=None, location_codes=None, loc_types=None) -> DataFrame:
    """The samples a report covers.

    Every list is a set of codes; ``None`` leaves that column unrestricted
    (NULL values included).  Samples without a location stay unless a
    location restriction is given: an area, a type, or the union of location
    groups and single locations.  ``start`` alone keeps samples from that
    day on, ``end`` alone those through midnight after it, and both form an
    inclusive window.
    """
    samples = data.table("field_sample", facility_id)
    for col, codes in (("sample_type_code", sample_types), ("matrix_code", matrix_codes),
                       ("task_code", task_codes)):
        cond = _in(col, codes)
        if cond is not None:
            samples = samples.where(cond)
    if start is not None and end is not None:
        samples = samples.where(in_window("sample_date", start, end))
    elif start is not None:
        samples = samples.where(F.col("sample_date") >= F.lit(str(start)[:10]).cast("timestamp_ntz"))
    elif end is not None:
        samples = samples.where(in_window("sample_date", "1000-01-01", end))
    samples = depth_filter(samples, min_depth, max_depth)

    conditions = [c for c in (_in("subfacility_code", subfacility_codes), _in("loc_type", loc_types)) if c is not None]
    groups, codes = code_set(location_groups), code_set(location_codes)
    if groups is not None or codes is not None:
        conditions.append(in_groups_or_codes(groups, codes))
    if not conditions:
        return samples
    locations = data.table("sampling_location", facility_id)
    for condition in conditions:
        locations = locations.where(condition)
    return samples.join(locations.select("facility_id", "sys_loc_code"), ["facility_id", "sys_loc_code"], "left_semi")


def reportable_results(data: SiteData, facility_id: int | None, limit_type: str | None = "RL",
                       target_unit: str | Column | None = None, *, analyte_groups=None, cas_rns=None, chemical_names=None,
                       fractions=None, sdgs=None, factors: Iterable[tuple] = GENERIC_FACTORS, **scope) -> DataFrame:
    """Current target (``TRG``) results with report value, unit and qualifier.

    ``scope`` holds the restrictions of ``scoped_samples``.  Among
    ``fractions``, ``T`` stands for everything not dissolved (``D``), NULL
    included.  Every list is a set of codes and ``None`` restricts nothing.
    ``target_unit`` can be a column, such as the analyte's ``default_unit``.
    """
    samples = scoped_samples(data, facility_id, **scope)
    analytes = data.table("analyte_ref")
    a_groups, a_cas = code_set(analyte_groups), code_set(cas_rns)
    names = None if chemical_names is None else sorted({n.strip().lower() for n in chemical_names})
    if a_groups is not None or a_cas is not None or names is not None:
        cond = F.lit(False)
        if a_groups:
            cond = cond | F.col("analyte_group").isin(a_groups)
        if a_cas:
            cond = cond | F.col("cas_rn").isin(a_cas)
        if names:
            cond = cond | F.lower(F.trim(F.col("chemical_name"))).isin(names)
        analytes = analytes.where(cond)
    analytes = reference_lookup(data, "analyte_ref", analytes.select(
        "cas_rn", "chemical_name", "analyte_group", "default_unit", "action_level", "action_level_unit"))

    tests = data.table("lab_test", facility_id)
    wanted, in_sdgs = code_set(fractions), _in("lab_sdg", sdgs)
    if wanted is not None:
        tests = tests.where(F.coalesce(F.col("fraction").isin(wanted), F.lit(False)) | fraction_key().isin(wanted))
    if in_sdgs is not None:
        tests = tests.where(in_sdgs)
    tests = tests.select("facility_id", "test_id", "sample_id", "analytic_method", "fraction", "lab_sdg", "analysis_date")
    # Tests meet their (scoped) samples first; the results then join that on (site, test), the
    # partitioning they already have, so the largest table is not shuffled a second time.
    scoped_tests = tests.join(samples.select(
        "facility_id", "sample_id", "sys_loc_code", "sys_sample_code", "sample_name", "parent_sample_code",
        "sample_type_code", "sample_date", "matrix_code", "task_code"), ["facility_id", "sample_id"])
    # The analyte is part of a result's key, so other analytes can go before the latest load is picked.
    delivered = data.table("lab_result", facility_id).join(analytes.select("cas_rn"), "cas_rn", "left_semi")
    narrow = wanted is not None or in_sdgs is not None or any(value is not None for value in scope.values())
    current = current_results_of(delivered, scoped_tests) if narrow else current_results(delivered)
    results = current.where(F.col("result_type_code") == "TRG")
    joined = results.join(analytes, "cas_rn").join(scoped_tests, ["facility_id", "test_id"])
    raw = report_raw_value(limit_type)
    if target_unit is None:
        value, unit = raw, F.col("result_unit")
    else:
        unit = F.lit(target_unit)  # a column stays as it is
        value = raw * unit_factor(F.col("result_unit"), unit, F.col("cas_rn"), factors)
    return joined.select(
        *[c for c in joined.columns],
        raw.alias("raw_value"), value.alias("report_value"), unit.alias("report_unit"),
        reporting_qualifier(with_lab_j=True).alias("reporting_qualifier"),
    )


def report_results(rows: DataFrame) -> DataFrame:
    """The standard columns of ``reportable_results``."""
    return rows.select(*REPORT_RESULT_COLUMNS)


def with_label(rows: DataFrame, template: str | None = "# Q", show_val: bool = False) -> DataFrame:
    return rows.withColumn("label", template_label(
        template, F.col("report_value"), F.col("reporting_qualifier"), F.col("detect_flag"),
        F.col("validated_yn"), show_val))


def detected_analytes_only(rows: DataFrame, analyte_bound: int | None = None) -> DataFrame:
    """All rows of the analytes detected at least once among ``rows``.

    The detected analytes are a handful of codes, at most the rows of the
    analyte reference table that ``rows`` were joined to (``analyte_bound``),
    so they are broadcast to a semi join: the report rows are never shuffled
    by analyte, whose hot codes (lead) hold a large share of all results.
    """
    detected = rows.where(F.col("detect_flag") == "Y").select("cas_rn").distinct()
    return rows.join(small_lookup(detected, bound=analyte_bound), "cas_rn", "left_semi")


def results_trend(rows: DataFrame, target_unit: str | None, template: str | None = "# Q",
                  detected_only: bool = False, analyte_bound: int | None = None,
                  show_val: bool = False) -> DataFrame:
    """A chart-ready series: location, analyte, date, value, flag, label and action level."""
    if detected_only:
        rows = detected_analytes_only(rows, analyte_bound)
    level = F.when(F.lower(F.trim(F.col("action_level_unit"))) == F.lower(F.trim(F.lit(target_unit))),
                   F.col("action_level")) if target_unit is not None else F.lit(None).cast("double")
    return with_label(rows, template, show_val).select(
        "sys_loc_code", "chemical_name", "sample_date", "report_value", "report_unit", "detect_flag", "label",
        level.alias("action_level"))


def _level_flags(rows: DataFrame, level: Column) -> DataFrame:
    with_level = rows.withColumn("level", level)
    return (
        with_level.withColumn("ratio", F.try_divide(F.col("report_value"), F.when(F.col("level") != 0, F.col("level"))))
        .withColumn("exceeds", F.when((F.col("detect_flag") == "Y") & (F.col("report_value") > F.col("level")),
                                      F.lit("Y")).otherwise(F.lit("N")))
    )


def waste_screening(rows: DataFrame, level_sets: Mapping[str, float], template: str | None = "< # Q",
                    show_val: bool = False, coords: DataFrame | None = None,
                    coord_type: str | None = None) -> DataFrame:
    """Every result against every scaled set of action levels.

    A set's level is the analyte's action level times the set's multiplier,
    when the level's unit is the result's unit (case-blind).  The sets are
    generated per row (``explode``), so the table is read once.  With a
    ``coord_type``, ``x_coord`` and ``y_coord`` of the sample's location are
    added from ``coords``.
    """
    sets = F.array(*[F.struct(F.lit(name).alias("level_set"), F.lit(float(m)).alias("mult"))
                     for name, m in level_sets.items()])
    placed = [] if coord_type is None else ["x_coord", "y_coord"]
    if placed:
        rows = attach_coordinates(rows, coords, coord_type)
    exploded = with_label(rows, template, show_val).withColumn("_set", F.explode(sets))
    same_unit = F.lower(F.trim(F.col("action_level_unit"))) == F.lower(F.trim(F.col("report_unit")))
    level = F.when(same_unit, F.col("action_level") * F.col("_set.mult"))
    flagged = _level_flags(exploded.withColumn("level_set", F.col("_set.level_set")), level)
    return flagged.select("sys_sample_code", "sys_loc_code", "chemical_name", "report_value", "report_unit",
                          "level_set", "level", "ratio", "exceeds", "label", *placed)


def against_action_levels(rows: DataFrame, factors: Iterable[tuple] = GENERIC_FACTORS) -> DataFrame:
    """``rows`` with the analyte's action level in the result's unit (``level``), ``ratio`` and ``exceeds``."""
    factor = unit_factor(F.col("action_level_unit"), F.col("report_unit"), F.col("cas_rn"), factors)
    return _level_flags(rows, F.col("action_level") * factor)


def action_level_exceedance(rows: DataFrame, factors: Iterable[tuple] = GENERIC_FACTORS) -> DataFrame:
    """Each result against its analyte's action level converted to the result's unit."""
    return against_action_levels(rows, factors).select("test_id", "cas_rn", "report_value", "report_unit", "level", "ratio", "exceeds")


# The action level set that makes waste hazardous, and those from which a leachate could reach its limit.
TOTAL_SET, LEACH_SETS = "TTLC", {"test_stlc": "10XSTLC", "test_tclp": "20XTCLP"}


def waste_classification(rows: DataFrame, action_levels: DataFrame, factors: Iterable[tuple] = GENERIC_FACTORS) -> DataFrame:
    """Classify every batch of waste and excavated soil (location and task) for disposal.

    A batch is ``HAZARDOUS`` if a detect exceeds a total-content limit, else a
    ``LEACH TEST`` if one exceeds a content from which the leachate could reach
    its limit, else ``CLEAR``, or ``UNKNOWN`` if no result could be compared.
    The deciding analytes are listed by name.

    The level sets are gathered per analyte, so every result meets one small
    row and is not repeated per set.
    """
    sets = [TOTAL_SET, *LEACH_SETS.values()]
    levels = action_levels.where(F.col("action_level_code").isin(sets)).groupBy("cas_rn").agg(
        F.collect_list(F.struct("action_level_code", F.col("action_level").alias("limit"),
                                F.col("action_level_unit").alias("limit_unit"))).alias("limits"))
    batch = ["facility_id", "sys_loc_code", "task_code"]
    waste = rows.where((F.col("sample_type_code") == "N") & F.col("matrix_code").isin("SL", "SO"))
    waste = waste.join(small_lookup(levels), "cas_rn", "left")

    def comparable(level: Column) -> Column:
        value = F.col("report_value") * unit_factor(F.col("report_unit"), level["limit_unit"], F.col("cas_rn"), factors)
        return F.struct(level["action_level_code"].alias("set"), (value > level["limit"]).alias("over"))

    compared = F.filter(F.transform("limits", comparable), lambda x: x["over"].isNotNull())
    waste = waste.withColumn("compared", compared)

    def exceeding(name: str) -> Column:
        over = F.exists("compared", lambda x: (x["set"] == name) & x["over"]) & (F.col("detect_flag") == "Y")
        return F.array_sort(F.collect_set(F.when(over, F.col("chemical_name"))))  # at most one entry per analyte

    out = waste.groupBy(*batch).agg(
        F.count_distinct("sys_sample_code").alias("samples"), exceeding(TOTAL_SET).alias("over_total"),
        *[exceeding(name).alias(column) for column, name in LEACH_SETS.items()],
        F.max(F.coalesce(F.size("compared") > 0, F.lit(False))).alias("known"))
    leach = F.lit(False)
    for column in LEACH_SETS:
        leach = leach | (F.size(column) > 0)
    return out.withColumn("waste_class", F.when(F.size("over_total") > 0, "HAZARDOUS").when(leach, "LEACH TEST")
                          .when(~F.col("known"), "UNKNOWN").otherwise("CLEAR")).drop("known")


def exceedance_summary(rows: DataFrame, factors: Iterable[tuple] = GENERIC_FACTORS) -> DataFrame:
    """Per site, location and analyte: results, detects, exceedances of the action level, the largest
    ratio to it among detects, and the latest result (by sample date, then test).

    Every aggregate is computed map-side first (counts, maxima, ``max_by``),
    so a busy location's rows are never gathered into one task.  ``status``
    is ``EXCEEDS`` when any detect exceeds, ``BELOW`` when there are detects
    but none exceeds, ``NOT DETECTED`` otherwise.
    """
    flagged = against_action_levels(rows, factors)
    detect = F.col("detect_flag") == "Y"
    latest = F.struct("sample_date", "test_id")
    out = flagged.groupBy("facility_id", "sys_loc_code", "cas_rn").agg(
        F.max("chemical_name").alias("chemical_name"),
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(detect, F.lit(1))).alias("detects"),
        F.count(F.when(F.col("exceeds") == "Y", F.lit(1))).alias("exceedances"),
        F.max(F.when(detect, F.col("ratio"))).alias("max_ratio"),
        F.max("sample_date").alias("last_sample_date"),
        F.max_by("report_value", latest).alias("last_value"),
        F.max_by("report_unit", latest).alias("last_unit"),
    )
    status = (F.when(F.col("exceedances") > 0, F.lit("EXCEEDS")).when(F.col("detects") > 0, F.lit("BELOW"))
              .otherwise(F.lit("NOT DETECTED")))
    return out.withColumn("status", status)


def column_stem(name: str) -> str:
    """A column name from an analyte name: lower case, non-letters as ``_``."""
    return re.sub(r"[^a-z]", "_", name.strip().lower())


def column_stems(names: list[str]) -> list[str]:
    """A column name per analyte; names that differ only in digits or signs get ``_2``, ``_3``, ... from the second on."""
    stems: list[str] = []
    for name in names:
        stem, number = column_stem(name), 1
        while (f"{stem}_{number}" if number > 1 else stem) in stems:
            number += 1
        stems.append(f"{stem}_{number}" if number > 1 else stem)
    return stems


def stats_table(rows: DataFrame, chemical_names: list[str]) -> DataFrame:
    """One row per sample: ``<analyte>_value`` and ``<analyte>_detect`` per chosen analyte.

    Several rows of one analyte give the largest detected value, else the
    largest value.  Conditional aggregates over a fixed analyte list play the
    role of a pivot with explicit values, so no extra job discovers columns.
    """
    name = F.lower(F.trim(F.col("chemical_name")))
    aggs = []
    stems = column_stems(chemical_names)
    for chem, stem in zip(chemical_names, stems):
        key = chem.strip().lower()
        is_a = name == key
        is_det = is_a & (F.col("detect_flag") == "Y")
        has_det = F.count(F.when(is_det, F.lit(1))) > 0
        has_any = F.count(F.when(is_a, F.lit(1))) > 0
        aggs.append(F.when(has_det, F.max(F.when(is_det, F.col("report_value"))))
                    .otherwise(F.max(F.when(is_a, F.col("report_value")))).alias(f"{stem}_value"))
        aggs.append(F.when(has_det, F.lit(1)).when(has_any, F.lit(0)).cast("int").alias(f"{stem}_detect"))
    keys = ["facility_id", "sys_sample_code", "sys_loc_code", "sample_date"]
    out = rows.where(name.isin([c.strip().lower() for c in chemical_names])).groupBy(*keys).agg(*aggs)
    return out.select("sys_loc_code", "sys_sample_code", "sample_date",
                      *[f"{stem}_{part}" for stem in stems for part in ("value", "detect")])


def stats_export(rows: DataFrame, chemical_names: list[str], root: str | None = None) -> DataFrame:
    """Write the statistics input table as delimited text and return it."""
    return write_delimited(stats_table(rows, chemical_names), "stats_export", root)


def exchange_results(rows: DataFrame, template: str | None = "# Q", show_val: bool = False) -> DataFrame:
    """Long labelled results for a water-quality data exchange."""
    return with_label(rows, template, show_val).select(
        "sys_loc_code", "sys_sample_code", "sample_date", "analytic_method", "fraction", "chemical_name", "cas_rn",
        "report_value", "report_unit", "detect_flag", "reporting_qualifier", "label")


def exchange_locations(data: SiteData, facility_id: int, coord_type: str, **scope) -> DataFrame:
    """Distinct sampled locations with one coordinate of ``coord_type`` each.

    ``scope`` holds the restrictions of ``scoped_samples``.
    """
    samples = scoped_samples(data, facility_id, **scope)
    locations = data.table("sampling_location", facility_id).join(
        samples.select("facility_id", "sys_loc_code"), ["facility_id", "sys_loc_code"], "left_semi")
    placed = attach_coordinates(locations, data.table("location_coord", facility_id), coord_type,
                                order=("identifier", "coord_type_code", "x_coord", "y_coord"))
    return placed.select("sys_loc_code", "loc_name", "loc_type", "x_coord", "y_coord")


def exchange_weather(data: SiteData, facility_id: int, param_codes, **scope) -> DataFrame:
    """Chosen sample parameters of the samples that ``scope`` (see ``scoped_samples``) covers, repeats kept."""
    samples = scoped_samples(data, facility_id, **scope)
    params = code_set(param_codes)
    readings = data.table("sample_reading", facility_id).where(F.col("param_code").isin(params or []))
    return readings.join(samples.select("facility_id", "sample_id", "sys_sample_code", "sample_date"),
                         ["facility_id", "sample_id"]).select(
        "sys_sample_code", "sample_date", "param_code", "param_value")


def discharge_monitoring(rows: DataFrame, year: int, quarter: int | None, rad: bool,
                         template: str = "# Q") -> DataFrame:
    """Results of one calendar year and quarter, with (``rad``) or without a TPU."""
    tpu = F.col("result_error_delta")
    picked = rows.where(year_range("sample_date", year, quarter)).where(tpu.isNotNull() if rad else tpu.isNull())
    return with_label(picked, template).select(
        "sys_loc_code", "sys_sample_code", "sample_date", "chemical_name", "report_value", "report_unit",
        "detect_flag", "label")


def templated_labels(rows: DataFrame, template: str, show_val: bool) -> DataFrame:
    return with_label(rows, template, show_val).select("test_id", "cas_rn", "label")
