"""Standing jobs: each reads one data folder and runs one report or load.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per table (``field_sample.parquet``, ``lab_result.parquet``,
...), and returns a DataFrame.  The parameters are those of the standing
reports for the largest site (14) and the usual analyte groups and dates;
the functions in ``sitelab.plans`` take any parameters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab import session
from sitelab.functions import dates, labels, numbers
from sitelab.functions.codes import norm
from sitelab.operators import coordinates, current, families, lookups, readings, results, scopes
from sitelab.plans import (checks, deliveries, field, laboratory, locations, monitoring, overview, proximity, quality,
                           reporting, statistics)
from sitelab.sources import loaders, sinks
from sitelab.sources.tables import SiteData
from sitelab.streaming import alerts, best_rows
from sitelab.streaming import current_results as current_stream

SITE = 14

# Compound groups of the standard methods (method -> groups).
COMPOUND_GROUPS = {
    "M8260": ["VOLATILE", "ORGANIC"],
    "M8270": ["ORGANIC"],
    "M6010": ["INORGANIC"],
    "M7470": ["INORGANIC"],
}


def sdg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field samples per delivery day, SDG and matrix for every task of site 14."""
    return laboratory.sdg_summary(SiteData(spark, data_dir), SITE, None)


def methods_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of types N, FD and TB at site 14 with their method lists."""
    return laboratory.methods_summary(SiteData(spark, data_dir), SITE, None, None, ["N", "FD", "TB"])


def qualifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and validated labels at the MDL for site 14's N, FD and TB samples."""
    return laboratory.qualifier_summary(SiteData(spark, data_dir), SITE, COMPOUND_GROUPS, "MDL",
                                        None, None, ["N", "FD", "TB"])


def rad_duplicate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiochemistry duplicate validation of site 14 for 2015 at the RL."""
    return laboratory.rad_duplicate_validation(SiteData(spark, data_dir), SITE, 2015, ["RAD"], None, "RL")


def pair_primary_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and lab-duplicate values of every site."""
    return laboratory.pair_primary_duplicate_all(SiteData(spark, data_dir))


def uncertainty_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1.96 flag of every primary and duplicate pair."""
    return laboratory.uncertainty_flag(laboratory.pair_primary_duplicate_all(SiteData(spark, data_dir)))


def coord_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate status of site 14's locations in areas OU-1 and AOC-1."""
    return locations.coord_status(SiteData(spark, data_dir), SITE, ["OU-1", "AOC-1"])


def coord_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with and without coordinates per area of site 14."""
    return locations.coord_coverage(locations.coord_status(SiteData(spark, data_dir), SITE, None))


def duplicate_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared secondary x coordinates among site 14's sampled locations."""
    return locations.duplicate_coords(SiteData(spark, data_dir), SITE)


def duplicate_coords_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared secondary (x, y) positions among site 14's sampled locations."""
    return locations.duplicate_coords_xy(SiteData(spark, data_dir), SITE)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity report of site 14 over all of its areas."""
    return checks.integrity_report(SiteData(spark, data_dir), SITE, None)


def integrity_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity report of every site in one job."""
    return checks.integrity_report_all(SiteData(spark, data_dir))


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per site and check."""
    return checks.integrity_summary(checks.integrity_report_all(SiteData(spark, data_dir)))


def check_pass_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rows of site 42: one per integrity check that found nothing there."""
    data = SiteData(spark, data_dir)
    findings = checks.integrity_findings(data, 42)
    sites = data.table("site", 42).select("facility_id")
    return checks.pass_rows(findings, sites).select(*checks.FINDING_COLUMNS)


def _site_tables(spark, data_dir):
    data = SiteData(spark, data_dir)
    return data, data.table("field_sample", SITE), data.table("sampling_location", SITE)


def check_task_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 01 at site 14: field-source samples with no task code."""
    _, s, loc = _site_tables(spark, data_dir)
    return checks.check_task_code(s, loc).select(*checks.FINDING_COLUMNS).distinct()


def check_sample_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 02 at site 14: field-type samples whose source is missing or not FIELD."""
    _, s, loc = _site_tables(spark, data_dir)
    return checks.check_sample_source(s, loc).select(*checks.FINDING_COLUMNS).distinct()


def check_sample_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 03 at site 14: primary and field-duplicate samples naming no location."""
    _, s, _ = _site_tables(spark, data_dir)
    return checks.check_sample_location(s).select(*checks.FINDING_COLUMNS).distinct()


def check_lab_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 04 at site 14: tests of field-type samples with no laboratory code."""
    data, s, loc = _site_tables(spark, data_dir)
    return checks.check_lab_name(s, data.table("lab_test", SITE), loc).select(*checks.FINDING_COLUMNS).distinct()


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 05 at site 14: ordinary locations (not IDW, waste or QC) with no coordinate row."""
    data, _, loc = _site_tables(spark, data_dir)
    return checks.check_coordinates(loc, data.table("location_coord", SITE)).select(*checks.FINDING_COLUMNS)


def check_screen_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 06 at site 14: monitoring wells with no screened-interval segment."""
    _, _, loc = _site_tables(spark, data_dir)
    return checks.check_screen_interval(loc).select(*checks.FINDING_COLUMNS)


def check_casing_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 07 at site 14: monitoring wells with no top-of-casing elevation reference."""
    _, _, loc = _site_tables(spark, data_dir)
    return checks.check_casing_elevation(loc).select(*checks.FINDING_COLUMNS)


def check_sample_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 08 at site 14: soil and sediment samples missing a start or end depth."""
    _, s, loc = _site_tables(spark, data_dir)
    return checks.check_sample_depth(s, loc).select(*checks.FINDING_COLUMNS).distinct()


def _current(spark, data_dir):
    data = SiteData(spark, data_dir)
    return data, current.current_results(data.table("lab_result", SITE))


def check_qualifier_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check 09 at site 14: counts of current results whose validator qualifier does not match the
    interpreted one read as a pattern."""
    _, cur = _current(spark, data_dir)
    return checks.check_qualifier_mismatch(cur).select(*checks.FINDING_COLUMNS).distinct()


def check_soil_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of site 14's soil samples whose fraction is not N."""
    data, s, _ = _site_tables(spark, data_dir)
    return checks.check_soil_fraction(s, data.table("lab_test", SITE))


def check_solid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results of site 14's soil and sediment samples reported in a per-litre unit."""
    data, cur = _current(spark, data_dir)
    return checks.check_solid_units(data.table("field_sample", SITE), data.table("lab_test", SITE), cur)


def check_detect_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected current results of site 14 carrying a U (not detected) in a qualifier."""
    return checks.check_detect_qualifier(_current(spark, data_dir)[1])


def check_validated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results of site 14 with no validated yes/no flag."""
    return checks.check_validated_flag(_current(spark, data_dir)[1])


def check_detect_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected current results of site 14 missing their reported text or number."""
    return checks.check_detect_value(_current(spark, data_dir)[1])


def check_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results of site 14 whose text is not a plain decimal number ('<5', 'ND', ...)."""
    return checks.check_result_text(_current(spark, data_dir)[1])


def check_e_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results of site 14 with an E in the result text or the lab qualifier."""
    return checks.check_e_marker(_current(spark, data_dir)[1])


# Scopes and transforms.

def subfacility_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas AOC-99 and OU-1 of site 14 (AOC-99 exists nowhere)."""
    return scopes.subfacility_scope(SiteData(spark, data_dir).table("site_area"), SITE, ["AOC-99", "OU-1"])


def location_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's plume and point-of-compliance groups plus well MW-0000017."""
    locs = SiteData(spark, data_dir).table("sampling_location")
    return scopes.location_scope(locs, SITE, ["LG-PLUME", "LG-POC"], ["MW-0000017"])


def analyte_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The radiochemistry group plus benzene."""
    analytes = SiteData(spark, data_dir).table("analyte_ref")
    benzene = analytes.where(F.lower(F.col("chemical_name")) == "benzene").select("cas_rn")
    scoped = scopes.analyte_scope(analytes, ["RAD"], None)
    extra = analytes.join(benzene, "cas_rn", "left_semi").select(*scoped.columns)
    return scoped.unionByName(extra).distinct()


def compound_group_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound groups of the methods tested at site 14."""
    return scopes.compound_group_scope(SiteData(spark, data_dir).table("lab_test"), SITE, COMPOUND_GROUPS, None)


def task_list_or_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's field samples of task GWM-2015Q2 or with no task."""
    samples = SiteData(spark, data_dir).table("field_sample", SITE)
    return scopes.task_list_or_all(samples, SITE, ["NONE", "GWM-2015Q2"]).select("sample_id", "task_code")


def sample_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's tests of N and FD samples in groundwater and soil."""
    data = SiteData(spark, data_dir)
    scoped = scopes.sample_scope(data.table("field_sample", SITE), data.table("lab_test", SITE), SITE, None, None,
                                 ["N", "FD"], ["WG", "SO"])
    return scoped.select("sample_id", "test_id")


def date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of every site taken in January 2015 (through 1 February 00:00)."""
    return scopes.date_window(SiteData(spark, data_dir).table("field_sample"), "2015-01-01", "2015-01-31").select(
        "sample_id", "sample_date")


def depth_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's samples between 0.5 and 10 depth units."""
    return scopes.depth_filter(SiteData(spark, data_dir).table("field_sample", SITE), 0.5, 10.0).select(
        "sample_id", "sys_sample_code", "start_depth", "end_depth")


def _current_all(spark, data_dir):
    return current.current_results(SiteData(spark, data_dir).table("lab_result"))


def substitute_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number to report for every current result at the RL."""
    return _current_all(spark, data_dir).select("facility_id", "test_id", "cas_rn",
                                                results.substituted_value("RL").alias("value"))


# Unit factors of the conversion job: generic ones and lead's soil-to-leachate factor
# (analyte-specific entries name the analyte by chemical name).
CONVERSION_FACTORS = (
    ("mg/l", "ug/l", None, 1000.0),
    ("ug/l", "mg/l", None, 0.001),
    ("mg/kg", "ug/kg", None, 1000.0),
    ("ug/kg", "mg/kg", None, 0.001),
    ("mg/kg", "ug/l", "Lead", 50.0),
)


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results at the RL converted to ug/l."""
    target = "ug/l"
    data = SiteData(spark, data_dir)
    names = lookups.reference_lookup(data, "analyte_ref", data.table("analyte_ref").select("cas_rn", "chemical_name"))
    cur = _current_all(spark, data_dir).join(names, "cas_rn", "left")
    cur = cur.withColumn("value", results.substituted_value("RL"))
    factor = results.unit_factor(F.col("result_unit"), F.lit(target), F.col("chemical_name"), CONVERSION_FACTORS)
    return cur.select("test_id", "cas_rn", "value", (F.col("value") * factor).alias("converted"),
                      F.lit(target).alias("to_unit"))


def preserve_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected values rounded to the significant figures of their text.

    ``figures`` is counted for every plain-number text; only detects with such
    a text are rounded, every other row keeps its number as delivered.
    """
    cur = _current_all(spark, data_dir)
    figures = numbers.significant_figures("result_text")
    plain_detect = (F.col("detect_flag") == "Y") & figures.isNotNull()
    rounded = F.when(plain_detect, numbers.round_to_figures("result_numeric", figures)).otherwise(
        F.col("result_numeric"))
    return cur.select("test_id", "cas_rn", "result_text", figures.alias("figures"), rounded.alias("rounded"))


def reporting_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualifier printed with every current result."""
    return _current_all(spark, data_dir).select(
        "test_id", "cas_rn", labels.reporting_qualifier(True).alias("qualifier"))


def group_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result texts with thousands separators."""
    return _current_all(spark, data_dir).select("test_id", "cas_rn", "result_text",
                                                numbers.group_thousands("result_text").alias("grouped_text"))


def sample_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's end time from its duration."""
    return SiteData(spark, data_dir).table("field_sample").select(
        "sample_id", "sample_date",
        dates.sample_end_time("sample_date", "duration", "duration_unit").alias("sample_end_date"))


def truncate_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coordinate row with its texts cut two decimals after x's point."""
    return coordinates.truncate_coords(SiteData(spark, data_dir).table("location_coord")).select(
        "sys_loc_code", "x_coord", "y_coord", "x_cut", "y_cut")


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state-plane (SP) coordinate for every location."""
    data = SiteData(spark, data_dir)
    return coordinates.attach_coordinates(data.table("sampling_location"), data.table("location_coord"), "SP").select(
        "facility_id", "sys_loc_code", "x_coord", "y_coord")


def same_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with the field readings of its location on its day."""
    data = SiteData(spark, data_dir)
    samples = data.table("field_sample").select("facility_id", "sample_id", "sys_loc_code", "sample_date")
    return readings.same_day_readings(samples, data.table("location_reading")).select(
        "sample_id", "sys_loc_code", "param_code", "measurement_date", "param_value")


def sample_family_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root primary of every sample's parent chain."""
    return families.resolve_families(SiteData(spark, data_dir).table("field_sample"))


# Field reports.

def location_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth to water and pH beside site 14's plume groundwater samples of 2010-2012."""
    return field.location_parameters(SiteData(spark, data_dir), SITE, location_groups=["LG-PLUME"],
                                     sample_types=["N"], task_codes=None, start="2010-01-01", end="2012-12-31",
                                     matrix_codes=["WG"], param_codes=["DTW", "PH"])


def sample_parameter_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation and mudline of site 14's sediment samples of 2010-2015."""
    return field.sample_parameter_crosstab(SiteData(spark, data_dir), SITE, ["ELEVATION", "MUDLINE"], task_codes=None,
                    start="2010-01-01", end="2015-12-31", matrix_codes=["SE"])


# Reportable results and their projections.

def _rows(spark, data_dir, limit="RL", target=None, **scope):
    return reporting.reportable_results(SiteData(spark, data_dir), SITE, limit, target, **scope)


def report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's reportable results at the RL in ug/l."""
    return reporting.report_results(_rows(spark, data_dir, "RL", "ug/l"))


def results_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """VOC series of site 14's plume groundwater, 2004-2023, in ug/l."""
    rows = _rows(spark, data_dir, "RL", "ug/l", location_groups=["LG-PLUME"], analyte_groups=["VOC"],
                 matrix_codes=["WG"], sample_types=["N"], start="2004-01-01", end="2023-12-31")
    return reporting.results_trend(rows, "ug/l", "# Q", detected_only=False)


# Multipliers of the waste screening sets.
WASTE_LEVEL_SETS = {"AL-1X": 1.0, "AL-10X": 10.0, "AL-20X": 20.0}


def waste_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metals and mercury in site 14's sludge and soil against scaled action levels."""
    rows = _rows(spark, data_dir, "RL", None, matrix_codes=["SL", "SO"], analyte_groups=["METALS", "MERCURY"])
    return reporting.waste_screening(rows, WASTE_LEVEL_SETS, "< # Q")


def stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benzene and trichloroethene per groundwater sample of site 14, as delimited text."""
    names = ["Benzene", "Trichloroethene"]
    rows = _rows(spark, data_dir, "RL", "ug/l", chemical_names=names, sample_types=["N"], matrix_codes=["WG"],
                 start="2004-01-01")
    return reporting.stats_export(rows, names)


def exchange_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled locations of task GWM-2015Q2 with a lat/long coordinate, as delimited text."""
    df = reporting.exchange_locations(SiteData(spark, data_dir), SITE, "LAT LONG", task_codes=["GWM-2015Q2"],
                                      matrix_codes=["WG"])
    return sinks.write_delimited(df, "exchange_locations")


def exchange_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled results of task GWM-2015Q2, as delimited text."""
    rows = _rows(spark, data_dir, "RL", "ug/l", task_codes=["GWM-2015Q2"], matrix_codes=["WG"], sample_types=["N"])
    return sinks.write_delimited(reporting.exchange_results(rows, "# Q", False), "exchange_results")


def exchange_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and air temperature of task GWM-2015Q2's samples, as delimited text."""
    df = reporting.exchange_weather(SiteData(spark, data_dir), SITE, ["WEATHER", "AIR_TEMP"], task_codes=["GWM-2015Q2"],
                matrix_codes=["WG"])
    return sinks.write_delimited(df, "exchange_weather")


def discharge_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-radiochemistry results at site 14's outfalls in the second quarter of 2015."""
    rows = _rows(spark, data_dir, "MDL", None, loc_types=["OUTFALL"])
    return reporting.discharge_monitoring(rows, 2015, 2, rad=False)


def action_level_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's results against their action levels in the result unit."""
    return reporting.action_level_exceedance(_rows(spark, data_dir, "RL", None))


def exceedance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and analyte at site 14: exceedances of the action level and the latest result."""
    return reporting.exceedance_summary(_rows(spark, data_dir, "RL", None))


def detected_analytes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's results of the analytes detected at least once."""
    data = SiteData(spark, data_dir)
    rows = reporting.reportable_results(data, SITE, "RL", "ug/l")
    return reporting.detected_analytes_only(rows, data.row_bound("analyte_ref", lookups.MAX_BROADCAST_ROWS)).select(
        "test_id", "cas_rn", "detect_flag", "report_value")


def templated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'< # Q' labels with the not-validated mark for site 14's results."""
    return reporting.templated_labels(_rows(spark, data_dir, "RL", None), "< # Q", True)


# Quality control.

def field_duplicate_rpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary against field-duplicate results of site 14, limits 30% (water) and 50% (solids)."""
    return quality.field_duplicate_rpd(SiteData(spark, data_dir), SITE, 30.0, 50.0)


def blank_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's primary results in SDGs whose trip, equipment or field blanks detected the analyte."""
    return quality.blank_contamination(SiteData(spark, data_dir), SITE, ("TB", "EB", "FB"), 5.0)


# Holding times in days of the standard methods (volatiles 14, semivolatiles 7 to extraction, metals six
# months, mercury 28, anions and organic carbon 28, radiochemistry six months).
HOLDING_DAYS = {
    "M8260": 14, "M8270": 7, "M6010": 180, "M7470": 28, "M300": 28, "M9060": 28,
    "R900": 180, "R903": 180, "RISO-U": 180,
}


def holding_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site 14's tests analysed later after sampling than their method's holding time."""
    return quality.holding_time_check(SiteData(spark, data_dir), SITE, HOLDING_DAYS)


# Monitoring reviews.

def groundwater_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groundwater elevation of every well on every day it was gauged."""
    return monitoring.groundwater_elevation(SiteData(spark, data_dir))


def trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and falling concentrations in the groundwater wells of every site."""
    return monitoring.concentration_trends(reporting.reportable_results(
        SiteData(spark, data_dir), None, "RL", None, sample_types=["N"], matrix_codes=["WG"]))


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround of every laboratory and SDG against the agreed 30 days."""
    return monitoring.lab_turnaround(SiteData(spark, data_dir), 30)


def monitoring_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results and field readings of the plume and perimeter wells of every site."""
    return field.monitoring_data_table(SiteData(spark, data_dir))


def proposed_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A qualifier for every primary result from holding times, blanks and field duplicates."""
    return quality.proposed_qualifiers(_all_sites(spark, data_dir)[1])


def data_usability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the lab data of each sampling event and method are complete enough to use."""
    data, rows = _all_sites(spark, data_dir, sample_types=["N", "FD"])
    return quality.data_usability_summary(rows, data.table("holding_time"))


def waste_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch of waste and excavated soil as hazardous, to be leach-tested or clear."""
    data, rows = _all_sites(spark, data_dir, sample_types=["N"], matrix_codes=["SL", "SO"])
    return reporting.waste_classification(rows, data.table("action_level"))


# Statistics over the primary results of every site.

def _all_sites(spark, data_dir, **scope):
    data = SiteData(spark, data_dir)
    return data, reporting.reportable_results(data, None, "RL", None, **scope)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean concentration and its 95% upper limit per site area, medium and analyte, non-detects censored."""
    data, rows = _all_sites(spark, data_dir)
    return statistics.exposure_concentration(rows, data.table("sampling_location"))


def background_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether concentrations are higher than at each site's background locations."""
    data, rows = _all_sites(spark, data_dir)
    return statistics.background_comparison(rows, data.table("sampling_location"))


def result_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results far from those of the three years before at the same location."""
    return statistics.result_outliers(_all_sites(spark, data_dir)[1])


def exceedance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a location stayed above an analyte's action level."""
    return statistics.exceedance_periods(_all_sites(spark, data_dir)[1])


# What lies close together.

def near_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a site's locations within 25 feet of each other."""
    return proximity.near_coords(SiteData(spark, data_dir))


def location_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations one typing error away from unknown codes on custody forms."""
    return proximity.location_suggestions(SiteData(spark, data_dir))


def flow_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction and gradient of groundwater flow per site and quarter."""
    return proximity.flow_direction(SiteData(spark, data_dir))


def plume_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration surface per site and analyte on a grid of 250 feet."""
    data = SiteData(spark, data_dir)
    rows = reporting.reportable_results(data, None, "RL", F.col("default_unit"), sample_types=["N"], matrix_codes=["WG"])
    return proximity.plume_map(data, rows)


# Overviews.

def site_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: locations, samples, tests, current results and the sampling date span."""
    return overview.site_data_summary(SiteData(spark, data_dir))


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects and non-detects per site and analyte over current results, with the largest detect."""
    return overview.detection_summary(SiteData(spark, data_dir))


def edd_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's declared rows against the rows received, with current and late rows."""
    return overview.edd_load_reconciliation(SiteData(spark, data_dir))


def result_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered result version that a later delivery replaced, beside its replacement."""
    return overview.result_change_log(SiteData(spark, data_dir))


def analyte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 95th percentiles of detected values per site and analyte."""
    return overview.analyte_quantiles(SiteData(spark, data_dir))


# Deliveries and releases.

def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable and quarantined results apart and list the quarantined ones with reasons."""
    _, quarantined = deliveries.quarantine_deliveries(SiteData(spark, data_dir))
    return quarantined.select("facility_id", "test_id", norm("cas_rn").alias("cas_rn"), "ebatch", "load_date", "reasons")


def table_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the loads since 2021 changed in the released results."""
    delivered = SiteData(spark, data_dir).table("lab_result")
    earlier = delivered.where(F.col("load_date") < F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"))
    old, new = (deliveries.write_release(current.current_results(rows), name)
                for rows, name in ((earlier, "before_2021"), (delivered, "latest")))
    return deliveries.release_differences(old, new)


def stored_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every load and answer percentiles as of the end of each year from the summaries."""
    path = session.fresh_path(session.output_root(spark), "load_summaries")
    deliveries.summarise_loads(SiteData(spark, data_dir).table("lab_result"), path)
    return deliveries.stored_quantiles(spark.read.parquet(path))


# Loads, sinks and the stream.

def _load(load, spark, data_dir, name):
    """Run a load whose table replaces what an earlier load of the same folder left under ``name``."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return load(spark, data_dir, session.fresh_path(session.output_root(spark), "loads"), view=f"{name}_{folder}")


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location table normalised and partitioned by site; return the written table."""
    return _load(loaders.load_locations, spark, data_dir, "locations")


def load_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered coordinate row normalised and partitioned by site."""
    return _load(loaders.load_coordinates, spark, data_dir, "coordinates")


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sample table normalised and partitioned by site."""
    return _load(loaders.load_samples, spark, data_dir, "samples")


def load_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test table and the de-duplicated test-batch table; return the tests."""
    return _load(loaders.load_tests, spark, data_dir, "tests")


def load_field_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load location and sample readings with normalised codes and markers; return the location readings."""
    return _load(loaders.load_field_readings, spark, data_dir, "readings")


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered results into the current result table, the latest delivery winning."""
    return _load(loaders.ingest_results, spark, data_dir, "current_results")


def _deliveries(data_dir):
    # The glob matches the result table whether it is one Parquet file or a folder of part files.
    return f"{data_dir.rstrip('/')}/lab_result.parquet*"


def current_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result deliveries of ``data_dir`` into the current table."""
    state = best_rows.new_state_dir(spark, "current_results_stream")
    return current_stream.run_current_results_stream(spark, _deliveries(data_dir), state)


def exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result deliveries and alert once per location and analyte above its action level."""
    state = best_rows.new_state_dir(spark, "exceedance_alerts")
    return alerts.run_exceedance_alerts(SiteData(spark, data_dir), _deliveries(data_dir), state)


def facility_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site whose name contains 'rail yard'."""
    return loaders.facility_by_name(SiteData(spark, data_dir).table("site"), "%rail yard%")


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish site 14's coordinate status (all areas) as table ``coord_status_site_14``."""
    return sinks.publish_report(locations.coord_status(SiteData(spark, data_dir), SITE, None), "coord_status_site_14")
