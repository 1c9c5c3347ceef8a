"""Data-integrity checks and the integrity report.

Nine checks look for gaps a site's data must not have (samples without task,
source or location, tests without lab, locations without coordinates, wells
without screen or casing elevation, solid samples without depth, and
qualifier mismatches).  Each returns findings in one six-column shape; the
report unions them, removes repeats, and adds an ``ok`` row for every check
that found nothing.

All checks carry ``facility_id`` through their joins, so one job can check
every site at once (``integrity_all_sites``) with each site checked on its own
rows.  Further result-level checks (soil fraction, liquid units on solids,
detect qualifiers, validation flags, missing values, censored text and E
markers) have their own columns and are not part of the report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import code_set, contains_any
from sitelab.functions.numbers import PLAIN_MINUS
from sitelab.operators.current import current_results
from sitelab.session import checkpoint_root, fresh_path
from sitelab.sources.tables import SiteData

FINDING_COLUMNS = ["check_id", "check_name", "subfacility", "value_type", "value_name", "error_msg"]

FIELD_TYPES = ["N", "FD", "TB", "EB", "FB"]

# Check ids with the name a finding carries and the text of the pass row.
CHECKS: tuple[tuple[str, str, str], ...] = (
    ("01", "Sample has task code.", "All Samples Have task_codes"),
    ("02", "Field sample source = 'field' for field samples.", "All field samples flagged as sample_source = 'field'"),
    ("03", "Samples with no sys_loc_code", "All field samples Have sys_loc_codes"),
    ("04", "test_id with no lab_name_code", "All test_ids have lab_name_code"),
    ("05", "Location with no coordinates", "All locations have coordinates"),
    ("06", "Monitoring Well with no screen interval", "All Monitoring Wells have Screen Intervals"),
    ("07", "Monitoring Well with no TOC", "All Monitoring Wells have TOC"),
    ("08", "Soil or Sed with missing sample depth", "All Soil and Sed Samples have depths"),
    ("09", "Interpreted Qual <> Validator Qual", "All Val Quals = Interp Quals"),
)
CHECK_NAME = {cid: name for cid, name, _ in CHECKS}


def _finding(df: DataFrame, check_id: str, subfacility: Column, value_type: str, value_name: Column,
             error_msg: Column) -> DataFrame:
    return df.select(
        "facility_id",
        F.lit(check_id).alias("check_id"),
        F.lit(CHECK_NAME[check_id]).alias("check_name"),
        subfacility.cast("string").alias("subfacility"),
        F.lit(value_type).alias("value_type"),
        value_name.alias("value_name"),
        error_msg.cast("string").alias("error_msg"),
    )


def _site(df: DataFrame, facility_id: int | None) -> DataFrame:
    return df if facility_id is None else df.where(F.col("facility_id") == facility_id)


def _with_location(samples: DataFrame, locations: DataFrame) -> DataFrame:
    loc = locations.select("facility_id", "sys_loc_code", "subfacility_code", "loc_type")
    return samples.join(loc, ["facility_id", "sys_loc_code"])


def ordinary_locations(locations: DataFrame, subfacility_codes=None) -> DataFrame:
    """Locations with a type that is not an IDW, waste or QC kind, optionally in listed areas."""
    codes = code_set(subfacility_codes)
    out = locations.where(F.col("loc_type").isNotNull() & ~contains_any("loc_type", ["IDW", "WASTE", "QC"]))
    if codes is not None:
        out = out.where(F.col("subfacility_code").isin(codes) if codes else F.lit(False))
    return out


def check_task_code(samples: DataFrame, locations: DataFrame, facility_id: int | None = None) -> DataFrame:
    """01: field-source samples with no task code (only samples that join a location)."""
    return _sample_findings(_site(samples, facility_id), locations, ["01"])


def check_sample_source(samples: DataFrame, locations: DataFrame, facility_id: int | None = None) -> DataFrame:
    """02: field-type samples whose source is missing (message) or another word (NULL message)."""
    return _sample_findings(_site(samples, facility_id), locations, ["02"])


def check_sample_location(samples: DataFrame, facility_id: int | None = None) -> DataFrame:
    """03: primary and field-duplicate samples that name no location."""
    s = _site(samples, facility_id).where(F.col("sample_type_code").isin("N", "FD") & F.col("sys_loc_code").isNull())
    return _finding(s, "03", F.lit("NA"), "sys_sample_code", F.col("sys_sample_code"),
                    F.lit("sys_loc_code Missing"))


def check_lab_name(samples: DataFrame, tests: DataFrame, locations: DataFrame,
                   facility_id: int | None = None) -> DataFrame:
    """04: tests of field-type samples with no laboratory code."""
    s = _site(samples, facility_id).where(F.col("sample_type_code").isin(FIELD_TYPES)).select(
        "facility_id", "sample_id", "sys_sample_code", "sys_loc_code")
    t = _site(tests, facility_id).where(F.col("lab_name_code").isNull()).select("facility_id", "sample_id", "test_id")
    joined = _with_location(s.join(t, ["facility_id", "sample_id"]), locations)
    label = F.concat(F.substring("sys_sample_code", 1, 20), F.lit(" ["), F.col("test_id").cast("string"), F.lit("]"))
    return _finding(joined, "04", F.col("subfacility_code"), "sys_sample_code [test_id]", label,
                    F.lit("lab_name_code missing"))


def check_coordinates(locations: DataFrame, coords: DataFrame, facility_id: int | None = None,
                      subfacility_codes=None) -> DataFrame:
    """05: ordinary locations with no coordinate row."""
    return _location_findings(_site(locations, facility_id), coords, subfacility_codes, ["05"])


def check_screen_interval(locations: DataFrame, facility_id: int | None = None, subfacility_codes=None) -> DataFrame:
    """06: monitoring wells with no screened-interval segment."""
    return _location_findings(_site(locations, facility_id), None, subfacility_codes, ["06"])


def check_casing_elevation(locations: DataFrame, facility_id: int | None = None, subfacility_codes=None) -> DataFrame:
    """07: monitoring wells with no top-of-casing (TOC) elevation reference."""
    return _location_findings(_site(locations, facility_id), None, subfacility_codes, ["07"])


def check_sample_depth(samples: DataFrame, locations: DataFrame, facility_id: int | None = None) -> DataFrame:
    """08: soil and sediment samples missing a start depth, an end depth or both.

    Samples at IDW and QC locations are skipped; waste locations stay.
    """
    return _sample_findings(_site(samples, facility_id), locations, ["08"])


def check_qualifier_mismatch(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """09: counts of current results whose validator qualifier does not match the
    interpreted qualifier read as a LIKE pattern (``%`` any run, ``_`` one character).

    Rows are counted per site and (lab, validator, interpreted) qualifiers;
    groups that differ only in the lab qualifier but have equal counts give the
    same finding and merge when the report removes repeats.
    """
    r = _site(current, facility_id).where(
        F.col("validator_qualifiers").isNotNull() & F.col("interpreted_qualifiers").isNotNull()
        & ~F.expr("validator_qualifiers LIKE interpreted_qualifiers ESCAPE '\u001f'"))
    counted = r.groupBy("facility_id", "lab_qualifiers", "validator_qualifiers", "interpreted_qualifiers").count()
    label = F.concat(F.col("validator_qualifiers"), F.lit(" / "), F.col("interpreted_qualifiers"),
                     F.lit(" ("), F.col("count").cast("string"), F.lit(")"))
    return _finding(counted, "09", F.lit("NA"), "Val Qual / Interp Qual (Count)", label,
                    F.lit(CHECK_NAME["09"])).distinct()


def _emit(df: DataFrame, findings: list[tuple[Column, str, Column, str, Column, Column]]) -> DataFrame:
    """Every finding of every row in one pass: ``findings`` holds, per check,
    ``(condition, check_id, subfacility, value_type, value_name, error_msg)``;
    each row yields one finding per condition it meets."""
    entries = [
        F.when(F.coalesce(cond, F.lit(False)), F.struct(
            F.lit(cid).alias("check_id"), F.lit(CHECK_NAME[cid]).alias("check_name"),
            sub.cast("string").alias("subfacility"), F.lit(vtype).alias("value_type"),
            vname.alias("value_name"), msg.cast("string").alias("error_msg")))
        for cond, cid, sub, vtype, vname, msg in findings
    ]
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select("facility_id", F.explode(found).alias("f")).select("facility_id", "f.*")


def _sample_rules() -> dict[str, tuple[Column, Column]]:
    """What is wrong with a sample in checks 01, 02 and 08, and the message."""
    no_start, no_end = F.col("start_depth").isNull(), F.col("end_depth").isNull()
    return {
        "01": ((F.col("sample_source") == "FIELD") & F.col("task_code").isNull(), F.lit("task code missing")),
        "02": (F.col("sample_type_code").isin(FIELD_TYPES) & ~F.col("sample_source").eqNullSafe("FIELD"),
               F.when(F.col("sample_source").isNull(), F.lit("sample source missing"))),
        "08": (F.col("matrix_code").isin("SO", "SE") & (no_start | no_end),
               F.when(no_start & no_end, F.lit("missing start and end depth"))
               .when(no_start, F.lit("missing start depth")).otherwise(F.lit("missing end depth"))),
    }


def _sample_findings(samples: DataFrame, locations: DataFrame, ids: Iterable[str] = ("01", "02", "08")) -> DataFrame:
    """The chosen sample checks in one pass; only samples with a fault meet their locations."""
    rules = {cid: rule for cid, rule in _sample_rules().items() if cid in ids}
    faulty = F.lit(False)
    for condition, _ in rules.values():
        faulty = faulty | F.coalesce(condition, F.lit(False))
    joined = _with_location(samples.where(faulty).select(
        "facility_id", "sys_loc_code", "sys_sample_code", "sample_source", "task_code", "sample_type_code",
        "matrix_code", "start_depth", "end_depth"), locations)
    has_depth = F.col("loc_type").isNotNull() & ~contains_any("loc_type", ["IDW", "QC"])
    return _emit(joined, [
        (condition & has_depth if cid == "08" else condition, cid, F.col("subfacility_code"), "sys_sample_code",
         F.col("sys_sample_code"), message) for cid, (condition, message) in rules.items()])


def _location_findings(locations: DataFrame, coords: DataFrame | None, subfacility_codes=None,
                       ids: Iterable[str] = ("05", "06", "07")) -> DataFrame:
    """The chosen checks of ordinary locations in one pass; ``coords`` is only needed for check 05."""
    well = F.col("loc_type") == "MONITORING WELL"
    rules = {
        "06": (well & ~F.coalesce(F.array_contains("well_segments", "SCREENED INTERVAL"), F.lit(False)),
               "Missing 'Screened Interval' in well_segments"),
        "07": (well & ~F.coalesce(F.array_contains("elev_refs", "TOC"), F.lit(False)), "Missing TOC in elev_refs"),
    }
    loc = ordinary_locations(locations, subfacility_codes)
    if "05" in ids:
        has_coord = coords.select("facility_id", "sys_loc_code").distinct().withColumn("_has_coord", F.lit(True))
        loc = loc.join(has_coord, ["facility_id", "sys_loc_code"], "left")
        rules["05"] = (F.col("_has_coord").isNull(), "Missing Coord")
    return _emit(loc, [(condition, cid, F.col("subfacility_code"), "sys_loc_code", F.col("sys_loc_code"), F.lit(message))
                       for cid, (condition, message) in rules.items() if cid in ids])


def integrity_findings(data: SiteData, facility_id: int | None = None, subfacility_codes=None) -> DataFrame:
    """The distinct union of the nine checks' findings, with ``facility_id`` first.

    Checks that read the same rows share one pass over them: samples joined
    to locations (01, 02, 08), ordinary locations (05, 06, 07); checks 03, 04
    and 09 read samples, tests and current results.
    """
    samples = data.table("field_sample", facility_id)
    locations = data.table("sampling_location", facility_id)
    coords = data.table("location_coord", facility_id)
    tests = data.table("lab_test", facility_id)
    current = current_results(data.table("lab_result", facility_id))
    parts = [
        _sample_findings(samples, locations),
        check_sample_location(samples),
        check_lab_name(samples, tests, locations),
        _location_findings(locations, coords, subfacility_codes),
        check_qualifier_mismatch(current),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def pass_catalogue(sites: DataFrame) -> DataFrame:
    """Nine pass rows per site, generated per row (no join)."""
    entries = F.array(*[
        F.struct(F.lit(cid).alias("check_id"), F.lit(text).alias("check_name")) for cid, _, text in CHECKS
    ])
    return sites.select("facility_id", F.explode(entries).alias("e")).select(
        "facility_id",
        F.col("e.check_id").alias("check_id"),
        F.col("e.check_name").alias("check_name"),
        F.lit("--").alias("subfacility"),
        F.lit("--").alias("value_type"),
        F.lit("--").alias("value_name"),
        F.lit("ok").alias("error_msg"),
    )


def pass_rows(findings: DataFrame, sites: DataFrame) -> DataFrame:
    """One ``ok`` row per site and check that has no finding.

    ``findings`` should be materialised (see ``integrity_report_all``) so
    that the checks are not evaluated a second time for this branch.
    """
    found = findings.select("facility_id", "check_id").distinct()
    return pass_catalogue(sites).join(found, ["facility_id", "check_id"], "left_anti")


def integrity_report_all(data: SiteData, facility_id: int | None = None, subfacility_codes=None) -> DataFrame:
    """Findings plus pass rows for every site in the site table, or for the one site named, sorted."""
    if facility_id is None:
        sites = data.table("site").select("facility_id")
    else:
        sites = data.spark.range(1).select(F.lit(int(facility_id)).alias("facility_id"))
    # The report's rows and its pass rows both derive from the findings; writing
    # them once as a table in the shared checkpoint folder runs the nine checks
    # a single time (a checkpoint of an unpersisted plan would run them twice)
    # and cuts the long lineage of the check joins.
    path = fresh_path(checkpoint_root(data.spark), "integrity_findings")
    integrity_findings(data, facility_id, subfacility_codes).join(sites, "facility_id", "left_semi") \
        .write.parquet(path)
    findings = data.spark.read.parquet(path)
    rows = findings.unionByName(pass_rows(findings, sites))
    return rows.orderBy("facility_id", "check_id", "value_name")


def integrity_report(data: SiteData, facility_id: int, subfacility_codes=None) -> DataFrame:
    """The integrity report of one site: findings of the nine checks and ``ok`` rows."""
    return integrity_report_all(data, facility_id, subfacility_codes).select(*FINDING_COLUMNS)


def integrity_summary(report_all: DataFrame) -> DataFrame:
    """Findings per site and check: a row for each of the nine ids of every site."""
    is_finding = ~F.col("error_msg").eqNullSafe("ok")
    return (
        report_all.groupBy("facility_id", "check_id")
        .agg(F.count(F.when(is_finding, F.lit(1))).alias("finding_count"))
        .withColumn("status", F.when(F.col("finding_count") == 0, F.lit("ok")).otherwise(F.lit("findings")))
        .select("facility_id", "check_id", "finding_count", "status")
    )


# Result-level checks with their own columns.

def check_soil_fraction(samples: DataFrame, tests: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Tests of soil samples whose fraction is not N (NULL included)."""
    s = _site(samples, facility_id).where(F.col("matrix_code") == "SO").select(
        "facility_id", "sample_id", "sys_sample_code")
    t = _site(tests, facility_id).where(~F.col("fraction").eqNullSafe("N"))
    return s.join(t, ["facility_id", "sample_id"]).select(
        "sys_sample_code", "test_id", "analytic_method", "fraction", F.lit("soil fraction not N").alias("error_msg"))


def check_solid_units(samples: DataFrame, tests: DataFrame, current: DataFrame,
                      facility_id: int | None = None) -> DataFrame:
    """Current results of soil or sediment samples reported in a per-litre unit."""
    s = _site(samples, facility_id).where(F.col("matrix_code").isin("SO", "SE")).select(
        "facility_id", "sample_id", "sys_sample_code")
    t = _site(tests, facility_id).select("facility_id", "test_id", "sample_id")
    r = _site(current, facility_id).where(F.lower(F.trim(F.col("result_unit"))).endswith(F.lit("/l")))
    return r.join(t.join(s, ["facility_id", "sample_id"]), ["facility_id", "test_id"]).select(
        "sys_sample_code", "test_id", "cas_rn", "result_unit")


def check_detect_qualifier(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Detected results that carry a U in any qualifier."""
    has_u = F.lit(False)
    for c in ("lab_qualifiers", "validator_qualifiers", "interpreted_qualifiers"):
        has_u = has_u | F.coalesce(F.contains(F.col(c), F.lit("U")), F.lit(False))
    return _site(current, facility_id).where((F.col("detect_flag") == "Y") & has_u).select(
        "test_id", "cas_rn", "lab_qualifiers", "validator_qualifiers", "interpreted_qualifiers")


def check_validated_flag(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Current results with no validated yes/no flag (NULL or blank)."""
    flag = F.trim(F.col("validated_yn"))
    return _site(current, facility_id).where(flag.isNull() | (flag == "")).select("test_id", "cas_rn", "ebatch")


def check_detect_value(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Detected results missing their reported text or their number."""
    no_text, no_num = F.col("result_text").isNull(), F.col("result_numeric").isNull()
    msg = (F.when(no_text & no_num, F.lit("missing text and number"))
           .when(no_text, F.lit("missing text")).otherwise(F.lit("missing number")))
    return _site(current, facility_id).where((F.col("detect_flag") == "Y") & (no_text | no_num)).select(
        "test_id", "cas_rn", msg.alias("error_msg"))


def check_result_text(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Current results whose text is not a plain decimal number (NULL text is fine)."""
    t = F.col("result_text")
    bad = t.isNotNull() & ~F.trim(t).rlike(PLAIN_MINUS)
    msg = F.when(F.contains(t, F.lit("<")) | F.contains(t, F.lit(">")), F.lit("censored value")).otherwise(
        F.lit("non-numeric text"))
    return _site(current, facility_id).where(bad).select("test_id", "cas_rn", "result_text", msg.alias("error_msg"))


def check_e_marker(current: DataFrame, facility_id: int | None = None) -> DataFrame:
    """Current results with an E (case-blind) in the result text or the lab qualifier."""
    in_text = F.coalesce(F.contains(F.upper(F.col("result_text")), F.lit("E")), F.lit(False))
    in_qual = F.coalesce(F.contains(F.upper(F.col("lab_qualifiers")), F.lit("E")), F.lit(False))
    where = F.when(in_text & in_qual, F.lit("both")).when(in_text, F.lit("text")).otherwise(F.lit("qualifier"))
    return _site(current, facility_id).where(in_text | in_qual).select("test_id", "cas_rn", where.alias("where_found"))
