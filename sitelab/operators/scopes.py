"""Scopes: turn a report's parameters into the rows it covers.

A scope is a filter or a small DataFrame that later joins apply with
``left_semi``.  Code lists are sets of normalised codes: ``None`` means no
restriction (or "all non-NULL values", as each function says) and an empty
list selects nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.functions.codes import code_set, in_codes_or_not_null
from sitelab.functions.dates import in_window
from sitelab.operators.lookups import small_lookup


def subfacility_scope(site_area: DataFrame, facility_id: int, codes: Iterable[str] | str | None) -> DataFrame:
    """A site's areas named by ``codes``, or all of its areas when no code exists anywhere.

    Codes are looked up across every site: a code that exists only at another
    site selects nothing here, while a list in which no code exists at all
    falls back to every area of the site.  ``None`` means every area; an empty
    list selects nothing.
    """
    codes = code_set(codes)
    site_rows = site_area.where(F.col("facility_id") == facility_id)
    cols = ["facility_id", "subfacility_code", "subfacility_name"]
    if codes is None:
        return site_rows.select(*cols)
    if not codes:
        return site_rows.select(*cols).where(F.lit(False))
    matches = site_area.where(F.col("subfacility_code").isin(codes)).select("subfacility_code").distinct()
    listed = site_rows.where(F.col("subfacility_code").isin(codes))
    fallback = site_rows.where(~matches.exists())
    return listed.unionByName(fallback).select(*cols)


def in_groups_or_codes(groups: list[str] | None, location_codes: list[str] | None) -> Column:
    """Whether a location belongs to one of ``groups`` or is one of ``location_codes`` (normalised codes)."""
    cond = F.lit(False)
    if groups:
        cond = cond | F.coalesce(
            F.arrays_overlap(F.col("loc_groups"), F.array(*[F.lit(g) for g in groups])), F.lit(False))
    if location_codes:
        cond = cond | F.col("sys_loc_code").isin(location_codes)
    return cond


def location_scope(locations: DataFrame, facility_id: int, groups: Iterable[str] | str | None = None,
                   location_codes: Iterable[str] | str | None = None) -> DataFrame:
    """Distinct ``(facility_id, sys_loc_code)`` of a site's locations in the named groups
    plus the named locations that exist there; both ``None`` means every location."""
    groups, location_codes = code_set(groups), code_set(location_codes)
    site = locations.where(F.col("facility_id") == facility_id)
    everywhere = groups is None and location_codes is None
    cond = F.lit(True) if everywhere else in_groups_or_codes(groups, location_codes)
    return site.where(cond).select("facility_id", "sys_loc_code").distinct()


def analyte_scope(analytes: DataFrame, groups: Iterable[str] | str | None = None,
                  cas_rns: Iterable[str] | str | None = None) -> DataFrame:
    """Analytes whose group or CAS number is listed; both ``None`` means every analyte."""
    groups, cas_rns = code_set(groups), code_set(cas_rns)
    if groups is None and cas_rns is None:
        cond = F.lit(True)
    else:
        cond = F.lit(False)
        if groups:
            cond = cond | F.col("analyte_group").isin(groups)
        if cas_rns:
            cond = cond | F.col("cas_rn").isin(cas_rns)
    return analytes.where(cond).select(
        "cas_rn", "chemical_name", "analyte_group", "analytic_method", "report_order", "default_unit",
    ).distinct()


def compound_group_table(spark: SparkSession, mapping: Mapping[str, Iterable[str]]) -> DataFrame:
    """The method-to-compound-group mapping as a small table ``(analytic_method, compound_group)``."""
    rows = sorted({(m.rstrip(" ").upper(), g.rstrip(" ").upper())
                   for m, groups in mapping.items() for g in groups})
    return spark.createDataFrame(rows, "analytic_method string, compound_group string")


def compound_group_scope(tests: DataFrame, facility_id: int, mapping: Mapping[str, Iterable[str]],
                         groups: Iterable[str] | str | None = None) -> DataFrame:
    """One row per method tested at the site and each compound group it maps to.

    The mapping is a parameter whose (method, group) pairs bound the table's
    rows, so it is broadcast under that bound.
    """
    groups = code_set(groups)
    table = compound_group_table(tests.sparkSession, mapping)
    if groups is not None:
        table = table.where(F.col("compound_group").isin(groups) if groups else F.lit(False))
    methods = tests.where(F.col("facility_id") == facility_id).select("facility_id", "analytic_method").distinct()
    pairs = sum(len(list(g)) for g in mapping.values())
    return methods.join(small_lookup(table, bound=pairs), "analytic_method").select(
        "facility_id", "compound_group", "analytic_method")


def task_list_or_all(samples: DataFrame, facility_id: int, task_codes: Iterable[str] | str | None) -> DataFrame:
    """The site's field-source samples whose task is listed, a NULL task read as ``NONE``.

    ``None`` keeps every field sample (the NULL task included).
    """
    tasks = code_set(task_codes)
    site = samples.where((F.col("facility_id") == facility_id) & (F.col("sample_source") == "FIELD"))
    if tasks is None:
        return site
    if not tasks:
        return site.where(F.lit(False))
    return site.where(F.coalesce(F.col("task_code"), F.lit("NONE")).isin(tasks))


def restrict_samples(samples: DataFrame, task_codes=None, sample_types=None, matrix_codes=None,
                     tasks_null_means_all: bool = False) -> DataFrame:
    """Apply task, sample-type and matrix lists; ``None`` keeps every non-NULL value.

    With ``tasks_null_means_all`` a ``None`` task list keeps NULL tasks too, and
    a list matches a NULL task only through the word ``NONE``.
    """
    tasks, types, matrices = code_set(task_codes), code_set(sample_types), code_set(matrix_codes)
    out = samples
    if tasks_null_means_all:
        if tasks is not None:
            out = out.where(F.coalesce(F.col("task_code"), F.lit("NONE")).isin(tasks) if tasks else F.lit(False))
    else:
        out = out.where(in_codes_or_not_null("task_code", tasks))
    out = out.where(in_codes_or_not_null("sample_type_code", types))
    return out.where(in_codes_or_not_null("matrix_code", matrices))


def sample_scope(samples: DataFrame, tests: DataFrame, facility_id: int, task_codes=None, sdgs=None,
                 sample_types=None, matrix_codes=None) -> DataFrame:
    """The site's tests joined to their samples where every list holds."""
    s = restrict_samples(samples.where(F.col("facility_id") == facility_id), task_codes, sample_types, matrix_codes)
    t = tests.where((F.col("facility_id") == facility_id) & in_codes_or_not_null("lab_sdg", code_set(sdgs)))
    return s.join(t.drop("ebatch"), ["facility_id", "sample_id"])


def date_window(samples: DataFrame, start, end, col: str = "sample_date") -> DataFrame:
    """Rows from ``start`` 00:00 through midnight after ``end``, both inclusive."""
    return samples.where(in_window(col, start, end))


def depth_filter(samples: DataFrame, min_depth: float | None = None, max_depth: float | None = None) -> DataFrame:
    """Samples whose depth interval lies within the bounds; a NULL bound is open."""
    out = samples
    if min_depth is not None:
        out = out.where(F.col("start_depth") >= F.lit(float(min_depth)))
    if max_depth is not None:
        out = out.where(F.col("end_depth") <= F.lit(float(max_depth)))
    return out


def fraction_key(col: str = "fraction") -> Column:
    """The fraction a scope matches on: ``D`` (dissolved) stays ``D``; anything
    else, NULL included, counts as total (``T``)."""
    return F.when(F.col(col) == "D", F.lit("D")).otherwise(F.lit("T"))


def match_analyte_scope(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Keep ``rows`` whose method, analyte and fraction key appear in ``scope``.

    ``scope`` holds ``analytic_method``, ``cas_rn`` and ``fraction`` (``T`` or
    ``D``; NULL is read as ``T``); ``rows`` hold ``analytic_method``,
    ``cas_rn`` and ``fraction``.  A semi join, so a scope row listed twice
    does not repeat result rows.
    """
    keyed = scope.select("analytic_method", "cas_rn", fraction_key("fraction").alias("_fraction_key")).distinct()
    return rows.withColumn("_fraction_key", fraction_key("fraction")).join(
        keyed, ["analytic_method", "cas_rn", "_fraction_key"], "left_semi").drop("_fraction_key")
