"""Location reports: coordinate status and coverage, and shared coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelab.functions.codes import contains_any
from sitelab.operators.coordinates import cut_pair, cut_two_decimals, duplicate_groups
from sitelab.operators.scopes import subfacility_scope
from sitelab.sources.tables import SiteData


def coord_status(data: SiteData, facility_id: int, subfacility_codes=None,
                 one_row_per_location: bool = False) -> DataFrame:
    """Label each in-scope location ``Has Coord`` or ``Missing Coord``.

    The scope is resolved by ``subfacility_scope``.  A location appears once
    per coordinate row it has (repeats kept, as the report counts rows), or
    once as ``Missing Coord``; with ``one_row_per_location`` always once.
    Sorted by area, then location.
    """
    scope = subfacility_scope(data.table("site_area"), facility_id, subfacility_codes).select(
        "facility_id", "subfacility_code")
    locs = data.table("sampling_location", facility_id).join(scope, ["facility_id", "subfacility_code"], "left_semi")
    coords = data.table("location_coord", facility_id).select("facility_id", "sys_loc_code", F.lit(1).alias("_has"))
    if one_row_per_location:
        coords = coords.distinct()
    joined = locs.join(coords, ["facility_id", "sys_loc_code"], "left")
    return joined.select(
        "subfacility_code", "sys_loc_code", "loc_name",
        F.when(F.col("_has").isNotNull(), F.lit("Has Coord")).otherwise(F.lit("Missing Coord")).alias("coord_status"),
    ).orderBy("subfacility_code", "sys_loc_code")


def coord_coverage(status: DataFrame) -> DataFrame:
    """Rows missing and having coordinates per area of a ``coord_status`` report."""
    return status.groupBy("subfacility_code").agg(
        F.count(F.when(F.col("coord_status") == "Missing Coord", F.lit(1))).alias("missing_count"),
        F.count(F.when(F.col("coord_status") == "Has Coord", F.lit(1))).alias("has_count"),
    )


def _candidate_coords(data: SiteData, facility_id: int, exclude_patterns: list[str] | None = None) -> DataFrame:
    """Secondary, non lat/long coordinates of locations that have a sample.

    Locations whose code contains one of ``exclude_patterns`` are left out.
    """
    coords = data.table("location_coord", facility_id)
    if exclude_patterns:
        coords = coords.where(~contains_any("sys_loc_code", exclude_patterns))
    sampled = data.table("field_sample", facility_id).select("facility_id", "sys_loc_code")
    return coords.join(sampled, ["facility_id", "sys_loc_code"], "left_semi").where(
        (F.col("identifier") == "SECONDARY") & ~contains_any("coord_type_code", ["LAT"])
        & F.col("x_coord").isNotNull())


def duplicate_coords(data: SiteData, facility_id: int, exclude_patterns: list[str] | None = None) -> DataFrame:
    """Sampled locations whose cut x coordinates coincide, with numbered groups.

    When x has a point, x and y are each cut two characters after their own
    point (``cut_pair``); otherwise both stay whole.  An x held by more than
    one distinct (location, type, identifier, x, y) row, with more than one
    non-NULL y, forms a group; ``dup_id`` ranks the x texts.
    """
    x_cut, y_cut = cut_pair("x_coord", "y_coord")
    cand = _candidate_coords(data, facility_id, exclude_patterns).select(
        "facility_id", "sys_loc_code", "coord_type_code", "identifier", x_cut.alias("x_coord"), y_cut.alias("y_coord"),
    ).distinct()
    cond = (F.count("x_coord") > 1) & (F.count("y_coord") > 1)
    grouped = duplicate_groups(cand, ["x_coord"], cond)
    return grouped.select("sys_loc_code", "x_coord", "y_coord", "dup_id").distinct().orderBy("x_coord", "sys_loc_code")


def duplicate_coords_xy(data: SiteData, facility_id: int, exclude_patterns: list[str] | None = None) -> DataFrame:
    """Sampled locations whose cut x and y both coincide, at least two locations per pair.

    Each text is cut at its own point; ``dup_id`` ranks the (x, y) pairs.
    """
    cand = _candidate_coords(data, facility_id, exclude_patterns).where(F.col("y_coord").isNotNull()).select(
        "facility_id", "sys_loc_code",
        cut_two_decimals("x_coord").alias("x_coord"), cut_two_decimals("y_coord").alias("y_coord"),
    ).distinct()
    cond = F.count(F.lit(1)) > 1  # rows are distinct per location
    grouped = duplicate_groups(cand, ["x_coord", "y_coord"], cond)
    return grouped.select("sys_loc_code", "x_coord", "y_coord", "dup_id").orderBy("x_coord", "y_coord", "sys_loc_code")
