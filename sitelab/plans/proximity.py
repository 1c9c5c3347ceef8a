"""Reports that match what lies close together: locations on the ground, codes in spelling, points of a plume map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelab.functions.numbers import text_to_number
from sitelab.operators.coordinates import attach_coordinates
from sitelab.plans.monitoring import groundwater_elevation
from sitelab.sources.tables import SiteData


def positions(data: SiteData, facility_id: int | None = None, coord_type: str = "SP") -> DataFrame:
    """``facility_id``, ``sys_loc_code``, ``x`` and ``y`` of every location whose coordinates are plain numbers."""
    placed = attach_coordinates(data.table("sampling_location", facility_id).select("facility_id", "sys_loc_code"),
                                data.table("location_coord", facility_id), coord_type)
    placed = placed.select("facility_id", "sys_loc_code", text_to_number("x_coord").alias("x"),
                           text_to_number("y_coord").alias("y"))
    return placed.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _cells(value: Column, size: float, reach: int) -> Column:
    """The number of a value's grid cell and those of its neighbours up to ``reach`` cells away."""
    own = F.floor(value / size)
    return F.explode(F.sequence(own - reach, own + reach))


def near_coords(data: SiteData, facility_id: int | None = None, feet: float = 25.0) -> DataFrame:
    """Pairs of a site's locations at most ``feet`` apart, as candidates for one place entered twice.

    Each pair appears once, the smaller code first; pairs are not chained.
    Locations are looked up in a grid of cells as wide as the distance, so each
    meets only those of its own and the neighbouring cells.
    """
    places = positions(data, facility_id)
    cell = places.select("facility_id", F.col("sys_loc_code").alias("sys_loc_code_b"), F.col("x").alias("x_b"),
                         F.col("y").alias("y_b"), F.floor(F.col("x") / feet).alias("column"),
                         F.floor(F.col("y") / feet).alias("row"))
    around = places.withColumn("column", _cells(F.col("x"), feet, 1)).withColumn("row", _cells(F.col("y"), feet, 1))
    pairs = around.join(cell, ["facility_id", "column", "row"]).where(F.col("sys_loc_code") < F.col("sys_loc_code_b"))
    east, north = F.col("x") - F.col("x_b"), F.col("y") - F.col("y_b")
    return pairs.select("facility_id", F.col("sys_loc_code").alias("sys_loc_code_a"), "sys_loc_code_b",
                        F.sqrt(east * east + north * north).alias("distance_ft")).where(F.col("distance_ft") <= feet)


def shortened(code: Column) -> Column:
    """Hashes of a code and of the code without each of its characters.

    Two codes one edit apart share a hash: the longer code without the extra
    character is the shorter one, and two of one length are equal without the
    character in which they differ.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(code)), lambda i: F.xxhash64(
        F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))))
    return F.array_distinct(F.array_append(without, F.xxhash64(code)))


def location_suggestions(data: SiteData, facility_id: int | None = None) -> DataFrame:
    """For custody-form lines that name an unknown location, the site's locations one typing error away.

    A typing error is one character inserted, deleted or replaced.  Every line
    with an unknown code has a row, with NULLs if no location is that close;
    lines without a code have none.  ``sampled_that_day`` says whether the
    suggested location was sampled on the line's day.

    Distinct codes are compared, and only those that share a shortened form.
    """
    code = F.trim("sys_loc_code")
    site = ["facility_id", "written_code"]
    lines = (data.table("custody_entry", facility_id).where(F.length(code) > 0)
             .select("facility_id", "entry_id", code.alias("written_code"), F.to_date("collected").alias("day")))
    known = data.table("sampling_location", facility_id).select("facility_id", code.alias("written_code")).distinct()
    unknown = lines.join(known, site, "left_anti")
    written = unknown.select(*site).distinct().select(*site, F.explode(shortened(F.col("written_code"))).alias("form"))
    named = known.select("facility_id", F.col("written_code").alias("suggested_code"),
                         F.explode(shortened(F.col("written_code"))).alias("form"))
    close = written.join(named, ["facility_id", "form"]).where(F.levenshtein("written_code", "suggested_code") == 1)
    suggested = unknown.join(close.select(*site, "suggested_code").distinct(), site, "left")
    sampled = data.table("field_sample", facility_id).select(
        "facility_id", code.alias("suggested_code"), F.to_date("sample_date").alias("day"), F.lit("Y").alias("sampled"))
    found = suggested.join(sampled.distinct(), ["facility_id", "suggested_code", "day"], "left")
    return found.select("facility_id", "entry_id", "written_code", "suggested_code", F.when(
        F.col("suggested_code").isNotNull(), F.coalesce("sampled", F.lit("N"))).alias("sampled_that_day"))


def flow_direction(data: SiteData, facility_id: int | None = None) -> DataFrame:
    """Direction and gradient of groundwater flow per site and quarter, from a plane through the water levels.

    Each well counts once a quarter, with its latest gauging.  The plane is
    fitted by least squares; ``direction_deg`` is the compass bearing in which
    it falls.  Fewer than three wells, or wells in one line, give no plane, and
    a level plane has no direction.

    The plane follows from variances and covariances, which Spark merges from
    partial sums, so no task holds a site's wells.
    """
    levels = groundwater_elevation(data, facility_id).where(F.col("gw_elevation").isNotNull())
    quarter = F.to_date(F.date_trunc("quarter", F.col("gauging_date"))).alias("quarter_start")
    wells = (levels.join(positions(data, facility_id), ["facility_id", "sys_loc_code"])
             .groupBy("facility_id", quarter, "sys_loc_code", "x", "y")
             .agg(F.max_by("gw_elevation", "gauging_date").alias("z")))
    sums = wells.groupBy("facility_id", "quarter_start").agg(
        F.count("*").alias("wells"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"),
        F.covar_pop("x", "y").alias("xy"), F.covar_pop("x", "z").alias("xz"), F.covar_pop("y", "z").alias("yz"))
    xx, yy, xy, xz, yz = map(F.col, ("xx", "yy", "xy", "xz", "yz"))
    spread = xx * yy - xy * xy
    fitted = F.when((F.col("wells") >= 3) & (spread > 1e-10 * xx * yy), spread)
    planes = sums.withColumn("east", (xz * yy - yz * xy) / fitted).withColumn("north", (yz * xx - xz * xy) / fitted)
    planes = planes.withColumn("gradient", F.sqrt(F.col("east") * F.col("east") + F.col("north") * F.col("north")))
    bearing = F.degrees(F.atan2(-F.col("east"), -F.col("north")))
    bearing = F.when(bearing < 0, bearing + 360).otherwise(bearing)
    return planes.select("facility_id", "quarter_start", "wells", "gradient", F.when(
        F.col("gradient") > 0, F.when(bearing < 360, F.abs(bearing)).otherwise(0.0)).alias("direction_deg"))


def plume_map(data: SiteData, rows: DataFrame, facility_id: int | None = None, spacing: int = 250,
              reach: float = 1000.0) -> DataFrame:
    """Concentration surface per site and analyte, interpolated between the latest groundwater results.

    ``rows`` are reportable results in each analyte's reporting unit.  Every
    grid point within ``reach`` feet of a well gets the mean of the wells that
    near, weighted by the inverse square of their distance, or the plain mean of
    wells exactly on it.  A location counts with its latest value, the largest
    of several.

    Each value is dealt to the grid points around it, a number that spacing and
    reach fix, and points add up their values.
    """
    site = ["facility_id", "sys_loc_code"]
    usable = rows.where((F.col("sample_type_code") == "N") & (F.col("matrix_code") == "WG")
                        & (F.coalesce("fraction", F.lit("")) != "D") & F.col("report_value").isNotNull())
    latest = usable.groupBy(*site, "cas_rn").agg(
        F.max(F.struct("sample_date", "report_value")).alias("latest"), F.max("report_unit").alias("unit"))
    wells = latest.select(*site, "cas_rn", "unit", F.col("latest.report_value").alias("c")).join(
        positions(data, facility_id), site)
    around = int(reach // spacing) + 1
    points = (wells.withColumn("column", _cells(F.col("x"), spacing, around)).withColumn("row", _cells(F.col("y"), spacing, around))
              .select("facility_id", "cas_rn", "unit", "c", "x", "y", (F.col("column") * spacing).alias("grid_x"),
                      (F.col("row") * spacing).alias("grid_y")))
    east, north = F.col("x") - F.col("grid_x"), F.col("y") - F.col("grid_y")
    points = points.withColumn("feet", F.sqrt(east * east + north * north)).where(F.col("feet") <= reach)
    weight = F.when(F.col("feet") > 0, 1 / (F.col("feet") * F.col("feet")))
    sums = points.groupBy("facility_id", "cas_rn", "grid_x", "grid_y").agg(
        F.count("*").alias("wells"), F.min("feet").alias("nearest_ft"), F.max("unit").alias("unit"),
        F.avg(F.when(F.col("feet") == 0, F.col("c"))).alias("there"),
        (F.sum(weight * F.col("c")) / F.sum(weight)).alias("mean"), F.min("c").alias("least"), F.max("c").alias("most"))
    # Rounding must not carry a mean out of the range of its values.
    inside = F.least(F.greatest(F.coalesce("there", "mean"), "least"), "most")
    return sums.select("facility_id", "cas_rn", "grid_x", "grid_y", "wells", "nearest_ft", inside.alias("value"), "unit")
