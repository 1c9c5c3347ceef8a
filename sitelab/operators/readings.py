"""Field readings matched to samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_day_readings(samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair samples with readings at the same site, location and calendar day.

    An equi-join on ``(facility_id, sys_loc_code, day)``: many-to-many, so a
    repeated reading gives a repeated row.  A sample without a location
    matches nothing.  The day key is computed on both sides so the join stays
    a hash or sort-merge join rather than a range join.
    """
    s = samples.where(F.col("sys_loc_code").isNotNull()).withColumn("_day", F.to_date("sample_date"))
    r = readings.withColumn("_day", F.to_date("measurement_date"))
    return s.join(r, ["facility_id", "sys_loc_code", "_day"]).drop("_day")
