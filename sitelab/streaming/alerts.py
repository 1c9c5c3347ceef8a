"""Alert a site, while lab deliveries arrive, when a location first exceeds an analyte's action level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelab.functions.numbers import text_to_number
from sitelab.operators.lookups import reference_lookup
from sitelab.operators.results import unit_factor, unit_key
from sitelab.session import fresh_path, output_root
from sitelab.sources.sinks import write_table
from sitelab.sources.tables import SiteData, normalise
from sitelab.streaming.best_rows import delivery_stream, keep_best_rows

ALERT_KEY = ("facility_id", "sys_loc_code", "cas_rn")


def exceedances(data: SiteData, delivered: DataFrame) -> DataFrame:
    """The delivered detects of primary samples above their analyte's action level, with value and level."""
    samples = data.table("field_sample").where((F.col("sample_type_code") == "N") & F.col("sys_loc_code").isNotNull())
    tests = data.table("lab_test").select("facility_id", "test_id", "sample_id").join(
        samples.select("facility_id", "sample_id", "sys_loc_code", "sys_sample_code", "sample_date"),
        ["facility_id", "sample_id"])
    levels = reference_lookup(data, "analyte_ref", data.table("analyte_ref").where("action_level <> 0").select(
        "cas_rn", "action_level", "action_level_unit"))
    detects = delivered.where((F.col("result_type_code") == "TRG") & (F.col("detect_flag") == "Y"))
    level = F.col("action_level") * unit_factor("action_level_unit", "result_unit")
    return detects.join(levels, "cas_rn").join(tests, ["facility_id", "test_id"]).select(
        *ALERT_KEY, "test_id", "sys_sample_code", "sample_date",
        F.coalesce("result_numeric", text_to_number("result_text")).alias("value"),
        unit_key("result_unit").alias("unit"), level.alias("level"), "load_date").where(F.col("value") > F.col("level"))


def run_exceedance_alerts(data: SiteData, source_dir: str, state_dir: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int = 64, view: str | None = None) -> DataFrame:
    """Consume every available delivery and write the alerts as a table: one per site, location and analyte.

    The alert is the exceedance of the earliest load; of several the one
    furthest above its level, then the lowest test number.  Deliveries may
    arrive in any order and more than once.  A later correction withdraws
    nothing.  With ``view``, readers of that view see the new table as a whole.
    """
    stream = normalise(delivery_stream(data.spark, source_dir, file_glob, max_files_per_trigger), "lab_result")
    earliest = F.struct(-F.unix_micros(F.col("load_date").cast("timestamp")), F.col("value") / F.col("level"),
                        -F.col("test_id"))
    alerts = keep_best_rows(exceedances(data, stream), ALERT_KEY, earliest, state_dir)
    return write_table(alerts, fresh_path(output_root(data.spark), "exceedance_alerts"), view=view)
