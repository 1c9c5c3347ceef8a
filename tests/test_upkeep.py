"""Integrity rules on single made-up rows, and what the result stream writes as it grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelab.plans import checks
from sitelab.sources.schemas import SCHEMAS
from sitelab.sources.tables import SiteData


def rows_of(spark, table, *rows):
    """Made-up rows of a table; columns not given are NULL."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_sample_and_location_checks(spark):
    wells = rows_of(
        spark, "sampling_location",
        {"facility_id": 1, "sys_loc_code": "W1", "subfacility_code": "A", "loc_type": "MONITORING WELL",
         "well_segments": ["SCREENED INTERVAL"], "elev_refs": ["GROUND"]},
        {"facility_id": 1, "sys_loc_code": "W2", "subfacility_code": "A", "loc_type": "MONITORING WELL",
         "elev_refs": ["TOC"]},
        {"facility_id": 1, "sys_loc_code": "D1", "loc_type": "IDW DRUM"})
    coords = rows_of(spark, "location_coord", {"facility_id": 1, "sys_loc_code": "W1"})
    good = {"facility_id": 1, "sys_loc_code": "W1", "sample_source": "FIELD", "sample_type_code": "N", "task_code": "T",
            "matrix_code": "SO", "start_depth": 1.0, "end_depth": 2.0}
    samples = rows_of(
        spark, "field_sample", {**good, "sys_sample_code": "GOOD"},
        {**good, "sys_sample_code": "NO TASK", "task_code": None},
        {**good, "sys_sample_code": "NO SOURCE", "sample_source": None},
        {**good, "sys_sample_code": "NO END", "end_depth": None},
        {**good, "sys_sample_code": "DRUM", "end_depth": None, "sys_loc_code": "D1"},
        {**good, "sys_sample_code": "NOWHERE", "task_code": None, "sys_loc_code": "X"})

    def found(frame):
        return [(r.check_id, r.value_name, r.error_msg) for r in frame.collect()]

    assert found(checks.check_task_code(samples, wells)) == [("01", "NO TASK", "task code missing")]
    assert found(checks.check_sample_source(samples, wells)) == [("02", "NO SOURCE", "sample source missing")]
    assert found(checks.check_sample_depth(samples, wells)) == [("08", "NO END", "missing end depth")]
    assert found(checks.check_coordinates(wells, coords)) == [("05", "W2", "Missing Coord")]
    assert [f[:2] for f in found(checks.check_screen_interval(wells))] == [("06", "W2")]
    assert found(checks.check_casing_elevation(wells)) == [("07", "W1", "Missing TOC in elev_refs")]


def test_a_site_without_data_passes_every_check(spark, data_root):
    rows = checks.integrity_report(SiteData(spark, str(data_root / "odd")), 999).collect()
    assert [r.check_id for r in rows] == [f"0{i}" for i in range(1, 10)]
    assert {r.error_msg for r in rows} == {"ok"}


def test_repeated_loads_replace_or_extend_what_readers_see(spark, make_tables, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from sitelab import jobs

    def given(value, day):
        return {"facility_id": 1, "test_id": 1, "cas_rn": "A", "result_numeric": value, "ebatch": day,
                "load_date": dt.datetime(2020, 1, day)}

    folder = make_tables(lab_result=[given(2.0, 2)], sampling_location=[{"facility_id": 1, "sys_loc_code": "mw-1 "}])
    assert [r.result_numeric for r in jobs.ingest_results(spark, folder).collect()] == [2.0]
    views = {t.name for t in spark.catalog.listTables() if t.name.startswith("current_results_")}
    # A second delivery to the same folder: an older version of one result, and a new one.
    rows = spark.read.parquet(f"{folder}/lab_result.parquet")
    more = rows.withColumn("result_numeric", F.lit(1.0)).withColumn("load_date", F.lit("2019-01-01").cast("timestamp_ntz"))
    more.union(more.withColumn("test_id", F.lit(2).cast("long"))).write.mode("append").parquet(f"{folder}/lab_result.parquet")
    assert sorted(r.result_numeric for r in jobs.ingest_results(spark, folder).collect()) == [1.0, 2.0]
    assert {t.name for t in spark.catalog.listTables() if t.name.startswith("current_results_")} == views
    for _ in range(2):
        assert [r.sys_loc_code for r in jobs.load_locations(spark, folder).collect()] == ["MW-1"]
