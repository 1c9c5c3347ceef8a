"""Scopes and options of the reports, and tables that later runs replace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitelab.operators.pairing import uncertainty_columns
from sitelab.plans.laboratory import rad_duplicate_validation
from sitelab.plans.locations import coord_status
from sitelab.plans.reporting import (
    exchange_locations,
    exchange_weather,
    reportable_results,
    results_trend,
    waste_screening,
)
from sitelab.sources.loaders import ingest_results, load_locations
from sitelab.sources.tables import SiteData

SITE = 14


@pytest.fixture
def data(spark, data_root):
    return SiteData(spark, str(data_root / "sf0.001"))


def some(rows, column):
    """The most frequent value of a column."""
    return rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).first()[0]


def test_fractions_and_sdgs_restrict_the_tests(data):
    every = reportable_results(data, SITE)
    dissolved = reportable_results(data, SITE, fractions=["D"]).count()
    assert 0 < dissolved == every.where("fraction = 'D'").count()
    assert reportable_results(data, SITE, fractions="T").count() == every.count() - dissolved
    tests = data.table("lab_test", SITE)
    sdg = some(tests, "lab_sdg")
    expected = every.join(tests.where(F.col("lab_sdg") == sdg).select("test_id"), "test_id", "left_semi").count()
    assert 0 < reportable_results(data, SITE, sdgs=[sdg]).count() == expected


def test_marks_of_results_not_validated_and_coordinates(data):
    rows = reportable_results(data, SITE, target_unit="ug/l")
    marked = results_trend(rows, "ug/l", None, show_val=True).where(F.col("label").endswith("[nv]")).count()
    assert 0 < marked == rows.where("validated_yn = 'N' and report_value is not null").count()
    coords = data.table("location_coord", SITE)
    screened = waste_screening(rows, {"ten": 10.0}, None, coords=coords, coord_type=some(coords, "coord_type_code"))
    assert screened.count() == rows.count() and screened.where("x_coord is not null").count() > 0


def test_each_location_once(data):
    once = coord_status(data, SITE, one_row_per_location=True)
    assert once.count() == once.select("subfacility_code", "sys_loc_code").distinct().count() > 0
    assert once.count() < coord_status(data, SITE).count()


def test_difference_as_numerator(spark):
    pair = spark.createDataFrame([(10.0, 4.0, "3", "4")], "primary_value double, dup_value double, "
                                 "primary_tpu string, dup_tpu string")
    shown = [uncertainty_columns(pair, numerator=n).select(F.col("stat").cast("string"), "flag").first()
             for n in ("primary", "difference")]
    assert [tuple(r) for r in shown] == [("2.00", "J"), ("1.20", "--")]


def made_up_site(spark, folder, results):
    """A site made up for the test: a primary and its laboratory replicate with one result each."""
    from sitelab.sources.schemas import SCHEMAS

    day = "2017-05-01 10:00:00"
    given = {
        "field_sample": [
            {"facility_id": SITE, "sample_id": 1, "sys_sample_code": "A", "sample_type_code": "N", "sample_date": day},
            {"facility_id": SITE, "sample_id": 2, "sys_sample_code": "A-LR", "sample_type_code": "LR",
             "parent_sample_code": "A", "sample_date": day}],
        "lab_test": [{"facility_id": SITE, "test_id": i, "sample_id": i, "analytic_method": "R900"} for i in (1, 2)],
        "test_batch_link": [{"facility_id": SITE, "test_id": i, "test_batch_type": "ANALYSIS"} for i in (1, 2)],
        "analyte_ref": [{"cas_rn": "X", "chemical_name": "Radium", "analyte_group": "RAD"}],
        "lab_result": [{"facility_id": SITE, "cas_rn": "X", "result_type_code": "TRG", "result_unit": "pci/l",
                        "result_error_delta": "1"} | r for r in results],
    }
    for name, rows in given.items():
        fields = SCHEMAS[name].fields
        texts = spark.createDataFrame(
            [tuple(None if r.get(f.name) is None else str(r[f.name]) for f in fields) for r in rows],
            ", ".join(f"`{f.name}` string" for f in fields))
        texts.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.dataType.typeName() == "array"
                       else F.col(f.name).cast(f.dataType) for f in fields]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("primary, expected", [
    ({"detect_flag": "Y", "result_text": "1.25", "result_numeric": 1.25}, 46.3),
    ({"detect_flag": "N", "reporting_detection_limit": "0.5"}, 20.0),
])
def test_converted_values_keep_the_figures_of_their_text(spark, tmp_path, primary, expected):
    replicate = {"test_id": 2, "detect_flag": "Y", "result_text": "1", "result_numeric": 1.0}
    folder = made_up_site(spark, tmp_path, [{"test_id": 1} | primary, replicate])
    rows = rad_duplicate_validation(SiteData(spark, folder), SITE, 2017, target_unit="bq/m3",
                                    factors=[("pci/l", "bq/m3", 37.0)])
    assert [r.primary_result for r in rows.collect()] == [expected]


def test_a_rerun_replaces_the_loaded_table(spark, data_root, tmp_path):
    for run, name in enumerate(("odd", "sf0.001")):
        loaded = load_locations(spark, str(data_root / name), f"{tmp_path}/{run}", view="loaded_locations")
        assert spark.table("loaded_locations").columns == loaded.columns
        assert spark.table("loaded_locations").count() == loaded.count() > 0


def test_deliveries_of_two_runs_merge_like_those_of_one(spark, data_root, tmp_path):
    every = spark.read.parquet(str(data_root / "odd" / "lab_result.parquet"))
    early = F.coalesce(F.col("test_id") % 2 == 0, F.lit(True)) | (F.col("cas_rn") > "5")
    every.where(early).write.parquet(f"{tmp_path}/one/lab_result.parquet")
    every.write.parquet(f"{tmp_path}/two/lab_result.parquet")
    ingest_results(spark, f"{tmp_path}/one", str(tmp_path), view="merged_results")
    merged = ingest_results(spark, f"{tmp_path}/two", str(tmp_path), view="merged_results")
    once = ingest_results(spark, f"{tmp_path}/two", str(tmp_path))
    assert merged.exceptAll(once).count() == once.exceptAll(merged).count() == 0 < merged.count()
    assert spark.table("merged_results").count() == merged.count()
