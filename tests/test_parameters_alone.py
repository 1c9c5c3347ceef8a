"""Parameters given alone or left out, replaced tables, and numbering under other session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitelab.functions.labels import template_label
from sitelab.operators.families import resolve_families
from sitelab.plans.laboratory import qualifier_summary
from sitelab.plans.reporting import reportable_results, stats_table
from sitelab.sources.tables import SiteData


@pytest.fixture
def data(spark, data_root):
    return SiteData(spark, str(data_root / "odd"))


def test_an_end_date_alone_restricts_the_report(data):
    whole = reportable_results(data, 14)
    early = reportable_results(data, 14, end="2012-06-30")
    assert 0 < early.count() == whole.where("sample_date <= '2012-07-01 00:00:00'").count() < whole.count()


def test_other_analytes_go_before_the_latest_load_is_picked(data):
    plan = reportable_results(data, 14, analyte_groups=["VOC"])._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Window"):]
    every = reportable_results(data, 14).where("analyte_group = 'VOC'")
    assert 0 < every.count() == reportable_results(data, 14, analyte_groups=["VOC"]).count()


def test_no_limit_type_leaves_non_detects_without_a_label(data):
    rows = qualifier_summary(data, 14, {"M8260": ["ORGANIC"], "M6010": ["INORGANIC"]}, limit_type=None)
    counts = rows.groupBy(F.col("lab_result").isNull().alias("none")).count().collect()
    assert {r.none for r in counts} == {True, False}


def test_analytes_that_differ_in_digits_get_columns_of_their_own(spark):
    rows = spark.createDataFrame(
        [(14, "S1", "L", "d", "1,1-Dichloroethane", "Y", 2.0), (14, "S1", "L", "d", "1,2-Dichloroethane", "N", 3.0)],
        "facility_id int, sys_sample_code string, sys_loc_code string, sample_date string, chemical_name string, "
        "detect_flag string, report_value double")
    table = stats_table(rows, ["1,1-Dichloroethane", "1,2-Dichloroethane"])
    assert table.columns[3:] == ["____dichloroethane_value", "____dichloroethane_detect",
                                 "____dichloroethane_2_value", "____dichloroethane_2_detect"]
    assert tuple(table.first())[3:] == (2.0, 1, 3.0, 0)


def test_label_without_a_template(spark):
    row = spark.range(1).select(template_label(None, F.lit(1.5), F.lit("J"), F.lit("Y")).alias("x")).first()
    assert row.x == "1.5 J"


def test_unresolved_families_are_an_error(spark):
    rows = [(1, i, f"S{i}", f"S{i - 1}" if i else None) for i in range(20)]
    samples = spark.createDataFrame(
        rows, "facility_id int, sample_id long, sys_sample_code string, parent_sample_code string")
    assert resolve_families(samples).where("root_code = 'S0'").count() == 20
    with pytest.raises(RuntimeError):
        resolve_families(samples, max_rounds=1)
