"""Reports called with parameters other than their standing ones, against the
same SQL with the parameter changed."""

from __future__ import annotations

import collections
import decimal

import duckdb
import pytest

from sitelab.plans import checks, laboratory
from sitelab.sources.schemas import SCHEMAS
from sitelab.sources.tables import SiteData
from sitelab.sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


def _variant(name: str, old: str, new: str) -> str:
    assert old in SQL[name], old
    return SQL[name].replace(old, new)


def _same(df, duck, sql):
    norm = lambda row: tuple(str(v) if isinstance(v, decimal.Decimal) else v for v in row)
    got = collections.Counter(norm(r) for r in df.collect())
    want = collections.Counter(norm(r) for r in duck.sql(sql).fetchall())
    assert got == want


def test_sdg_summary_with_a_task_list_reads_null_task_as_none(spark, duck, odd_dir):
    df = laboratory.sdg_summary(SiteData(spark, odd_dir), 14, ["none", "GWM-2015Q2 "])
    sql = _variant("sdg_summary", "WHERE facility_id = 14 AND upper(rtrim(sample_source)) = 'FIELD'",
                   "WHERE facility_id = 14 AND upper(rtrim(sample_source)) = 'FIELD'"
                   " AND coalesce(upper(rtrim(task_code)), 'NONE') IN ('NONE', 'GWM-2015Q2')")
    _same(df, duck, sql)
    assert df.count() > 0


def test_methods_summary_with_listed_sdgs_and_one_type(spark, duck, odd_dir):
    sdgs = [r[0] for r in duck.sql("SELECT DISTINCT upper(rtrim(lab_sdg)) FROM lab_test WHERE facility_id = 14 "
                                   "AND lab_sdg IS NOT NULL ORDER BY 1 LIMIT 5").fetchall()]
    df = laboratory.methods_summary(SiteData(spark, odd_dir), 14, None, "|".join(sdgs), ["n"])
    listed = ", ".join(f"'{s}'" for s in sdgs)
    sql = _variant("methods_summary", "AND s.sample_type IN ('N', 'FD', 'TB') AND t.sdg IS NOT NULL",
                   f"AND s.sample_type IN ('N') AND t.sdg IN ({listed})")
    _same(df, duck, sql)
    assert df.count() > 0


def test_integrity_report_restricted_to_listed_areas(spark, duck, odd_dir):
    df = checks.integrity_report(SiteData(spark, odd_dir), 14, ["ou-1 "])
    sql = _variant("integrity_report", "WHERE lt IS NOT NULL AND NOT contains(lt, 'IDW')",
                   "WHERE sub IN ('OU-1') AND lt IS NOT NULL AND NOT contains(lt, 'IDW')")
    _same(df, duck, sql)


def test_integrity_report_with_an_empty_area_list_checks_no_location(spark, odd_dir):
    rows = checks.integrity_report(SiteData(spark, odd_dir), 14, []).collect()
    assert {r.check_id: r.error_msg for r in rows if r.check_id in ("05", "06", "07")} == {
        "05": "ok", "06": "ok", "07": "ok"}


def test_rad_duplicate_validation_for_another_year(spark, duck, odd_dir):
    df = laboratory.rad_duplicate_validation(SiteData(spark, odd_dir), 14, 2016)
    sql = SQL["rad_duplicate_validation"].replace("TIMESTAMP '2015-01-01' AND s.sample_date < TIMESTAMP '2016-01-01'",
                                                  "TIMESTAMP '2016-01-01' AND s.sample_date < TIMESTAMP '2017-01-01'")
    assert sql != SQL["rad_duplicate_validation"]
    _same(df, duck, sql)


def test_rad_duplicate_validation_with_a_method_and_fraction_scope(spark, duck, odd_dir):
    data = SiteData(spark, odd_dir)
    scope = data.table("analyte_ref").where("analyte_group = 'RAD'").selectExpr(
        "analytic_method", "cas_rn", "CAST(NULL AS STRING) AS fraction")
    df = laboratory.rad_duplicate_validation(data, 14, 2015, method_scope=scope)
    sql = _variant("rad_duplicate_validation", "WHERE upper(rtrim(a.analyte_group)) = 'RAD'",
                   "WHERE upper(rtrim(a.analyte_group)) = 'RAD'"
                   " AND upper(rtrim(lt.analytic_method)) = upper(rtrim(a.analytic_method))"
                   " AND coalesce(upper(rtrim(lt.fraction)), 'T') <> 'D'")
    _same(df, duck, sql)
