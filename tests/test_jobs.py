"""Job-level laws on the shipped tables: approximate percentiles against exact
ranks, the stream against the batch merge, publishing, integrity report laws,
and plan shape for every job."""

from __future__ import annotations

import bisect
import collections
import io
from contextlib import redirect_stdout

import duckdb
import pytest

from sitelab import jobs
from sitelab.plans import checks
from sitelab.plans.locations import coord_status
from sitelab.sources.tables import SiteData
from sitelab.sql import reference_sql


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_analyte_quantiles_are_within_one_percent_of_exact_ranks(spark, odd_dir):
    got = jobs.analyte_quantiles(spark, odd_dir).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lab_result AS SELECT * FROM read_parquet('{odd_dir}/lab_result.parquet')")
    # The exact detected values per site and analyte, from the current results stated in SQL.
    frag = reference_sql()["ingest_results"]
    values = collections.defaultdict(list)
    for f, cas, v in con.sql(f"SELECT facility_id, cas_rn, result_numeric FROM ({frag}) "
                             "WHERE detect_flag = 'Y' AND result_numeric IS NOT NULL").fetchall():
        values[(f, cas)].append(v)
    assert {(r.facility_id, r.cas_rn) for r in got} == set(values)
    for r in got:
        exact = sorted(values[(r.facility_id, r.cas_rn)])
        n = len(exact)
        assert r.n == n and r.max_value == exact[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(exact, v), bisect.bisect_right(exact, v)
            assert lo < hi, "a percentile must be one of the values"
            target = q * n
            assert lo - 1 - 0.01 * n <= target <= hi + 1 + 0.01 * n, (r, q)


def test_stream_ends_equal_to_the_batch_merge(spark, small_dir):
    streamed = jobs.current_results_stream(spark, small_dir)
    batch = jobs.ingest_results(spark, small_dir).select(*streamed.columns)
    assert collections.Counter(map(tuple, streamed.collect())) == collections.Counter(map(tuple, batch.collect()))


def test_integrity_report_laws(spark, odd_dir):
    data = SiteData(spark, odd_dir)
    rows = checks.integrity_report_all(data).collect()
    by_site = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in rows:
        by_site[r.facility_id][r.check_id].add("ok" if r.error_msg == "ok" else "finding")
    sites = {r.facility_id for r in data.table("site").collect()}
    assert set(by_site) == sites
    for site, ids in by_site.items():
        assert sorted(ids) == [f"{i:02d}" for i in range(1, 10)], site
        assert all(len(kinds) == 1 for kinds in ids.values()), site
    single = checks.integrity_report(data, 14).collect()
    assert collections.Counter(map(tuple, single)) == collections.Counter(tuple(r)[1:] for r in rows
                                                                          if r.facility_id == 14)


def test_integrity_report_is_sorted(spark, odd_dir):
    rows = checks.integrity_report(SiteData(spark, odd_dir), 14).collect()
    keys = [(r.check_id, r.value_name) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], "" if k[1] is None else k[1]))


PLAN_FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                                         and getattr(jobs, n).__module__ == jobs.__name__))
def test_plans_have_no_python_functions_or_cartesian_joins(spark, small_dir, name):
    buf = io.StringIO()
    with redirect_stdout(buf):
        getattr(jobs, name)(spark, small_dir).explain()
    plan = buf.getvalue()
    assert not [word for word in PLAN_FORBIDDEN if word in plan]


def test_stream_is_order_free_and_survives_a_restart(spark, odd_dir, tmp_path):
    from sitelab.operators.current import current_results
    from sitelab.sources.tables import normalise, read_raw
    from sitelab.streaming.current_results import STREAM_COLUMNS, run_current_results_stream

    raw = read_raw(spark, odd_dir, "lab_result")
    source = tmp_path / "deliveries"
    state = str(tmp_path / "state")

    def deliver(i, lo, hi):
        part = raw.where((raw.load_date >= f"{lo}-01-01") & (raw.load_date < f"{hi}-01-01"))
        part.coalesce(1).write.parquet(str(source / f"batch-{i}.parquet"))

    # Newest loads arrive first, so later files hold older rows that must not win.
    for i, (lo, hi) in enumerate([(2028, 2100), (2019, 2028), (2012, 2019)]):
        deliver(i, lo, hi)
    # One file per batch.
    run_current_results_stream(spark, str(source / "*"), state, max_files_per_trigger=1)
    # The restart resumes with the one new delivery; a third run finds nothing new.
    deliver(3, 1900, 2012)
    streamed = run_current_results_stream(spark, str(source / "*"), state, max_files_per_trigger=1)
    again = run_current_results_stream(spark, str(source / "*"), state, max_files_per_trigger=1)
    batch = current_results(normalise(raw, "lab_result")).select(*STREAM_COLUMNS)
    expected = collections.Counter(map(tuple, batch.collect()))
    assert collections.Counter(map(tuple, streamed.collect())) == expected
    assert collections.Counter(map(tuple, again.collect())) == expected


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, odd_dir, tmp_path):
    from sitelab.sources.tables import read_raw
    from sitelab.streaming.alerts import run_exceedance_alerts

    raw, data, state = read_raw(spark, odd_dir, "lab_result"), SiteData(spark, odd_dir), str(tmp_path / "state")
    for part in (2, 0, 1):  # later loads first; the first part arrives twice
        for copy in range(1 + (part == 2)):
            raw.where(raw.ebatch % 3 == part).coalesce(1).write.parquet(str(tmp_path / "in" / f"{part}-{copy}.parquet"))
        alerts = run_exceedance_alerts(data, str(tmp_path / "in" / "*"), state, max_files_per_trigger=1)
    whole = jobs.exceedance_alerts(spark, odd_dir)
    assert whole.count()
    assert collections.Counter(map(tuple, alerts.collect())) == collections.Counter(map(tuple, whole.collect()))


def test_reports_on_loaded_tables_equal_reports_on_delivered_tables(spark, odd_dir, tmp_path, capsys):
    from sitelab.plans import laboratory, reporting
    from sitelab.sources.loaders import load_database

    folder = load_database(spark, odd_dir, str(tmp_path / "db"))
    raw, loaded = SiteData(spark, odd_dir), SiteData(spark, folder, normalised=True)
    reports = [
        lambda d: laboratory.sdg_summary(d, 14, None),
        lambda d: laboratory.rad_duplicate_validation(d, 14, 2015),
        lambda d: checks.integrity_report(d, 14),
        lambda d: coord_status(d, 14, ["OU-1", "AOC-1"]),
        lambda d: reporting.report_results(reporting.reportable_results(d, 14, "RL", "ug/l", matrix_codes=["WG"])),
    ]
    for report in reports:
        assert collections.Counter(map(tuple, report(loaded).collect())) == \
            collections.Counter(map(tuple, report(raw).collect()))
    # On loaded tables the site filter prunes partitions and code filters reach the scan.
    reporting.reportable_results(loaded, 14, "RL", None, matrix_codes=["WG"]).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(facility_id" in plan and "EqualTo(matrix_code,WG)" in plan


def test_coordinate_reports_are_sorted_and_groups_are_numbered_without_gaps(spark, data_root):
    from sitelab.plans.locations import duplicate_coords

    data = SiteData(spark, str(data_root / "sf0.1"))
    status = coord_status(data, 14, None).collect()
    keys = [("" if r.subfacility_code is None else r.subfacility_code, r.sys_loc_code) for r in status]
    assert keys == sorted(keys)
    groups = duplicate_coords(data, 14).collect()
    assert groups, "the larger tables hold shared coordinates"
    order = [(r.x_coord, r.sys_loc_code) for r in groups]
    assert order == sorted(order)
    ids = sorted({r.dup_id for r in groups})
    assert ids == list(range(1, len(ids) + 1))
    by_x = {}
    for r in groups:
        assert by_x.setdefault(r.x_coord, r.dup_id) == r.dup_id


def test_reports_read_only_the_result_columns_they_use(spark, small_dir, capsys):
    for name in ("check_qualifier_mismatch", "report_results", "pair_primary_duplicate"):
        getattr(jobs, name)(spark, small_dir).explain()
        plan = capsys.readouterr().out
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "lab_result" in line]
        assert scans, name
        assert all("result_comment" not in line for line in scans), name


def test_result_table_is_filtered_at_the_scan_and_shuffled_once(spark, small_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.report_results(spark, small_dir).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = capsys.readouterr().out.splitlines()
    scan = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "lab_result" in line]
    assert len(scan) == 1 and "EqualTo(facility_id,14)" in lines[scan[0]]
    # Walking up from the scan, the first exchange partitions on (site, test) and no other
    # exchange sits between the result scan and the join with the tests.
    above = [line for line in lines[:scan[0]] if "Exchange" in line]
    assert "hashpartitioning(facility_id" in above[-1] and "test_id" in above[-1]


def test_code_case_and_file_layout_do_not_change_reports(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from sitelab.plans import reporting
    from sitelab.sources.schemas import CODE_COLUMNS, SCHEMAS
    from sitelab.sources.tables import read_raw

    folder = tmp_path / "recased"
    for name in SCHEMAS:
        df = read_raw(spark, odd_dir, name)
        for col in CODE_COLUMNS.get(name, ()):
            # Lower-case every code and add a trailing blank: the same codes, delivered differently.
            df = df.withColumn(col, F.concat(F.lower(F.col(col)), F.lit(" ")))
        df.repartition(7).write.parquet(str(folder / f"{name}.parquet"))
    before, after = SiteData(spark, odd_dir), SiteData(spark, str(folder))
    for report in (lambda d: checks.integrity_report(d, 14),
                   lambda d: reporting.report_results(reporting.reportable_results(d, 14, "RL", "ug/l"))):
        assert collections.Counter(map(tuple, report(after).collect())) == \
            collections.Counter(map(tuple, report(before).collect()))
