"""Quarantine of deliveries, releases compared by bucket, and percentiles from stored summaries."""

from __future__ import annotations

import bisect
import collections
import datetime as dt

from sitelab import jobs
from sitelab.operators.current import current_results
from sitelab.plans import deliveries
from sitelab.sources.tables import SiteData

DAY = dt.datetime(2020, 5, 1)


def rows(frame):
    return collections.Counter(tuple(map(str, r)) for r in frame.collect())


def test_accepted_and_quarantined_rows_are_the_delivered_ones(spark, data_root):
    data = SiteData(spark, str(data_root / "odd"))
    accepted, quarantined = deliveries.quarantine_deliveries(data)
    assert accepted.count() and quarantined.count()
    assert rows(accepted) + rows(quarantined.drop("reasons")) == rows(data.raw("lab_result"))


def test_every_reason_is_given(spark, make_tables):
    def result(test, **other):
        return {"facility_id": 1, "test_id": test, "cas_rn": "71-43-2 ", "ebatch": 5, "load_date": DAY, "detect_flag": "y",
                "result_numeric": 1.0} | other

    folder = make_tables(
        edd_load=[{"ebatch": 5}], analyte_ref=[{"cas_rn": "71-43-2"}],
        sampling_location=[{"facility_id": 1, "sys_loc_code": "MW-1"}, {"facility_id": 2, "sys_loc_code": "MW-2"}],
        field_sample=[{"facility_id": 1, "sample_id": 1, "sample_type_code": "n ", "sys_loc_code": "mw-1"},
                      {"facility_id": 1, "sample_id": 2, "sample_type_code": "FD", "sys_loc_code": "MW-2"},
                      {"facility_id": 1, "sample_id": 3, "sample_type_code": "TB"}],
        lab_test=[{"facility_id": 1, "test_id": t, "sample_id": s} for t, s in ((11, 1), (12, 2), (13, 3), (14, 4))],
        lab_result=[result(11), result(13, detect_flag="N", result_numeric=None, reporting_detection_limit=" 0.5 "),
                    result(12), result(14), result(15), result(11, ebatch=6, cas_rn="x"), result(11, detect_flag=None),
                    result(11, result_numeric=None, result_text="<5"), result(13, detect_flag="N", reporting_detection_limit="ND")])
    got = collections.Counter((r.test_id, r.reasons) for r in jobs.delivery_quarantine(spark, folder).collect())
    assert got == collections.Counter([(12, "NO_LOCATION"), (14, "NO_SAMPLE"), (15, "NO_TEST"), (11, "NO_LOAD,NO_ANALYTE"),
                                       (11, "NO_VALUE"), (11, "NO_VALUE"), (13, "NO_VALUE")])


def test_equal_buckets_are_not_read_and_swapped_releases_swap_changes(spark, data_root, capsys):
    current = current_results(SiteData(spark, str(data_root / "odd")).table("lab_result"))
    test = current.where("result_type_code = 'TRG' and validator_qualifiers is null").first()
    one = (current.test_id == test.test_id) & (current.cas_rn == test.cas_rn)
    old = deliveries.write_release(current, "old")
    assert deliveries.release_differences(old, old).count() == 0
    new = deliveries.write_release(current.where(~one), "new")
    found = deliveries.release_differences(old, new)
    assert [(r.test_id, r.change, r.changed_columns) for r in found.collect()] == [(test.test_id, "REMOVED", None)]
    assert [r.change for r in deliveries.release_differences(new, old).collect()] == ["ADDED"]
    found.explain()
    plan = capsys.readouterr().out
    bucket = old[0].where((old[0].test_id == test.test_id) & (old[0].cas_rn == test.cas_rn)).first().bucket
    assert plan.count(f"(bucket#") >= 2 and f"= {bucket})" in plan and "PartitionFilters: [isnotnull(bucket" in plan


def test_percentiles_from_summaries_are_within_one_percent(spark, data_root, tmp_path):
    delivered = SiteData(spark, str(data_root / "sf0.01")).table("lab_result")
    path = str(tmp_path / "summaries")
    late = delivered.ebatch % 3 == 0
    deliveries.summarise_loads(delivered.where(~late), path)
    deliveries.summarise_loads(delivered.where(late), path)  # a later run adds its loads alone
    values = collections.defaultdict(list)
    usable = "result_type_code = 'TRG' and detect_flag = 'Y' and result_numeric is not null"
    for r in delivered.where(usable).distinct().collect():
        values[r.facility_id, r.cas_rn, r.result_unit.strip().lower()].append((r.load_date.year, r.result_numeric))
    got = deliveries.stored_quantiles(spark.read.parquet(path)).collect()
    assert {(r.facility_id, r.cas_rn, r.unit, r.as_of_year) for r in got} == {
        (*key, year) for key, own in values.items() for year, _ in own}
    for r in got:
        exact = sorted(v for year, v in values[r.facility_id, r.cas_rn, r.unit] if year <= r.as_of_year)
        n = len(exact)
        assert (r.n, r.max_value) == (n, exact[-1])
        for rank, value in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            low, high = bisect.bisect_left(exact, value) + 1, bisect.bisect_right(exact, value)
            assert low <= high and low - max(1, 0.01 * n) <= rank * n <= high + max(1, 0.01 * n)
