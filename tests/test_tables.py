"""Hand-made tables for the row rules: current results, sample families,
windows, scopes, site lookup, coordinate groups and the load jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitelab import jobs
from sitelab.operators.current import current_results
from sitelab.operators.families import resolve_families
from sitelab.operators.scopes import date_window, subfacility_scope
from sitelab.plans.locations import duplicate_coords, duplicate_coords_xy
from sitelab.sources.loaders import facility_by_name, merge_results
from sitelab.sources.tables import SiteData, normalise, read_raw

T0 = dt.datetime(2020, 1, 1)


def _result(test_id, cas, ebatch, day, val=None, text="1.0"):
    # A lab result row made up for the test.
    return {"facility_id": 1, "test_id": test_id, "cas_rn": cas, "ebatch": ebatch, "load_date": T0 + dt.timedelta(days=day),
            "validator_qualifiers": val, "result_text": text, "result_type_code": "TRG", "result_unit": "ug/l"}


def test_current_results_latest_load_wins_then_highest_batch(spark, make_tables):
    folder = make_tables(lab_result=[
        _result(1, "X", 10, 0, "J"), _result(1, "x ", 11, 5, "U"),            # later load wins, cas_rn normalised
        _result(2, "Y", 20, 3, "J"), _result(2, "Y", 21, 3, "R"),             # same time: higher batch wins
        _result(3, "Z", 30, 1, None), _result(3, "Z", 30, 1, None),           # exact repeats collapse
        _result(4, "Z", 40, 9, "A"), _result(4, "Z", 41, 2, "B"),             # a late, older row never wins
    ])
    cur = current_results(normalise(read_raw(spark, folder, "lab_result"), "lab_result"))
    got = sorted((r.test_id, r.cas_rn, r.ebatch, r.validator_qualifiers) for r in cur.collect())
    assert got == [(1, "X", 11, "U"), (2, "Y", 21, "R"), (3, "Z", 30, None), (4, "Z", 40, "A")]


def test_merging_deliveries_is_order_free_and_idempotent(spark, make_tables):
    folder = make_tables(lab_result=[_result(t, c, b, d) for t, c, b, d in
                                     [(1, "A", 1, 0), (1, "A", 2, 3), (2, "B", 1, 0), (2, "B", 3, 1), (3, "C", 2, 4)]])
    rows = normalise(read_raw(spark, folder, "lab_result"), "lab_result")
    first, second = rows.where("ebatch <= 1"), rows.where("ebatch > 1")
    all_at_once = merge_results(rows)
    in_order = merge_results(second, merge_results(first))
    reversed_order = merge_results(first, merge_results(second))
    twice = merge_results(rows, all_at_once)
    expected = sorted(map(tuple, all_at_once.collect()))
    for other in (in_order, reversed_order, twice):
        assert sorted(map(tuple, other.collect())) == expected


def test_sample_families_follow_chains_orphans_and_cycles(spark):
    # Sample codes and parent links made up for the test.
    rows = [(1, 1, "P", None), (1, 2, "D1", "p "), (1, 3, "D2", "D1"), (1, 4, "D3", "D2"),  # chain of three steps
            (1, 5, "O1", "GONE"), (1, 6, "O2", "O1"),                                     # stops at a missing parent
            (1, 7, "C1", "C2"), (1, 8, "C2", "C1"), (1, 9, "C3", "C1"),                  # cycle, and a sample into it
            (2, 10, "D1", "P")]                                                            # parent only at another site
    df = spark.createDataFrame(rows, "facility_id int, sample_id bigint, sys_sample_code string, parent_sample_code string")
    df = df.withColumn("parent_sample_code", F.upper(F.rtrim("parent_sample_code")))
    got = {r.sample_id: (r.root_code, r.depth, r.orphan) for r in resolve_families(df).collect()}
    assert got == {1: ("P", 0, "N"), 2: ("P", 1, "N"), 3: ("P", 2, "N"), 4: ("P", 3, "N"),
                   5: ("O1", 0, "Y"), 6: ("O1", 1, "Y"),
                   7: (None, None, "N"), 8: (None, None, "N"), 9: (None, None, "N"),
                   10: ("D1", 0, "Y")}


def test_date_window_includes_midnight_after_the_end(spark):
    times = [dt.datetime(2014, 12, 31, 23, 59), dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1),
             dt.datetime(2015, 2, 1, 0, 1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "sample_id int, sample_date timestamp_ntz")
    assert sorted(r.sample_id for r in date_window(df, "2015-01-01", "2015-01-31").collect()) == [1, 2]
    assert date_window(df, None, "2015-01-31").count() == 0


def test_subfacility_scope_falls_back_only_when_no_code_exists(spark):
    areas = spark.createDataFrame([(1, "OU-1", "a"), (1, "OU-2", "b"), (2, "AOC-1", "c")],
                                  "facility_id int, subfacility_code string, subfacility_name string")
    codes = lambda c: sorted(r.subfacility_code for r in subfacility_scope(areas, 1, c).collect())
    assert codes(["ou-1 "]) == ["OU-1"]
    assert codes(["AOC-99"]) == ["OU-1", "OU-2"]          # exists nowhere: the whole site
    assert codes(["AOC-1"]) == []                         # exists only at another site: nothing
    assert codes([]) == []
    assert codes("OU-1|OU-2") == ["OU-1", "OU-2"]


def test_facility_by_name(spark):
    # Site names made up for the test.
    sites = spark.createDataFrame([(1, "North Rail Yard"), (2, "South RAIL YARD"), (3, "Mill Pond")],
                                  "facility_id int, facility_name string")
    assert [r.facility_id for r in facility_by_name(sites, "%pond%").collect()] == [3]
    assert facility_by_name(sites, "%quarry%").count() == 0
    with pytest.raises(Exception, match="2 rows"):
        facility_by_name(sites, "%rail yard%").collect()


def _coord(loc, x, y, ident="Secondary", kind="SP"):
    # A coordinate row made up for the test.
    return {"facility_id": 1, "sys_loc_code": loc, "coord_type_code": kind, "identifier": ident,
            "x_coord": x, "y_coord": y}


def test_duplicate_coords_match_cut_x_and_number_groups(spark, make_tables):
    samples = [{"facility_id": 1, "sample_id": i, "sys_sample_code": f"S{i}", "sys_loc_code": loc,
                "sample_type_code": "N", "matrix_code": "WG", "sample_date": T0}
               for i, loc in enumerate(["a", "B", "c", "d", "e"])]
    coords = [_coord("A", "100.123", "5.55"), _coord("b ", "100.129", "6.6"),      # same cut x: group 1
              _coord("C", "200.1", "7"), _coord("D", "200.1", None),              # only one non-NULL y: no group
              _coord("E", "100.12", "5.55", kind="LAT LONG"),                     # lat/long is never a candidate
              _coord("F", "100.12", "5.55"),                                      # no sample at F
              _coord("A", "300", "1.0"), _coord("B", "300", "1.0", kind="UTM")]   # no point: whole text, group 2
    folder = make_tables(field_sample=samples, location_coord=coords)
    data = SiteData(spark, folder)
    got = sorted(map(tuple, duplicate_coords(data, 1).collect()))
    assert got == [("A", "100.12", "5.55", 1), ("A", "300", "1.0", 2), ("B", "100.12", "6.6", 1),
                   ("B", "300", "1.0", 2)]
    xy = sorted(map(tuple, duplicate_coords_xy(data, 1).collect()))
    assert xy == [("A", "300", "1.0", 1), ("B", "300", "1.0", 1)]


def test_loads_do_not_depend_on_code_case(spark, make_tables, tmp_path):
    # A location made up for the test, with raw-looking codes.
    rows = [{"facility_id": 1, "sys_loc_code": "mw-1 ", "loc_name": "Ünïcode well", "subfacility_code": "ou-1",
             "loc_type": "Monitoring Well ", "loc_groups": ["lg-a ", "LG-B", "lg-a "], "well_segments": None,
             "elev_refs": []}]
    upper = [dict(rows[0], sys_loc_code="MW-1", subfacility_code="OU-1", loc_type="MONITORING WELL",
                  loc_groups=["LG-A", "LG-B", "LG-A"])]
    spark.conf.set("sitelab.output.dir", str(tmp_path / "out"))
    try:
        a = jobs.load_locations(spark, make_tables(sampling_location=rows))
        got = [tuple(r) for r in a.collect()]
    finally:
        spark.conf.unset("sitelab.output.dir")
    assert got == [(1, "MW-1", "Ünïcode well", "OU-1", "MONITORING WELL", ["LG-A", "LG-B", "LG-A"], None, [])]
    assert upper[0]["loc_groups"] == got[0][5]


def test_analyte_scope_matches_fraction_with_anything_but_dissolved_as_total(spark):
    from sitelab.operators.scopes import match_analyte_scope

    rows = spark.createDataFrame(
        [(1, "R900", "RN-1", "T"), (2, "R900", "RN-1", "D"), (3, "R900", "RN-1", None), (4, "R900", "RN-1", "N"),
         (5, "R903", "RN-1", "T"), (6, "R900", "RN-2", "D")],
        "test_id int, analytic_method string, cas_rn string, fraction string")
    scope = spark.createDataFrame([("R900", "RN-1", None), ("R900", "RN-1", "T"), ("R900", "RN-2", "D")],
                                  "analytic_method string, cas_rn string, fraction string")
    assert sorted(r.test_id for r in match_analyte_scope(rows, scope).collect()) == [1, 3, 4, 6]


def test_sample_display_code_prefers_the_name(spark):
    from sitelab.operators.pairing import display_code, family_code

    df = spark.createDataFrame([("S-1", None, "Well one"), ("S-1-FD", "S-1", None)],
                               "sys_sample_code string, parent_sample_code string, sample_name string")
    got = [(r[0], r[1]) for r in df.select(display_code(), family_code()).collect()]
    assert got == [("Well one", "S-1"), ("S-1-FD", "S-1")]


def test_lookup_broadcast_only_under_its_row_bound(spark, data_root, capsys):
    from sitelab.operators.lookups import reference_lookup

    data = SiteData(spark, str(data_root / "sf0.001"))
    assert data.row_bound("analyte_ref", 10) == 11          # counted only up to the limit
    assert data.row_bound("analyte_ref", 1000) < 1000       # a larger limit counts again
    big = reference_lookup(data, "analyte_ref", data.table("analyte_ref"), max_rows=10)
    small = reference_lookup(data, "analyte_ref", data.table("analyte_ref"), max_rows=1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for lookup, hinted in ((big, False), (small, True)):
            data.table("lab_result").join(lookup, "cas_rn").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == hinted
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_date_windows_do_not_depend_on_the_session_time_zone(spark):
    from sitelab.functions.dates import year_range

    times = [dt.datetime(2014, 12, 31, 23, 59), dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1),
             dt.datetime(2015, 2, 1, 0, 1), dt.datetime(2015, 12, 31, 23, 59, 59), dt.datetime(2016, 1, 1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "sample_id int, sample_date timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(r.sample_id for r in date_window(df, "2015-01-01", "2015-01-31").collect()) == [1, 2]
            assert sorted(r.sample_id for r in df.where(year_range("sample_date", 2015)).collect()) == [1, 2, 3, 4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_family_resolution_of_long_chains_equals_a_brute_force_walk(spark):
    # Sample codes made up for the test: a chain of 70 levels, a 5-cycle with a tail, orphans.
    parents = {f"C{i}": (f"C{i - 1}" if i else None) for i in range(70)}
    parents.update({f"Y{i}": f"Y{(i + 1) % 5}" for i in range(5)})
    parents.update({"T0": "Y0", "T1": "T0", "O0": "MISSING", "O1": "O0", "P": None})
    rows = [(1, i, code, parent) for i, (code, parent) in enumerate(sorted(parents.items()))]
    df = spark.createDataFrame(rows, "facility_id int, sample_id bigint, sys_sample_code string, parent_sample_code string")

    def walk(code):
        seen, depth = {code}, 0
        while True:
            parent = parents[code]
            if parent is None:
                return code, depth, "N"
            if parent not in parents:
                return code, depth, "Y"
            if parent in seen:
                return None, None, "N"
            seen.add(parent)
            code, depth = parent, depth + 1

    got = {r.sys_sample_code: (r.root_code, r.depth, r.orphan) for r in resolve_families(df).collect()}
    assert got == {code: walk(code) for code in parents}
