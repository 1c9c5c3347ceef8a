"""Result versions over made-up deliveries: how much one task sorts, and what the stream remembers."""

from __future__ import annotations

import datetime as dt

from sitelab.operators import current
from sitelab.sources.schemas import SCHEMAS
from sitelab.streaming.current_results import run_current_results_stream


def delivered(spark, *rows):
    """Made-up results: test id, day of the load, validator's qualifier."""
    names = SCHEMAS["lab_result"].names
    full = [{"facility_id": 1, "test_id": test, "cas_rn": "A", "ebatch": day, "load_date": dt.datetime(2020, 1, day),
             "validator_qualifiers": mark} for test, day, mark in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SCHEMAS["lab_result"])


def test_versions_are_paired_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 10, raising=False)
    # Each test has three loads; the first two repeat their row, and the second has no qualifier.
    rows = [(test, day, mark) for test in range(80) for day, mark in ((1, "U"), (1, "U"), (2, None), (2, None), (3, "J"))]
    versions = current.result_versions(delivered(spark, *rows))
    assert versions.rdd.getNumPartitions() == 40
    found = sorted((r.test_id, r.ebatch, r.new_ebatch or 0, r.new_validator or "") for r in versions.collect())
    assert found == [(test, *v) for test in range(80) for v in ((1, 2, ""), (2, 3, "J"), (3, 0, ""))]


def test_the_stream_holds_no_row_per_result_between_batches(spark, tmp_path):
    for name, rows in (("a", [(1, 3, "J"), (2, 1, "U")]), ("b", [(1, 2, "U"), (2, 2, None), (2, 2, None)])):
        delivered(spark, *rows).coalesce(1).write.parquet(str(tmp_path / "in" / name))
    table = run_current_results_stream(spark, str(tmp_path / "in" / "*"), str(tmp_path / "kept"), max_files_per_trigger=1)
    assert sorted((r.test_id, r.ebatch, r.validator_qualifiers) for r in table.collect()) == [(1, 3, "J"), (2, 2, None)]
    assert (tmp_path / "kept" / "progress" / "offsets").exists()
    assert not (tmp_path / "kept" / "progress" / "state").exists()
