"""Where jobs write their tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from sitelab import jobs
from sitelab.session import output_root

# Jobs that return a table which they wrote.
WRITING = [
    "delivery_quarantine",
    "exchange_locations",
    "exchange_results",
    "exceedance_alerts",
    "exchange_weather",
    "ingest_results",
    "load_coordinates",
    "load_field_readings",
    "load_samples",
    "load_locations",
    "load_tests",
    "stats_export",
    "publish_report",
    "stored_quantiles",
    "table_differences",
]


@pytest.fixture
def bare_cluster(spark, monkeypatch):
    """The session as on a cluster (a made-up one) that leaves the warehouse at Spark's default; its checkpoint folder."""
    monkeypatch.chdir(Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")).parent)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")
    return spark.sparkContext.getConf().get("spark.checkpoint.dir")


def test_tables_go_to_the_checkpoint_folder_of_a_cluster_without_a_warehouse(spark, bare_cluster):
    assert bare_cluster in output_root(spark)


@pytest.mark.parametrize("name", WRITING)
def test_jobs_write_on_a_cluster_without_a_warehouse(spark, bare_cluster, data_root, name):
    files = getattr(jobs, name)(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and all(bare_cluster in f for f in files)


@pytest.fixture
def no_warehouse(spark, monkeypatch):
    """The session as where nothing can be written to Spark's warehouse (a made-up path); its checkpoint folder."""
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: (
        "file:/dev/null/spark-warehouse" if key == "spark.sql.warehouse.dir" else get(conf, key, *default)))
    return spark.sparkContext.getConf().get("spark.checkpoint.dir")


@pytest.mark.parametrize("name", WRITING)
def test_jobs_write_where_the_warehouse_is_not_writable(spark, no_warehouse, data_root, name):
    files = getattr(jobs, name)(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and all(no_warehouse in f for f in files)
