"""Load jobs: read delivered tables with declared schemas, normalise codes and
write the database's tables partitioned by site.

Each load writes a new version of its table under the given output folder
(pass a fresh folder per run, as the standing jobs do); nothing written
earlier is removed, so readers switch to the new version as a whole.  Code
normalisation makes the output independent of the case and trailing blanks
of delivered codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.operators.current import current_results
from sitelab.sources.schemas import SCHEMAS
from sitelab.sources.sinks import write_table
from sitelab.sources.tables import normalise, normalise_markers, read_raw


def _target(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/tables/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, out_root: str, markers: bool = False,
               view: str | None = None) -> DataFrame:
    """Read ``name`` as delivered, normalise it and write it partitioned by site.

    ``markers`` also rewrites the not-measured markers of ``param_value``.
    A rerun with the same ``view`` replaces what readers of that view see.
    """
    df = normalise(read_raw(spark, data_dir, name), name)
    if markers:
        df = normalise_markers(df)
    return write_table(df, _target(out_root, name), view=view)


def load_locations(spark: SparkSession, data_dir: str, out_root: str, view: str | None = None) -> DataFrame:
    return load_table(spark, data_dir, "sampling_location", out_root, view=view)


def load_coordinates(spark: SparkSession, data_dir: str, out_root: str, view: str | None = None) -> DataFrame:
    """Every delivered coordinate row, repeats kept, x and y text untouched."""
    return load_table(spark, data_dir, "location_coord", out_root, view=view)


def load_samples(spark: SparkSession, data_dir: str, out_root: str, view: str | None = None) -> DataFrame:
    return load_table(spark, data_dir, "field_sample", out_root, view=view)


def load_tests(spark: SparkSession, data_dir: str, out_root: str, view: str | None = None) -> DataFrame:
    """Write the test table and the test-batch table without exact repeats; return the tests.

    With ``view``, the batches replace the view of that name with ``_batches``.
    """
    batches = normalise(read_raw(spark, data_dir, "test_batch_link"), "test_batch_link").distinct()
    write_table(batches, _target(out_root, "test_batch_link"), view=view and f"{view}_batches")
    return load_table(spark, data_dir, "lab_test", out_root, view=view)


def load_field_readings(spark: SparkSession, data_dir: str, out_root: str, view: str | None = None) -> DataFrame:
    """Write location and sample readings (all rows kept); return the location readings.

    With ``view``, the sample readings replace the view of that name with ``_of_samples``.
    """
    load_table(spark, data_dir, "sample_reading", out_root, view=view and f"{view}_of_samples")
    return load_table(spark, data_dir, "location_reading", out_root, markers=True, view=view)


def load_database(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Load every table of ``data_dir`` normalised, and return the folder to read them from.

    Each run writes a new, complete folder under ``out_root`` and returns it,
    so a reader sees one consistent load and nothing earlier is removed.  Site
    tables are partitioned by ``facility_id``; reference tables without a site
    column are written whole.  ``SiteData(spark, folder, normalised=True)``
    then runs every report on the loaded tables.  Result deliveries are loaded
    as delivered (all versions), since reports pick the current rows themselves.
    """
    from sitelab.session import fresh_path

    root = fresh_path(out_root.rstrip("/"), "database")
    for name in SCHEMAS:
        df = normalise(read_raw(spark, data_dir, name), name)
        if name == "location_reading":
            df = normalise_markers(df)
        if name == "test_batch_link":
            df = df.distinct()
        partition_by = ("facility_id",) if "facility_id" in df.columns else ()
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(_target(root, name))
    return f"{root}/tables"


def merge_results(deliveries: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert normalised deliveries into a current result table, latest load winning.

    The merge is the latest-per-key of the union, which is associative,
    commutative and idempotent: deliveries merged in any order, in several
    runs, or merged twice, give the same table.
    """
    rows = deliveries if current is None else current.unionByName(deliveries.select(*current.columns))
    return current_results(rows)


def ingest_results(spark: SparkSession, data_dir: str, out_root: str,
                   view: str | None = None) -> DataFrame:
    """Merge delivered results into the current table and write it partitioned by site.

    The current table is the one that ``view`` shows, if it exists; the view
    then shows the merged table.  Without a view the deliveries alone are
    merged.  The merged table goes to a new folder each run, so a stopped run
    leaves the previous table intact and a rerun redoes the same merge.
    """
    from sitelab.session import fresh_path

    deliveries = normalise(read_raw(spark, data_dir, "lab_result"), "lab_result")
    current = spark.table(view) if view and spark.catalog.tableExists(view) else None
    return write_table(merge_results(deliveries, current), fresh_path(out_root.rstrip("/"), "tables/current_result"),
                       view=view)


def raise_on_many(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` (a small lookup result) holds more than one row.

    The check is a filter, so the optimizer cannot prune it away the way it
    prunes an unused column.  The count is a window over the matches of a
    fixed reference table (the sites), which stay a handful of rows.
    """
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy())
    message = F.concat(F.lit(f"{what} matches "), F.col("_n").cast("string"), F.lit(" rows; expected one"))
    ok = F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.lit(True))
    checked = df.withColumn("_n", n).withColumn("_ok", ok)
    return checked.where(F.col("_ok")).drop("_n", "_ok")


def facility_by_name(sites: DataFrame, pattern: str) -> DataFrame:
    """The one site whose name matches a case-blind LIKE pattern (``%``, ``_``).

    No match gives no rows; several matches fail the job with their count.
    The site table is small and fixed, so counting the matches in a single
    window is cheap.
    """
    matched = sites.where(F.col("facility_name").ilike(pattern)).select("facility_id", "facility_name")
    return raise_on_many(matched, f"site name pattern {pattern!r}")
