"""Read the database's tables with declared schemas and normalised codes.

``read_table`` is the single scan every job goes through.  A site filter is a
plain predicate on ``facility_id`` so that it reaches the Parquet reader (and
partition pruning, for tables written partitioned by site); code normalisation
is a projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.functions.codes import norm, norm_list
from sitelab.sources.schemas import CODE_COLUMNS, CODE_LIST_COLUMNS, SCHEMAS

NOT_MEASURED = ("NM", "--")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table exactly as delivered, typed by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Apply the table's code normalisation, keeping column order.

    The projection is written as SQL expressions and applied in one
    ``selectExpr``, which builds the plan in a single call however wide the
    table is.
    """
    codes = set(CODE_COLUMNS.get(name, ()))
    lists = set(CODE_LIST_COLUMNS.get(name, ()))
    exprs = []
    for field in df.schema.fields:
        c = field.name
        if c in codes:
            exprs.append(f"upper(rtrim(`{c}`)) AS `{c}`")
        elif c in lists:
            exprs.append(f"transform(`{c}`, x -> upper(rtrim(x))) AS `{c}`")
        elif name == "field_sample" and c == "duration_unit":
            exprs.append(f"lower(trim(`{c}`)) AS `{c}`")
        else:
            exprs.append(f"`{c}`")
    return df.selectExpr(*exprs)


def is_not_measured(col: str = "param_value"):
    """True when a field reading's value is a not-measured marker (``NM``, ``--``), any case or blanks."""
    return F.upper(F.trim(F.col(col))).isin(*NOT_MEASURED)


def normalise_markers(df: DataFrame, col: str = "param_value") -> DataFrame:
    """Rewrite not-measured markers to exactly ``NM`` or ``--``; other values stay as delivered."""
    return df.withColumn(col, F.when(is_not_measured(col), F.upper(F.trim(F.col(col)))).otherwise(F.col(col)))


def read_table(spark: SparkSession, data_dir: str, name: str,
               facility_id: int | None = None, normalised: bool = False) -> DataFrame:
    """A normalised table, optionally restricted to one site.

    ``normalised`` says the folder holds tables written by the load jobs, whose
    codes are already normalised; they are read as stored, so a filter on a
    code column is a plain comparison that reaches the Parquet scan.
    """
    df = read_raw(spark, data_dir, name)
    if facility_id is not None and "facility_id" in df.columns:
        df = df.where(F.col("facility_id") == F.lit(int(facility_id)))
    return df if normalised else normalise(df, name)


class SiteData:
    """The tables of one data folder, read lazily and normalised.

    ``SiteData(spark, path).table("field_sample", facility_id=14)`` is the
    usual entry point of a report.  DataFrames are immutable and lazy, so a
    table asked for twice by one job is built once; the data itself is read
    only when an action runs.

    With ``normalised=True`` the folder is the output of ``load_database``:
    codes are stored normalised and the site tables are partitioned by
    ``facility_id``, so a site filter prunes whole partitions and code filters
    are pushed into the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, normalised: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.normalised = normalised
        self._tables: dict[tuple[str, int | None], DataFrame] = {}
        self._row_bounds: dict[tuple[str, int], int] = {}

    def table(self, name: str, facility_id: int | None = None) -> DataFrame:
        key = (name, None if facility_id is None else int(facility_id))
        if key not in self._tables:
            self._tables[key] = read_table(self.spark, self.data_dir, name, facility_id, self.normalised)
        return self._tables[key]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def row_bound(self, name: str, max_rows: int) -> int:
        """Rows of table ``name``, counted up to ``max_rows + 1`` once per instance.

        Any filter or projection of the table holds at most this many rows,
        which is what a broadcast decision needs.
        """
        key = (name, max_rows)
        if key not in self._row_bounds:
            self._row_bounds[key] = self.raw(name).limit(max_rows + 1).count()
        return self._row_bounds[key]
