"""Every job with reference SQL returns the SQL's rows, as a multiset, on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys in every table;
the reference SQL (DuckDB) states each job's result independently of the
Spark plan.
"""

from __future__ import annotations

import collections
import decimal
import math

import duckdb
import pytest

from sitelab import jobs
from sitelab.sources.schemas import SCHEMAS
from sitelab.sql import reference_sql

SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    """Whether two rows are equal but for the last of twelve digits."""
    return all(math.isclose(x, y, rel_tol=2e-11) if isinstance(x, float) and isinstance(y, float) else x == y
               for x, y in zip(a, b, strict=True))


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


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rel = duck.sql(SQL[name])
    assert [f.name for f in df.schema.fields] == rel.columns
    got = collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    extra, missing = (sorted((a - b).elements(), key=str) for a, b in ((got, want), (want, got)))
    if len(extra) == len(missing) and all(map(_same, extra, missing)):
        return  # numbers on either side of a rounding step
    assert got == want, f"{name}: only in job {list((got - want).elements())[:3]}, only in SQL {list((want - got).elements())[:3]}"
