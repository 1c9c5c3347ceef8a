"""Connected components of large graphs, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelab.session import checkpoint_root, fresh_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back, which cuts their lineage."""
    path = fresh_path(checkpoint_root(rows.sparkSession), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b`` in any order.  Returns ``node``
    and ``root`` for every node except the roots themselves.  Alternates two
    steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest it knows.  Neighbours are never gathered:
    a node with many links only takes part in a minimum and a join.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(ordered, "links")
    before, now = None, state(edges)
    while now[0] and now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stars.where("a != b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        rest = stars.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(rest.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
