"""Running totals over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelab.session import checkpoint_root, fresh_path


def running_totals(rows: DataFrame, group: list[str], order: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row the total of some columns over the earlier rows of its group, by ``order``.

    ``columns`` maps the columns to the names of their totals.  ``order`` must
    be distinct within a group.  A window over the groups would send a large
    one to a single task; instead the rows are dealt to ranges of (group,
    order), summed inside each range, and raised by the totals of the group's
    earlier ranges, of which there is one row per range and group.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, *group, order).withColumn("_range", F.spark_partition_id())
    # Stored once: a second evaluation could sample other range bounds.
    path = fresh_path(checkpoint_root(spark), "running_totals")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range", *group).orderBy(order).rowsBetween(*before)
    earlier = Window.partitionBy(*[f"_{g}" for g in group]).orderBy("_of").rowsBetween(*before)
    held = ranged.groupBy(F.col("_range").alias("_of"), *[F.col(g).alias(f"_{g}") for g in group]).agg(
        *[F.sum(c).alias(f"_{c}") for c in columns])
    held = held.select("_of", *[f"_{g}" for g in group],
                       *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    same = F.col("_range") == F.col("_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_own_{c}") for c in columns])
    return local.join(held, same).select(
        *rows.columns, *[(F.col(f"_own_{c}") + F.col(f"_{c}")).alias(name) for c, name in columns.items()])
