"""Streams that keep one row per key: the best one seen so far, by an order that does not depend on arrival."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelab.operators.current import dealt_by_size
from sitelab.session import checkpoint_root, fresh_path
from sitelab.sources.schemas import SCHEMAS


def delivery_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 64) -> DataFrame:
    """Result deliveries as a stream, in file order, with the declared schema."""
    return (
        spark.readStream.schema(SCHEMAS["lab_result"])
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def best_per_key(rows: DataFrame, key: tuple[str, ...], order: Column) -> DataFrame:
    """The row of each key that is greatest by ``order``; rows that tie must be equal."""
    place = F.row_number().over(Window.partitionBy(*key).orderBy(order.desc()))
    return rows.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def keep_best_rows(stream: DataFrame, key: tuple[str, ...], order: Column, state_dir: str) -> DataFrame:
    """Consume all rows that have arrived and return the best row of each key since the stream began.

    The best rows of each batch are appended to a table, and the result is the
    best row per key of that table.  So the stream itself remembers only which
    files it has read, and no executor has to hold a row for every key.  A
    batch that is written again after a stop adds rows that are already there,
    which changes nothing.  A rerun with the same ``state_dir`` resumes where
    the last one stopped.
    """
    spark, updates = stream.sparkSession, f"{state_dir.rstrip('/')}/updates"

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        best_per_key(batch.repartition(parts, *key), key, order).write.parquet(f"{updates}/batch-{batch_id}-{uuid.uuid4().hex}")

    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(f"{updates}/none")
    (stream.writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{state_dir.rstrip('/')}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    written = spark.read.schema(stream.schema).option("recursiveFileLookup", "true").parquet(updates)
    return best_per_key(dealt_by_size(written, *key), key, order)


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh state folder under the session's checkpoint directory."""
    return fresh_path(checkpoint_root(spark), name)
