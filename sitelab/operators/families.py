"""Sample families: resolve each sample to the root primary of its parent chain.

Chains of any depth are resolved by pointer doubling: every round, a sample
whose pointer has not reached a root jumps to its pointer's pointer, so a
chain of length L resolves in about log2(L) rounds, each one equi-join.  A
round that resolves nothing new leaves only samples in or leading into a
cycle, which get NULL root and depth.  Each round's state is written once
as a table in the session's checkpoint folder and read back, which keeps the
plan one join long and survives lost executors; the join on the pointer (a
parent with very many duplicates is a hot key) is left to adaptive
execution's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelab.session import checkpoint_root, fresh_path


def resolve_families(samples: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``sample_id, sys_sample_code, root_code, depth, orphan`` for every sample."""
    spark = samples.sparkSession
    folder = fresh_path(checkpoint_root(spark), "sample_families")

    def materialise(df: DataFrame, step: int) -> DataFrame:
        path = f"{folder}/round={step}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    nodes = samples.select("facility_id", "sample_id", "sys_sample_code", "parent_sample_code")
    codes = nodes.select("facility_id", F.col("sys_sample_code").alias("_code")).distinct()
    # Does the parent exist?  Samples without one stay out of the join, where they would share one key.
    with_parent = nodes.where("parent_sample_code is not null").join(
        codes.withColumnRenamed("_code", "parent_sample_code").withColumn("_parent_exists", F.lit(True)),
        ["facility_id", "parent_sample_code"], "left")
    with_parent = with_parent.unionByName(
        nodes.where("parent_sample_code is null").withColumn("_parent_exists", F.lit(None).cast("boolean")))
    # State: ptr (code the sample points at), dist (steps to ptr), done (ptr is the root), orphan.
    state = with_parent.select(
        "facility_id", "sample_id", "sys_sample_code",
        F.when(F.col("_parent_exists"), F.col("parent_sample_code")).otherwise(F.col("sys_sample_code")).alias("ptr"),
        F.when(F.col("_parent_exists"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.coalesce(~F.col("_parent_exists"), F.lit(True)).alias("done"),
        (F.col("parent_sample_code").isNotNull() & F.col("_parent_exists").isNull()).alias("orphan"),
    )
    state = materialise(state, 0)
    pending = state.where(~F.col("done")).count()
    for step in range(1, max_rounds + 1):
        if pending == 0:
            break
        target = state.select(
            "facility_id", F.col("sys_sample_code").alias("ptr"), F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"), F.col("done").alias("t_done"), F.col("orphan").alias("t_orphan"))
        jumped = state.join(target, ["facility_id", "ptr"], "left")
        moving = ~F.col("done")
        state = jumped.select(
            "facility_id", "sample_id", "sys_sample_code",
            F.when(moving, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("t_done")).otherwise(F.col("done")).alias("done"),
            F.when(moving, F.col("t_orphan")).otherwise(F.col("orphan")).alias("orphan"),
        )
        state = materialise(state, step)
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    else:
        if pending:
            raise RuntimeError(f"{pending} samples are not resolved after {max_rounds} rounds")
    return state.select(
        "sample_id", "sys_sample_code",
        F.when(F.col("done"), F.col("ptr")).alias("root_code"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done") & F.col("orphan"), F.lit("Y")).otherwise(F.lit("N")).alias("orphan"),
    )
