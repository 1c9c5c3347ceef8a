"""Session helpers: a local session for tests and the shared folders a job writes to."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "sitelab.output.dir"


def local_session(app_name: str = "sitelab", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """The shared folder that written tables go under.

    ``sitelab.output.dir`` wins when set; otherwise the session's warehouse
    folder.  A warehouse on a local path, as Spark's default is, may be
    read-only or a disk that only one machine sees, while the checkpoint
    directory has to be shared by all: tables then go under that, if there is
    one.  Without one, a cluster session that leaves the warehouse at Spark's
    default stops the job.
    """
    named = spark.conf.get(OUTPUT_DIR_CONF, None)
    if named:
        return named.rstrip("/")
    context = spark.sparkContext
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not root.startswith(("file:", "/")):
        return root
    checkpoints = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if checkpoints:
        # Where checkpoints already lie in the warehouse (see checkpoint_root), tables don't go among them.
        return root if checkpoints.startswith(f"{root}/") else checkpoints.rstrip("/")
    unset = root.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(f"set {OUTPUT_DIR_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that "
                         "all executors share")
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write here.  When the session
    names none (a bare local session), a folder under the output root is used
    and registered as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    fallback = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_path(root: str, name: str) -> str:
    """A new, never used folder under ``root`` for one run of a job."""
    return f"{root}/{name}/run-{uuid.uuid4().hex}"
