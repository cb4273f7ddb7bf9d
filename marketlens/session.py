"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "marketlens", **extra: str) -> SparkSession:
    """Build a local session tuned for small tables (tests and benchmarks).

    On a cluster, create the session with the cluster's own settings instead;
    nothing in the library depends on the options set here except UTC, which
    only matters when callers convert zoned timestamps themselves.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a folder for ``name`` under the shared checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; written
    tables and checkpoints go below it so any executor can read them after
    another one is lost.  Only when the setting is absent (local runs and
    tests) is a private folder created and registered as the checkpoint dir;
    a cluster session without the setting is an error, because a folder on
    one machine is not visible to executors on the others.

    Spark keeps each application's checkpoints in a folder of their own below
    the configured one; tables go beside it, so that a later session finds them.
    """
    own = _checkpoint_base(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or own.rstrip("/").rsplit("/", 1)[0]
    return f"{base.rstrip('/')}/marketlens/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, under ``work_dir``."""
    return f"{work_dir(spark, name)}/run-{uuid.uuid4().hex[:12]}"


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "(for example on HDFS or an object store) that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or os.path.abspath(local)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder, for results that several steps read."""
    _checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    return _checkpoint_base(spark)
