"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    The result has no lineage, so a lost executor cannot make an earlier step
    run again, and the shuffle files of the steps before it are dropped as soon
    as the table is complete.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{name}")
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
