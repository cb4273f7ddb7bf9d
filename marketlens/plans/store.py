"""Versioned table folders: replace a table's content without deleting anything.

A table lives in ``<base>/`` as one sub-folder per write, ``version-<number>``,
and the file ``_latest`` names the newest complete one for other readers.  Each
write lands in a new folder and completes with Spark's ``_SUCCESS`` marker;
readers take the highest complete number.  A rerun therefore replaces what
readers see, a failed write never exposes partial output, a plain read of
``<base>/`` never mixes versions, and no earlier files are removed.

Parquet versions are compressed with zstd: half of most rows is ids in
hexadecimal digits, which take half the space that they do with snappy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_latest"
_VERSION = re.compile(r"version-(\d+)")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its own type."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of all versions under ``base``, complete or not, newest first."""
    fs, p = file_system(spark, base)
    if not fs.exists(p):
        return []
    found = (_VERSION.fullmatch(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())
    return sorted((int(m[1]) for m in found if m), reverse=True)


def _folder(base: str, number: int) -> str:
    return f"{base.rstrip('/')}/version-{number:06d}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", bucket_by: str | None = None, table: str | None = None) -> str:
    """Write ``df`` as the next version under ``base``; return the version folder.

    With ``bucket_by``, equal values of that column share a bucket, and the
    version is entered in the catalog as ``table``, which knows the buckets.
    """
    spark = df.sparkSession
    path = _folder(base, next(iter(_versions(spark, base)), 0) + 1)
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer.bucketBy(buckets, bucket_by).option("path", path).saveAsTable(table)
    else:
        writer.save(path)
    fs, pointer = file_system(spark, f"{base.rstrip('/')}/{POINTER}")
    out = fs.create(pointer, True)
    out.write(path.rsplit("/", 1)[1].encode())
    out.close()
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest complete version folder under ``base``, or None."""
    for number in _versions(spark, base):
        fs, marker = file_system(spark, f"{_folder(base, number)}/_SUCCESS")
        if fs.exists(marker):
            return _folder(base, number)
    return None


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read one version folder; ``schema`` fixes partition column types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_latest(spark: SparkSession, base: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame | None:
    path = latest_version(spark, base)
    return None if path is None else read_version(spark, path, schema, fmt)


@contextmanager
def keyed_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str, str], DataFrame]]:
    """Gives ``keep(df, base, key)``: write ``df`` in buckets of ``key`` and return it read back.

    Joins, groups and distinct counts on the key then find equal keys in one
    place and move no rows.  The tables are in the catalog until the block
    ends; their files stay.
    """
    names = []

    def keep(df: DataFrame, base: str, key: str) -> DataFrame:
        names.append(f"marketlens_{uuid.uuid4().hex}")
        write_version(df, base, bucket_by=key, table=names[-1])
        return spark.table(names[-1])

    try:
        yield keep
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
