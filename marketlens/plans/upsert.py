"""Keep a stored fact table current by merging a batch of new and changed orders.

Fact rows are stored in buckets by order id, and a merge writes only the
buckets that the batch touches.  ``<base>/rows`` receives the written buckets,
one folder per merge; ``<base>/buckets`` is a small versioned table that names
the current folder of every bucket.  It is written last, so a stop mid-merge
leaves readers with the old table, whole; rerunning a batch yields the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import model
from marketlens.plans.store import read_latest, read_version, write_version
from marketlens.sources.tables import Tables

UPSERT_COLUMNS = (
    "order_id", "customer_unique_id", "seller_id", "price", "freight_value",
    "review_score", "order_value", "month", "days_late",
)

#: Buckets of a new table; choose more for a large one, so that a bucket stays near a few files.
BUCKETS = 64
FOLDERS = "bucket int, folder string"


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int"))


def bucket_folders(spark: SparkSession, base: str) -> dict[int, str | None]:
    """The current folder of every bucket; None for one without rows."""
    current = read_latest(spark, f"{base}/buckets", T.StructType.fromDDL(FOLDERS))
    if current is None:
        raise FileNotFoundError(f"no stored fact table under {base}")
    return dict(current.collect())


def _read_folders(spark: SparkSession, folders: list[str | None], schema: T.StructType) -> DataFrame:
    paths = [folder for folder in folders if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_buckets(rows: DataFrame, base: str, folders: dict[int, str | None]) -> dict[int, str | None]:
    """Write the rows by bucket; return ``folders`` with the new places of those that got rows."""
    rows = _with_bucket(rows, len(folders))
    path = write_version(rows.hint("rebalance", "bucket"), f"{base}/rows", partition_by=["bucket"])
    written = read_version(rows.sparkSession, path, rows.schema).select("bucket").distinct().collect()
    return folders | {r.bucket: f"{path}/bucket={r.bucket}" for r in written}


def _publish(spark: SparkSession, base: str, folders: dict[int, str | None]) -> None:
    write_version(spark.createDataFrame(list(folders.items()), FOLDERS).repartition(1), f"{base}/buckets")


def store_order_facts(t: Tables, base: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the fact table of ``t`` as a stored table that batches can be merged into."""
    spark, facts = t.orders.sparkSession, model.order_facts(t)
    folders = _write_buckets(facts, base, dict.fromkeys(range(buckets)))
    _publish(spark, base, folders)
    return _read_folders(spark, list(folders.values()), facts.schema)


def merge_order_facts(base: str, batch_orders: DataFrame, t: Tables) -> DataFrame:
    """Merge ``batch_orders`` (raw order rows) into the stored fact table at ``base``.

    Every stored row whose order id is in the batch is replaced by that
    order's fresh fact rows (none when the order is not delivered); other
    batch orders are inserted.  Orders without an id count as one order.
    Returns the merged table read back.
    """
    spark = batch_orders.sparkSession
    folders = bucket_folders(spark, base)
    ids = batch_orders.select(F.col("order_id").alias("batch_id")).distinct()
    touched = [r.bucket for r in _with_bucket(batch_orders.select("order_id"), len(folders)).select("bucket").distinct().collect()]

    def of_batch(df: DataFrame) -> DataFrame:
        return df.join(ids, F.col("order_id") == F.col("batch_id"), "left_semi")

    # Only the batch's lines and reviews are read into the joins.
    fresh = model.order_facts(t.replace(orders=batch_orders, items=of_batch(t.items), reviews=of_batch(t.reviews)))
    stored = _read_folders(spark, [folders[b] for b in touched], fresh.schema)
    kept = stored.join(ids, F.col("order_id").eqNullSafe(F.col("batch_id")), "left_anti")
    folders = _write_buckets(kept.unionByName(fresh), base, folders | dict.fromkeys(touched))
    _publish(spark, base, folders)
    return _read_folders(spark, list(folders.values()), fresh.schema)
