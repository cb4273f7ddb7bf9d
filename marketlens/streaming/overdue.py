"""Alerts for orders that miss their promised date, raised when it passes and not when the parcel arrives.

The stream has a row per event of an order: ``order_id``, ``event`` (``purchased``
or ``delivered``), ``event_time`` and, with the purchase, ``customer_id`` and
``promised``.  The clock is the latest event time so far.

Each micro-batch joins its events to the orders still open and writes one folder,
``<out>/batch-<id>``, with its alerts, the orders left open and the clock.  The
next batch goes on from there.  All orders are followed by one grouping, so the
time for a batch grows with its events and the open orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.store import file_system, latest_version, write_version

ALERTS = "order_id string, customer_id string, overdue_since timestamp_ntz"
_OPEN = "order_id string, customer_id string, promised timestamp_ntz, delivered timestamp_ntz, alerted boolean"


def follow_orders(known: DataFrame, events: DataFrame, clock: datetime | None) -> DataFrame:
    """Open orders after their new ``events``, with ``overdue``, ``alerted`` (before now) and ``delivered``.

    A delivery that comes before its purchase waits for it; repeated events
    change nothing.  The first purchase event of an order counts.
    """
    def purchase(fresh: bool, at) -> F.Column:
        return F.when(F.col("promised").isNotNull(), F.struct(F.lit(fresh).alias("fresh"), at.alias("at"), "promised", "customer_id"))

    before = known.select("order_id", purchase(False, F.lit(None).cast("timestamp_ntz")).alias("purchase"), "delivered", "alerted")
    new = events.select(
        "order_id", F.when(F.col("event") == "purchased", purchase(True, F.col("event_time"))).alias("purchase"),
        F.when(F.col("event") == "delivered", F.col("event_time")).alias("delivered"), F.lit(False).alias("alerted"))
    orders = before.unionByName(new).groupBy("order_id").agg(
        F.min("purchase").alias("purchase"), F.min("delivered").alias("delivered"), F.bool_or("alerted").alias("alerted"))
    rows = orders.select("order_id", "purchase.customer_id", "purchase.promised", "delivered", "alerted")
    passed = F.col("promised") < F.lit(clock).cast("timestamp_ntz")
    overdue = F.when(F.col("delivered").isNull(), passed).otherwise(F.col("delivered") > F.col("promised"))
    return rows.withColumn("overdue", F.coalesce(overdue, F.lit(False)))


def _part(spark: SparkSession, folder: str | None, kind: str, schema: str) -> DataFrame:
    """The rows of one kind that a batch wrote; none before the first batch."""
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, kind string").parquet(folder).where(F.col("kind") == kind).drop("kind")


def _batch(out_path: str, batch_id: int) -> str:
    return f"{out_path.rstrip('/')}/batch-{batch_id:09d}"


def start_overdue_alerts(events: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Write alerts, one per order, once an event is later than the promised date; a restart goes on from ``checkpoint``.

    A later delivery does not take the alert back.  A batch that runs again
    after a stop starts from the same open orders, and one that was complete is
    not written again, so each alert appears exactly once.
    """
    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if latest_version(spark, _batch(out_path, batch_id)):
            return
        last = latest_version(spark, _batch(out_path, batch_id - 1)) if batch_id else None
        if batch_id and last is None:
            raise FileNotFoundError(f"{out_path} lacks the batch before {batch_id}")
        times = batch.select("event_time").unionByName(_part(spark, last, "clock", _OPEN).select(F.col("promised").alias("event_time")))
        clock = times.agg(F.max("event_time")).first()[0]
        orders = follow_orders(_part(spark, last, "open", _OPEN), batch, clock)
        is_open = F.col("promised").isNull() | F.col("delivered").isNull()
        kinds = F.array_compact(F.array(F.when(F.col("overdue") & ~F.col("alerted"), "alert"), F.when(is_open, "open")))
        rows = orders.select(
            "order_id", "customer_id", "promised", "delivered", (F.col("alerted") | F.col("overdue")).alias("alerted"), F.explode(kinds).alias("kind"))
        now = spark.range(1).select(
            *[F.lit(clock if name == "promised" else None).cast(kind).alias(name) for name, kind in rows.drop("kind").dtypes], F.lit("clock").alias("kind"))
        write_version(rows.unionByName(now), _batch(out_path, batch_id), partition_by=["kind"])

    return (events.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def alerts_so_far(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts of the complete batches."""
    fs, path = file_system(spark, out_path)
    batches = [s.getPath().toString() for s in fs.listStatus(path)] if fs.exists(path) else []
    folders = [folder for folder in (latest_version(spark, batch) for batch in batches) if folder]
    alerts = [f"{folder}/kind=alert" for folder in folders]
    found = [folder for folder in alerts if fs.exists(file_system(spark, folder)[1])]
    if not found:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(_OPEN).parquet(*found).select("order_id", "customer_id", F.col("promised").alias("overdue_since"))
