"""Incremental versions of the analyses on Structured Streaming.

Every job reads its streamed table(s) with the file source (new files in a
folder, in arrival order), keeps its progress in a checkpoint folder and
writes to a sink that tolerates restarts:

* append-only results (fact rows, joined lines, alerts) go to the file sink,
  whose commit log makes each micro-batch land exactly once;
* aggregates are written per micro-batch through ``foreachBatch`` as a new
  version of a small table (``plans.store``), so a replayed batch rewrites
  the same content and readers always see a complete version.

``run_to_end`` drives a query with ``availableNow`` so all data present is
processed and the call returns; on a cluster the same builders run with a
processing-time trigger.  None of the joins carries a lateness bound because
no input row may be dropped for arriving late; the price is state that grows
with the number of orders, kept in the state store of each partition (use the
RocksDB provider, ``spark.sql.streaming.stateStore.providerClass``, at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import (
    SECONDS_PER_DAY,
    is_delivered,
    line_value,
    parse_time,
    seconds_between,
)
from marketlens.functions import oracle_sql as _osql
from marketlens.operators import delivery, model, revenue
from marketlens.operators.delivery import DELIVERY_REVIEW_SCORES_SQL as _DRS
from marketlens.operators.revenue import MONTHLY_REVENUE_SQL as _MR
from marketlens.plans.store import file_system, read_latest, read_version, write_version
from marketlens.sources.tables import SCHEMAS, Tables, conform

STREAM_FACT_COLUMNS = (
    "order_id", "customer_unique_id", "seller_id", "price", "freight_value",
    "review_score", "order_value", "month", "days_late",
)
VERY_LATE_SECONDS = 3 * SECONDS_PER_DAY
LOW_SCORES = (1, 2)


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    The table is ``<name>.parquet``: either a folder of part files, which is
    then streamed itself, or one file.  For a landing folder that holds only
    this table's files, give their ``pattern`` (``*.parquet``).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern is None:
        table = f"{folder.rstrip('/')}/{name}.parquet"
        fs, path = file_system(spark, table)
        if not fs.exists(path):
            raise FileNotFoundError(f"no table to stream at {table}")
        if fs.getFileStatus(path).isDirectory():
            if not any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(path)):
                raise FileNotFoundError(f"no Parquet files to stream in {table}")
            folder, pattern = table, "*.parquet"
    return conform(reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder), SCHEMAS[name])


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _versioned_sink(out_base: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.repartition(1), out_base)
    return sink


# --- order facts --------------------------------------------------------------

def order_facts_stream(orders: DataFrame, t: Tables) -> DataFrame:
    """Fact rows of a stream of orders, joined to static customers, lines, reviews, dimensions."""
    facts = model.order_facts(t.replace(orders=orders))
    return facts.select(*STREAM_FACT_COLUMNS)


def start_order_facts(orders: DataFrame, t: Tables, out_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the fact rows of streamed orders to a Parquet table (exactly once)."""
    w = (order_facts_stream(orders, t).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(out_path)


# --- monthly revenue from two streams ----------------------------------------

def delivered_lines_stream(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stream-stream inner join of delivered orders and their item lines.

    Either side may arrive first; both are kept in join state keyed by
    ``order_id`` so a late partner still matches.
    """
    d = orders.where(is_delivered("order_status")).select(
        "order_id", parse_time("order_purchase_timestamp").alias("order_purchase_timestamp")
    )
    lines = items.select(F.col("order_id").alias("item_order_id"), "order_item_id", "price", "freight_value")
    joined = d.join(lines, F.col("order_id") == F.col("item_order_id"), "inner")
    return joined.select("order_id", "order_purchase_timestamp", "order_item_id", "price", "freight_value")


def start_delivered_lines(orders: DataFrame, items: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    return (delivered_lines_stream(orders, items).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))


def monthly_revenue_from_sink(spark: SparkSession, lines_path: str) -> DataFrame:
    """The monthly revenue report over the joined lines written so far."""
    return revenue.monthly_revenue_from_lines(spark.read.parquet(lines_path))


# --- status counts -------------------------------------------------------------

def start_status_counts(orders: DataFrame, out_base: str, checkpoint: str) -> StreamingQuery:
    """Running order count per stored status; each batch writes the full (small) table."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return (counts.writeStream.outputMode("complete").foreachBatch(_versioned_sink(out_base))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- review scores per lateness bucket ----------------------------------------

def start_review_bucket_totals(reviews: DataFrame, orders: DataFrame, out_base: str,
                               checkpoint: str) -> StreamingQuery:
    """Stream reviews against static dated delivered orders; keep additive bucket totals."""
    rows = reviews.select("order_id", "review_score").join(delivery.dated_delivered_orders(orders), "order_id")
    totals = delivery.review_bucket_totals(rows)
    return (totals.writeStream.outputMode("complete").foreachBatch(_versioned_sink(out_base))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- daily orders ------------------------------------------------------------------

def delivered_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Static: item + freight total per delivered order (lines with both values)."""
    delivered = orders.where(is_delivered("order_status")).select("order_id")
    totals = (items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
              .groupBy("order_id").agg(F.sum(line_value()).alias("order_total")))
    return totals.join(delivered, "order_id", "left_semi")


def start_daily_orders(orders: DataFrame, totals: DataFrame, out_base: str, checkpoint: str) -> StreamingQuery:
    """Per purchase day: orders, delivered orders and delivered revenue, updated as rows arrive.

    Update mode emits only the days a batch touched, with their new totals;
    each batch merges them into the stored day table as a new version.
    """
    rows = orders.select(
        "order_id", "order_status", F.to_date(parse_time("order_purchase_timestamp")).alias("day")
    ).where(F.col("day").isNotNull())
    rows = rows.join(totals, "order_id", "left")
    delivered = is_delivered("order_status")
    daily = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).cast("long").alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("order_total"))).alias("revenue"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select("day", "orders", "delivered_orders",
                             F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        old = read_latest(spark, out_base, fresh.schema)
        table = fresh if old is None else old.join(fresh.select("day"), "day", "left_anti").unionByName(fresh)
        write_version(table.repartition(1), out_base)

    return (daily.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- late delivery alerts ----------------------------------------------------------

ALERT_COLUMNS = ("order_id", "customer_unique_id", "customer_state", "days_late_fractional", "review_score")


def late_orders(t: Tables) -> DataFrame:
    """Static: delivered orders delivered more than three days after the estimate, with the buyer."""
    d = delivery.dated_delivered_orders(t.orders).where(F.col("secs") > VERY_LATE_SECONDS)
    people = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    return d.join(people, "customer_id", "left").select(
        "order_id", "customer_unique_id", "customer_state",
        (F.col("secs").cast("double") / F.lit(float(SECONDS_PER_DAY))).alias("days_late_fractional"),
    )


def start_late_delivery_alerts(reviews: DataFrame, t: Tables, out_base: str, checkpoint: str) -> StreamingQuery:
    """Write one alert per very late delivered order whose first review is low.

    ``<out_base>/first`` keeps the first review (smallest ``line_no``) of every
    very late order; ``<out_base>/alerts`` holds the alerts that follow from it.

    Reviews are joined to the static set of very late orders first, so only
    those orders carry state.  The running minimum of (line_no, score) per
    order is emitted in update mode and merged by order id into a versioned
    table, so a review that arrives out of file order still corrects the
    order's first review, and each order appears once.  A batch that runs again
    after a stop writes the same two tables again.
    """
    late = late_orders(t)
    rows = reviews.select("order_id", "line_no", "review_score").join(late.select("order_id"), "order_id")
    first = rows.groupBy("order_id").agg(F.min(F.struct("line_no", "review_score")).alias("first"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select("order_id", F.col("first.line_no").alias("line_no"),
                             F.col("first.review_score").alias("review_score"))
        old = read_latest(spark, f"{out_base}/first", fresh.schema)
        table = fresh if old is None else old.join(fresh.select("order_id"), "order_id", "left_anti").unionByName(fresh)
        stored = read_version(spark, write_version(table, f"{out_base}/first"), fresh.schema)
        write_version(alerts_from(stored, t), f"{out_base}/alerts")

    return (first.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def alerts_from(first_reviews: DataFrame, t: Tables) -> DataFrame:
    """Alerts: very late orders whose first review scores 1 or 2, with the buyer."""
    low = first_reviews.where(F.col("review_score").isin(*LOW_SCORES))
    return low.select("order_id", "review_score").join(late_orders(t), "order_id").select(*ALERT_COLUMNS)


# --- what each stream equals once its input is exhausted (DuckDB) -----------------


STREAM_ORDER_FACTS_SQL = f"SELECT {', '.join(STREAM_FACT_COLUMNS)} FROM ({_osql.FACTS})"

STREAM_MONTHLY_REVENUE_SQL = _MR

STREAM_STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY 1"

STREAM_DELIVERY_REVIEW_SCORES_SQL = _DRS

STREAM_DAILY_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, order_status, CAST({_osql.ts('order_purchase_timestamp')} AS DATE) AS day
           FROM shop_orders),
t AS (SELECT order_id, sum(price + freight_value) AS total FROM order_items
      WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1)
SELECT o.day, count(*) AS orders, count(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
       CAST(coalesce(sum(t.total) FILTER (WHERE o.order_status = 'delivered'), 0) AS DECIMAL(22,2)) AS revenue
FROM o LEFT JOIN t ON t.order_id = o.order_id WHERE o.day IS NOT NULL GROUP BY 1
"""

STREAM_LATE_DELIVERY_ALERTS_SQL = f"""
WITH d AS ({_osql.DELIVERED_ORDERS}),
late AS (SELECT order_id, customer_id,
                date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) AS secs
         FROM d WHERE order_delivered_customer_date IS NOT NULL
           AND date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) > {VERY_LATE_SECONDS}),
f AS ({_osql.FIRST_REVIEW})
SELECT late.order_id, c.customer_unique_id, c.customer_state, late.secs / 86400.0 AS days_late_fractional,
       f.review_score
FROM late JOIN f ON f.order_id = late.order_id LEFT JOIN shop_customers c ON c.customer_id = late.customer_id
WHERE f.review_score IN {LOW_SCORES}
"""
