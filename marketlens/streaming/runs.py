"""Run each streaming job over a table export folder until its input is exhausted.

Each call streams the export's files and returns the result read back from the
sink.  Sink and checkpoint lie in ``run``: give the same folder again to resume
after a stop or to add files that have arrived since.  Without it, a call starts
from the beginning in a new folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import delivery
from marketlens.plans.store import read_latest
from marketlens.session import computed_once, run_dir
from marketlens.sources.tables import read_tables
from marketlens.streaming import jobs


def _must(df: DataFrame | None, what: str) -> DataFrame:
    if df is None:
        raise RuntimeError(f"{what}: the stream wrote no result")
    return df


def stream_order_facts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    t = read_tables(spark, data_dir)
    run = run or run_dir(spark, "stream_order_facts")
    orders = jobs.stream_table(spark, data_dir, "shop_orders")
    jobs.run_to_end(jobs.start_order_facts(orders, t, f"{run}/table", f"{run}/checkpoint"))
    schema = jobs.order_facts_stream(t.orders, t).schema
    return spark.read.schema(schema).parquet(f"{run}/table")


def stream_monthly_revenue(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    run = run or run_dir(spark, "stream_monthly_revenue")
    orders = jobs.stream_table(spark, data_dir, "shop_orders")
    items = jobs.stream_table(spark, data_dir, "order_items")
    jobs.run_to_end(jobs.start_delivered_lines(orders, items, f"{run}/lines", f"{run}/checkpoint"))
    return jobs.monthly_revenue_from_sink(spark, f"{run}/lines")


def stream_status_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    run = run or run_dir(spark, "stream_status_counts")
    orders = jobs.stream_table(spark, data_dir, "shop_orders")
    jobs.run_to_end(jobs.start_status_counts(orders, f"{run}/table", f"{run}/checkpoint"))
    return _must(read_latest(spark, f"{run}/table"), "stream_status_counts")


def stream_delivery_review_scores(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    t = read_tables(spark, data_dir)
    run = run or run_dir(spark, "stream_delivery_review_scores")
    reviews = jobs.stream_table(spark, data_dir, "order_reviews")
    jobs.run_to_end(jobs.start_review_bucket_totals(reviews, t.orders, f"{run}/totals", f"{run}/checkpoint"))
    totals = _must(read_latest(spark, f"{run}/totals"), "stream_delivery_review_scores")
    return delivery.review_bucket_report(totals)


def stream_daily_orders(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    t = read_tables(spark, data_dir)
    run = run or run_dir(spark, "stream_daily_orders")
    orders = jobs.stream_table(spark, data_dir, "shop_orders")
    totals = computed_once(jobs.delivered_order_totals(t.orders, t.items))  # not again in every batch
    jobs.run_to_end(jobs.start_daily_orders(orders, totals, f"{run}/table", f"{run}/checkpoint"))
    return _must(read_latest(spark, f"{run}/table"), "stream_daily_orders")


def stream_late_delivery_alerts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    t = read_tables(spark, data_dir)
    run = run or run_dir(spark, "stream_late_delivery_alerts")
    reviews = jobs.stream_table(spark, data_dir, "order_reviews")
    jobs.run_to_end(jobs.start_late_delivery_alerts(reviews, t, run, f"{run}/checkpoint"))
    return _must(read_latest(spark, f"{run}/alerts"), "stream_late_delivery_alerts")
