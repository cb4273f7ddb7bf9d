"""Every analysis as ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the seven shop tables as ``<name>.parquet``.  Each function
reads the tables lazily and returns the analysis plan.  Scores, cutoffs, models,
streams and jobs compute shared steps when called; all else waits for an action.  Results are sets of rows: only top-k reports sort
(their limit needs it); sort for display when collecting.  Jobs that write tables live in ``marketlens.plans``
and are exposed here with the same signature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import approx, delivery, events, followup, geography, model, payments, quality, retention, revenue, sellers, timeline
from marketlens.plans import buyers, jobs, reports
from marketlens.session import computed_once, run_dir, work_dir
from marketlens.streaming import runs as streaming_runs


# --- model -----------------------------------------------------------------


# --- quality ---------------------------------------------------------------


# --- revenue ---------------------------------------------------------------


# --- retention -------------------------------------------------------------


# --- delivery --------------------------------------------------------------


# --- sellers ---------------------------------------------------------------


# --- geography -------------------------------------------------------------


# --- payments --------------------------------------------------------------


# --- RFM -------------------------------------------------------------------


# --- stored fact table -----------------------------------------------------


# --- audits and jobs -------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality_report(spark, data_dir, work_dir(spark, "data_quality_report"))


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_raw_tables(spark, data_dir, work_dir(spark, "typed_tables"))


# --- streams ---------------------------------------------------------------

stream_order_facts = streaming_runs.stream_order_facts
stream_monthly_revenue = streaming_runs.stream_monthly_revenue
stream_status_counts = streaming_runs.stream_status_counts
stream_delivery_review_scores = streaming_runs.stream_delivery_review_scores
stream_daily_orders = streaming_runs.stream_daily_orders
stream_late_delivery_alerts = streaming_runs.stream_late_delivery_alerts


# --- approximate forms -----------------------------------------------------


# --- learned models --------------------------------------------------------


# --- further analyses --------------------------------------------------------


# --- follow-up questions -------------------------------------------------------


# --- what was known or under way at a moment -------------------------------------


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.user_visits(spark.read.parquet(f"{data_dir}/events.parquet"))


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_properties(spark.read.parquet(f"{data_dir}/events.parquet"))


# --- what to change ----------------------------------------------------------------
