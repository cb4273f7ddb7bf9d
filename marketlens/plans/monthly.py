"""Stored monthly reports that a new load brings up to date, month by month.

``<base>/<report>/rows`` receives the months that a refresh writes, one folder
per refresh; ``<base>/<report>/months`` is a small versioned table that names
the current folder of every month.  It is written last, so a stop midway leaves
every month as it was, and folders of months that did not change stay in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import model, revenue
from marketlens.plans.changes import row_counts
from marketlens.plans.store import read_latest, write_version
from marketlens.session import computed_once
from marketlens.sources.tables import Tables

#: Reports kept up to date, each with one or more rows per ``month``.
REPORTS = {"monthly_revenue_by_state": revenue.monthly_revenue_by_state, "category_monthly_revenue": revenue.category_monthly_revenue}
FOLDERS = "month string, folder string"


def month_folders(spark: SparkSession, base: str, report: str) -> dict[str, str]:
    """The current folder of every month of a stored report; none before the first refresh."""
    stored = read_latest(spark, f"{base}/{report}/months", T.StructType.fromDDL(FOLDERS))
    return dict(stored.collect()) if stored is not None else {}


def _read(spark: SparkSession, folders: dict[str, str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def read_report(spark: SparkSession, base: str, report: str) -> DataFrame:
    """All rows of a stored report."""
    folders = month_folders(spark, base, report)
    if not folders:
        raise FileNotFoundError(f"no stored report {report} under {base}")
    return spark.read.parquet(*folders.values())


def month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of either report: ``action`` (kept, changed, added or removed), and rows and revenue afterwards.

    Rows are compared with revenue to the cent.
    """
    old, new = (df.withColumn("revenue", F.col("revenue").cast("decimal(23,2)")) for df in (before, after))
    totals = row_counts(old, new).groupBy("month").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"),
        F.bool_or(F.col("rows_before") != F.col("rows_after")).alias("differs"),
        F.sum(F.when(F.col("rows_after") > 0, F.col("revenue")).otherwise(0)).cast("decimal(23,2)").alias("revenue"))
    action = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").when(F.col("differs"), "changed").otherwise("kept")
    return totals.select("month", action.alias("action"), "rows_after", "revenue")


def refresh_report(report: str, fresh: DataFrame, base: str) -> DataFrame:
    """Make the stored report equal to ``fresh``, writing only months that differ; return ``month_changes``."""
    spark = fresh.sparkSession
    folders = month_folders(spark, base, report)
    found = computed_once(month_changes(_read(spark, folders, fresh.schema), fresh))
    actions = dict(found.where("action != 'kept'").select("month", "action").collect())  # calendar months
    if actions:
        written = [month for month, action in actions.items() if action != "removed"]
        rows = fresh.where(F.col("month").isin(written)).withColumn("of_month", F.col("month"))
        path = write_version(rows.hint("rebalance", "of_month"), f"{base}/{report}/rows", partition_by=["of_month"])
        current = {m: f for m, f in folders.items() if m not in actions} | {m: f"{path}/of_month={m}" for m in written}
        write_version(spark.createDataFrame(list(current.items()), FOLDERS).repartition(1), f"{base}/{report}/months")
    return found


def refresh_monthly_reports(t: Tables, base: str) -> DataFrame:
    """Bring every stored monthly report under ``base`` up to date with the tables.

    Returns ``report, month, action, rows_after, revenue``.  A refresh with the
    same tables writes nothing, and a first one adds every month.
    """
    facts = computed_once(model.order_facts(t).select("order_id", "month", "customer_state", "product_category_name", "order_value"))
    return reduce(DataFrame.unionByName, (
        refresh_report(name, computed_once(report(facts)), base).select(F.lit(name).alias("report"), "*") for name, report in REPORTS.items()))
