"""Different buyers in any range of days, from one small stored summary per day.

A summary is a distinct-count sketch of the day's buyers.  Sketches of several
days merge into one that counts a returning buyer once, so no range needs the
orders again, and a new day adds its own summary to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.model import delivered_orders
from marketlens.plans.store import file_system
from marketlens.sources.tables import Tables

#: Binary logarithm of a sketch's counters: about 1.2 % standard error from at most 8 KB a day.
SKETCH_SIZE = 13
_SCHEMA = "day date, buyers binary"


def daily_buyers(t: Tables, known: DataFrame | None = None) -> DataFrame:
    """Rows ``day, buyers``: a sketch of each day's buyers in delivered orders, without the days in ``known``."""
    orders = delivered_orders(t.orders).select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).where("day IS NOT NULL")
    if known is not None:
        orders = orders.join(known.select("day"), "day", "left_anti")
    people = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    return orders.join(people, "customer_id").groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def add_days(t: Tables, path: str) -> DataFrame:
    """Append to the table at ``path`` the summaries of days that it does not have yet; return the whole table.

    Stored days stay as they are, so add a day once its orders are complete.
    """
    spark = t.orders.sparkSession
    fs, folder = file_system(spark, path)
    known = read_days(spark, path) if fs.exists(folder) else None
    daily_buyers(t, known).repartition(1).write.mode("append").parquet(path)
    return read_days(spark, path)


def trailing_ranges(days: DataFrame, length: int = 30) -> DataFrame:
    """For every calendar day from the first to the last summary, the ``length`` days that end on it."""
    ends = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("last_day"))
    return ends.select(F.date_sub("last_day", length - 1).alias("first_day"), "last_day")


def buyers_in_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated number of different buyers from ``first_day`` to ``last_day`` of each range, both included."""
    asked = ranges.select("first_day", "last_day").distinct()
    covered = asked.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).join(days, "day", "left")
    merged = covered.groupBy("first_day", "last_day").agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("buyers_estimate"))
