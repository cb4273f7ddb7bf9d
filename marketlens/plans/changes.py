"""What changed between two loads of the shop's tables, written so that later jobs need only the changes.

Rows are compared as a whole, null equal to null, and repeats count: a row that
occurs three times before and once after is removed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables

#: Columns that tell a table's rows apart.
KEYS = {
    "shop_orders": ["order_id"], "shop_customers": ["customer_id"], "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["line_no"], "products": ["product_id"], "sellers": ["seller_id"],
}


SUMMARY = "table_name string, rows_before long, rows_after long, rows_added long, rows_removed long, keys_changed long"


def row_counts(before: DataFrame, after: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every distinct row of either load with its number in each: ``rows_before`` and ``rows_after``.

    With ``keys``, rows are dealt out by these columns, so that a grouping by key needs no second exchange.
    """
    columns = before.columns
    both = before.select(*columns, F.lit(1).alias("rows_before"), F.lit(0).alias("rows_after")).unionByName(
        after.select(*columns, F.lit(0).alias("rows_before"), F.lit(1).alias("rows_after")))
    both = both.repartition(*keys) if keys else both
    return both.groupBy(*columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def changes(counts: DataFrame) -> DataFrame:
    """Rows whose number differs, with ``change``: how many more (or, below zero, fewer) there are after."""
    return counts.withColumn("change", F.col("rows_after") - F.col("rows_before")).where("change != 0").drop("rows_before", "rows_after")


def apply_changes(before: DataFrame, changed: DataFrame) -> DataFrame:
    """The later load, from the earlier one and its changes."""
    columns = before.columns
    rows = before.withColumn("change", F.lit(1).cast("long")).unionByName(changed)
    left = rows.groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0")
    return left.select(*columns, F.explode(F.sequence(F.lit(1), F.col("change")))).drop("col")


def _with_key_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` with ``key_changed``: 1 on one row of each key that both loads have with different rows, else 0."""
    key = Window.partitionBy(*keys)
    both = (F.sum("rows_before").over(key) > 0) & (F.sum("rows_after").over(key) > 0)
    differs = F.max((F.col("rows_before") != F.col("rows_after")).cast("int")).over(key) > 0
    one = F.row_number().over(key.orderBy(*keys)) == 1
    return counts.withColumn("key_changed", (both & differs & one).cast("int"))


def write_changes(name: str, before: DataFrame, after: DataFrame, path: str) -> tuple:
    """Write a table's changed rows to ``path``; return its name, its size in both loads, rows added and removed, and changed keys.

    Both loads are dealt out once, by key, and everything is counted while the changes are written.
    """
    keys, seen = KEYS[name], Observation()
    change = F.col("rows_after") - F.col("rows_before")
    totals = {
        "rows_before": F.col("rows_before"), "rows_after": F.col("rows_after"), "rows_added": F.greatest(change, F.lit(0)),
        "rows_removed": F.greatest(-change, F.lit(0)), "keys_changed": F.col("key_changed")}
    counts = _with_key_totals(row_counts(before, after, keys), keys).observe(
        seen, *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(total) for total, value in totals.items()])
    changes(counts.drop("key_changed")).write.parquet(path)
    return name, *(seen.get[total] for total in totals)


def load_changes(before: Tables, after: Tables, path: str) -> DataFrame:
    """Write the changed rows of each table to ``<path>/<table>`` and return one summary row per table."""
    later = after.by_name()
    rows = [write_changes(name, table, later[name], f"{path}/{name}") for name, table in before.by_name().items()]
    return before.orders.sparkSession.createDataFrame(rows, SUMMARY)
