"""Clean forms of the seven tables: one row per repeat, one spelling per label, known orders only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import SCHEMAS

# Label columns and the case that their clean form has.
LABEL_CASE = {
    "order_status": F.lower, "product_category_name": F.lower,
    "customer_state": F.upper, "seller_state": F.upper,
}

# Tables whose rows belong to an order.
ORDER_PARTS = ("order_items", "order_payments", "order_reviews")


def clean_label(column: str) -> Column:
    """A label without white space at its ends, in its table's case; NULL when nothing is left."""
    bare = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
    return F.nullif(LABEL_CASE[column](bare), F.lit(""))


def staged(df: DataFrame, name: str, orders: DataFrame) -> DataFrame:
    """Clean rows of table ``name`` with ``copies``, ``changed`` and ``known``.

    ``copies`` counts the stored rows behind a clean one, ``changed`` tells
    whether its label had another spelling, and ``known`` is false for rows
    whose order is not in ``orders``.  Grouping the clean values means that
    rows which only their spelling tells apart become one, so a second pass
    finds nothing more to do.
    """
    columns = df.columns
    labels = [c for c in columns if c in LABEL_CASE]
    changed = F.lit(False)
    for c in labels:
        changed = changed | ~clean_label(c).eqNullSafe(F.col(c))
    rows = df.select(*[clean_label(c).alias(c) if c in labels else F.col(c) for c in columns], changed.alias("changed"))
    rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"), F.bool_and("changed").alias("changed"))
    if name not in ORDER_PARTS:
        return rows.withColumn("known", F.lit(True))
    ids = orders.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_id")).distinct()
    return rows.join(ids, F.col("order_id") == F.col("_id"), "left").withColumn("known", F.col("_id").isNotNull()).drop("_id")


def cleaning_report(rows: DataFrame, name: str) -> DataFrame:
    """What cleaning did to one table, from its staged rows."""
    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return rows.agg(
        F.lit(name).alias("table_name"),
        total(F.col("copies")).alias("rows_in"),
        total(F.col("copies") - 1).alias("repeats_removed"),
        F.count_if(~F.col("known")).alias("set_aside"),
        F.count_if(F.col("known") & F.col("changed")).alias("labels_changed"),
        F.count_if(F.col("known")).alias("rows_out"),
    )


def _report_sql(name: str) -> str:
    label = next((c for c in SCHEMAS[name].fieldNames() if c in LABEL_CASE), None)
    case = "upper" if label and label.endswith("state") else "lower"
    changed = f"nullif({case}(regexp_replace({label}, '^\\s+|\\s+$', '', 'g')), '') IS DISTINCT FROM {label}" if label else "false"
    known = "order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)" if name in ORDER_PARTS else "true"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
       (SELECT count(*) FROM {name}) - count(*) AS repeats_removed,
       count(*) FILTER (WHERE ({known}) IS NOT TRUE) AS set_aside,
       count(*) FILTER (WHERE {known} AND {changed}) AS labels_changed,
       count(*) FILTER (WHERE {known}) AS rows_out
FROM (SELECT DISTINCT * FROM {name})"""


CLEAN_TABLES_SQL = " UNION ALL ".join(map(_report_sql, SCHEMAS))
