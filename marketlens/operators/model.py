"""Typed orders, the first review of each order and the denormalised fact table.

The fact table has one row per item line of each delivered order (an order
without lines keeps one row with NULL line fields), enriched with the buyer,
product category, first review score and seller state.  Most analyses start
from it, so jobs that run several of them write it once and read it back.

Scale notes: lines are attached by an inner join, whose partitions adaptive
execution can split when one order (or one group of repeated line copies)
holds a large share of all lines; orders without lines are found with an
anti join against the de-duplicated line keys, which collapse map-side, and
added back.  First reviews are aggregated to one row per order and joined
to the orders before the lines, so they never multiply lines and the fact
rows are shuffled on ``order_id`` only once.  Products and sellers are joined to the lines before the
orders, while rows are narrow.  These joins are left to adaptive execution, which broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise splits skewed
partitions of the sort-merge join (one seller holds about a tenth of all
lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import (
    ORDER_TIME_COLUMNS,
    floor_days,
    is_delivered,
    line_value,
    month_of,
    parse_time,
)
from marketlens.sources.tables import Tables

FACT_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state",
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
    "product_id", "seller_id", "price", "freight_value", "product_category_name",
    "review_score", "seller_state", "order_value", "month", "days_late",
)


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Orders with their five time columns parsed to ``timestamp_ntz``; every row kept."""
    return orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_time(c).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered', times parsed.

    The status test is a plain comparison on the stored column, so it is
    pushed down to the Parquet scan.
    """
    return parse_order_timestamps(orders.where(is_delivered("order_status")))


def first_review(reviews: DataFrame) -> DataFrame:
    """Score of each order's first review in export order (smallest ``line_no``).

    The score of that row is kept even when it is NULL (``min_by`` returns
    the value at the minimum, NULL included).  Exact repeated rows share
    their ``line_no`` and score, so the result is deterministic.  It is a
    hash aggregate with a map-side partial step before the shuffle on
    ``order_id``.
    """
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min_by("review_score", "line_no").alias("review_score"))
    )


def buyer_orders(t: Tables) -> DataFrame:
    """Delivered orders with their customer rows; ``has_buyer`` is NULL where an order has none.

    Several analyses start from this join.  A job that runs more than one of
    them stores it once and hands it to each as ``buyers``.
    """
    orders = delivered_orders(t.orders).select(
        "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    customers = t.customers.select("customer_id", "customer_unique_id", "customer_state", F.lit(True).alias("has_buyer"))
    return orders.join(customers, "customer_id", "left")


def order_facts(t: Tables, with_dimensions: bool = True, buyers: DataFrame | None = None) -> DataFrame:
    """The denormalised fact table (see module docstring).

    ``with_dimensions=False`` leaves product category and seller state NULL
    and skips those two joins, for callers that do not use them.
    """
    orders = (buyer_orders(t) if buyers is None else buyers).drop("has_buyer")
    items = t.items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    line_orders = items.select("order_id").distinct()
    if with_dimensions:
        # joined to the narrow lines, so that large dimensions do not move whole fact rows
        products = t.products.select("product_id", "product_category_name")
        sellers = t.sellers.select("seller_id", "seller_state")
        items = items.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    else:
        items = items.withColumns({
            "product_category_name": F.lit(None).cast("string"),
            "seller_state": F.lit(None).cast("string"),
        })
    # one row per order, already partitioned by order_id for both branches
    base = orders.join(first_review(t.reviews), "order_id", "left")
    lines = base.join(items, "order_id")
    bare = base.join(line_orders, "order_id", "left_anti").withColumns({
        c: F.lit(None).cast(items.schema[c].dataType) for c in items.columns if c != "order_id"
    })
    facts = lines.unionByName(bare).withColumns({
        "order_value": line_value().cast("decimal(13,2)"),
        "month": month_of("order_purchase_timestamp"),
        "days_late": floor_days("order_estimated_delivery_date", "order_delivered_customer_date"),
    })
    return facts.select(*FACT_COLUMNS)


def facts_summary(facts: DataFrame) -> DataFrame:
    """One row: fact rows, columns, delivered orders, people and exact revenue."""
    return facts.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(facts.columns)).cast("int").alias("column_count"),
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
    )


PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {osql.ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {osql.ts('order_approved_at')} AS order_approved_at,
       {osql.ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {osql.ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {osql.ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders
"""

DELIVERED_ORDERS_SQL = osql.DELIVERED_ORDERS

FIRST_REVIEW_SQL = osql.FIRST_REVIEW

ORDER_FACTS_SQL = osql.FACTS

FACTS_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, 17 AS column_count,
       count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(coalesce(sum(order_value), 0) AS DECIMAL(22,2)) AS total_revenue
FROM ({osql.FACTS})
"""
