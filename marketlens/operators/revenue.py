"""Revenue over time and by product category.

Monthly groups are keyed by the text 'yyyy-MM' of the purchase time; empty
months are not filled.  Revenue is price plus freight of item lines of
delivered orders.  The SQL-style reports round money half away from zero to
cents from exact decimal sums; the fact-table reports return unrounded sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import line_value, mean_money, money_cents, month_of, round_money, round_ratio
from marketlens.operators.model import delivered_orders
from marketlens.sources.tables import Tables

TREND_START = "2017-01"
TREND_END = "2018-08"


def _delivered_lines(t: Tables) -> DataFrame:
    orders = delivered_orders(t.orders).select("order_id", "order_purchase_timestamp")
    return orders.join(t.items.select("order_id", "product_id", "price", "freight_value"), "order_id")


def monthly_revenue(t: Tables) -> DataFrame:
    """Delivered revenue, distinct orders and mean line value by purchase month.

    ``avg_order_value`` is a mean per item line, not per order.
    """
    return monthly_revenue_from_lines(_delivered_lines(t))


def monthly_revenue_from_lines(lines: DataFrame) -> DataFrame:
    """The monthly report from delivered (order_id, purchase time, price, freight) lines."""
    lines = lines.withColumns({
        "month": month_of("order_purchase_timestamp"),
        "value": line_value(),
    })
    agg = lines.groupBy("month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("value").alias("rev"),
        F.count("value").alias("n"),
    )
    return agg.select(
        "month", "total_orders",
        round_money("rev").alias("total_revenue"),
        mean_money("rev", "n").alias("avg_order_value"),
    )


def revenue_trend(facts: DataFrame, start: str = TREND_START, end: str = TREND_END) -> DataFrame:
    """Unrounded monthly revenue and distinct orders for start <= month <= end.

    Counts orders without lines; the month filter is applied before the
    aggregation so it prunes rows (and stored month partitions) early.
    """
    return (
        facts.where(F.col("month").between(start, end))
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def peak_month(trend: DataFrame) -> DataFrame:
    """Largest monthly revenue and largest monthly order count (independent maxima)."""
    return trend.agg(F.max("revenue").alias("peak_revenue"), F.max("orders").alias("peak_orders"))


def top_categories(t: Tables, n: int = 15) -> DataFrame:
    """The ``n`` non-NULL categories with most delivered revenue, ties by name."""
    lines = _delivered_lines(t).join(
        t.products.select("product_id", "product_category_name"), "product_id"
    ).where(F.col("product_category_name").isNotNull())
    agg = lines.groupBy("product_category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(line_value()).alias("rev"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    return (
        agg.orderBy(F.desc_nulls_last("rev"), F.asc("product_category_name"))
        .limit(n)
        .select(
            "product_category_name", "total_orders",
            round_money("rev").alias("total_revenue"),
            mean_money("price_sum", "price_n").alias("avg_item_price"),
        )
    )


def category_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Unrounded revenue and distinct orders per (month, category); NULL category kept."""
    return (
        facts.where(F.col("month").isNotNull())
        .groupBy("month", "product_category_name")
        .agg(
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def monthly_revenue_by_state(facts: DataFrame) -> DataFrame:
    """Unrounded revenue and distinct orders per (month, customer state); NULL state kept."""
    return (
        facts.where(F.col("month").isNotNull())
        .groupBy("month", "customer_state")
        .agg(
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def freight_share_by_state(facts: DataFrame) -> DataFrame:
    """Freight against item value per (month, customer state) of delivered lines.

    Freight that is large next to what was bought is one suspected reason
    why people in distant states rarely buy again.  Lines missing price or
    freight are left out; the share is exact cents rounded half away from
    zero, NULL when the item value is 0.  Partial aggregation absorbs a state
    that holds a large share of all lines before the shuffle.
    """
    lines = facts.where(
        F.col("month").isNotNull() & F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    )
    agg = lines.groupBy("month", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("_items"),
        F.sum("freight_value").alias("_freight"),
    )
    return agg.select(
        "month", "customer_state", "lines",
        round_money("_items").alias("item_value"),
        round_money("_freight").alias("freight"),
        round_ratio(money_cents("_freight") * F.lit(100), money_cents("_items")).alias("freight_share_pct"),
    )


_LINES_SQL = f"""
SELECT o.order_id, o.order_purchase_timestamp, i.product_id, i.price, i.freight_value,
       i.price + i.freight_value AS value
FROM ({osql.DELIVERED_ORDERS}) o JOIN order_items i ON i.order_id = o.order_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT month, total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {osql.mean_money('rev', 'n')} AS avg_order_value
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
             count(DISTINCT order_id) AS total_orders, sum(value) AS rev, count(value) AS n
      FROM ({_LINES_SQL}) GROUP BY 1)
"""

REVENUE_TREND_SQL = f"""
SELECT month, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM ({osql.FACTS}) WHERE month BETWEEN '{TREND_START}' AND '{TREND_END}' GROUP BY month
"""

PEAK_MONTH_SQL = f"""
SELECT max(revenue) AS peak_revenue, max(orders) AS peak_orders FROM ({REVENUE_TREND_SQL})
"""

TOP_CATEGORIES_SQL = f"""
SELECT product_category_name, total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {osql.mean_money('price_sum', 'price_n')} AS avg_item_price
FROM (SELECT p.product_category_name, count(DISTINCT l.order_id) AS total_orders,
             sum(l.value) AS rev, sum(l.price) AS price_sum, count(l.price) AS price_n
      FROM ({_LINES_SQL}) l JOIN products p ON p.product_id = l.product_id
      WHERE p.product_category_name IS NOT NULL GROUP BY 1)
ORDER BY rev DESC NULLS LAST, product_category_name LIMIT 15
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT month, product_category_name, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders
FROM ({osql.FACTS}) WHERE month IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REVENUE_BY_STATE_SQL = f"""
SELECT month, customer_state, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders
FROM ({osql.FACTS}) WHERE month IS NOT NULL GROUP BY 1, 2
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
SELECT month, customer_state, count(*) AS lines,
       CAST(round(sum(price), 2) AS DOUBLE) AS item_value,
       CAST(round(sum(freight_value), 2) AS DOUBLE) AS freight,
       {osql.round_ratio(osql.cents('sum(freight_value)') + ' * 100', osql.cents('sum(price)'))} AS freight_share_pct
FROM ({osql.FACTS})
WHERE month IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL
GROUP BY 1, 2
"""


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Revenue and distinct orders for every combination of month, buyer's state and category, with all subtotals.

    ``by_month``, ``by_state`` and ``by_category`` say what a row is split by, so
    that a missing state differs from a subtotal over states.  An order has one
    month and one state, but may have several categories: orders are counted per
    month and state, once with the category and once without, and those counts
    add up to every subtotal.
    """
    split = ["month", "customer_state"]
    category = "product_category_name"
    cells = facts.groupingSets([[*split, category], split], *split, category).agg(
        (F.grouping(category) == 0).alias("by_category"), F.sum("order_value").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    fixed = ["by_category", category]
    sets = [[*fixed, *split], [*fixed, "month"], [*fixed, "customer_state"], fixed]
    return cells.groupingSets(sets, *fixed, *split).agg(
        (F.grouping("month") == 0).alias("by_month"), (F.grouping("customer_state") == 0).alias("by_state"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(23,2)").alias("revenue"), F.sum("orders").alias("orders"),
    ).select("by_month", "by_state", "by_category", *split, category, "revenue", "orders")


REVENUE_CUBE_SQL = f"""
SELECT grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state, grouping(product_category_name) = 0 AS by_category,
       month, customer_state, product_category_name,
       CAST(coalesce(sum(order_value), 0) AS DECIMAL(23,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM ({osql.FACTS}) GROUP BY CUBE (month, customer_state, product_category_name)
"""
