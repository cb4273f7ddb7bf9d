"""Payment mix and installment behaviour, over all orders or delivered ones only.

Payments never pass through the fact table, so they are not multiplied by
item lines.  Delivered scoping is a left-semi join to the delivered order ids,
which keeps each payment row once however the orders table looks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import exact_mean, is_delivered, mean_money, money_cents, round_money, round_ratio

CREDIT_CARD = "credit_card"


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type over all orders: orders, mean payment, revenue and share (rounded)."""
    agg = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("_rev"),
        F.count("payment_value").alias("_n"),
    )
    shared = agg.withColumn("_all", F.sum("_rev").over(Window.partitionBy()))
    return shared.select(
        "payment_type", "total_orders",
        mean_money("_rev", "_n").alias("avg_order_value"),
        round_money("_rev").alias("total_revenue"),
        round_ratio(money_cents("_rev") * F.lit(100), money_cents("_all")).alias("revenue_share_pct"),
    )


def installment_split(payments: DataFrame, payment_type: str = CREDIT_CARD) -> DataFrame:
    """Card payments over all orders: exactly one installment is one-shot, anything else installment."""
    behaviour = F.when(F.col("payment_installments") == 1, "One-shot payment").otherwise("Installment buyer")
    agg = payments.where(F.col("payment_type") == payment_type).groupBy(
        behaviour.alias("payment_behaviour")
    ).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("_rev"),
        F.count("payment_value").alias("_n"),
    )
    return agg.select(
        "payment_behaviour", "total_orders",
        mean_money("_rev", "_n").alias("avg_order_value"),
        round_money("_rev").alias("total_revenue"),
    )


def _delivered_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    delivered = orders.where(is_delivered("order_status")).select("order_id")
    return payments.join(delivered, "order_id", "left_semi")


def delivered_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type for delivered orders: orders, mean payment and revenue (unrounded)."""
    agg = _delivered_payments(orders, payments).groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("_rev"),
        F.count("payment_value").alias("_n"),
    )
    return agg.select(
        "payment_type", "orders",
        exact_mean("_rev", "_n").alias("avg_value"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("total_rev"),
    )


def delivered_installment_split(orders: DataFrame, payments: DataFrame,
                                payment_type: str = CREDIT_CARD) -> DataFrame:
    """Delivered card payments: more than one installment is 'Installment', else 'One-shot'."""
    behaviour = F.when(F.col("payment_installments") > 1, "Installment").otherwise("One-shot")
    rows = _delivered_payments(orders, payments).where(F.col("payment_type") == payment_type)
    agg = rows.groupBy(behaviour.alias("behaviour")).agg(
        F.sum("payment_value").alias("_rev"),
        F.count("payment_value").alias("_n"),
        F.count_distinct("order_id").alias("count"),
    )
    return agg.select("behaviour", exact_mean("_rev", "_n").alias("avg_value"), "count")


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per delivered order: item + freight total against the paid total, with a status.

    Both sides are summed per order before the join, so the join is one row
    per order on each side and payments are not multiplied by lines.
    """
    delivered = orders.where(is_delivered("order_status")).select("order_id")
    item_totals = (
        items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
        .groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    )
    paid = (
        payments.where(F.col("payment_value").isNotNull())
        .groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    )
    joined = delivered.join(item_totals, "order_id", "left").join(paid, "order_id", "left")
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)")
    status = (
        F.when(F.col("items_total").isNull(), "no_items")
        .when(F.col("paid_total").isNull(), "no_payment")
        .when(F.abs(diff) <= F.lit(0.01), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "order_id",
        F.col("items_total").cast("decimal(22,2)").alias("items_total"),
        F.col("paid_total").cast("decimal(22,2)").alias("paid_total"),
        diff.alias("difference"),
        status.alias("status"),
    )


PAYMENT_MIX_SQL = f"""
SELECT payment_type, total_orders, {osql.mean_money('rev', 'n')} AS avg_order_value,
       CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {osql.round_ratio(osql.cents('rev') + ' * 100', osql.cents('sum(rev) OVER ()'))} AS revenue_share_pct
FROM (SELECT payment_type, count(DISTINCT order_id) AS total_orders, sum(payment_value) AS rev,
             count(payment_value) AS n FROM order_payments GROUP BY 1)
"""

INSTALLMENT_SPLIT_SQL = f"""
SELECT payment_behaviour, total_orders, {osql.mean_money('rev', 'n')} AS avg_order_value,
       CAST(round(rev, 2) AS DOUBLE) AS total_revenue
FROM (SELECT CASE WHEN payment_installments = 1 THEN 'One-shot payment' ELSE 'Installment buyer' END
               AS payment_behaviour,
             count(DISTINCT order_id) AS total_orders, sum(payment_value) AS rev, count(payment_value) AS n
      FROM order_payments WHERE payment_type = 'credit_card' GROUP BY 1)
"""

_DELIVERED_PAYMENTS_SQL = """
SELECT * FROM order_payments
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
"""

DELIVERED_PAYMENT_MIX_SQL = f"""
SELECT payment_type, count(DISTINCT order_id) AS orders, avg(payment_value) AS avg_value,
       CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total_rev
FROM ({_DELIVERED_PAYMENTS_SQL}) GROUP BY 1
"""

DELIVERED_INSTALLMENT_SPLIT_SQL = f"""
SELECT CASE WHEN payment_installments > 1 THEN 'Installment' ELSE 'One-shot' END AS behaviour,
       avg(payment_value) AS avg_value, count(DISTINCT order_id) AS count
FROM ({_DELIVERED_PAYMENTS_SQL}) WHERE payment_type = 'credit_card' GROUP BY 1
"""

PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT order_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT order_id, sum(price + freight_value) AS items_total FROM order_items
      WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid_total FROM order_payments
      WHERE payment_value IS NOT NULL GROUP BY 1)
SELECT d.order_id, CAST(i.items_total AS DECIMAL(22,2)) AS items_total,
       CAST(p.paid_total AS DECIMAL(22,2)) AS paid_total,
       CAST(p.paid_total - i.items_total AS DECIMAL(23,2)) AS difference,
       CASE WHEN i.items_total IS NULL THEN 'no_items' WHEN p.paid_total IS NULL THEN 'no_payment'
            WHEN abs(p.paid_total - i.items_total) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM d LEFT JOIN i ON i.order_id = d.order_id LEFT JOIN p ON p.order_id = d.order_id
"""
