"""Revenue and satisfaction by customer state, and seller-to-buyer state flows.

One state holds about 40% of buyers, so every state grouping relies on
partial aggregation before its shuffle; the share window and the top-k run
over one row per state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import line_value, money_cents, round_money, round_ratio
from marketlens.operators.delivery import bucket_of_days, bucket_sql
from marketlens.operators.model import buyer_orders
from marketlens.operators.sellers import review_totals
from marketlens.session import computed_once
from marketlens.sources.tables import Tables

FLAG_MARGIN = 0.15


def interstate_revenue_flow(facts: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per (seller state, customer state)."""
    return facts.where(F.col("order_value").isNotNull()).groupBy("seller_state", "customer_state").agg(
        F.sum("order_value").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def state_revenue_share(t: Tables, n: int = 15, buyers: DataFrame | None = None) -> DataFrame:
    """Top ``n`` customer states by revenue over item x review pairs, with share of all states."""
    buyers = buyer_orders(t) if buyers is None else buyers
    rows = (
        buyers.where("has_buyer").select("order_id", "customer_state")
        .join(review_totals(t.reviews), "order_id")
        .join(t.items.select("order_id", "price", "freight_value"), "order_id")  # last, so that a hot order can be split
    )
    # pair sums from per-order review totals (see ``review_totals``)
    agg = rows.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(line_value() * F.col("_r")).alias("_rev"),
        F.sum("_s").alias("_s"),
        F.sum("_sc").alias("_n"),
    )
    all_rev = F.sum("_rev").over(Window.partitionBy())
    shared = agg.withColumn("_all", all_rev)
    return (
        shared.orderBy(F.desc_nulls_last("_rev"), F.asc_nulls_first("customer_state"))
        .limit(n)
        .select(
            "customer_state", "total_orders",
            round_money("_rev").alias("total_revenue"),
            round_ratio("_s", "_n").alias("avg_review_score"),
            round_ratio(money_cents("_rev") * F.lit(100), money_cents("_all")).alias("revenue_share_pct"),
        )
    )


def state_performance(facts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` non-NULL customer states by fact revenue, with item-weighted mean score."""
    agg = facts.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("_rev"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("avg_score"),
    )
    return agg.orderBy(F.desc("_rev"), F.asc("customer_state")).limit(n).select(
        "customer_state", F.col("_rev").cast("double").alias("revenue"), "orders", "avg_score"
    )


def state_score_drivers(facts: DataFrame) -> DataFrame:
    """Per customer state: its mean score beside what deliveries or product mix alone would explain.

    ``delivery_expected`` gives every scored row the national mean score of its
    delivery bucket, ``category_expected`` that of its product category; a row
    without one belongs to a group of its own.  ``top_seller_share`` is the
    part of the state's value that its largest seller brings.

    The facts are summed once by state, seller, bucket and category; all else
    is computed from these sums.
    """
    keys = ("customer_state", "seller_id", "bucket", "product_category_name")
    sums = computed_once(
        facts.withColumn("bucket", bucket_of_days("days_late")).groupBy(*keys).agg(
            F.sum("review_score").alias("score"), F.count("review_score").alias("scored"), F.sum("order_value").alias("value")))

    def mean_over(*group: str) -> Column:
        w = Window.partitionBy(*group)
        return F.sum("score").over(w).cast("double") / F.sum("scored").over(w)

    cells = sums.where("scored > 0").groupBy("customer_state", "bucket", "product_category_name").agg(
        F.sum("score").alias("score"), F.sum("scored").alias("scored"))
    scores = cells.select(
        "customer_state", "score", "scored", mean_over().alias("national"),
        (mean_over("bucket") * F.col("scored")).alias("by_bucket"),
        (mean_over("product_category_name") * F.col("scored")).alias("by_category"),
    ).where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.first("national").alias("national_avg"),
        (F.sum("score").cast("double") / F.sum("scored")).alias("avg_score"),
        (F.sum("by_bucket") / F.sum("scored")).alias("delivery_expected"),
        (F.sum("by_category") / F.sum("scored")).alias("category_expected"),
    )
    by_seller = sums.groupBy("customer_state", "seller_id").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    largest = F.max(F.when(F.col("seller_id").isNotNull(), F.col("value")))
    shares = by_seller.groupBy("customer_state").agg(
        F.try_divide(largest.cast("double"), F.sum("value").cast("double")).alias("top_seller_share"))
    return scores.join(shares, "customer_state", "left")


def state_satisfaction_flags(facts: DataFrame, n: int = 10, margin: float = FLAG_MARGIN) -> DataFrame:
    """Top states flagged when their mean score is more than ``margin`` below the national mean.

    The national mean covers every fact row, rows without a state included.
    It is taken from the same per-state aggregate as the ranking (exact
    integer score sums and counts, one row per state), so the fact rows are
    read and shuffled once.
    """
    per_state = facts.groupBy("customer_state").agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("_rev"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("avg_score"),
        F.sum("review_score").alias("_s"),
        F.count("review_score").alias("_n"),
    )
    everywhere = Window.partitionBy()
    national = F.try_divide(F.sum("_s").over(everywhere).cast("double"), F.sum("_n").over(everywhere))
    top = (
        per_state.withColumn("national_avg", national)
        .where(F.col("customer_state").isNotNull())
        .orderBy(F.desc("_rev"), F.asc("customer_state"))
        .limit(n)
    )
    below = F.coalesce(F.col("avg_score") < F.col("national_avg") - F.lit(margin), F.lit(False))
    return top.select(
        "customer_state", F.col("_rev").cast("double").alias("revenue"), "orders", "avg_score",
        "national_avg", below.alias("below_average"),
    )


STATE_REVENUE_SHARE_SQL = f"""
WITH g AS (
  SELECT c.customer_state, count(DISTINCT o.order_id) AS total_orders,
         sum(i.price + i.freight_value) AS rev, sum(r.review_score) AS s, count(r.review_score) AS n
  FROM ({osql.DELIVERED_ORDERS}) o JOIN shop_customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id JOIN order_reviews r ON r.order_id = o.order_id
  GROUP BY 1),
a AS (SELECT *, sum(rev) OVER () AS total FROM g)
SELECT customer_state, total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {osql.round_ratio('s', 'n')} AS avg_review_score,
       {osql.round_ratio(osql.cents('rev') + ' * 100', osql.cents('total'))} AS revenue_share_pct
FROM a ORDER BY rev DESC NULLS LAST, customer_state NULLS FIRST LIMIT 15
"""

INTERSTATE_REVENUE_FLOW_SQL = f"""
SELECT seller_state, customer_state, CAST(sum(order_value) AS DOUBLE) AS revenue, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM ({osql.FACTS}) WHERE order_value IS NOT NULL GROUP BY 1, 2
"""

STATE_PERFORMANCE_SQL = f"""
SELECT customer_state, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, avg(review_score) AS avg_score
FROM ({osql.FACTS}) WHERE customer_state IS NOT NULL GROUP BY 1
ORDER BY coalesce(sum(order_value), 0) DESC, customer_state LIMIT 10
"""

STATE_SATISFACTION_FLAGS_SQL = f"""
WITH p AS ({STATE_PERFORMANCE_SQL}), nat AS (SELECT avg(review_score) AS national_avg FROM ({osql.FACTS}))
SELECT p.*, nat.national_avg, coalesce(p.avg_score < nat.national_avg - {FLAG_MARGIN}, false) AS below_average
FROM p, nat
"""

STATE_SCORE_DRIVERS_SQL = f"""
WITH f AS ({osql.FACTS}),
b AS (SELECT *, CASE WHEN days_late IS NULL THEN NULL ELSE {bucket_sql('days_late', 1)} END AS bucket FROM f),
r AS (SELECT *, avg(review_score) OVER () AS national, avg(review_score) OVER (PARTITION BY bucket) AS by_bucket,
             avg(review_score) OVER (PARTITION BY product_category_name) AS by_category
      FROM b WHERE review_score IS NOT NULL),
s AS (SELECT customer_state, seller_id, coalesce(sum(order_value), 0) AS value FROM f GROUP BY 1, 2),
t AS (SELECT customer_state, CAST(max(value) FILTER (WHERE seller_id IS NOT NULL) AS DOUBLE)
             / nullif(CAST(sum(value) AS DOUBLE), 0) AS share FROM s GROUP BY 1)
SELECT r.customer_state, max(national) AS national_avg, avg(review_score) AS avg_score, avg(by_bucket) AS delivery_expected,
       avg(by_category) AS category_expected, max(t.share) AS top_seller_share
FROM r JOIN t ON t.customer_state = r.customer_state GROUP BY 1
"""
