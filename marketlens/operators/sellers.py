"""Seller quality: scorecards, revenue through low-rated sellers.

Two notions of "low rated" are kept.  The threshold form pairs item lines
with every review of the order and compares a rounded mean score with a
fixed 3.20; because only the numerator pairs with reviews, its share can
exceed 100%.  The quantile form works on the fact table (first review only,
revenue conserved) and cuts at the interpolated 10th percentile of seller
mean scores, computed with the distributed ranking of ``ranking``.

Seller aggregations shuffle on ``seller_id``; one seller holds about a tenth
of all lines, which partial (map-side) aggregation absorbs before the shuffle.
Line-by-review statistics never form the pairs: reviews are first reduced to
per-order totals (``review_totals``) and each line is weighted by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import (
    SECONDS_PER_DAY,
    line_value,
    money_cents,
    round_money,
    round_ratio,
    seconds_between,
)
from marketlens.operators.model import delivered_orders
from marketlens.operators.ranking import exact_quantile
from marketlens.sources.tables import Tables

RISK_SCORE_THRESHOLD = "3.20"
RISK_QUANTILE = 0.10


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: review rows ``_r``, their score sum ``_s`` and scored rows ``_sc``.

    Statistics over every (item line, review) pair of an order follow from
    these without forming the pairs: each line meets ``_r`` reviews, so it
    adds ``value * _r`` to a pair sum of line values and ``_s`` / ``_sc`` to
    the pair sums of scores.
    """
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_r"),
        F.sum("review_score").alias("_s"),
        F.count("review_score").alias("_sc"),
    )


def _reviewed_lines(t: Tables, dated_only: bool) -> DataFrame:
    """Item lines of delivered orders that have reviews, with the order's review totals.

    Lines are joined last, so that an order with very many lines can be split.
    """
    orders = delivered_orders(t.orders)
    if dated_only:
        orders = orders.where(F.col("order_delivered_customer_date").isNotNull())
    orders = orders.select(
        "order_id",
        seconds_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("secs"),
    )
    items = t.items.select("order_id", "seller_id", "price", "freight_value")
    return orders.join(review_totals(t.reviews), "order_id").join(items, "order_id")


def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller over item lines x reviews of delivered, dated orders (rounded).

    The pair statistics are computed from per-order review totals, so an
    order with many lines and many reviews costs one row per line.
    """
    lines = _reviewed_lines(t, dated_only=True)
    agg = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(line_value() * F.col("_r")).alias("_rev"),
        F.sum("_s").alias("_s"),
        F.sum("_sc").alias("_n"),
        F.sum(F.col("secs") * F.col("_r")).alias("_secs"),
        F.sum(F.when(F.col("secs").isNotNull(), F.col("_r"))).alias("_dn"),
    )
    return agg.select(
        "seller_id", "total_orders",
        round_money("_rev").alias("total_revenue"),
        round_ratio("_s", "_n").alias("avg_review_score"),
        round_ratio("_secs", F.col("_dn") * F.lit(SECONDS_PER_DAY)).alias("avg_days_vs_estimate"),
    )


def seller_performance(facts: DataFrame) -> DataFrame:
    """Per seller from the fact table: revenue, orders, mean first-review score, mean days late."""
    return facts.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("avg_score"),
        F.avg("days_late").alias("avg_days_late"),
    )


def revenue_at_risk_threshold(t: Tables, max_score: str = RISK_SCORE_THRESHOLD) -> DataFrame:
    """Sellers whose rounded mean score is at most ``max_score`` and their revenue share."""
    lines = _reviewed_lines(t, dated_only=False)
    per_seller = lines.groupBy("seller_id").agg(
        F.round(F.sum(line_value() * F.col("_r")), 2).alias("revenue"),
        round_ratio(F.sum("_s"), F.sum("_sc")).alias("score"),
    )
    bad = per_seller.where(F.col("score") <= F.lit(float(max_score)))
    risk = bad.agg(
        F.count("seller_id").alias("bad_seller_count"),
        F.sum("revenue").alias("_risk"),
    )
    lines = delivered_orders(t.orders).select("order_id").join(
        t.items.select("order_id", "price", "freight_value"), "order_id"
    )
    total = lines.agg(F.sum(line_value())).scalar()
    return risk.select(
        "bad_seller_count",
        round_money("_risk").alias("revenue_at_risk"),
        round_ratio(money_cents("_risk") * F.lit(100), money_cents(total)).alias("pct_of_total_revenue"),
    )


def score_cutoff(performance: DataFrame, q: float = RISK_QUANTILE) -> Column:
    """Interpolated ``q`` quantile of non-NULL seller mean scores, as a scalar subquery.

    The value is computed once per query and substituted into every row
    that uses it, so no join is needed to attach it.
    """
    return exact_quantile(performance, "avg_score", q).select("quantile").scalar()


def revenue_at_risk_quantile(performance: DataFrame, q: float = RISK_QUANTILE) -> DataFrame:
    """Revenue through sellers at or below the ``q`` quantile of seller mean score.

    A global aggregate always yields one row, so the cutoff is reported even
    when no seller has a score.
    """
    cutoff = score_cutoff(performance, q)
    bad = F.coalesce(F.col("avg_score") <= cutoff, F.lit(False))
    agg = performance.agg(
        F.count(F.lit(1)).alias("total_sellers"),
        F.count_if(bad).cast("long").alias("bad_seller_count"),
        F.coalesce(F.sum(F.when(bad, F.col("revenue"))), F.lit(0.0)).alias("revenue_at_risk"),
        F.sum("revenue").alias("_all"),
    )
    return agg.select(
        "total_sellers", cutoff.alias("score_cutoff"), "bad_seller_count", "revenue_at_risk",
        F.try_divide(F.col("revenue_at_risk") * F.lit(100.0), F.col("_all")).alias("pct_of_total_revenue"),
    )


def low_rated_sellers(performance: DataFrame, sellers: DataFrame, q: float = RISK_QUANTILE) -> DataFrame:
    """Sellers at or below the score cutoff, with their state, for follow-up."""
    bad = performance.where(F.col("avg_score") <= score_cutoff(performance, q))
    return bad.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "revenue", "orders", "avg_score", "avg_days_late"
    )


_SECS = "date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date)"


def _pairs_sql(dated_only: bool) -> str:
    where = "WHERE o.order_delivered_customer_date IS NOT NULL" if dated_only else ""
    return f"""
SELECT o.order_id, {_SECS} AS secs, i.seller_id, i.price, i.freight_value, r.review_score
FROM ({osql.DELIVERED_ORDERS}) o JOIN order_items i ON i.order_id = o.order_id
JOIN order_reviews r ON r.order_id = o.order_id {where}
"""


SELLER_SCORECARD_SQL = f"""
SELECT seller_id, count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       {osql.round_ratio('sum(review_score)', 'count(review_score)')} AS avg_review_score,
       {osql.round_ratio('sum(secs)', 'count(secs) * 86400')} AS avg_days_vs_estimate
FROM ({_pairs_sql(True)}) GROUP BY 1
"""

SELLER_PERFORMANCE_SQL = f"""
SELECT seller_id, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, avg(review_score) AS avg_score, avg(days_late) AS avg_days_late
FROM ({osql.FACTS}) WHERE seller_id IS NOT NULL GROUP BY 1
"""

REVENUE_AT_RISK_THRESHOLD_SQL = f"""
WITH s AS (SELECT seller_id, round(sum(price + freight_value), 2) AS revenue,
                  {osql.round_ratio('sum(review_score)', 'count(review_score)')} AS score
           FROM ({_pairs_sql(False)}) GROUP BY 1),
b AS (SELECT count(seller_id) AS bad_seller_count, sum(revenue) AS risk FROM s WHERE score <= {RISK_SCORE_THRESHOLD}),
tot AS (SELECT sum(i.price + i.freight_value) AS total
        FROM ({osql.DELIVERED_ORDERS}) o JOIN order_items i ON i.order_id = o.order_id)
SELECT bad_seller_count, CAST(round(risk, 2) AS DOUBLE) AS revenue_at_risk,
       {osql.round_ratio(osql.cents('risk') + ' * 100', osql.cents('total'))} AS pct_of_total_revenue
FROM b, tot
"""

_CUTOFF_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN
  (list_sort(list(avg_score))[CAST(floor(0.1 * (count(*) - 1)) AS BIGINT) + 1]
   + (0.1 * (count(*) - 1) - floor(0.1 * (count(*) - 1)))
   * (list_sort(list(avg_score))[CAST(ceil(0.1 * (count(*) - 1)) AS BIGINT) + 1]
      - list_sort(list(avg_score))[CAST(floor(0.1 * (count(*) - 1)) AS BIGINT) + 1])) END AS score_cutoff
FROM ({SELLER_PERFORMANCE_SQL}) WHERE avg_score IS NOT NULL
"""

REVENUE_AT_RISK_QUANTILE_SQL = f"""
WITH p AS ({SELLER_PERFORMANCE_SQL}), c AS ({_CUTOFF_SQL})
SELECT count(*) AS total_sellers, max(c.score_cutoff) AS score_cutoff,
       count(*) FILTER (WHERE p.avg_score <= c.score_cutoff) AS bad_seller_count,
       coalesce(sum(p.revenue) FILTER (WHERE p.avg_score <= c.score_cutoff), 0.0) AS revenue_at_risk,
       100.0 * coalesce(sum(p.revenue) FILTER (WHERE p.avg_score <= c.score_cutoff), 0.0)
         / nullif(sum(p.revenue), 0) AS pct_of_total_revenue
FROM p, c
"""

LOW_RATED_SELLERS_SQL = f"""
WITH p AS ({SELLER_PERFORMANCE_SQL}), c AS ({_CUTOFF_SQL})
SELECT p.seller_id, s.seller_state, p.revenue, p.orders, p.avg_score, p.avg_days_late
FROM p CROSS JOIN c LEFT JOIN sellers s ON s.seller_id = p.seller_id
WHERE p.avg_score <= c.score_cutoff
"""
