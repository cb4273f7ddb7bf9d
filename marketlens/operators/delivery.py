"""Delivery lateness against the promised date, and what it does to review scores.

Lateness ``d`` is delivered minus estimated time.  Buckets, first match wins:
``d <= -3`` early, ``d <= 0`` on time, ``d <= 3`` late by 1 to 3 days, else
late by more than 3 days.  The fractional form compares exact seconds with
whole-day edges (so 12 hours late is already "late"); the whole-day form
floors ``d`` first (12 hours late is "on time").  A missing estimate falls
to the last bucket in the fractional form and has no bucket when floored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import (
    SECONDS_PER_DAY,
    col_,
    floor_days,
    month_of,
    pct,
    round_ratio,
    seconds_between,
)
from marketlens.operators.model import buyer_orders, delivered_orders
from marketlens.operators.ranking import values_at
from marketlens.session import computed_once
from marketlens.sources.tables import Tables

# Bucket labels in order and the upper edge (in days, inclusive) of the first three.
EARLY = "1. Early (3+ days)"
ON_TIME = "2. On time"
LATE = "3. Late (1 to 3 days)"
VERY_LATE = "4. Late (3+ days)"
EDGES = (-3, 0, 3)

# Steps of a delivery with the times that begin and end them.
STAGES = (
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("handover", "order_approved_at", "order_delivered_carrier_date"),
    ("transit", "order_delivered_carrier_date", "order_delivered_customer_date"),
)


def bucket_of_seconds(secs: str | Column) -> Column:
    """Fractional-day bucket from exact seconds; NULL lateness is the last bucket."""
    s = col_(secs)
    e1, e2, e3 = (F.lit(e * SECONDS_PER_DAY) for e in EDGES)
    return (F.when(s <= e1, EARLY).when(s <= e2, ON_TIME).when(s <= e3, LATE)
            .otherwise(VERY_LATE))


def bucket_of_days(days: str | Column) -> Column:
    """Whole-day bucket; NULL days give a NULL bucket."""
    d = col_(days)
    e1, e2, e3 = (F.lit(e) for e in EDGES)
    return (F.when(d <= e1, EARLY).when(d <= e2, ON_TIME).when(d <= e3, LATE)
            .when(d.isNotNull(), VERY_LATE))


def delivery_buckets(orders: DataFrame) -> DataFrame:
    """Each delivered order with fractional lateness and both bucket labels."""
    d = delivered_orders(orders)
    secs = seconds_between("order_estimated_delivery_date", "order_delivered_customer_date")
    return d.select(
        "order_id",
        (secs.cast("double") / F.lit(float(SECONDS_PER_DAY))).alias("delay_days"),
        bucket_of_seconds(secs).alias("bucket_fractional"),
        bucket_of_days(floor_days("order_estimated_delivery_date", "order_delivered_customer_date"))
        .alias("bucket_floored"),
    )


def _dated_review_rows(t: Tables) -> DataFrame:
    """Delivered orders with a delivery time, times every review row of the order."""
    return dated_delivered_orders(t.orders).join(t.reviews.select("order_id", "review_score"), "order_id")


def delivery_review_scores(t: Tables) -> DataFrame:
    """Review rows and mean score per fractional-day bucket."""
    return review_bucket_report(review_bucket_totals(_dated_review_rows(t)))


def dated_delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time: order id, customer id and lateness in seconds."""
    d = delivered_orders(orders).where(F.col("order_delivered_customer_date").isNotNull())
    return d.select(
        "order_id", "customer_id",
        seconds_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("secs"),
    )


def review_bucket_totals(rows: DataFrame) -> DataFrame:
    """Per bucket: review rows, score sum and scored rows (additive, so streamable)."""
    return rows.withColumn("delivery_status", bucket_of_seconds("secs")).groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
    )


def review_bucket_report(totals: DataFrame) -> DataFrame:
    """Rounded mean score and share of rows per bucket from additive totals."""
    total = F.sum("order_count").over(Window.partitionBy())
    return totals.select(
        "delivery_status", "order_count",
        round_ratio("score_sum", "scored").alias("avg_review_score"),
        pct(F.col("order_count"), total, 1).alias("pct_of_orders"),
    )


def delivery_satisfaction(facts: DataFrame) -> DataFrame:
    """Distinct orders and item-weighted mean first-review score per whole-day bucket."""
    kept = facts.where(F.col("days_late").isNotNull() & F.col("review_score").isNotNull())
    return (
        kept.withColumn("delivery_status", bucket_of_days("days_late"))
        .groupBy("delivery_status")
        .agg(F.count_distinct("order_id").alias("orders"), F.avg("review_score").alias("avg_score"))
    )


def delivery_score_gap(satisfaction: DataFrame) -> DataFrame:
    """Mean score of early deliveries minus that of deliveries over 3 days late."""
    early = F.max(F.when(F.col("delivery_status") == EARLY, F.col("avg_score")))
    late = F.max(F.when(F.col("delivery_status") == VERY_LATE, F.col("avg_score")))
    return satisfaction.agg(early.alias("early_score"), late.alias("late_score")).withColumn(
        "score_gap", F.col("early_score") - F.col("late_score")
    )


def state_delivery_delay(t: Tables, buyers: DataFrame | None = None) -> DataFrame:
    """Per customer state: distinct orders, mean fractional days vs estimate and mean score."""
    buyers = buyer_orders(t) if buyers is None else buyers
    orders = buyers.where(F.col("has_buyer") & F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_state",
        seconds_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("secs"),
    )
    rows = orders.join(t.reviews.select("order_id", "review_score"), "order_id")
    agg = rows.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("secs").alias("_secs"),
        F.count("secs").alias("_dn"),
        F.sum("review_score").alias("_s"),
        F.count("review_score").alias("_n"),
    )
    return agg.select(
        "customer_state", "total_orders",
        round_ratio("_secs", F.col("_dn") * F.lit(SECONDS_PER_DAY)).alias("avg_days_vs_estimate"),
        round_ratio("_s", "_n").alias("avg_review_score"),
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Days spent in each stage of a delivery, per whole-day lateness bucket: where late orders lose their time.

    An order counts in every stage whose two times it has; a stage that ends
    before it begins has negative days.  Mean, median and interpolated 90th
    percentile are exact: they come from the number of orders per second of
    length, ranked over all tasks.
    """
    orders = delivered_orders(orders)
    late = floor_days("order_estimated_delivery_date", "order_delivered_customer_date")
    stages = F.array(*(F.struct(F.lit(name).alias("stage"), seconds_between(a, b).alias("secs")) for name, a, b in STAGES))
    spent = orders.select(bucket_of_days(late).alias("delivery_status"), F.inline(stages)).where("delivery_status IS NOT NULL AND secs IS NOT NULL")
    group = ["delivery_status", "stage"]
    counts = computed_once(spent.groupBy(*group, "secs").agg(F.count(F.lit(1)).alias("orders")))

    def place(q: float) -> Column:
        return F.lit(q) * (F.col("n") - 1)

    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    found = values_at(counts, group, "secs", "orders", {
        f"{name}_{side.__name__}": side(place(q)) for name, q in quantiles.items() for side in (F.floor, F.ceil)})
    means = counts.groupBy(*group).agg((F.sum(F.col("secs") * F.col("orders")) / F.sum("orders") / SECONDS_PER_DAY).alias("avg_days"))

    def days(name: str, q: float) -> Column:
        low, high = F.col(f"{name}_floor"), F.col(f"{name}_ceil")
        return ((low + (place(q) - F.floor(place(q))) * (high - low)) / SECONDS_PER_DAY).alias(name)

    return found.join(means, group).select(*group, F.col("n").alias("orders"), "avg_days", *(days(name, q) for name, q in quantiles.items()))


def monthly_late_delivery_share(orders: DataFrame) -> DataFrame:
    """Share of fully dated delivered orders arriving after the promised time, per month."""
    d = delivered_orders(orders).where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    secs = seconds_between("order_estimated_delivery_date", "order_delivered_customer_date")
    agg = d.select(month_of("order_purchase_timestamp").alias("month"), secs.alias("secs")).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("secs") > 0).cast("long").alias("late_orders"),
        F.count_if(F.col("secs") > 3 * SECONDS_PER_DAY).cast("long").alias("very_late_orders"),
    )
    return agg.withColumn("late_share", F.col("late_orders") / F.col("orders"))


_SECS = "date_diff('second', order_estimated_delivery_date, order_delivered_customer_date)"


def bucket_sql(x: str, unit: int) -> str:
    e = [v * unit for v in EDGES]
    return (f"CASE WHEN {x} <= {e[0]} THEN '{EARLY}' WHEN {x} <= {e[1]} THEN '{ON_TIME}' "
            f"WHEN {x} <= {e[2]} THEN '{LATE}' ELSE '{VERY_LATE}' END")


DELIVERY_BUCKETS_SQL = f"""
SELECT order_id, {_SECS} / 86400.0 AS delay_days,
       {bucket_sql(_SECS, SECONDS_PER_DAY)} AS bucket_fractional,
       CASE WHEN {_SECS} IS NOT NULL THEN {bucket_sql(f'floor({_SECS} / 86400)', 1)} END AS bucket_floored
FROM ({osql.DELIVERED_ORDERS})
"""

_DATED_REVIEWS_SQL = f"""
SELECT o.order_id, o.customer_id, {_SECS} AS secs, r.review_score
FROM ({osql.DELIVERED_ORDERS}) o JOIN order_reviews r ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
"""

DELIVERY_REVIEW_SCORES_SQL = f"""
SELECT delivery_status, order_count, {osql.round_ratio('s', 'n')} AS avg_review_score,
       {osql.round_ratio('order_count * 100', 'sum(order_count) OVER ()', 1)} AS pct_of_orders
FROM (SELECT {bucket_sql('secs', SECONDS_PER_DAY)} AS delivery_status, count(*) AS order_count,
             sum(review_score) AS s, count(review_score) AS n
      FROM ({_DATED_REVIEWS_SQL}) GROUP BY 1)
"""

DELIVERY_SATISFACTION_SQL = f"""
SELECT {bucket_sql('days_late', 1)} AS delivery_status, count(DISTINCT order_id) AS orders,
       avg(review_score) AS avg_score
FROM ({osql.FACTS}) WHERE days_late IS NOT NULL AND review_score IS NOT NULL GROUP BY 1
"""

DELIVERY_SCORE_GAP_SQL = f"""
SELECT max(CASE WHEN delivery_status = '{EARLY}' THEN avg_score END) AS early_score,
       max(CASE WHEN delivery_status = '{VERY_LATE}' THEN avg_score END) AS late_score,
       max(CASE WHEN delivery_status = '{EARLY}' THEN avg_score END)
         - max(CASE WHEN delivery_status = '{VERY_LATE}' THEN avg_score END) AS score_gap
FROM ({DELIVERY_SATISFACTION_SQL})
"""

STATE_DELIVERY_DELAY_SQL = f"""
SELECT c.customer_state, count(DISTINCT r.order_id) AS total_orders,
       {osql.round_ratio('sum(r.secs)', 'count(r.secs) * 86400')} AS avg_days_vs_estimate,
       {osql.round_ratio('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
FROM ({_DATED_REVIEWS_SQL}) r JOIN shop_customers c ON c.customer_id = r.customer_id
GROUP BY 1
"""

MONTHLY_LATE_DELIVERY_SHARE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE {_SECS} > 0) AS late_orders,
       count(*) FILTER (WHERE {_SECS} > 259200) AS very_late_orders,
       count(*) FILTER (WHERE {_SECS} > 0) / count(*) AS late_share
FROM ({osql.DELIVERED_ORDERS})
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""


def category_review_scores(facts: DataFrame) -> DataFrame:
    """Per product category: lines, orders, item-weighted mean first-review score, low-score share.

    Low means a first-review score of 1 or 2; lines without a score count
    in ``lines`` and ``orders`` only.  A NULL category is its own group.
    """
    scored = F.col("review_score").isNotNull()
    agg = facts.where(F.col("product_id").isNotNull()).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("avg_score"),
        F.count_if(scored & (F.col("review_score") <= 2)).alias("_low"),
        F.count_if(scored).alias("_scored"),
    )
    return agg.select(
        "product_category_name", "lines", "orders", "avg_score",
        F.when(F.col("_scored") > 0, F.col("_low") / F.col("_scored")).alias("low_score_share"),
    )


def seller_state_delivery_delay(facts: DataFrame) -> DataFrame:
    """Per seller state: delivered lines with a lateness, mean whole days late, late share, mean score.

    The seller-side view of lateness, to tell slow shipping regions from
    slow delivery regions (``state_delivery_delay`` groups by buyer state).
    """
    rows = facts.where(F.col("product_id").isNotNull() & F.col("days_late").isNotNull())
    agg = rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days_late").alias("avg_days_late"),
        F.count_if(F.col("days_late") > 0).alias("_late"),
        F.avg("review_score").alias("avg_score"),
    )
    return agg.select(
        "seller_state", "lines", "avg_days_late",
        (F.col("_late") / F.col("lines")).alias("late_share"), "avg_score",
    )


OUTLIER_MIN_LINES = 10
OUTLIER_EXCESS = 0.20


def seller_delivery_outliers(facts: DataFrame, min_lines: int = OUTLIER_MIN_LINES,
                             excess: float = OUTLIER_EXCESS) -> DataFrame:
    """Sellers whose late share is far above their state's, with revenue, for follow-up.

    Over delivered lines with a lateness, a seller is listed when it has at
    least ``min_lines`` such lines and its late share exceeds the share of
    all lines shipped from its state by at least ``excess``.  Sellers are
    aggregated first; the state shares come from those per-seller rows (one
    row per state), so the join back moves one row per seller.
    """
    rows = facts.where(
        F.col("product_id").isNotNull() & F.col("days_late").isNotNull() & F.col("seller_id").isNotNull()
    )
    per_seller = rows.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("days_late") > 0).alias("_late"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
    )
    per_state = per_seller.groupBy("seller_state").agg(
        F.sum("_late").alias("_state_late"), F.sum("lines").alias("_state_lines")
    ).withColumn("state_late_share", F.col("_state_late") / F.col("_state_lines"))
    joined = per_seller.join(per_state, per_seller["seller_state"].eqNullSafe(per_state["seller_state"])).drop(
        per_state["seller_state"]
    )
    late_share = F.col("_late") / F.col("lines")
    return joined.where(
        # In whole counts, so that a seller exactly on the bound is listed.
        (F.col("lines") >= F.lit(min_lines))
        & (F.lit(100) * (F.col("_late") * F.col("_state_lines") - F.col("_state_late") * F.col("lines"))
           >= F.lit(round(100 * excess)) * F.col("lines") * F.col("_state_lines"))
    ).select(
        "seller_id", "seller_state", "lines", late_share.alias("late_share"), "state_late_share",
        (late_share - F.col("state_late_share")).alias("excess_late_share"), "revenue",
    )


CATEGORY_REVIEW_SCORES_SQL = f"""
SELECT product_category_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
       avg(review_score) AS avg_score,
       CASE WHEN count(review_score) > 0 THEN
         count(*) FILTER (WHERE review_score <= 2) / count(review_score) END AS low_score_share
FROM ({osql.FACTS}) WHERE product_id IS NOT NULL GROUP BY 1
"""

SELLER_STATE_DELIVERY_DELAY_SQL = f"""
SELECT seller_state, count(*) AS lines, avg(days_late) AS avg_days_late,
       count(*) FILTER (WHERE days_late > 0) / count(*) AS late_share, avg(review_score) AS avg_score
FROM ({osql.FACTS}) WHERE product_id IS NOT NULL AND days_late IS NOT NULL GROUP BY 1
"""

SELLER_DELIVERY_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT seller_id, seller_state, count(*) AS lines, count(*) FILTER (WHERE days_late > 0) AS late,
         CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS revenue
  FROM ({osql.FACTS}) WHERE product_id IS NOT NULL AND days_late IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY 1, 2),
st AS (SELECT seller_state, sum(late) AS state_late, sum(lines) AS state_lines, sum(late) / sum(lines) AS state_late_share FROM s GROUP BY 1)
SELECT s.seller_id, s.seller_state, s.lines, s.late / s.lines AS late_share, st.state_late_share,
       s.late / s.lines - st.state_late_share AS excess_late_share, s.revenue
FROM s JOIN st ON s.seller_state IS NOT DISTINCT FROM st.seller_state
WHERE s.lines >= {OUTLIER_MIN_LINES} AND 100 * (s.late * st.state_lines - st.state_late * s.lines) >= {round(100 * OUTLIER_EXCESS)} * s.lines * st.state_lines
"""

DELIVERY_STAGE_TIMES_SQL = f"""
WITH o AS (SELECT *, floor(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400) AS late
           FROM ({osql.DELIVERED_ORDERS})),
s AS (SELECT late, 'approval' AS stage, order_purchase_timestamp AS a, order_approved_at AS b FROM o
      UNION ALL SELECT late, 'handover', order_approved_at, order_delivered_carrier_date FROM o
      UNION ALL SELECT late, 'transit', order_delivered_carrier_date, order_delivered_customer_date FROM o),
d AS (SELECT CASE WHEN late <= -3 THEN '{EARLY}' WHEN late <= 0 THEN '{ON_TIME}' WHEN late <= 3 THEN '{LATE}' ELSE '{VERY_LATE}' END AS delivery_status,
             stage, date_diff('second', a, b) / 86400 AS days
      FROM s WHERE late IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL)
SELECT delivery_status, stage, count(*) AS orders, avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM d GROUP BY 1, 2
"""
