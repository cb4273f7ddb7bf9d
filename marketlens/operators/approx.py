"""Approximate forms of a few analyses, for very large inputs.

They trade a stated, small error for cheaper plans: a HyperLogLog++ sketch
instead of an exact distinct count per month, a quantile sketch
(``percentile_approx``) instead of a global ranking for cut points, and one
aggregation pass without a distinct count for category revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import line_value, month_of
from marketlens.operators import rfm
from marketlens.operators.model import delivered_orders
from marketlens.operators.ranking import quantile_bin, value_ranks
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (1%: 5% error is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people per purchase month of delivered orders (HLL++)."""
    orders = delivered_orders(t.orders).where(F.col("order_purchase_timestamp").isNotNull())
    rows = orders.select("customer_id", month_of("order_purchase_timestamp").alias("month")).join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return rows.groupBy("month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_estimate")
    )


def approx_seller_score_cutoff(performance: DataFrame, q: float = 0.10,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based ``q`` quantile of seller mean scores and the exact revenue at or below it."""
    cutoff = performance.agg(F.percentile_approx("avg_score", q, accuracy)).scalar()
    bad = F.coalesce(F.col("avg_score") <= cutoff, F.lit(False))
    agg = performance.agg(
        F.count_if(bad).cast("long").alias("bad_seller_count"),
        F.coalesce(F.sum(F.when(bad, F.col("revenue"))), F.lit(0.0)).alias("revenue_at_risk"),
        F.sum("revenue").alias("_all"),
    )
    return agg.select(
        cutoff.alias("score_cutoff"), "bad_seller_count", "revenue_at_risk",
        F.try_divide(F.col("revenue_at_risk") * F.lit(100.0), F.col("_all")).alias("pct_of_total_revenue"),
    )


def _approx_bin(value: F.Column, edges: F.Column) -> F.Column:
    """1 + number of sketch cut points strictly below the value (1 for NULL)."""
    return (F.size(F.filter(edges, lambda e: e < value)) + F.lit(1)).cast("int")


def approx_rfm_scores(metrics: DataFrame, bins: int = rfm.BINS,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores with R and M cut at sketched quantiles; F exact; plus the segment.

    Equal values always share a score because the score depends on the value
    alone.  F ranks people by (frequency, id), which no value sketch can
    express, so it keeps the exact distributed ranking.
    """
    levels = [i / bins for i in range(1, bins)]
    # the metrics feed the sketches, the F ranking and the final projection
    ensure_checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    # one pass over the metrics builds both sketches; the cut points are a
    # scalar subquery of 2 * (bins - 1) values substituted into every row
    edges = metrics.agg(F.struct(
        F.percentile_approx("recency", levels, accuracy).alias("r"),
        F.percentile_approx("monetary", levels, accuracy).alias("m"),
    )).scalar()
    people = metrics.select(F.struct("frequency", "customer_unique_id").alias("_fkey"))
    f_scores = value_ranks(people, "_fkey").select(
        F.col("_fkey").getField("customer_unique_id").alias("customer_unique_id"),
        quantile_bin("rank", "n", bins).alias("f_score"),
    )
    # the cut points enter the plan once, as a column read by both scores
    scored = metrics.join(f_scores, "customer_unique_id", "left").withColumn("_edges", edges)
    r_bin = F.when(F.col("recency").isNotNull(), _approx_bin(F.col("recency"), F.col("_edges.r")))
    out = scored.select(
        "customer_unique_id", "recency", "frequency", "monetary",
        (F.lit(bins + 1) - r_bin).cast("int").alias("r_score"),
        "f_score",
        _approx_bin(F.col("monetary"), F.col("_edges.m")).alias("m_score"),
    )
    return out.withColumn("segment", rfm.segment_of())


def approx_top_categories(t: Tables, n: int = 15) -> DataFrame:
    """Heaviest categories by delivered revenue in one aggregation pass (no distinct count)."""
    lines = delivered_orders(t.orders).select("order_id").join(
        t.items.select("order_id", "product_id", "price", "freight_value"), "order_id"
    ).where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    lines = lines.join(t.products.select("product_id", "product_category_name"), "product_id").where(
        F.col("product_category_name").isNotNull()
    )
    agg = lines.groupBy("product_category_name").agg(F.sum(line_value().cast("double")).alias("revenue_estimate"))
    return agg.orderBy(F.desc("revenue_estimate"), "product_category_name").limit(n)
