"""Retention: orders per real person, repeat rate, histograms and cohorts.

``customer_id`` is issued per order; a person is ``customer_unique_id``.  All
person-level work groups on it after an inner join of delivered orders to
their customer rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import SECONDS_PER_DAY, line_value, month_of, pct, seconds_between
from marketlens.operators.model import buyer_orders, delivered_orders
from marketlens.operators.ranking import value_ranks
from marketlens.operators.timeline import numbered
from marketlens.sources.tables import Tables


def _delivered_people(t: Tables, buyers: DataFrame | None = None) -> DataFrame:
    buyers = buyer_orders(t) if buyers is None else buyers
    return buyers.where(F.col("has_buyer") & F.col("customer_unique_id").isNotNull())


def customer_order_counts(t: Tables, buyers: DataFrame | None = None) -> DataFrame:
    """Distinct delivered orders per person."""
    return _delivered_people(t, buyers).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("order_count")
    )


def repeat_rate(counts: DataFrame) -> DataFrame:
    """People with more than one delivered order and their share (NULL when nobody)."""
    agg = counts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("order_count") > 1).cast("long").alias("repeat_customers"),
        F.count_if(F.col("order_count") == 1).cast("long").alias("one_time_customers"),
    )
    return agg.withColumn("repeat_rate_pct", pct("repeat_customers", "total_customers"))


def order_frequency(counts: DataFrame) -> DataFrame:
    """Histogram of orders per person with each bar's share of all people."""
    hist = counts.groupBy("order_count").agg(F.count(F.lit(1)).alias("num_customers"))
    total = F.sum("num_customers").over(Window.partitionBy())
    return hist.select(
        "order_count", "num_customers", pct(F.col("num_customers"), total).alias("pct_of_customers")
    )


def order_frequency_head(frequency: DataFrame, most_common: int = 6, smallest: int = 5) -> DataFrame:
    """The most common order counts and the smallest order counts, as two labelled cuts."""
    hist = frequency.select("order_count", "num_customers")
    top = hist.orderBy(F.desc("num_customers"), F.asc("order_count")).limit(most_common)
    low = hist.orderBy(F.asc("order_count")).limit(smallest)
    return reduce(DataFrame.unionByName, [
        top.select(F.lit("most_common").alias("cut"), "order_count", "num_customers"),
        low.select(F.lit("smallest").alias("cut"), "order_count", "num_customers"),
    ])


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def monthly_cohort_retention(t: Tables, buyers: DataFrame | None = None) -> DataFrame:
    """People of each first-purchase month buying in each later month.

    A person's distinct months are gathered in one grouping, and the first of
    them is the cohort; the cohort size is then taken over the small
    aggregated (cohort, offset) rows.
    """
    people = (
        _delivered_people(t, buyers)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.collect_set(month_of("order_purchase_timestamp")).alias("months"))
    )
    rows = people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    rows = rows.withColumn(
        "month_offset", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    # (person, month) rows are distinct and a person has one cohort, so each
    # person adds one row to a (cohort, offset) cell: a plain count is exact
    cells = rows.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size)


def customer_profile(t: Tables, buyers: DataFrame | None = None) -> DataFrame:
    """One row per person: first and last purchase, orders, spend and states used.

    Lines are summed per order before the person join, so the shuffle to
    people moves one row per order rather than one per line.  A person's few
    states are gathered as a set, because a second distinct count would send
    every order once more.
    """
    spend = (
        t.items.select("order_id", line_value().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("v").alias("order_spend"))
    )
    rows = _delivered_people(t, buyers).join(spend, "order_id", "left")
    return rows.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("order_spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        F.size(F.collect_set("customer_state")).cast("long").alias("states"),
    )


_PEOPLE_SQL = f"""
SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state
FROM ({osql.DELIVERED_ORDERS}) o JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IS NOT NULL
"""

CUSTOMER_ORDER_COUNTS_SQL = f"""
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count FROM ({_PEOPLE_SQL}) GROUP BY 1
"""

REPEAT_RATE_SQL = f"""
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE order_count > 1) AS repeat_customers,
       count(*) FILTER (WHERE order_count = 1) AS one_time_customers,
       {osql.pct('count(*) FILTER (WHERE order_count > 1)', 'count(*)')} AS repeat_rate_pct
FROM ({CUSTOMER_ORDER_COUNTS_SQL})
"""

ORDER_FREQUENCY_SQL = f"""
SELECT order_count, num_customers, {osql.pct('num_customers', 'sum(num_customers) OVER ()')} AS pct_of_customers
FROM (SELECT order_count, count(*) AS num_customers FROM ({CUSTOMER_ORDER_COUNTS_SQL}) GROUP BY 1)
"""

ORDER_FREQUENCY_HEAD_SQL = f"""
WITH h AS (SELECT order_count, count(*) AS num_customers FROM ({CUSTOMER_ORDER_COUNTS_SQL}) GROUP BY 1)
(SELECT 'most_common' AS cut, order_count, num_customers FROM h
 ORDER BY num_customers DESC, order_count LIMIT 6)
UNION ALL
(SELECT 'smallest' AS cut, order_count, num_customers FROM h ORDER BY order_count LIMIT 5)
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_unique_id, strftime(order_purchase_timestamp, '%Y-%m') AS month
           FROM ({_PEOPLE_SQL}) WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM m),
k AS (SELECT cohort_month,
             CAST((CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT))
                - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INT)
               AS month_offset,
             count(DISTINCT customer_unique_id) AS customers
      FROM c GROUP BY 1, 2)
SELECT cohort_month, month_offset, customers,
       max(CASE WHEN month_offset = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM k
"""

CUSTOMER_PROFILE_SQL = f"""
WITH s AS (SELECT order_id, sum(price + freight_value) AS order_spend FROM order_items
           WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1)
SELECT p.customer_unique_id, min(p.order_purchase_timestamp) AS first_purchase,
       max(p.order_purchase_timestamp) AS last_purchase, count(DISTINCT p.order_id) AS orders,
       CAST(coalesce(sum(s.order_spend), 0) AS DECIMAL(22,2)) AS spend,
       count(DISTINCT p.customer_state) AS states
FROM ({_PEOPLE_SQL}) p LEFT JOIN s ON s.order_id = p.order_id GROUP BY 1
"""


def cohort_revenue_retention(t: Tables) -> DataFrame:
    """Per first-purchase month cohort and month offset: buyers and their delivered spend.

    The spend counterpart of ``monthly_cohort_retention``: item lines are
    summed per order first, then per (cohort, offset), so late cohorts'
    value can be compared with early ones month by month.
    """
    spend = (
        t.items.select("order_id", line_value().alias("v")).where(F.col("v").isNotNull())
        .groupBy("order_id").agg(F.sum("v").alias("order_spend"))
    )
    rows = (
        _delivered_people(t).where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_unique_id", month_of("order_purchase_timestamp").alias("month"))
        .join(spend, "order_id", "left")
    )
    rows = rows.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    rows = rows.withColumn(
        "month_offset", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    return rows.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.coalesce(F.sum("order_spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
    )


COHORT_REVENUE_RETENTION_SQL = f"""
WITH s AS (SELECT order_id, sum(price + freight_value) AS order_spend FROM order_items
           WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1),
m AS (SELECT p.order_id, p.customer_unique_id, strftime(p.order_purchase_timestamp, '%Y-%m') AS month, s.order_spend
      FROM ({_PEOPLE_SQL}) p LEFT JOIN s ON s.order_id = p.order_id WHERE p.order_purchase_timestamp IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM m)
SELECT cohort_month,
       CAST((CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT))
          - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INT)
         AS month_offset,
       count(DISTINCT customer_unique_id) AS customers,
       CAST(coalesce(sum(order_spend), 0) AS DECIMAL(22,2)) AS spend
FROM c GROUP BY 1, 2
"""


def purchase_gaps(t: Tables) -> DataFrame:
    """Days that people waited before their second, third and later delivered order: people, mean and median.

    A person's orders count in order of purchase time, ties by order id.  The
    medians are exact; no task holds all gaps of an order number.
    """
    orders = delivered_orders(t.orders).where("order_purchase_timestamp IS NOT NULL").select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
    people = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    later = numbered(orders.join(people, "customer_id"), "customer_unique_id", "at", "order_id").where("number > 1")
    gaps = later.groupBy(F.struct(F.col("number"), seconds_between("previous", "at").alias("gap")).alias("key")).agg(F.count(F.lit(1)).alias("people"))
    ranks = value_ranks(gaps, "key", "people").select("key.*", "people", "rank")
    total = ranks.groupBy(F.col("number").alias("order_number")).agg(
        F.sum("people").alias("people"), F.min("rank").alias("first"), F.sum(F.col("gap") * F.col("people")).alias("seconds"))
    last = F.col("rank") + F.col("r.people") - 1

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("rank") <= place) & (place <= last), F.col("gap")))

    middle = [F.col("first") + F.floor((F.col("t.people") - 1) / 2), F.col("first") + F.floor(F.col("t.people") / 2)]
    found = ranks.alias("r").join(total.alias("t"), F.col("number") == F.col("order_number")).groupBy("order_number", "t.people", "seconds").agg(
        (at(middle[0]) + at(middle[1])).alias("both"))
    return found.select(
        "order_number", "people", (F.col("seconds") / F.col("people") / SECONDS_PER_DAY).alias("avg_gap_days"),
        (F.col("both") / (2 * SECONDS_PER_DAY)).alias("median_gap_days"))


PURCHASE_GAPS_SQL = f"""
WITH o AS (SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS bought
           FROM ({osql.DELIVERED_ORDERS}) o JOIN shop_customers c ON c.customer_id = o.customer_id
           WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
g AS (SELECT row_number() OVER w AS order_number, date_diff('second', lag(bought) OVER w, bought) / 86400 AS gap
      FROM o WINDOW w AS (PARTITION BY person ORDER BY bought, order_id))
SELECT order_number, count(*) AS people, avg(gap) AS avg_gap_days, median(gap) AS median_gap_days
FROM g WHERE order_number > 1 GROUP BY 1
"""
