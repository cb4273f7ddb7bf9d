"""RFM segments of every month, and how people move between them.

In each month people are segmented by all they have bought so far, with that
month's own snapshot time and quintiles.  A bin is found by comparing a value
with the four values that end the lower bins, so no month needs a ranking of
its own and no person is joined to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import SECONDS_PER_DAY, seconds_between
from marketlens.operators.ranking import values_at
from marketlens.operators.rfm import BINS, SEGMENT_SQL, bin_sql, segment_of
from marketlens.session import computed_once

FIRST_MONTH, LAST_MONTH = "2017-01", "2018-08"


def month_number(month: str | Column) -> Column:
    """Months since year 0 of a month ``yyyy-MM``."""
    text = F.lit(month) if isinstance(month, str) else month
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int") - 1


def month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def monthly_metrics(facts: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Per month number and person who has bought by then: recency, frequency and spend so far, and whether they ``bought`` in it."""
    facts = facts.where(F.col("month").isNotNull()).withColumn("at", month_number(F.col("month"))).where(F.col("at") <= end)
    # One row per calendar month.
    latest = F.broadcast(facts.groupBy("at").agg(F.max("order_purchase_timestamp").alias("latest")).select(
        F.explode(F.sequence(F.greatest("at", begin), end)).alias("now"), "latest").groupBy("now").agg(F.max("latest").alias("snapshot")))
    orders = facts.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id", "order_id", "at").agg(
        F.sum("order_value").alias("value"), F.max("order_purchase_timestamp").alias("last"))
    # An order counts in the first month that it has.
    fresh = F.row_number().over(Window.partitionBy("customer_unique_id", "order_id").orderBy("at")) == 1
    by_month = orders.withColumn("fresh", fresh & F.col("order_id").isNotNull()).groupBy("customer_unique_id", "at").agg(
        F.sum("value").alias("value"), F.max("last").alias("last"), F.count_if("fresh").alias("orders"))
    person = Window.partitionBy("customer_unique_id").orderBy("at")
    so_far = person.rowsBetween(Window.unboundedPreceding, 0)
    states = by_month.select(
        "customer_unique_id", "at", F.max("last").over(so_far).alias("last"), F.sum("orders").over(so_far).alias("frequency"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("double").alias("monetary"),
        (F.coalesce(F.lead("at").over(person), end + 1) - 1).alias("until"))
    every = states.where(F.col("until") >= begin).withColumn("now", F.explode(F.sequence(F.greatest("at", begin), "until")))
    recency = F.floor(seconds_between("last", "snapshot") / SECONDS_PER_DAY).cast("long")
    return every.join(latest, "now").select("now", "customer_unique_id", recency.alias("recency"), "frequency", "monetary", (F.col("at") == F.col("now")).alias("bought"))


def _bins(metrics: DataFrame, key: Column) -> tuple[DataFrame, Column]:
    """Per month the highest key of each bin but the last, and the bin of a row's key by them."""
    counts = metrics.select("now", key.alias("key")).groupBy("now", "key").agg(F.count("*").alias("people"))
    edges = {f"edge{b}": F.floor(b * (F.col("n") - 1) / BINS) for b in range(1, BINS)}
    return values_at(counts, ["now"], "key", "people", edges), sum((F.when(key > F.col(edge), 1).otherwise(0) for edge in edges), F.lit(1))


def monthly_segments(facts: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Every person's segment in each month from ``first`` to ``last``, and in the month before each.

    Returns ``month, customer_unique_id, recency, frequency, monetary, r_score,
    f_score, m_score, segment, from_segment, bought``.  ``from_segment`` is null
    for people who had bought nothing before.  Rows without a month or a person
    do not count.
    """
    begin = month_number(first)
    people = metrics = computed_once(monthly_metrics(facts, begin - 1, month_number(last)))
    keys = {"r_score": F.col("recency"), "f_score": F.struct("frequency", "customer_unique_id"), "m_score": F.col("monetary")}
    for score, key in keys.items():
        edges, found = _bins(metrics, key)
        people = people.join(F.broadcast(edges.drop("n")), "now").withColumn(score, found).drop(*(c for c in edges.columns if c.startswith("edge")))
    people = people.withColumn("r_score", BINS + 1 - F.col("r_score")).withColumn("segment", segment_of())
    earlier = F.lag("segment").over(Window.partitionBy("customer_unique_id").orderBy("now"))
    return people.withColumn("from_segment", earlier).where(F.col("now") >= begin).select(
        month_text(F.col("now")).alias("month"), "customer_unique_id", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score", "segment", "from_segment", "bought")


def segment_migration(segments: DataFrame) -> DataFrame:
    """People per month and pair of segments, the month before's and its own, and how many of them bought in it."""
    return segments.groupBy("month", "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count("*").alias("customers"), F.count_if("bought").alias("buyers"))


SEGMENT_MIGRATION_SQL = f"""
WITH f AS (SELECT * FROM ({osql.FACTS}) WHERE month IS NOT NULL),
months AS (SELECT strftime(m, '%Y-%m') AS now, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS following
           FROM (SELECT unnest(generate_series(DATE '{FIRST_MONTH}-01' - INTERVAL 1 MONTH, DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH)) AS m)),
s AS (SELECT now, max(order_purchase_timestamp) AS snapshot FROM months JOIN f ON month <= now GROUP BY 1),
m AS (SELECT now, following, customer_unique_id, count(DISTINCT order_id) AS frequency, CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS monetary,
             floor(date_diff('second', max(order_purchase_timestamp), max(snapshot)) / 86400) AS recency, bool_or(month = now) AS bought
      FROM months JOIN s USING (now) JOIN f ON month <= now WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, count(*) OVER (PARTITION BY now) AS n, rank() OVER (PARTITION BY now ORDER BY recency) AS rr,
             rank() OVER (PARTITION BY now ORDER BY monetary) AS mr, row_number() OVER (PARTITION BY now ORDER BY frequency, customer_unique_id) AS fr FROM m),
b AS (SELECT *, 6 - {bin_sql('rr', 'n')} AS r_score, {bin_sql('fr', 'n')} AS f_score, {bin_sql('mr', 'n')} AS m_score FROM r),
g AS (SELECT *, {SEGMENT_SQL} AS segment FROM b)
SELECT g.now AS month, p.segment AS from_segment, g.segment AS to_segment, count(*) AS customers, count(*) FILTER (WHERE g.bought) AS buyers
FROM g LEFT JOIN g p ON p.following = g.now AND p.customer_unique_id = g.customer_unique_id
WHERE g.now >= '{FIRST_MONTH}' GROUP BY 1, 2, 3
"""
