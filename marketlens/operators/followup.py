"""Questions that follow from the growth diagnosis, and SQL for those not asked here."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import SECONDS_PER_DAY, is_delivered, month_of, parse_time, seconds_between
from marketlens.operators.delivery import DELIVERY_BUCKETS_SQL, delivery_buckets
from marketlens.operators.model import delivered_orders, first_review
from marketlens.session import computed_once
from marketlens.sources.raw import typed
from marketlens.sources.tables import VIEW_NAMES, Tables

RETURN_DAYS = 180
PROMPT_DAYS = 30
LOW_SCORE = 2

WHEN_PEOPLE_BUY = """
SELECT weekday(order_purchase_timestamp) + 1 AS weekday, hour(order_purchase_timestamp) AS hour, count(*) AS orders
FROM orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""


@contextmanager
def named_tables(t: Tables) -> Iterator[None]:
    """Name the seven tables, with typed times, for SQL statements; the session's own views come back afterwards."""
    spark = t.orders.sparkSession
    own = {name: spark.table(name) for name in VIEW_NAMES.values() if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, table in t.by_name().items():
            typed(table, name).createOrReplaceTempView(VIEW_NAMES[name])
        yield
    finally:
        for name in VIEW_NAMES.values():
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def sql_question(t: Tables, statement: str = WHEN_PEOPLE_BUY) -> DataFrame:
    """What a statement over the typed tables returns; by default, orders per weekday (Monday is 1) and hour."""
    with named_tables(t):
        return t.orders.sparkSession.sql(statement)  # names are bound here, not when rows are read


def review_lag_effect(t: Tables, prompt_days: int = PROMPT_DAYS) -> DataFrame:
    """Mean score of reviews answered before delivery, promptly after it, and later."""
    orders = delivered_orders(t.orders).select("order_id", "order_delivered_customer_date")
    reviews = t.reviews.select("order_id", "review_score", parse_time("review_answer_timestamp").alias("answered"))
    lag = seconds_between("order_delivered_customer_date", "answered")
    timing = F.when(lag < 0, "before delivery").when(lag <= prompt_days * SECONDS_PER_DAY, "prompt").when(lag.isNotNull(), "late")
    rows = reviews.where("review_score IS NOT NULL").join(orders, "order_id").select(timing.alias("review_timing"), "review_score")
    means = rows.where("review_timing IS NOT NULL").groupBy("review_timing").agg(
        F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score"))
    prompt = F.max(F.when(F.col("review_timing") == "prompt", F.col("avg_score")))
    collected = means.agg(prompt.alias("prompt"), F.collect_list(F.struct("*")).alias("rows"))  # three rows at most
    return collected.select("prompt", F.inline("rows")).select(
        "review_timing", "reviews", "avg_score", (F.col("avg_score") - F.col("prompt")).alias("gap_to_prompt"))


def return_rate_by_first_order(t: Tables, days: int = RETURN_DAYS) -> DataFrame:
    """Share of people who buy again in time, by the lateness and by the review of their first order."""
    people = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    orders = (delivered_orders(t.orders).where("order_purchase_timestamp IS NOT NULL").join(people, "customer_id")
              .select("customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("bought")))
    firsts = orders.groupBy("customer_unique_id").agg(F.min(F.struct("bought", "order_id")).alias("first"))
    since = seconds_between("first.bought", "bought")
    returned = F.max((since > 0) & (since <= days * SECONDS_PER_DAY))
    seen = orders.join(firsts, "customer_unique_id").groupBy("customer_unique_id", "first").agg(returned.alias("returned"))
    end = orders.agg(F.max("bought")).scalar()
    observed = seen.where(seconds_between("first.bought", end) >= days * SECONDS_PER_DAY).select(F.col("first.order_id").alias("order_id"), "returned")
    known = observed.join(delivery_buckets(t.orders).select("order_id", "bucket_floored"), "order_id", "left").join(
        first_review(t.reviews), "order_id", "left")
    levels = F.array(
        F.struct(F.lit("delivery").alias("factor"), F.col("bucket_floored").alias("level")),
        F.struct(F.lit("review_score").alias("factor"), F.col("review_score").cast("string").alias("level")))
    return known.select("returned", F.inline(levels)).groupBy("factor", F.coalesce("level", F.lit("unknown")).alias("level")).agg(
        F.count("*").alias("customers"), F.count_if("returned").alias("returned"), F.avg(F.col("returned").cast("int")).alias("return_rate"))


def late_delivery_routes(t: Tables) -> DataFrame:
    """Late item lines per pair of seller and customer state, and how many the seller handed over too late."""
    orders = delivered_orders(t.orders).where("order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    placed = orders.join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    lines = t.items.select("order_id", "seller_id", parse_time("shipping_limit_date").alias("limit"))
    routed = placed.join(lines, "order_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    transit = seconds_between("order_delivered_carrier_date", "order_delivered_customer_date") / SECONDS_PER_DAY
    return routed.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.count_if(late).alias("late_lines"), F.avg(late.cast("int")).alias("late_share"),
        F.count_if(late & (F.col("order_delivered_carrier_date") > F.col("limit"))).alias("late_handover_lines"),
        F.avg(transit).alias("avg_transit_days"))


def installment_due_calendar(t: Tables) -> DataFrame:
    """Amounts that fall due per month when each installment payment is spread over its months."""
    orders = t.orders.where(is_delivered("order_status")).select("order_id", parse_time("order_approved_at").alias("approved"))
    paid = t.payments.where("payment_value IS NOT NULL").join(orders.where("approved IS NOT NULL"), "order_id")
    parts = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1))
    due = paid.select("payment_value", "approved", parts.alias("parts")).select(
        "payment_value", "parts", "approved", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("later"))
    month = month_of(F.add_months(F.trunc("approved", "month"), F.col("later")))
    split = F.col("parts") > 1
    value = F.col("payment_value").cast("double")
    return due.groupBy(month.alias("due_month")).agg(
        F.coalesce(F.sum(F.when(~split, value)), F.lit(0.0)).alias("one_shot_amount"),
        F.coalesce(F.sum(F.when(split, value / F.col("parts"))), F.lit(0.0)).alias("installment_amount"),
        F.count_if(split).alias("installments_due"))


def category_pairs(t: Tables) -> DataFrame:
    """Categories that the same people buy, in one order or several, with how much oftener than by chance (``lift``).

    Only people who bought two categories or more count.  People with the same
    categories are counted together before pairs are formed, so the work grows
    with the different combinations, and nobody adds more than one row to them.
    """
    orders = t.orders.where(is_delivered()).select("order_id", "customer_id")
    people = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    products = t.products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    bought = t.items.select("order_id", "product_id").join(orders, "order_id").join(people, "customer_id").join(products, "product_id")
    baskets = bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("categories"))
    baskets = computed_once(baskets.where(F.size("categories") > 1).groupBy("categories").agg(F.count("*").alias("people")))
    each = baskets.select(F.explode("categories").alias("category"), "people").groupBy("category").agg(F.sum("people").alias("people"))
    first = baskets.select("categories", "people", F.posexplode("categories").alias("at", "category_a"))
    both = first.select("people", "category_a", F.explode(F.slice("categories", F.col("at") + 2, F.size("categories"))).alias("category_b"))
    pairs = both.groupBy("category_a", "category_b").agg(F.sum("people").alias("people_both"))
    for side in "ab":
        pairs = pairs.join(each.select(F.col("category").alias(f"category_{side}"), F.col("people").alias(f"people_{side}")), f"category_{side}")
    everyone = baskets.agg(F.sum("people")).scalar()
    lift = F.col("people_both").cast("double") * everyone / (F.col("people_a").cast("double") * F.col("people_b"))
    return pairs.select("category_a", "category_b", "people_both", "people_a", "people_b", lift.alias("lift"))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of the review messages: reviews with it, those with a low score, and how much oftener it meets one (``lift``).

    A word is a run of letters and combining marks, in lower case.  Reviews
    without a score or a word do not count; rows with the same ``line_no`` are
    copies and count once.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"([\p{L}\p{M}]+)")), F.lower))
    used = reviews.where("review_score IS NOT NULL").select("line_no", (F.col("review_score") <= LOW_SCORE).alias("low"), words.alias("words"))
    used = used.where(F.size("words") > 0).groupBy("line_no").agg(F.min(F.struct("low", "words")).alias("r")).select("r.*")
    # The empty word stands for every review, so that one pass counts words and reviews.
    counts = computed_once(
        used.select("low", F.explode(F.array_append("words", F.lit(""))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews")))
    share = F.col("low_reviews") / F.col("reviews")
    overall = counts.where("word = ''").select(F.nullif(share, F.lit(0.0))).scalar()
    return counts.where("word != ''").select("word", "reviews", "low_reviews", share.alias("low_share"), (share / overall).alias("lift"))


WHEN_PEOPLE_BUY_SQL = f"""
SELECT isodow(p)::INT AS weekday, hour(p)::INT AS hour, count(*) AS orders
FROM (SELECT {osql.ts('order_purchase_timestamp')} AS p FROM shop_orders) WHERE p IS NOT NULL GROUP BY 1, 2
"""

REVIEW_LAG_EFFECT_SQL = f"""
WITH lags AS (
  SELECT r.review_score, date_diff('second', o.order_delivered_customer_date, {osql.ts('r.review_answer_timestamp')}) AS lag
  FROM order_reviews r JOIN ({osql.DELIVERED_ORDERS}) o USING (order_id) WHERE r.review_score IS NOT NULL),
means AS (
  SELECT CASE WHEN lag < 0 THEN 'before delivery' WHEN lag <= {PROMPT_DAYS * SECONDS_PER_DAY} THEN 'prompt' ELSE 'late' END AS review_timing,
         count(*) AS reviews, avg(review_score) AS avg_score FROM lags WHERE lag IS NOT NULL GROUP BY 1)
SELECT *, avg_score - (SELECT avg_score FROM means WHERE review_timing = 'prompt') AS gap_to_prompt FROM means
"""

RETURN_RATE_BY_FIRST_ORDER_SQL = f"""
WITH orders AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS bought
  FROM ({osql.DELIVERED_ORDERS}) o JOIN shop_customers c USING (customer_id)
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought, order_id) = 1),
observed AS (
  SELECT f.order_id, EXISTS (SELECT 1 FROM orders o WHERE o.person = f.person AND o.bought > f.bought
                             AND o.bought <= f.bought + INTERVAL {RETURN_DAYS} DAY) AS returned
  FROM firsts f WHERE f.bought <= (SELECT max(bought) FROM orders) - INTERVAL {RETURN_DAYS} DAY),
levels AS (
  SELECT 'delivery' AS factor, b.bucket_floored AS level, returned FROM observed LEFT JOIN ({DELIVERY_BUCKETS_SQL}) b USING (order_id)
  UNION ALL
  SELECT 'review_score', CAST(r.review_score AS VARCHAR), returned FROM observed LEFT JOIN ({osql.FIRST_REVIEW}) r USING (order_id))
SELECT factor, coalesce(level, 'unknown') AS level, count(*) AS customers, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate FROM levels GROUP BY 1, 2
"""

LATE_DELIVERY_ROUTES_SQL = f"""
SELECT s.seller_state, c.customer_state, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       count(*) FILTER (WHERE late AND o.order_delivered_carrier_date > {osql.ts('i.shipping_limit_date')}) AS late_handover_lines,
       avg(date_diff('second', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400) AS avg_transit_days
FROM (SELECT *, order_delivered_customer_date > order_estimated_delivery_date AS late FROM ({osql.DELIVERED_ORDERS})) o
JOIN order_items i USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = i.seller_id
WHERE late IS NOT NULL GROUP BY 1, 2
"""

INSTALLMENT_DUE_CALENDAR_SQL = f"""
WITH paid AS (
  SELECT CAST(p.payment_value AS DOUBLE) AS v, greatest(coalesce(p.payment_installments, 1), 1) AS n, o.order_approved_at AS approved
  FROM order_payments p JOIN ({osql.DELIVERED_ORDERS}) o USING (order_id)
  WHERE p.payment_value IS NOT NULL AND o.order_approved_at IS NOT NULL),
due AS (SELECT v, n, approved, unnest(range(n)) AS later FROM paid)
SELECT strftime(date_trunc('month', approved) + to_months(CAST(later AS INT)), '%Y-%m') AS due_month,
       coalesce(sum(v) FILTER (WHERE n = 1), 0) AS one_shot_amount, coalesce(sum(v / n) FILTER (WHERE n > 1), 0) AS installment_amount,
       count(*) FILTER (WHERE n > 1) AS installments_due
FROM due GROUP BY 1
"""

CATEGORY_PAIRS_SQL = """
WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
  FROM shop_orders o JOIN shop_customers c USING (customer_id) JOIN order_items i USING (order_id) JOIN products p USING (product_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL AND p.product_category_name IS NOT NULL),
several AS (SELECT * FROM bought WHERE person IN (SELECT person FROM bought GROUP BY 1 HAVING count(*) > 1)),
each AS (SELECT category, count(*) AS people FROM several GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS people_both
          FROM several a JOIN several b ON a.person = b.person AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, people_both, a.people AS people_a, b.people AS people_b,
       people_both * (SELECT count(DISTINCT person) FROM several) / (a.people * b.people) AS lift
FROM pairs JOIN each a ON a.category = category_a JOIN each b ON b.category = category_b
"""

COMPLAINT_WORDS_SQL = f"""
WITH used AS (
  SELECT DISTINCT line_no, review_score <= {LOW_SCORE} AS low, regexp_extract_all(review_comment_message, '[\\p{{L}}\\p{{M}}]+') AS words
  FROM order_reviews WHERE review_score IS NOT NULL AND regexp_matches(review_comment_message, '[\\p{{L}}\\p{{M}}]')),
found AS (SELECT DISTINCT line_no, low, lower(unnest(words)) AS word FROM used)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE low) / count(*) AS low_share,
       count(*) FILTER (WHERE low) / count(*) / nullif((SELECT count(*) FILTER (WHERE low) / count(*) FROM used), 0) AS lift
FROM found GROUP BY 1
"""
