"""What was known, or under way, at a moment: running totals over time for keys of any size.

A window over all rows of a seller or a state would put its rows into one task,
and one seller can hold a large share of all lines.  Here such windows run in
two steps: within one day of a key, and over the key's days, of which there are
few however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import exact_mean, parse_time
from marketlens.sources.tables import Tables


def running_totals(changes: DataFrame, key: str, at: str, values: list[str], inclusive: bool = True) -> DataFrame:
    """Per ``key`` and moment ``at`` that occurs: the total of each value until then.

    ``inclusive`` says whether changes at the moment itself count.  A null key is
    a key of its own.
    """
    moments = changes.groupBy(key, at).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_day", F.to_date(at))
    earlier_days = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = days.select("_key", "_on", *[F.coalesce(F.sum(f"_{v}").over(earlier_days), F.lit(0)).alias(f"_{v}") for v in values])
    same_day = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    today = moments.select(key, at, "_day", *[F.coalesce(F.sum(v).over(same_day), F.lit(0)).alias(v) for v in values])
    return today.join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_on"))).select(
        key, at, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])


def numbered(rows: DataFrame, key: str, at: str, tie: str) -> DataFrame:
    """``rows`` with ``number``, their place among the key's rows in order of time, and ``previous``, the time before theirs."""
    month = F.trunc(F.to_date(at), "month")
    in_month = Window.partitionBy(key, "_month").orderBy(at, tie)
    by_month = Window.partitionBy("_key").orderBy("_of")
    placed = rows.withColumn("_month", month).withColumns({"_place": F.row_number().over(in_month), "_last": F.lag(at).over(in_month)})
    months = rows.groupBy(F.col(key).alias("_key"), month.alias("_of")).agg(F.count(F.lit(1)).alias("_rows"), F.max(at).alias("_latest"))
    before = months.select(
        "_key", "_of", F.lag("_latest").over(by_month).alias("_latest"),
        F.coalesce(F.sum("_rows").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rows"))
    return placed.join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_month") == F.col("_of"))).select(
        *rows.columns, (F.col("_place") + F.col("_rows")).alias("number"), F.coalesce("_last", "_latest").alias("previous"))


def seller_score_at_purchase(t: Tables) -> DataFrame:
    """Per item line, its seller's reviews answered before the order was bought: their number and mean score.

    A review counts for every seller of its order, once.  Repeated copies of a
    line or of a review count once; reviews without a score or an answer time
    are never known.  Use it where a model or a test must not see the future.
    """
    bought = t.orders.select("order_id", parse_time("order_purchase_timestamp").alias("at")).where("at IS NOT NULL")
    lines = t.items.select("order_id", "order_item_id", "seller_id").distinct().join(bought, "order_id")
    answered = (
        t.reviews.select("line_no", "order_id", F.col("review_score").cast("long").alias("score"), parse_time("review_answer_timestamp").alias("at"))
        .where("score IS NOT NULL AND at IS NOT NULL").distinct())
    sellers = t.items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    reviews = answered.join(sellers, "order_id").select("seller_id", "at", F.lit(1).alias("known_reviews"), "score")
    asked = lines.where("seller_id IS NOT NULL").select("seller_id", "at", F.lit(0).alias("known_reviews"), F.lit(0).cast("long").alias("score"))
    known = running_totals(reviews.unionByName(asked), "seller_id", "at", ["known_reviews", "score"], inclusive=False)
    return lines.join(known, ["seller_id", "at"], "left").select(
        "order_id", "order_item_id", "seller_id",
        F.coalesce("known_reviews", F.lit(0)).cast("long").alias("known_reviews"), exact_mean("score", "known_reviews").alias("known_score"))


def parcels_on_the_way(t: Tables) -> DataFrame:
    """Per seller state: all parcels ever on the way, the most at one moment, and the first such moment.

    A parcel is what one seller sends for one order, from the hand-over to the
    carrier until delivery.  One that is still ``shipped`` stays on the way;
    other parcels without a delivery time are left out.
    """
    sent = t.orders.select("order_id", "order_status", parse_time("order_delivered_carrier_date").alias("begin"), parse_time("order_delivered_customer_date").alias("end"))
    sent = sent.where("begin IS NOT NULL AND (end > begin OR (end IS NULL AND order_status = 'shipped'))")
    parcels = t.items.select("order_id", "seller_id").distinct().join(sent, "order_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    steps = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("parcels")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("parcels")))
    changes = parcels.select("seller_state", F.inline(steps)).where("at IS NOT NULL")
    running = running_totals(changes, "seller_state", "at", ["change", "parcels"])
    busiest = F.min(F.struct((-F.col("change")).alias("change"), "at"))
    return running.groupBy("seller_state").agg(F.max("parcels").alias("parcels"), busiest.alias("busiest")).select(
        "seller_state", "parcels", (-F.col("busiest.change")).alias("peak_parcels"), F.col("busiest.at").alias("peak_from"))


SELLER_SCORE_AT_PURCHASE_SQL = f"""
WITH l AS (SELECT DISTINCT i.order_id, i.order_item_id, i.seller_id, {osql.ts('o.order_purchase_timestamp')} AS at
           FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id),
r AS (SELECT DISTINCT v.line_no, i.seller_id, v.review_score, {osql.ts('v.review_answer_timestamp')} AS answered
      FROM order_reviews v JOIN order_items i ON i.order_id = v.order_id
      WHERE v.review_score IS NOT NULL AND i.seller_id IS NOT NULL)
SELECT l.order_id, l.order_item_id, l.seller_id, count(r.line_no) AS known_reviews, avg(r.review_score) AS known_score
FROM l LEFT JOIN r ON r.seller_id = l.seller_id AND r.answered < l.at
WHERE l.at IS NOT NULL GROUP BY 1, 2, 3
"""

PARCELS_ON_THE_WAY_SQL = f"""
WITH o AS (SELECT order_id, order_status, {osql.ts('order_delivered_carrier_date')} AS a, {osql.ts('order_delivered_customer_date')} AS b
           FROM shop_orders),
p AS (SELECT DISTINCT o.order_id, i.seller_id, s.seller_state, a, b
      FROM o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN sellers s ON s.seller_id = i.seller_id
      WHERE a IS NOT NULL AND (b > a OR (b IS NULL AND order_status = 'shipped'))),
starts AS (SELECT DISTINCT seller_state, a AS moment FROM p),
n AS (SELECT starts.seller_state, moment, count(*) AS parcels
      FROM starts JOIN p ON p.seller_state IS NOT DISTINCT FROM starts.seller_state AND p.a <= moment AND (p.b IS NULL OR p.b > moment)
      GROUP BY 1, 2)
SELECT n.seller_state, (SELECT count(*) FROM p WHERE p.seller_state IS NOT DISTINCT FROM n.seller_state) AS parcels,
       max(n.parcels) AS peak_parcels, arg_min(moment, (-n.parcels, moment)) AS peak_from
FROM n GROUP BY 1
"""
