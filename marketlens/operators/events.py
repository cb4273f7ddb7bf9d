"""Visits and properties of the event log of the shop's site.

``events`` has ``event_id, ts, user_id, event_type, value`` and ``props``, a text
that should hold one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def user_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in visits; an event more than ``gap_minutes`` after the one before starts a new visit.

    Rows that repeat another in every column count once; rows without a user or
    a time are left out.  Visits form within each day first and are then joined
    across midnight: a day holds few visits of a user, however many events.
    """
    apart = F.make_dt_interval(mins=F.lit(gap_minutes))
    used = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    parts = used.groupBy("user_id", F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    for keys in (["user_id", F.to_date("visit_start")], ["user_id"]):
        in_order = Window.partitionBy(*keys).orderBy("visit_start")
        begins = F.coalesce(F.col("visit_start") - F.lag("visit_end").over(in_order) > apart, F.lit(True))
        marked = parts.withColumn("_begins", begins)
        visit = F.max(F.when(F.col("_begins"), F.col("visit_start"))).over(in_order)
        parts = marked.withColumn("_visit", visit).groupBy("user_id", "_visit").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    return parts.drop("_visit")


def _one_object(text: Column) -> Column:
    """A text's JSON object as a map of variants; null if it is anything else.

    The parser stops at the end of the first value.  As the only element of a
    list and as the only member of an object, a value can't be followed by more.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    is_object = F.schema_of_variant(listed[0]).startswith("OBJECT")
    return F.when((F.size(listed) == 1) & member.isNotNull() & is_object, listed[0].cast("map<string,variant>"))


def event_properties(events: DataFrame) -> DataFrame:
    """Events per type, top-level property and kind of value.

    Texts without a property are counted under a null one: ``missing`` (null),
    ``malformed`` (not one JSON object) or ``empty`` (no keys).  Of a key that an
    object repeats, the last value counts.
    """
    conf = events.sparkSession.conf
    before = conf.get(_REPEATED_KEYS)
    conf.set(_REPEATED_KEYS, "true")  # read when the expression is built
    try:
        read = events.select("event_type", "props", _one_object(F.col("props")).alias("found"))
    finally:
        conf.set(_REPEATED_KEYS, before)
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.coalesce(F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])[kind], F.lit("number"))
    without = F.when(F.col("props").isNull(), "missing").when(F.col("found").isNull(), "malformed").otherwise("empty")
    rows = read.select("event_type", without.alias("without"), F.explode_outer("found").alias("property", "value"))
    value_type = F.when(F.col("property").isNull(), F.col("without")).otherwise(named)
    return rows.groupBy("event_type", "property", value_type.alias("value_type")).agg(F.count(F.lit(1)).alias("events"))


USER_VISITS_SQL = """
WITH e AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS earlier
           FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)),
v AS (SELECT *, sum(CASE WHEN ts - earlier <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""
