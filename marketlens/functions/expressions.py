"""Column expressions shared by the operators.

All of them are Spark built-ins, so they stay inside whole-stage code
generation.  Exact rounding is done in integer arithmetic: a ratio of two
exact integers is rounded half away from zero with integral division, so the
result never depends on floating-point ties or on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every time cell in the exports: 'yyyy-MM-dd HH:mm:ss', no zone.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The five time columns of an order.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

DELIVERED = "delivered"
SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' naming a real calendar time -> timestamp_ntz, else NULL."""
    c = col_(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_delivered(status: str | Column = "order_status") -> Column:
    """Exact, case- and blank-sensitive delivered test.

    A NULL status gives NULL, which filters, ``count_if`` and ``when`` all
    treat as not delivered; keeping it a plain equality lets the filter be
    pushed down to the Parquet scan.
    """
    return col_(status) == F.lit(DELIVERED)


def month_of(ts: str | Column) -> Column:
    """Calendar month 'yyyy-MM' of a zone-free timestamp; NULL stays NULL.

    Built from ``year``/``month``, which read the wall clock of a
    ``timestamp_ntz`` directly (``date_format`` would pass through the
    session time zone).
    """
    c = col_(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier).

    Computed from calendar days and seconds of day of the zone-free wall
    clock, so 24 hours always separate the same clock time on consecutive
    days whatever the session time zone (a difference of instants would
    lose or gain an hour across a daylight-saving change).
    """
    a, b = col_(start), col_(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * F.lit(SECONDS_PER_DAY) + (_second_of_day(b) - _second_of_day(a)).cast("long")


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, floored: -12 hours is -1."""
    secs = seconds_between(start, end)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("long")


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Days from start to end with fractions, as a double."""
    return seconds_between(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY))


def idiv(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """Round ``num / den`` to ``places`` decimals, half away from zero, exactly.

    ``num`` and ``den`` must be exact integers (integral or scale-0 decimal
    columns).  NULL when ``den`` is 0 or NULL.  The result is a double.
    """
    num = col_(num).cast("decimal(38,0)")
    den = col_(den).cast("decimal(38,0)")
    scale = 10 ** places
    q = idiv(F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def money_cents(m: str | Column) -> Column:
    """A DECIMAL(x,2) money value as exact integer cents."""
    return (col_(m) * F.lit(100)).cast("decimal(38,0)")


def round_money(m: str | Column, places: int = 2) -> Column:
    """Round an exact decimal to ``places`` (half away from zero) and return a double."""
    return F.round(col_(m), places).cast("double")


def mean_money(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Mean of a money sum over a count, rounded half away from zero; double."""
    return round_ratio(money_cents(total), col_(count).cast("decimal(38,0)") * F.lit(100), places)


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    return round_ratio(col_(part).cast("decimal(38,0)") * F.lit(100), whole, places)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean as a double: the exact sum divided once by the count."""
    return F.when(col_(count) > 0, col_(total).cast("double") / col_(count).cast("double"))


def line_value(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight of an item line; NULL when either is NULL."""
    return col_(price) + col_(freight)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds of a zone-free time since 1970, whatever the session time zone."""
    c = col_(c)
    minutes = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * F.lit(60_000_000) + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def wall_clock(micros: str | Column) -> Column:
    """The zone-free time that lies so many microseconds after 1970."""
    seconds = (col_(micros).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
