"""Fragments for the DuckDB statements of expected results kept beside each operator.

Each operator module states, as a SQL constant, what it computes over the raw
tables registered as views under their storage names.  Tests run that SQL in
DuckDB and compare it with the Spark result.  These fragments spell the shared
rules (time parsing, delivered test, exact rounding) once in DuckDB syntax.
"""

TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def ts(col: str) -> str:
    """DuckDB: text -> TIMESTAMP when it is a real 'yyyy-MM-dd HH:mm:ss' time, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '{TIME_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def round_ratio(num: str, den: str, places: int = 2) -> str:
    """DuckDB: num/den (exact integers) rounded half away from zero, as DOUBLE."""
    scale = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {2 * scale} + {d}) // ({d} * 2))"
    return (f"(CASE WHEN {d} > 0 THEN CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE)"
            f" / {float(scale)} END)")


def cents(expr: str) -> str:
    """DuckDB: a DECIMAL(x,2) money value as exact integer cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def mean_money(total: str, count: str) -> str:
    return round_ratio(cents(total), f"({count}) * 100")


def pct(part: str, whole: str) -> str:
    return round_ratio(f"({part}) * 100", whole)


DELIVERED_ORDERS = f"""
SELECT order_id, customer_id, order_status,
       {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts('order_approved_at')} AS order_approved_at,
       {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders WHERE order_status = 'delivered'
"""

FIRST_REVIEW = """
SELECT order_id, review_score
FROM (SELECT order_id, review_score,
             row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn
      FROM order_reviews)
WHERE rn = 1
"""

FACTS = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state,
       o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.product_id, i.seller_id, i.price, i.freight_value, p.product_category_name,
       r.review_score, s.seller_state,
       i.price + i.freight_value AS order_value,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(floor(date_diff('second', o.order_estimated_delivery_date,
                            o.order_delivered_customer_date) / 86400) AS BIGINT) AS days_late
FROM ({DELIVERED_ORDERS}) o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN ({FIRST_REVIEW}) r ON r.order_id = o.order_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
"""
