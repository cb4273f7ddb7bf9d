"""Data-quality audits of the raw exports.

Each audit is one aggregation pass over a table (or a union of small
per-table aggregates), so it scales with a single scan and a tiny shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import oracle_sql as osql
from marketlens.functions.expressions import ORDER_TIME_COLUMNS, parse_time, pct
from marketlens.sources.tables import LABELS, Tables


def table_row_counts(t: Tables) -> DataFrame:
    """Rows of each of the seven tables, repeats and NULL rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(LABELS[name]).alias("table_name"), "rows")
        for name, df in t.by_name().items()
    ]
    return reduce(DataFrame.unionByName, parts)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status exactly as stored (NULL is its own group) with share of all orders.

    The share window runs over the handful of aggregated status rows only.
    """
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.select(
        "order_status", "order_count", pct(F.col("order_count"), total).alias("pct")
    )


def null_audit(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row counting NULLs per column; ``columns`` maps output name -> column."""
    return df.agg(*[
        F.count_if(F.col(c).isNull()).cast("long").alias(out) for out, c in columns.items()
    ])


def item_null_audit(items: DataFrame) -> DataFrame:
    """Missing price, freight and seller across item lines."""
    return null_audit(items, {
        "null_price": "price", "null_freight": "freight_value", "null_seller": "seller_id",
    })


def column_profile(t: Tables) -> DataFrame:
    """Per table and column: rows, non-null values and distinct non-null values.

    Equal values of a column are counted before the shuffle, so one very
    frequent value costs one row per task.
    """
    parts = []
    for name, df in t.by_name().items():
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(1).alias("n")) for c in df.columns])).alias("cell"))
        # A table without rows still has its columns in the result.
        empty = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n int")
        values = cells.select("cell.*").unionByName(empty).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
        parts.append(values.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(name).alias("table_name"), "column_name", "rows", "filled", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def identity_audit(customers: DataFrame) -> DataFrame:
    """Per-order customer ids against real people (``customer_unique_id``).

    The two distinct counts run apart: together they would send every row twice.
    """
    people = customers.agg(F.count_distinct("customer_unique_id")).scalar()
    return customers.agg(
        F.count("customer_id").alias("total_customer_id_rows"),
        F.count_distinct("customer_id").alias("distinct_customer_ids"),
        people.alias("distinct_real_customers"),
    )


# Time columns checked by the parse audit: (table, column).
TIME_COLUMNS = (
    *(("shop_orders", c) for c in ORDER_TIME_COLUMNS),
    ("order_items", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"),
    ("order_reviews", "review_answer_timestamp"),
)

# Foreign keys checked by the orphan audit: (child, column, parent, column).
RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)

# Label columns whose values may differ only in case or blanks: (table, column).
LABEL_COLUMNS = (
    ("shop_orders", "order_status"),
    ("shop_customers", "customer_state"),
    ("products", "product_category_name"),
    ("sellers", "seller_state"),
)


def timestamp_parse_audit(t: Tables) -> DataFrame:
    """Per time column: rows, NULL cells and non-NULL text that is not a real time.

    One aggregation pass per table covers all of its time columns.
    """
    frames = t.by_name()
    parts = []
    for table in dict.fromkeys(tb for tb, _ in TIME_COLUMNS):
        cols = [c for tb, c in TIME_COLUMNS if tb == table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).cast("long").alias(f"n__{c}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & parse_time(c).isNull()).cast("long").alias(f"u__{c}"))
        one = frames[table].agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_values"),
                     F.col(f"u__{c}").alias("unparsable"))
            for c in cols
        ])).alias("s")
        parts.append(one.select(F.lit(table).alias("table_name"), "rows", stacked).select(
            "table_name", "s.column_name", "rows", "s.null_values", "s.unparsable"
        ))
    return reduce(DataFrame.unionByName, parts)


def orphan_key_audit(t: Tables) -> DataFrame:
    """Per relation: child rows with a key, and those whose key has no parent.

    The parent keys are de-duplicated first and the child is left outer
    joined to them, so the join never multiplies child rows and one pass
    over the child counts both its keyed rows and its orphans.
    """
    frames = t.by_name()
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        keys = frames[child].select(F.col(ccol).alias("k")).where(F.col("k").isNotNull())
        parents = (frames[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull())
                   .distinct().withColumn("_found", F.lit(True)))
        joined = keys.join(parents, "k", "left")
        parts.append(joined.agg(
            F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"),
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("_found").isNull()).cast("long").alias("orphan_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_audit(t: Tables) -> DataFrame:
    """Per table: rows, distinct whole rows, exact repeats and repeated first-column ids."""
    parts = []
    for name, df in t.by_name().items():
        key = df.columns[0]
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("_keys"))
        distinct = df.distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(counts.withColumn("distinct_rows", distinct).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            (F.col("rows") - F.col("_keys")).alias("duplicate_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def label_variant_audit(t: Tables) -> DataFrame:
    """Stored label values that collide with another value after trimming and lower-casing."""
    frames = t.by_name()
    parts = []
    for table, column in LABEL_COLUMNS:
        values = frames[table].where(F.col(column).isNotNull()).groupBy(
            F.col(column).alias("raw_value")
        ).agg(F.count(F.lit(1)).alias("rows"))
        values = values.withColumn("normal_form", F.lower(F.trim(F.col("raw_value"))))
        variants = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
        parts.append(values.withColumn("_v", variants).where(F.col("_v") > 1).select(
            F.lit(f"{table}.{column}").alias("column_name"), "normal_form", "raw_value", "rows"
        ))
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, count(*) AS rows FROM {name}" for name, label in LABELS.items()
)

STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, order_count, {osql.pct('order_count', 'sum(order_count) OVER ()')} AS pct
FROM (SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY order_status)
"""

ITEM_NULL_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE freight_value IS NULL) AS null_freight,
       count(*) FILTER (WHERE seller_id IS NULL) AS null_seller
FROM order_items
"""

IDENTITY_AUDIT_SQL = """
SELECT count(customer_id) AS total_customer_id_rows,
       count(DISTINCT customer_id) AS distinct_customer_ids,
       count(DISTINCT customer_unique_id) AS distinct_real_customers
FROM shop_customers
"""


def _ts_ok(col: str) -> str:
    return f"{osql.ts(col)} IS NOT NULL"


TIMESTAMP_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({_ts_ok(c)})) AS unparsable FROM {tb}"
    for tb, c in TIME_COLUMNS
)

ORPHAN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{ch}.{cc}->{pa}.{pc}' AS relation, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {pa} WHERE {pc} IS NOT NULL)) AS orphan_rows "
    f"FROM {ch} WHERE {cc} IS NOT NULL"
    for ch, cc, pa, pc in RELATIONS
)


def _first_column(name: str) -> str:
    from marketlens.sources.tables import SCHEMAS
    return SCHEMAS[name].fields[0].name


DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows, "
    f"(SELECT count(*) - count(DISTINCT {_first_column(name)}) FROM {name}) AS duplicate_keys"
    for name in LABELS
)

LABEL_VARIANT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT column_name, normal_form, raw_value, rows FROM ("
    f"SELECT '{tb}.{c}' AS column_name, lower(trim({c})) AS normal_form, {c} AS raw_value, count(*) AS rows, "
    f"count(*) OVER (PARTITION BY lower(trim({c}))) AS v FROM {tb} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE v > 1"
    for tb, c in LABEL_COLUMNS
)
