"""Multi-query jobs: data-quality report, raw-table load, growth report, suite.

Each job writes versioned tables (see ``store``) under an output folder the
caller chooses and returns a small DataFrame describing what it did.  The
shared input (the fact table) is written once per job, in buckets of its order
ids, and read back by every analysis of the job: the joins are not rebuilt, and
distinct orders are counted where they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import delivery, geography, model, payments, quality, retention, revenue, rfm, sellers
from marketlens.plans.store import keyed_tables, latest_version, read_version, write_version
from marketlens.session import computed_once
from marketlens.sources import raw
from marketlens.sources.tables import SCHEMAS, Tables


def require_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> None:
    """Fail with one clear error naming every missing input table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in SCHEMAS:
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.{fmt}")
        if not p.getFileSystem(conf).exists(p):
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"input tables missing under {data_dir}: {', '.join(missing)}")


def _long(check: str, df: DataFrame, subject: F.Column, measures: list[str]) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"), subject.cast("string").alias("subject"),
        *[F.col(m).cast("long").alias(m) for m in measures],
    ).unpivot(["check", "subject"], measures, "measure", "value")


def data_quality_checks(t: Tables) -> DataFrame:
    """All count-valued audits as one long table (check, subject, measure, value)."""
    parts = [
        _long("table_row_counts", quality.table_row_counts(t), F.col("table_name"), ["rows"]),
        _long("item_null_audit", quality.item_null_audit(t.items), F.lit("all"),
              ["null_price", "null_freight", "null_seller"]),
        _long("identity_audit", quality.identity_audit(t.customers), F.lit("all"),
              ["total_customer_id_rows", "distinct_customer_ids", "distinct_real_customers"]),
        _long("timestamp_parse_audit", quality.timestamp_parse_audit(t),
              F.concat_ws(".", "table_name", "column_name"), ["rows", "null_values", "unparsable"]),
        _long("orphan_key_audit", quality.orphan_key_audit(t), F.col("relation"), ["child_rows", "orphan_rows"]),
        _long("duplicate_row_audit", quality.duplicate_row_audit(t), F.col("table_name"),
              ["rows", "distinct_rows", "repeated_rows", "duplicate_keys"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(spark: SparkSession, data_dir: str, out_base: str) -> DataFrame:
    """Run every audit, write the long report table, and return it read back."""
    require_tables(spark, data_dir)
    from marketlens.sources.tables import read_tables
    report = data_quality_checks(read_tables(spark, data_dir))
    path = write_version(report.repartition(1), out_base)
    return read_version(spark, path, report.schema)


def load_raw_tables(spark: SparkSession, data_dir: str, out_base: str, fmt: str = "parquet") -> DataFrame:
    """Read the seven raw exports, write typed working tables, report rows read and written.

    The report is computed from the inputs and from the written tables, so
    ``rows_written`` really counts what landed in storage.
    """
    suffix = f".{fmt}"
    parts = []
    for name in SCHEMAS:
        src = raw.read_raw(spark, f"{data_dir.rstrip('/')}/{name}{suffix}", name, fmt)
        path = write_version(raw.typed(src, name), f"{out_base.rstrip('/')}/{name}")
        written = spark.read.parquet(path)
        parts.append(src.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            written.agg(F.count(F.lit(1))).scalar().alias("rows_written"),
        ))
    return reduce(DataFrame.unionByName, parts)


# Independent result tables are written by this many concurrent Spark jobs.
WRITERS = 4


def write_all(tables: dict[str, Callable[[], DataFrame]], out_base: str, fmt: str = "parquet",
              single_file: bool = False) -> dict[str, tuple[str, DataFrame]]:
    """Build and write each table as its own Spark job, several at a time.

    Small result tables leave most executor slots idle, so their jobs are
    submitted concurrently.  Any failure is re-raised and fails the caller.
    ``single_file`` shuffles each finished (small) table into one partition
    before the write; unlike ``coalesce(1)`` this keeps the stages that
    compute the table fully parallel.  Returns name -> (version path, the DataFrame that was written).
    """
    def one(name: str) -> tuple[str, tuple[str, DataFrame]]:
        df = tables[name]()
        out = df.repartition(1) if single_file else df
        return name, (write_version(out, f"{out_base.rstrip('/')}/{name}", fmt=fmt), df)

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        return dict(f.result() for f in [pool.submit(one, n) for n in tables])


GROWTH_TABLES = (
    "revenue_trend", "repeat_rate", "order_frequency_head", "delivery_satisfaction",
    "state_satisfaction_flags", "rfm_segment_summary", "revenue_at_risk_quantile",
    "delivered_installment_split",
)


def growth_report(t: Tables, out_base: str, fmt: str = "parquet") -> DataFrame:
    """Build facts once, write the tables behind the five charts, return headline findings.

    The fact table is written once and every chart
    table reads it; the findings are read from the small written tables, so
    the returned DataFrame does not recompute anything large.
    """
    spark = t.orders.sparkSession
    with keyed_tables(spark) as keep:
        facts = keep(model.order_facts(t), f"{out_base.rstrip('/')}/order_facts", "order_id")
        counts = retention.customer_order_counts(t)
        perf = computed_once(sellers.seller_performance(facts))
        satisfaction = delivery.delivery_satisfaction(facts)
        metrics = rfm.rfm_metrics(facts)
        tables = {
            "revenue_trend": lambda: revenue.revenue_trend(facts),
            "repeat_rate": lambda: retention.repeat_rate(counts),
            "order_frequency_head": lambda: retention.order_frequency_head(retention.order_frequency(counts)),
            "delivery_satisfaction": lambda: satisfaction,
            "state_satisfaction_flags": lambda: geography.state_satisfaction_flags(facts),
            "rfm_segment_summary": lambda: rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores(metrics))),
            "revenue_at_risk_quantile": lambda: sellers.revenue_at_risk_quantile(perf),
            "delivered_installment_split": lambda: payments.delivered_installment_split(t.orders, t.payments),
        }
        done = write_all(tables, out_base, fmt, single_file=True)
    written = {name: read_version(spark, path, df.schema, fmt) for name, (path, df) in done.items()}
    return growth_findings(written)


PERCENT, COUNT, NUMBER, MONEY = "percent", "count", "number", "money"


def display_label(value: F.Column, kind: str) -> F.Column:
    """A number as a reader sees it: 3.0%, 22,230, 4.18, or money in thousands (K) and millions (M)."""
    if kind == PERCENT:
        return F.concat(F.format_number(value, 1), F.lit("%"))
    if kind == MONEY:
        return (F.when(F.abs(value) >= 1e6, F.concat(F.format_number(value / 1e6, 2), F.lit("M")))
                .when(F.abs(value) >= 1e3, F.concat(F.format_number(value / 1e3, 0), F.lit("K")))
                .otherwise(F.format_number(value, 2)))
    return F.format_number(value, 0 if kind == COUNT else 2)


def _finding(df: DataFrame, metric: str, subject: F.Column | str, value: F.Column, kind: str) -> DataFrame:
    subj = F.lit(subject) if isinstance(subject, str) else subject
    return df.select(
        F.lit(metric).alias("metric"), subj.cast("string").alias("subject"),
        value.cast("double").alias("value"), display_label(value.cast("double"), kind).alias("label"),
    )


def _one(spark: SparkSession, df: DataFrame, metric: str, subject: str, value: F.Column, kind: str) -> DataFrame:
    """Exactly one finding row; NULL value when the source has no matching row."""
    got = df.agg(F.max(value).alias("v"))
    return _finding(got, metric, subject, F.col("v"), kind)


def growth_findings(w: dict[str, DataFrame]) -> DataFrame:
    """Headline findings from the written growth tables."""
    spark = w["repeat_rate"].sparkSession
    rr = w["repeat_rate"]
    risk = w["revenue_at_risk_quantile"]
    seg = w["rfm_segment_summary"].where(F.col("segment") == "At Risk")
    card = w["delivered_installment_split"]
    top2 = w["state_satisfaction_flags"].orderBy(F.desc("revenue"), "customer_state").limit(2)
    parts = [
        _one(spark, rr, "repeat_rate_pct", "all",
             F.try_divide(F.col("repeat_customers") * F.lit(100.0), F.col("total_customers")), PERCENT),
        _one(spark, delivery.delivery_score_gap(w["delivery_satisfaction"]), "score_gap", "all",
             F.col("score_gap"), NUMBER),
        _one(spark, seg, "segment_customers", "At Risk", F.col("customers"), COUNT),
        _one(spark, seg, "segment_revenue", "At Risk", F.col("total_revenue"), MONEY),
        _one(spark, risk, "low_rated_seller_revenue", "all", F.col("revenue_at_risk"), MONEY),
        _one(spark, risk, "low_rated_seller_count", "all", F.col("bad_seller_count"), COUNT),
        _finding(top2, "state_avg_score", F.col("customer_state"), F.col("avg_score"), NUMBER),
        _one(spark, card, "card_avg_value", "Installment",
             F.when(F.col("behaviour") == "Installment", F.col("avg_value")), MONEY),
        _one(spark, card, "card_avg_value", "One-shot",
             F.when(F.col("behaviour") == "One-shot", F.col("avg_value")), MONEY),
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_label(measure: str, value: F.Column) -> F.Column:
    """A dashboard value as shown: R$1.2M, R$345K, 12,345, 3.0% or 4.22; halves round away from zero."""
    if measure in ("revenue", "total_revenue"):
        money = value.cast("decimal(22,2)")
        return F.when(money >= 1_000_000, F.format_string("R$%.1fM", F.round(money, -5).cast("double") / 1e6)).when(
            money.isNotNull(), F.format_string("R$%dK", (F.round(money, -3) / 1000).cast("long")))
    if measure in ("orders", "customers"):
        return F.format_number(value.cast("long"), 0)
    if measure == "repeat_rate_pct":
        return F.when(value.isNotNull(), F.format_string("%.1f%%", F.round(value, 1)))
    return F.when(value.isNotNull(), F.format_string("%.2f", F.round(value, 2)))


def _panel(df: DataFrame, panel: str, subject: F.Column, *measures: str) -> DataFrame:
    parts = [
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), feed_label(m, F.col(m).cast("double")).alias("label"))
        for m in measures]
    return df.select(F.lit(panel).alias("panel"), subject.alias("subject"), F.inline(F.array(*parts)))


def dashboard_feed(t: Tables, out_base: str) -> DataFrame:
    """Write the table behind the dashboard, one row per panel, subject and measure; return it read back.

    The facts are written once beside it and feed every panel.
    """
    base = out_base.rstrip("/")
    spark = t.orders.sparkSession
    with keyed_tables(spark) as keep:
        facts = keep(model.order_facts(t), f"{base}/order_facts", "order_id")
        repeat = retention.repeat_rate(retention.customer_order_counts(t)).select(
            F.try_divide(F.col("repeat_customers") * F.lit(100.0), F.col("total_customers")).alias("repeat_rate_pct"))
        segments = rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(facts))))
        states = facts.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(F.avg("review_score").alias("avg_score"))
        feed = reduce(DataFrame.unionByName, [
            _panel(revenue.revenue_trend(facts), "revenue_trend", F.col("month"), "revenue", "orders"),
            _panel(repeat, "repeat_rate", F.lit("all"), "repeat_rate_pct"),
            _panel(delivery.delivery_satisfaction(facts), "delivery_satisfaction", F.col("delivery_status"), "orders", "avg_score"),
            _panel(segments, "rfm_segment_summary", F.col("segment"), "customers", "total_revenue"),
            _panel(states, "state_performance", F.col("customer_state"), "avg_score"),
        ])
        # One small row per month, bucket, segment and state.
        return read_version(spark, write_version(feed.repartition(1), f"{base}/feed"), feed.schema)


def load_exports(spark: SparkSession, data_dir: str, out_base: str, fmt: str = "csv") -> Tables:
    """Load the seven exports into typed tables in storage, ready for every analysis."""
    loaded = {}
    for name in SCHEMAS:
        rows = raw.typed(raw.read_raw(spark, f"{data_dir.rstrip('/')}/{name}.{fmt}", name, fmt), name)
        loaded[name] = read_version(spark, write_version(rows, f"{out_base.rstrip('/')}/{name}"), rows.schema)
    return Tables.from_mapping(loaded)


def suite_queries(buyers: DataFrame | None = None) -> dict[str, Callable[[Tables, DataFrame], DataFrame]]:
    """Every exact analysis as ``fn(tables, facts)``; ``facts`` and ``buyers`` (see ``model.buyer_orders``) are shared."""
    shared: dict[str, DataFrame] = {}
    lock = Lock()

    def once(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A result that several analyses read, computed by the first that needs it."""
        with lock:
            if name not in shared:
                shared[name] = computed_once(build())
            return shared[name]

    def counts(t):
        return once("counts", lambda: retention.customer_order_counts(t, buyers))

    def performance(f):
        return once("performance", lambda: sellers.seller_performance(f))

    def scores(f):
        return once("scores", lambda: rfm.rfm_scores(rfm.rfm_metrics(f)))

    return {
        "parse_order_timestamps": lambda t, f: model.parse_order_timestamps(t.orders),
        "delivered_orders": lambda t, f: model.delivered_orders(t.orders),
        "first_review": lambda t, f: model.first_review(t.reviews),
        "order_facts": lambda t, f: f,
        "facts_summary": lambda t, f: model.facts_summary(f),
        "table_row_counts": lambda t, f: quality.table_row_counts(t),
        "status_distribution": lambda t, f: quality.status_distribution(t.orders),
        "item_null_audit": lambda t, f: quality.item_null_audit(t.items),
        "identity_audit": lambda t, f: quality.identity_audit(t.customers),
        "timestamp_parse_audit": lambda t, f: quality.timestamp_parse_audit(t),
        "orphan_key_audit": lambda t, f: quality.orphan_key_audit(t),
        "duplicate_row_audit": lambda t, f: quality.duplicate_row_audit(t),
        "label_variant_audit": lambda t, f: quality.label_variant_audit(t),
        "monthly_revenue": lambda t, f: revenue.monthly_revenue(t),
        "revenue_trend": lambda t, f: revenue.revenue_trend(f),
        "peak_month": lambda t, f: revenue.peak_month(revenue.revenue_trend(f)),
        "top_categories": lambda t, f: revenue.top_categories(t),
        "category_monthly_revenue": lambda t, f: revenue.category_monthly_revenue(f),
        "monthly_revenue_by_state": lambda t, f: revenue.monthly_revenue_by_state(f),
        "customer_order_counts": lambda t, f: counts(t),
        "repeat_rate": lambda t, f: retention.repeat_rate(counts(t)),
        "order_frequency": lambda t, f: retention.order_frequency(counts(t)),
        "order_frequency_head": lambda t, f: retention.order_frequency_head(retention.order_frequency(counts(t))),
        "monthly_cohort_retention": lambda t, f: retention.monthly_cohort_retention(t, buyers),
        "customer_profile": lambda t, f: retention.customer_profile(t, buyers),
        "delivery_buckets": lambda t, f: delivery.delivery_buckets(t.orders),
        "delivery_review_scores": lambda t, f: delivery.delivery_review_scores(t),
        "delivery_satisfaction": lambda t, f: delivery.delivery_satisfaction(f),
        "delivery_score_gap": lambda t, f: delivery.delivery_score_gap(delivery.delivery_satisfaction(f)),
        "state_delivery_delay": lambda t, f: delivery.state_delivery_delay(t, buyers),
        "monthly_late_delivery_share": lambda t, f: delivery.monthly_late_delivery_share(t.orders),
        "seller_scorecard": lambda t, f: sellers.seller_scorecard(t),
        "seller_performance": lambda t, f: performance(f),
        "revenue_at_risk_threshold": lambda t, f: sellers.revenue_at_risk_threshold(t),
        "revenue_at_risk_quantile": lambda t, f: sellers.revenue_at_risk_quantile(performance(f)),
        "low_rated_sellers": lambda t, f: sellers.low_rated_sellers(performance(f), t.sellers),
        "interstate_revenue_flow": lambda t, f: geography.interstate_revenue_flow(f),
        "state_revenue_share": lambda t, f: geography.state_revenue_share(t, buyers=buyers),
        "state_performance": lambda t, f: geography.state_performance(f),
        "state_satisfaction_flags": lambda t, f: geography.state_satisfaction_flags(f),
        "payment_mix": lambda t, f: payments.payment_mix(t.payments),
        "installment_split": lambda t, f: payments.installment_split(t.payments),
        "delivered_payment_mix": lambda t, f: payments.delivered_payment_mix(t.orders, t.payments),
        "delivered_installment_split": lambda t, f: payments.delivered_installment_split(t.orders, t.payments),
        "payment_reconciliation": lambda t, f: payments.payment_reconciliation(t.orders, t.items, t.payments),
        "rfm_base": lambda t, f: rfm.rfm_base(t, buyers),
        "rfm_metrics": lambda t, f: rfm.rfm_metrics(f),
        "rfm_scores": lambda t, f: scores(f),
        "rfm_segments": lambda t, f: rfm.rfm_segments(scores(f)),
        "rfm_segment_summary": lambda t, f: rfm.rfm_segment_summary(rfm.rfm_segments(scores(f))),
    }


# The column that most analyses join or count each table by.
INPUT_KEYS = {
    "orders": "order_id", "items": "order_id", "payments": "order_id", "reviews": "order_id",
    "customers": "customer_id", "products": "product_id", "sellers": "seller_id",
}


def by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out as its buckets will be, so that each bucket is one file."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def keyed_inputs(t: Tables, base: str, keep: Callable[[DataFrame, str, str], DataFrame]) -> Tables:
    """The tables stored by key: each is shuffled once for all analyses instead of once in each."""
    return Tables(**{
        field: keep(by_key(getattr(t, field), key), f"{base}/{Tables.STORAGE[field]}", key)
        for field, key in INPUT_KEYS.items()})


def analysis_suite(t: Tables, out_base: str) -> DataFrame:
    """Run every exact analysis over one set of inputs, one written table per query.

    The inputs are first stored by key, and delivered orders with their buyers
    beside them, so that the analyses move few rows of their own.  All rows of
    one order are then read by one task where orders are joined or counted.

    Jobs that write tables of their own (loading, the quality report, the
    segmentation with its snapshot) are not analyses and run by themselves.

    Any failing query raises and fails the job.  Returns (query_name,
    rows_written) counted from the written tables.
    """
    spark = t.orders.sparkSession
    base = out_base.rstrip("/")
    with keyed_tables(spark) as keep:
        t = keyed_inputs(t, f"{base}/inputs", keep)
        buyers = keep(by_key(model.buyer_orders(t), "order_id"), f"{base}/inputs/buyer_orders", "order_id")
        facts = keep(model.order_facts(t, buyers=buyers), f"{base}/order_facts", "order_id")
        queries = suite_queries(buyers)
        done = write_all({name: (lambda fn=fn: fn(t, facts)) for name, fn in queries.items()
                          if name != "order_facts"}, out_base)
    done["order_facts"] = (latest_version(spark, f"{base}/order_facts"), facts)
    parts = [
        spark.read.schema(df.schema).parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("query_name"), "rows_written")
        for name, (path, df) in done.items()
    ]
    return reduce(DataFrame.unionByName, parts)
