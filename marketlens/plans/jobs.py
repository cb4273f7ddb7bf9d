"""Jobs that persist their results as versioned tables.

Each job takes an output folder; the ``(spark, data_dir)`` wrappers in
``marketlens.queries`` place it under the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import cleaning, migration, model, rfm, sellers
from marketlens.plans.store import read_version, write_version
from marketlens.session import computed_once, ensure_checkpoint_dir
from marketlens.sources.tables import Tables


def write_order_facts(t: Tables, out_base: str) -> DataFrame:
    """Write the fact table partitioned by purchase month; return it read back.

    Partitioning by month lets later month-range reports prune whole folders.
    Rows are rebalanced by month before the write so each task writes few
    files per month; adaptive execution splits a month that holds a large
    share of all rows into several tasks instead of one.
    """
    spark = t.orders.sparkSession
    facts = model.order_facts(t)
    schema = facts.schema
    path = write_version(facts.hint("rebalance", "month"), out_base, partition_by=["month"])
    return read_version(spark, path, schema).select(*model.FACT_COLUMNS)


def write_low_rated_sellers(t: Tables, out_base: str) -> DataFrame:
    """Write the low-rated seller list as a table; return it read back."""
    spark = t.orders.sparkSession
    perf = computed_once(sellers.seller_performance(model.order_facts(t)))
    table = sellers.low_rated_sellers(perf, t.sellers)
    path = write_version(table, out_base)
    return read_version(spark, path, table.schema)


def rfm_segmentation(t: Tables, out_base: str) -> DataFrame:
    """Metrics, scores and segments per person, plus the segment summary.

    Writes ``people`` (one row per person, with the snapshot time) and
    ``summary``; the narrow fact rows are checkpointed once to the shared
    folder and feed both the snapshot and the metrics.  Returns the person table read back from storage.
    """
    spark = t.orders.sparkSession
    ensure_checkpoint_dir(spark)
    facts = model.order_facts(t, with_dimensions=False).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", "order_value"
    ).checkpoint(eager=True)
    snap = rfm.snapshot_of(facts)
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(facts, snap))).withColumn("snapshot", snap)
    people_path = write_version(segments, f"{out_base.rstrip('/')}/people")
    people = read_version(spark, people_path, segments.schema)
    summary = rfm.rfm_segment_summary(people)
    write_version(summary.repartition(1), f"{out_base.rstrip('/')}/summary")
    return people


def write_reactivation_list(t: Tables, out_base: str) -> DataFrame:
    """Write the campaign list of people at risk as a table; return it read back."""
    facts = computed_once(model.order_facts(t).select(
        "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp", "order_value", "product_category_name", "review_score"))
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(facts)))
    people = rfm.reactivation_list(segments, facts, t.customers)
    return read_version(t.orders.sparkSession, write_version(people, out_base), people.schema)


def segment_migration(t: Tables, out_base: str, first: str = migration.FIRST_MONTH, last: str = migration.LAST_MONTH) -> DataFrame:
    """Write every person's segment per month as a table; return how many people moved between which segments."""
    facts = computed_once(model.order_facts(t, with_dimensions=False).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", "order_value", "month"))
    segments = migration.monthly_segments(facts, first, last)
    path = write_version(segments.hint("rebalance", "month"), out_base, partition_by=["month"])
    return migration.segment_migration(read_version(t.orders.sparkSession, path, segments.schema))


def write_clean_tables(t: Tables, out_base: str) -> DataFrame:
    """Write the seven clean tables and one of rows without an order; return what changed in each.

    Clean tables are named as their sources.  ``quarantine`` holds the rows set
    aside, with their table's name and all their columns.
    """
    base = out_base.rstrip("/")
    reports, aside = [], []
    for name, df in t.by_name().items():
        rows = computed_once(cleaning.staged(df, name, t.orders))
        write_version(rows.where("known").select(*df.columns), f"{base}/{name}")
        if name in cleaning.ORDER_PARTS:
            aside.append(rows.where("NOT known").select(F.lit(name).alias("table_name"), *df.columns))
        reports.append(cleaning.cleaning_report(rows, name))
    write_version(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aside), f"{base}/quarantine")
    return reduce(DataFrame.unionByName, reports)
