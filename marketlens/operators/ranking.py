"""Exact global ranks, quantile bins and quantiles without a single-task window.

A window with no partition key (``rank().over(Window.orderBy(x))``) moves
every row into one task.  Here the ranking runs over *distinct values with
their counts*: the counts come from a partially aggregated ``groupBy`` (so a
value held by a third of all rows is just one row with a large count), the
distinct values are range-partitioned, each partition's running total is a
window partitioned by partition id, and the per-partition totals (one row per
partition) give the offsets.  The rank of a value is then 1 plus the number
of rows with a smaller value, which is SQL ``RANK()``.

The range-partitioned table is checkpointed to the shared checkpoint folder
so that the partition assignment used for the offsets and for the running
totals is the same even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def value_ranks(values: DataFrame, key: str, weight: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Rank distinct ``key`` values of ``values``.

    ``values`` has one row per distinct key (and an optional ``weight``
    column giving how many rows share the key; 1 when absent).  Returns
    ``key, weight, rank, n`` where ``rank`` is the SQL ``RANK()`` of the key
    among all weighted rows in ascending order and ``n`` is the total weight.
    Keys may be any orderable type, structs included; NULL keys are dropped.
    """
    spark = values.sparkSession
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = values.where(F.col(key).isNotNull()).select(F.col(key), w.alias("_w"))
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = (
        base.repartitionByRange(partitions, F.col(key))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_pw"))
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pw").over(every), F.lit(0)).alias("_off"),
        F.sum("_pw").over(Window.partitionBy()).alias("n"),
    )
    before = Window.partitionBy("_pid").orderBy(F.col(key)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_below", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    out = ranked.join(F.broadcast(offsets), "_pid").select(
        F.col(key),
        F.col("_w").alias(weight or "weight"),
        (F.col("_off") + F.col("_below") + F.lit(1)).alias("rank"),
        F.col("n"),
    )
    return out


def quantile_bin(rank: Column | str, n: Column | str, bins: int) -> Column:
    """Bin 1..bins of a rank among n values, cutting at interpolated quantiles.

    Equal values share a rank and therefore a bin; the bin depends on the rank
    alone: ``max(1, ceil(bins * (r - 1) / (n - 1)))`` and 1 when ``n = 1``.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    num = F.lit(bins) * (r - F.lit(1)) + n - F.lit(2)
    b = F.call_function("div", num, n - F.lit(1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), b)).cast("int")


def values_at(counts: DataFrame, groups: list[str], key: str, weight: str, positions: dict[str, Column]) -> DataFrame:
    """Per group, the values of ``key`` at given positions among its rows in ascending order.

    ``counts`` has one row per group and distinct key, held by ``weight`` rows;
    ``positions`` names whole numbers from 0, as expressions of ``n``, the
    group's number of rows.  Neither groups nor keys may be NULL.  One row per
    group is sent to every task, so groups are labels or calendar months, never
    ids; a group may hold any share of the rows.
    """
    keyed = counts.select(F.struct(*groups, key).alias("_key"), weight)
    ranked = value_ranks(keyed, "_key", weight).select("_key.*", weight, "rank")
    sizes = ranked.groupBy(*groups).agg(F.min("rank").alias("_start"), F.sum(weight).alias("n"))
    first = F.col("rank") - F.col("_start")
    found = ranked.join(F.broadcast(sizes), groups)
    return found.groupBy(*groups, "n").agg(*(
        F.max(F.when((p >= first) & (p < first + F.col(weight)), F.col(key))).alias(name) for name, p in positions.items()))


def exact_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One-row DataFrame ``quantile``: linear interpolation between order statistics.

    With the n non-NULL values sorted ascending v[0..n-1] and h = q*(n-1),
    the result is v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]);
    NULL when n = 0.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ranks = value_ranks(counts, column, "_c")
    h = F.lit(float(q)) * (F.col("n") - F.lit(1)).cast("double")
    pos = ranks.withColumns({"_h": h, "_lo": F.floor(h), "_hi": F.ceil(h)})
    # value v covers 0-based positions rank-1 .. rank-1+count-1
    first = F.col("rank") - F.lit(1)
    last = first + F.col("_c") - F.lit(1)
    picks = pos.agg(
        F.max(F.when((F.col("_lo") >= first) & (F.col("_lo") <= last), F.col(column))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= first) & (F.col("_hi") <= last), F.col(column))).alias("_vhi"),
        F.max("_h").alias("_h"),
    )
    frac = F.col("_h") - F.floor(F.col("_h"))
    value = F.col("_vlo").cast("double") + frac * (F.col("_vhi").cast("double") - F.col("_vlo").cast("double"))
    return picks.select(value.alias("quantile"))
