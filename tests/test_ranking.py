"""Distributed ranks, quantile bins and quantiles against pandas and numpy on random inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.ranking import exact_quantile, quantile_bin, value_ranks

values = st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=60)


def _bins(spark, xs, partitions):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x long")
    counts = df.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    ranks = value_ranks(counts, "x", "c", partitions=partitions)
    out = df.join(ranks.select("x", "rank", "n", quantile_bin("rank", "n", 5).alias("bin")), "x")
    return out.orderBy("id").toPandas()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, partitions=st.integers(min_value=1, max_value=5))
def test_value_ranks_match_sql_rank(spark, xs, partitions):
    got = _bins(spark, xs, partitions)
    want = pd.Series(xs).rank(method="min").astype(int).tolist()
    assert got["rank"].tolist() == want
    assert set(got["n"]) == {len(xs)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_bins_match_qcut_when_qcut_accepts(spark, xs):
    got = _bins(spark, xs, 3)["bin"].tolist()
    try:
        want = (pd.qcut(pd.Series(xs), 5, labels=False) + 1).tolist()
    except ValueError:
        return  # repeated bin edges: qcut refuses, our bins let ties share the lowest bin
    assert got == want


def test_bins_of_ties_share_lowest_bin(spark):
    got = _bins(spark, [7] * 10 + [9], 2)
    assert set(got.loc[got.x == 7, "bin"]) == {1}
    assert got.loc[got.x == 9, "bin"].item() == 5


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(min_value=0, max_value=5, allow_nan=False), min_size=1, max_size=50),
       q=st.sampled_from([0.1, 0.25, 0.5, 0.9]))
def test_exact_quantile_matches_numpy_linear(spark, xs, q):
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "v double")
    got = exact_quantile(df, "v", q).first().quantile
    assert got == pytest.approx(float(np.quantile(np.array(xs), q, method="linear")), abs=1e-9)


def test_exact_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile(df, "v", 0.1).first().quantile is None
