"""CSV exports, replaced tables, and results at edges, with small hand-made rows."""

from __future__ import annotations

import csv
import os

import pytest
from marketlens.functions.expressions import parse_time
from marketlens.operators import delivery
from marketlens.plans import reports, store


def test_versions_only_rise_and_never_mix(spark, tmp_path):
    base = str(tmp_path / "table")
    for n in range(1, 13):
        store.write_version(spark.range(n), base)
        assert store.read_latest(spark, base).count() == n
    os.remove(f"{base}/version-000012/_SUCCESS")  # as if the last write had stopped
    assert store.latest_version(spark, base).endswith("version-000011")
    assert store.write_version(spark.range(1), base).endswith("version-000013")
    assert (tmp_path / "table" / "_latest").read_text() == "version-000013"
    with pytest.raises(Exception, match="(?i)infer"):
        spark.read.parquet(base)


def test_a_time_followed_by_a_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("2018-01-01 10:00:00",), ("2018-01-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time("t")).collect()] == [False, True]


def test_a_seller_exactly_on_the_bound_is_an_outlier(spark):
    # 6 of 10 late against 40% of the state's 30 lines: 0.6 - 0.4 is below 0.2 in floating point.
    lines = [("a", "p", "SP", int(i < 6), 1.0) for i in range(10)] + [("b", "p", "SP", int(i < 6), 1.0) for i in range(20)]
    facts = spark.createDataFrame(lines, "seller_id string, product_id string, seller_state string, days_late int, order_value double")
    assert [r.seller_id for r in delivery.seller_delivery_outliers(facts).collect()] == ["a"]


def test_labels_show_the_value(spark):
    got = spark.range(1).select(*[
        reports.display_label(session_value, kind) for session_value, kind in (
            (_number(3.04), reports.PERCENT), (_number(22230), reports.COUNT), (_number(3.71e6), reports.MONEY),
            (_number(476000), reports.MONEY), (_number(96.5), reports.MONEY))]).first()
    assert list(got) == ["3.0%", "22,230", "3.71M", "476K", "96.50"]


def _number(value):
    return reports.F.lit(float(value))
