"""Hand-computed edge cases on small tables built here (ids and values are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marketlens.functions.expressions import parse_time
from marketlens.operators import  payments, revenue, sellers
from marketlens.operators.ranking import quantile_bin, value_ranks
from marketlens.sources import raw

EST = "2018-01-10 00:00:00"


def order(oid, cust, status="delivered", purchase="2018-01-01 10:00:00", delivered="2018-01-08 10:00:00",
          estimated=EST):
    return (oid, cust, status, purchase, purchase, purchase, delivered, estimated)


def hours_after(h: int) -> str:
    from datetime import datetime, timedelta
    return (datetime(2018, 1, 10) + timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")


def test_quantile_cutoff_over_seller_scores(spark):
    perf = spark.createDataFrame(
        [(f"s{i}", 10.0, 1, float(v) if v else None, 0.0) for i, v in enumerate([1, 2, 3, 4, 5, None])],
        "seller_id string, revenue double, orders long, avg_score double, avg_days_late double",
    )
    r = sellers.revenue_at_risk_quantile(perf).first()
    assert (r.total_sellers, r.bad_seller_count, r.revenue_at_risk) == (6, 1, 10.0)
    assert r.score_cutoff == pytest.approx(1.4)
    assert r.pct_of_total_revenue == pytest.approx(100 / 6)


@pytest.mark.parametrize("values,bins", [
    ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8], [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]),
    ([4] * 10, [1] * 10),
    ([9], [1]),
])
def test_quintile_bins(spark, values, bins):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    ranks = value_ranks(df.groupBy("v").agg(F.count("*").alias("c")), "v", "c")
    got = df.join(ranks.select("v", quantile_bin("rank", "n", 5).alias("b")), "v").orderBy("i")
    assert [r.b for r in got.collect()] == bins


def test_bad_time_text_becomes_null(spark):
    df = spark.createDataFrame([("x",), ("",), ("2018-02-30 00:00:00",), ("2018-02-28 10:11:12",)], "t string")
    got = [r.p for r in df.select(parse_time("t").alias("p")).collect()]
    assert got[:3] == [None, None, None] and got[3] is not None


def test_csv_binds_by_name_and_keeps_quoted_newlines(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    # a made-up review export with an extra first column and a line break inside a message
    path.write_text(
        "junk,review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp,line_no\n"
        'z,r1,o1,5,,"good\nvery good",2018-01-01 00:00:00,2018-01-02 10:00:00,1\n'
        "z,r2,o2,1,,,2018-01-01 00:00:00,n/a,2\n"
    )
    df = raw.typed(raw.read_raw(spark, str(path), "order_reviews", "csv"), "order_reviews")
    rows = {r.review_id: r for r in df.collect()}
    assert len(rows) == 2
    assert rows["r1"].review_comment_message == "good\nvery good"
    assert rows["r2"].review_answer_timestamp is None and rows["r1"].line_no == 1
