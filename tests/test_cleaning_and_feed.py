"""Table cleaning, CSV exports and the dashboard feed on small rows and against the queries they combine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marketlens.operators import cleaning, model
from marketlens.plans import reports
from marketlens.plans.store import latest_version
from marketlens.sources import raw

from conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_clean_labels_lose_outer_space_and_case(spark):
    rows = spark.createDataFrame([(" sp\t",), ("SP",), ("  ",), ("",), (None,)], "customer_state string")
    assert [r[0] for r in rows.select(cleaning.clean_label("customer_state")).collect()] == ["SP", "SP", None, None, None]


def test_csv_reviews_keep_text_and_are_numbered_in_file_order(spark, tmp_path):
    """Made-up reviews in two files, with a quote, a line break, outer blanks and a bad score."""
    folder = tmp_path / "order_reviews.csv"
    folder.mkdir()
    head = "order_id,review_answer_timestamp,review_comment_message,review_comment_title,review_creation_date,review_id,review_score\n"
    (folder / "part-1.csv").write_text(head + 'a,,"late, ""very""\nlate", x ,2018-01-01 00:00:00,r1,5\na,,,,2018-13-01 00:00:00,r2,n/a\n')
    (folder / "part-2.csv").write_text(head + "a,,,,,r3,1\n" + "b,,,,,r4,2\n" * 50)
    reviews = raw.typed(raw.read_raw(spark, str(folder), "order_reviews", "csv"), "order_reviews")
    rows = reviews.orderBy("line_no").collect()
    assert [r.review_id for r in rows[:4]] == ["r1", "r2", "r3", "r4"]
    assert len({r.line_no for r in rows}) == len(rows) == 53
    assert rows[0].review_comment_message == 'late, "very"\nlate' and rows[0].review_comment_title == " x "
    assert rows[1].review_score is None and rows[1].review_creation_date is None
    first = {r.order_id: r.review_score for r in model.first_review(reviews).collect()}
    assert first == {"a": 5, "b": 2}


@pytest.mark.parametrize("measure, value, label", [
    ("revenue", 1_250_000.0, "R$1.3M"), ("revenue", 999_999.0, "R$1000K"), ("total_revenue", 344_500.0, "R$345K"), ("revenue", 0.0, "R$0K"),
    ("orders", 12345.0, "12,345"), ("repeat_rate_pct", 3.0, "3.0%"), ("repeat_rate_pct", 2.25, "2.3%"),
    ("avg_score", 4.225, "4.23"), ("avg_score", None, None), ("revenue", None, None), ("repeat_rate_pct", None, None), ("customers", None, None)])
def test_feed_labels(spark, measure, value, label):
    rows = spark.createDataFrame([(value,)], "value double")
    assert rows.select(reports.feed_label(measure, F.col("value"))).first()[0] == label
