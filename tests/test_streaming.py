"""Streaming jobs: final results equal the batch statements, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from marketlens.plans.store import read_latest
from marketlens.streaming import jobs, runs

CASES = {
    "stream_order_facts": jobs.STREAM_ORDER_FACTS_SQL,
    "stream_monthly_revenue": jobs.STREAM_MONTHLY_REVENUE_SQL,
    "stream_status_counts": jobs.STREAM_STATUS_COUNTS_SQL,
    "stream_delivery_review_scores": jobs.STREAM_DELIVERY_REVIEW_SCORES_SQL,
    "stream_daily_orders": jobs.STREAM_DAILY_ORDERS_SQL,
    "stream_late_delivery_alerts": jobs.STREAM_LATE_DELIVERY_ALERTS_SQL,
}


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write the rows of ``src`` in file order as ``parts`` numbered files (not yet in ``dest``)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(dest, f".part-{i:03d}.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _publish(staged: list[str]) -> None:
    for path in staged:
        os.rename(path, path.replace(".part-", "part-").replace(".staged", ".parquet"))


def test_a_missing_or_empty_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_table(spark, str(tmp_path), "shop_orders")
    (tmp_path / "shop_orders.parquet").mkdir()
    with pytest.raises(FileNotFoundError):
        jobs.stream_table(spark, str(tmp_path), "shop_orders")
