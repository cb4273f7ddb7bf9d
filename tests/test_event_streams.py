"""Overdue alerts and event rates: the same result however the stream is cut, also after a restart."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from marketlens.streaming import event_rates, overdue
from marketlens.streaming.jobs import run_to_end

START = datetime(2018, 3, 24, 12)


def _stream(spark, tmp_path, rows, schema, parts, start):
    """Publish ``rows`` in ``parts`` files and run the streams after each."""
    folder = str(tmp_path / "events")
    step = -(-len(rows) // parts)
    for at in range(0, len(rows), step):
        spark.createDataFrame(rows[at: at + step], schema).coalesce(1).write.mode("append").parquet(folder)
        start(spark.readStream.schema(schema).parquet(folder))


@pytest.mark.parametrize("parts", [1, 4])
def test_one_alert_per_overdue_order(spark, tmp_path, parts):
    rng = random.Random(4)
    day = lambda n: START + timedelta(hours=n)
    orders = {f"o{i}": (b, b + rng.randrange(-5, 60), None if i % 5 == 0 else b + rng.randrange(0, 90)) for i, b in ((i, rng.randrange(300)) for i in range(60))}
    orders["on-time"] = (10, 20, 20)
    rows = [(o, f"c{o}", "purchased", day(b), day(p)) for o, (b, p, _) in orders.items()]
    rows += [(o, None, "delivered", day(d), None) for o, (_, _, d) in orders.items() if d is not None]
    rows.sort(key=lambda r: r[3])
    schema = "order_id string, customer_id string, event string, event_time timestamp_ntz, promised timestamp_ntz"
    _stream(spark, tmp_path, rows, schema, parts, lambda s: run_to_end(overdue.start_overdue_alerts(s, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")))
    clock = max(r[3] for r in rows)
    want = [(o, f"c{o}", day(p)) for o, (_, p, d) in orders.items() if day(p) < clock and (d is None or d > p)]
    assert sorted(map(tuple, overdue.alerts_so_far(spark, f"{tmp_path}/alerts").collect())) == sorted(want)


def test_orders_are_followed_together_and_late_events_count(spark, tmp_path, capsys):
    schema = "order_id string, customer_id string, event string, event_time timestamp_ntz, promised timestamp_ntz"
    day = lambda n: START + timedelta(days=n)
    rows = [("a", "ca", "purchased", day(0), day(5)), ("b", "cb", "purchased", day(9), day(20)),
            ("c", "cc", "purchased", day(1), day(3)), ("a", None, "delivered", day(8), None)]
    _stream(spark, tmp_path, rows, schema, 2, lambda s: run_to_end(overdue.start_overdue_alerts(s, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")))
    got = overdue.alerts_so_far(spark, f"{tmp_path}/alerts").collect()
    assert sorted(map(tuple, got)) == [("a", "ca", day(5)), ("c", "cc", day(3))]
    known = spark.createDataFrame([], "order_id string, customer_id string, promised timestamp_ntz, delivered timestamp_ntz, alerted boolean")
    overdue.follow_orders(known, spark.createDataFrame(rows, schema), day(9)).explain()
    assert "Pandas" not in capsys.readouterr().out


@pytest.mark.parametrize("parts", [1, 3])
def test_rates_and_late_rows_make_up_the_input(spark, tmp_path, parts):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        ts = START + timedelta(minutes=rng.randrange(900))
        rows.append((i, ts, rng.choice(["view", "click", None]), ts + timedelta(minutes=rng.choice([0, 5, 60, 61, 500]))))
    rows = sorted(rows, key=lambda r: r[3]) + [(900, None, "view", None)]

    def both(stream):
        run_to_end(event_rates.start_late_rows(stream, f"{tmp_path}/late", f"{tmp_path}/late-checkpoint"))
        run_to_end(event_rates.start_rates(stream, f"{tmp_path}/rates", f"{tmp_path}/rates-checkpoint"))

    _stream(spark, tmp_path, rows, "event_id long, ts timestamp_ntz, event_type string, arrived_at timestamp_ntz", parts, both)
    used = [r for r in rows if r[1] and r[3] - r[1] <= timedelta(hours=1)]
    want = Counter()
    for _, ts, kind, _ in used:
        quarter = ts.replace(minute=ts.minute // 15 * 15)
        want.update((quarter - timedelta(minutes=15 * n), kind) for n in range(4))
    assert {(r.window_start, r.event_type): r.events for r in event_rates.rates(spark, f"{tmp_path}/rates").collect()} == want
    late = spark.read.parquet(f"{tmp_path}/late")
    assert late.columns == ["event_id", "ts", "event_type"]
    assert Counter(map(tuple, late.collect())) == Counter(r[:3] for r in rows) - Counter(r[:3] for r in used)
