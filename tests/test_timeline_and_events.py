"""Running totals, visits, gaps and event properties on rows made up for the tests, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from marketlens.operators import events, timeline

START = datetime(2018, 1, 30, 22)
TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def test_running_totals_cross_days_and_keep_null_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), START + timedelta(hours=rng.randrange(200)), rng.randrange(5)) for _ in range(500)]
    changes = spark.createDataFrame(rows, "k string, at timestamp_ntz, n long")
    for inclusive in (True, False):
        got = {(r.k, r["at"]): r.n for r in timeline.running_totals(changes, "k", "at", ["n"], inclusive).collect()}
        assert got == {(k, at): sum(n for q, t, n in rows if q == k and (t < at or inclusive and t == at)) for k, at, _ in rows}


def test_numbers_and_times_before_across_months(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), START + timedelta(days=rng.randrange(200)), i) for i in range(200)]
    got = timeline.numbered(spark.createDataFrame(rows, "k string, at timestamp_ntz, id long"), "k", "at", "id").collect()
    for k in "ab":
        own = sorted((at, i) for q, at, i in rows if q == k)
        want = [(i, n, own[n - 2][0] if n > 1 else None) for n, (at, i) in enumerate(own, 1)]
        assert sorted((r.id, r.number, r.previous) for r in got if r.k == k) == sorted(want)


def test_visits_end_after_the_gap_and_cross_midnight(spark):
    at = lambda minutes, seconds=0: datetime(2024, 1, 1, 23) + timedelta(minutes=minutes, seconds=seconds)
    times = [0, 30, 60, 90, 121, 121, 1500]
    rows = [(i, at(m), 7, "purchase" if i == 1 else "view") for i, m in enumerate(times)] + [(5, at(121), 7, "view"), (90, None, 7, "view"), (91, at(1), None, "view")]
    got = events.user_visits(spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")).collect()
    assert sorted(map(tuple, got)) == [(7, at(0), at(90), 4, 1), (7, at(121), at(121), 2, 0), (7, at(1500), at(1500), 1, 0)]


def _properties(text):
    """What the standard library's parser finds."""
    def refuse(name):
        raise ValueError(name)
    if text is None:
        return [(None, "missing")]
    try:
        found = json.loads(text, parse_constant=refuse)
    except ValueError:
        found = None
    if not isinstance(found, dict):
        return [(None, "malformed")]
    return [(k, TYPES.get(type(v), "number")) for k, v in found.items()] or [(None, "empty")]


def test_properties_of_odd_texts(spark):
    texts = [
        None, "", "  ", "{}", " { } ", "[]", "1", "null", '"x"', '{"a":1}', ' {"a":1}\n', "{'a':1}", '{"a":1,}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
        '{"a":1}]', '{"a":1}}', '{"a":1},"v":{}', '{"a":1,"a":"x"}', '{"a":{"a":1,"b":[2]},"c":[{}],"d":null,"e":true,"f":1.5e3,"g":-0,"é \\u0041":"y"}',
        '{"a":NaN}', '{"a":01}', '{a:1}', '{"":2}', '{"a":123456789012345678901234567890}', '{"a":"' + "z" * 100000 + '"}', '{"a"}', "{", '{"a":[1}']
    rows = [(t, kind) for t in texts for kind in ("view", None)]
    got = events.event_properties(spark.createDataFrame(rows, "props string, event_type string")).collect()
    want = Counter((kind, *found) for t, kind in rows for found in _properties(t))
    assert {(r.event_type, r.property, r.value_type): r.events for r in got} == want
