"""Hard negatives against a search of all rows one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens.llm import hard_negatives, queries

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def plain(rows, is_anchor, positives=5, negatives=3, low=50, high=95, scale=256):
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
            kept[vec_id] = min(kept.get(vec_id, row), row)
    found = []
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in kept.items() if i != a)
        for positive, p in [(-s, i) for s, i in ranked if kept[i][0] == label][:positives]:
            fits = [(-s, i) for s, i in ranked if kept[i][0] != label and low * positive <= 100 * -s <= high * positive]
            found += [(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def vectors(rng, n, size=6, spread=0.4):
    centres = rng.normal(size=(8, size))
    return [(i, int(rng.integers(3)), (centres[i % 8] + spread * rng.normal(size=size)).tolist(), 0) for i in range(n)]


@pytest.mark.parametrize("spread", [0.02, 0.4])
def test_equals_search_of_all_rows(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    rows = vectors(rng, 700, spread=spread)
    rows += [(1000 + i, i % 2, [1.0, 0.5, 0.25, 0.0, 0.0, 0.0], 0) for i in range(150)]  # ties
    rows += [(2000, None, [1.0] * 6, 0), (2001, 1, None, 0), (2002, 1, [1.0, None], 0), (2003, 1, [float("nan")] * 6, 0),
             (2004, 1, [float("inf")] * 6, 0), (None, 1, [1.0] * 6, 0), (2007, 1, [2.0, 1.0], 0), (2010, 2, [], 0), rows[0], (5, 0, [9.0] * 6, 0)]
    monkeypatch.setattr(hard_negatives, "TREE", 100)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_scores_beyond_exact_doubles(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, (rng.normal(size=3) * 300000).tolist(), 0) for i in range(60)] + [(100, 0, [1e30] * 3, 0)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0")
    assert sorted(map(tuple, got.collect())) == plain(rows[:-1], lambda i: i % 5 == 0)


def test_boxes_spare_most_leaves():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 4)) * 1000
    rows = (np.repeat(centres, 200, axis=0) + rng.normal(size=(8000, 4))).astype(np.int32)
    order = hard_negatives.packing_order(rows)
    assert sorted(order.tolist()) == list(range(8000))
    tree = hard_negatives.PackedTree(0, order, rows[order])
    one = np.zeros(1, np.int64)
    best = hard_negatives.Best(5, one, one - 1, one - (1 << 62), one + (1 << 62))
    offered = []
    offer = best.offer
    best.offer = lambda search, score, found: (offered.append(1), offer(search, score, found))
    tree.search(rows[:1].astype(float), best, np.array([0]))
    scores = rows.astype(np.int64) @ rows[0].astype(np.int64)
    assert best.ids[0].tolist() == np.lexsort((np.arange(8000), -scores))[:5].tolist()
    assert len(offered) < 8  # of 63 leaves


def test_registered_query(spark, tmp_path):
    rows = [(i, label, vector) for i, label, vector, _ in vectors(np.random.default_rng(6), 400)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, (label + 1) % 10 if i % 7 == 0 else label, vector) for i, label, vector in rows]
    assert sorted(map(tuple, queries.mined_negatives(spark, str(tmp_path)).collect())) == plain(moved, lambda i: i % 50 == 0)


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").count() == 0
