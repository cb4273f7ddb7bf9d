"""Benchmark items in whole, edited and reordered form; the items and texts are made up."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from marketlens.llm import decontamination as d
from marketlens.llm.tokens import WordHashes

rng = random.Random(3)
ITEMS = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(40))) for i in range(30)] + [(30, "too short"), (31, None), (32, "again " * 20)]
ITEMS += [(33, "東京は日本の首都であり、世界最大の都市の一つです。"), (34, " ".join(f"w{rng.randrange(3000)}" for _ in range(200))), (35, "Yes!")]


def around(text):
    return " ".join(f"v{rng.randrange(3000)}" for _ in range(60)) + " " + text + " " + " ".join(f"u{rng.randrange(3000)}" for _ in range(60))


def texts():
    words = ITEMS[4][1].split()
    reordered = " ".join(words[20:] + ["between"] + words[:20])
    return [
        (1, around(ITEMS[2][1]), [2]), (2, around(reordered), [4]), (3, around(" ".join(words[:20])), []),
        (4, around(ITEMS[5][1].upper().replace(" ", ", ")), [5]), (5, around(ITEMS[6][1]) + around(ITEMS[7][1]), [6, 7]),
        (6, None, []), (7, "", []), (8, "It is TOO short.", [30]), (9, "again " * 500, [32]), (10, around(""), []),
        (11, "昨日、" + ITEMS[33][1] + "と言った。", [33]), (12, ITEMS[33][1][:6], []), (13, around(" ".join(ITEMS[34][1].split()[20:170])), [34]),
        (14, around("yes"), [35]), (15, "short too", []),
    ]


@pytest.mark.parametrize("block", [d.BLOCK_WORDS, 200])
def test_items_are_found_in_any_order(spark, monkeypatch, block):
    monkeypatch.setattr(d, "BLOCK_WORDS", block)
    rows = spark.createDataFrame([(i, t, 0, "m") for i, t, _ in texts()], "doc_id long, text string, row int, matches string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in d.contamination_report(rows, items).collect()}
    assert got == {i: found for i, _, found in texts()}
    clean = d.without_benchmark(rows, items)
    assert clean.columns == rows.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _, found in texts() if not found}
    assert d.contamination_report(rows, items.limit(0)).where("contaminated").count() == 0
    assert d.contamination_report(rows.limit(0), items).count() == 0


def plain_tiling(text, item, width):
    """Repeatedly mark the longest common run of unmarked words."""
    used_t, used_i, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n] and i + n not in used_i and t + n not in used_t:
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < width:
            return total
        used_i.update(range(i, i + n))
        used_t.update(range(t, t + n))
        total += n


def test_tiling_matches_plain_search():
    for trial in range(60):
        local = random.Random(trial)
        item = [local.randrange(4) for _ in range(24)]
        text = [local.randrange(4) for _ in range(40)]
        hashes = [np.array([hash(tuple(words[k:k + 3])) for k in range(len(words) - 2)]) for words in (text, item)]
        assert sum(d.tiles(np.array(text), np.array(item), d.common_runs(*hashes, 3), 3)) == plain_tiling(text, item, 3)


def test_repetitive_texts_take_little_memory():
    items = d.Items([(1, b"again " * 500), (2, b"a b " * 250), (3, b"again " * 250 + b"other " * 250)])
    words = WordHashes().of(b"again ".split() * 100_000)
    tracemalloc.start()
    found = items.found_in(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [f["item_id"] for f in found] == [1, 3] and peak < 200e6
