"""Importance resampling against a plain version that uses zlib and one sorted list."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from marketlens.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text, runs=1):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i: i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, runs, buckets, least_words, seed):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    counts = [np.zeros(buckets, int) for _ in range(2)]
    for count, texts in zip(counts, ([t for _, t in docs], target)):
        for text in texts:
            for feature in features(text, runs)[1]:
                count[bucket(feature)] += 1
    s, t = ([int(x) for x in count] for count in counts)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text, runs)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    eligible = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("held", [1 << 20, 256])
def test_checksums_equal_zlib(monkeypatch, held):
    monkeypatch.setattr(resampling, "HELD_BYTES", held)
    rng = random.Random(2)
    data = rng.randbytes(5000)
    starts = np.array([rng.randrange(4999) for _ in range(400)] + [0, 4999])
    ends = np.array([s + rng.randrange(1, min(5000 - s, rng.choice([8, 70, 5000])) + 1) for s in starts.tolist()])
    want = [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
    assert resampling.checksums(np.frombuffer(data, np.uint8), starts, ends).tolist() == want


@pytest.mark.parametrize("runs", [1, 3])
def test_draw_equals_plain_version(spark, runs):
    rng = random.Random(5)
    words = "Sun moon SEA größe übung 東京 x1 don't e-mail ÉTÉ a".split() + ["l" * 200]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[0][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, "?! \n"), (2003, "sun moon " * 50000)]
    target = ["sun moon sea " * 5, None, "x1"]
    # the second column has a name that the operator itself uses
    rows = spark.createDataFrame([(i, 0, t) for i, t in docs], "doc_id long, rank int, text string")
    got = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 25, runs=runs, buckets=50, least_words=7, seed=3)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, 25, runs, 50, 7, 3)


def test_registered_draw(spark, tmp_path):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choices("alpha beta gamma delta".split(), k=rng.randrange(15, 40)))) for i in range(120)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, "alpha beta"), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = queries.importance_sample(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = [(r[0], *r[2:]) for r in plain(docs, ["alpha beta", None], 10, 1, 10000, 20, 2024)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(nothing, nothing, 10).count() == 0
