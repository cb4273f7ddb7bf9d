"""Quality learned from good examples and unlabelled texts, on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np

from marketlens.llm import quality_classifier, queries


def made_up(rng, good):
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 150))]
    kind = rng.randrange(3)
    if good:
        return " ".join(words) + "."
    return " ".join([w + "$$%" for w in words] if kind == 0 else [w.upper() + "!!" for w in words] if kind == 1 else words[:3] * 30)


def table(rng, n, share):
    return [(i, made_up(rng, good), int(good), "x") for i in range(n) for good in [rng.random() < share]]


def test_bad_texts_are_found_without_bad_examples(spark, tmp_path):
    rows = table(random.Random(1), 3000, 0.7)
    odd = [(5000, None, None, "x"), (5001, "", None, "x"), (5002, "fine words here " * 100000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, inputs string")
    docs.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality").where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in queries.quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    assert np.mean([got[i].predicted == good for i, _, good, _ in rows if got[i].held_out or i % 2]) > 0.97


def test_prior_from_scores(spark):
    rng = np.random.default_rng(2)
    good, bad = rng.beta(5, 2, 40000), rng.beta(1, 6, 20000)
    counts = [np.histogram(x, 100, (0, 1))[0] for x in (good[:20000], np.concatenate([good[20000:], bad[:10000]]))]
    assert abs(quality_classifier.class_prior(*counts) - 2 / 3) < 0.05


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = quality_classifier.new_network(rng)
    good, others = (rng.random((n, quality_classifier.INPUTS)) for n in (9, 13))
    for name, gradient in quality_classifier.gradients(net, good, others, 0.3).items():
        step = np.zeros(net[name].size)
        step[len(step) // 2] = 1e-5
        step = step.reshape(net[name].shape)
        up, down = (sum(quality_classifier.risk(net | {name: net[name] + s}, good, others, 0.3)) for s in (step, -step))
        assert abs((up - down) / 2e-5 - np.ravel(gradient)[gradient.size // 2]) < 1e-6


def test_without_trusted_texts_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")
    assert [r.score for r in quality_classifier.text_quality(docs, labels).collect()] == [0.5, 0.5]
    assert quality_classifier.text_quality(docs.limit(0), labels.limit(0)).count() == 0
