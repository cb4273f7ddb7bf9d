"""Language, toxicity and masked likelihood on texts made up from small vocabularies."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from marketlens.llm import language, masked_lm, toxicity

SYLLABLES = {"aa": "the ing er on and sh th".split(), "bb": "der ung sch ein ü ä ich".split(), "cc": "que eau é ment oi les è".split()}
INSULTS = ("blockhead", "numbskull", "dimwit")  # mild words that stand for toxic ones


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, lang, rng.randrange(5, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "123 !?", "bb"), (903, "eau que " * 200000, None)]
    rows = spark.createDataFrame(texts + odd, "doc_id long, text string, lang string").withColumnRenamed("lang", "score")
    learned = rows.where("doc_id % 4 != 0").withColumnRenamed("score", "lang")
    got = {r.doc_id: r for r in language.identify(rows, language.fit(learned)).collect()}
    assert len(got) == len(texts) + len(odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in texts if i % 4 == 0]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "cc"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.fit(learned.limit(0))
    assert {r.lang_pred for r in language.identify(rows, nothing).collect()} == {"und"}


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    rng = random.Random(9)
    texts = [(prose(rng, lang, 30), lang) for lang in list(SYLLABLES) * 60]
    copies = [(texts[0][0], texts[0][1])] * 5000
    model = language.fit(spark.createDataFrame(texts + copies, "text string, lang string"), sample=40)
    unseen = [(prose(rng, lang, 30), lang) for lang in list(SYLLABLES) * 20]
    assert np.mean([model.predict(text)[0] == lang for text, lang in unseen]) > 0.95


def test_long_texts_count_like_short_ones(monkeypatch):
    text = prose(random.Random(1), "cc", 3000)
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_CHUNK", 1000)
    assert abs(language.ngram_counts(text) - whole).sum() < 0.02 * whole.sum()


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(900):
        words = prose(rng, "aa", rng.randrange(10, 120)).split()
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    odd = [(1000, None, 0.0), (1001, "", 0.0), (1002, "?!", 0.0), (1003, prose(rng, "aa", 50000) + " dimwit numbskull", 0.0)]
    rows = spark.createDataFrame(texts + odd, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(1000, 0), (1001, None)], "doc_id long, toxic int")
    model = toxicity.fit(rows, marks.where("doc_id % 3 != 1"))
    got = {r.doc_id: r.score for r in toxicity.toxicity(rows, model).collect()}
    held_out = [(got[i] >= 0.7) == bool(toxic) for i, toxic in labels if i % 3 == 1]
    assert np.mean(held_out) > 0.95
    assert len(got) == len(texts) + len(odd) and all(0 <= s <= 1 for s in got.values())
    assert max(got[1000], got[1001], got[1002]) < 0.5 < got[1003]
    unlabelled = toxicity.fit(rows, marks.limit(0))
    assert toxicity.toxicity(rows, unlabelled).count() == len(got)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: np.asarray(v, np.float64) for k, v in toxicity.new_network(rng).items()}
    x, y = rng.normal(size=(5, 7, 3)), (rng.random(7) > 0.5).astype(float)

    def loss(changed):
        s = toxicity.forward(changed, x @ changed["Wf"] + changed["bf"], x @ changed["Wb"] + changed["bb"])[0]
        return -(y * np.log(s) + (1 - y) * np.log(1 - s)).mean()

    for name, gradient in toxicity.gradients(net, x, y).items():
        step = np.zeros(net[name].size)
        step[len(step) // 2] = 1e-2
        step = step.reshape(net[name].shape)
        slope = (loss(net | {name: net[name] + step}) - loss(net | {name: net[name] - step})) / 2e-2
        assert abs(slope - np.ravel(gradient)[len(np.ravel(step)) // 2]) < 1e-5


def test_ordered_text_is_likelier_than_shuffled(spark):
    rng = random.Random(8)
    cycle = [f"word{i}" for i in range(20)]
    texts = []
    for i in range(400):
        at = rng.randrange(20)
        texts.append((i, " ".join((cycle * 8)[at: at + 100]), 0))
    words = texts[0][1].split()
    rng.shuffle(words)
    odd = [(500, " ".join(words), 0), (501, None, 0), (502, "", 0), (503, "never seen", 0)]
    rows = spark.createDataFrame(texts + odd, "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in masked_lm.score(rows, masked_lm.fit(rows)).collect()}
    assert got[0].per_word > got[500].per_word + 0.5
    assert (got[501].n_words, got[501].log_likelihood, got[501].per_word) == (0, 0.0, None) == (got[502].n_words, got[502].log_likelihood, got[502].per_word)
    assert got[503].log_likelihood < 0 and all(r.log_likelihood <= 0 for r in got.values())
    assert masked_lm.score(rows.limit(0), masked_lm.fit(rows.limit(0))).count() == 0


def test_copies_averaged_in_rounds_give_one_model(spark, monkeypatch):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["red", "green", "blue", "grey"]) for _ in range(60))) for i in range(120)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(12, "doc_id")
    at_once = masked_lm.fit(rows).weights
    monkeypatch.setattr(masked_lm, "COPIES", 3)
    assert np.abs(masked_lm.fit(rows).weights - at_once).max() < 1e-4


def test_words_around_stay_within_their_text():
    edge = 8
    around = masked_lm.WindowNetwork(edge).around(np.array([1, 2, 3, 4, 5]), np.array([2, 0, 3]))
    assert around.T.tolist() == [[edge, edge, 2, edge], [edge, 1, edge, edge], [edge, edge, 4, 5], [edge, 3, 5, edge], [3, 4, edge, edge]]


def test_each_word_is_predicted_from_its_own_neighbours(spark):
    rng = random.Random(3)
    pairs = [(f"left{i}q", f"right{i}q") for i in range(150)]  # same endings and frequencies
    texts = [(i, " ".join(w for _ in range(40) for w in rng.choice(pairs))) for i in range(400)]
    right = [w for pair in pairs for w in pair]
    wrong = [w for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]) for w in (a, b)]
    rows = spark.createDataFrame(texts + [(500, " ".join(right)), (501, " ".join(wrong))], "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in masked_lm.score(rows, masked_lm.fit(rows.where("doc_id < 500"))).collect()}
    assert got[500] > got[501] + 0.5


def test_counts_of_rare_words_are_exact(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "VECTORS", 1)
    texts = [(i, " ".join(f"w{k}" for k in range(300) if i % (1 + k % 7) == 0)) for i in range(84)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    model = masked_lm.fit(rows)
    model.weights[:] = 0
    one = spark.createDataFrame([(k, f"w{k}") for k in range(300)] + [(300, "unseen")], "doc_id long, text string")
    counts = Counter(w for _, t in texts for w in t.split())
    want = {k: np.log(max(1, counts[w]) / (counts.total() + 1)) for k, w in one.collect()}
    got = {r.doc_id: r.log_likelihood for r in masked_lm.score(one, model).collect()}
    assert len(got) == 301 and all(abs(got[k] - want[k]) < 1e-4 for k in want)
