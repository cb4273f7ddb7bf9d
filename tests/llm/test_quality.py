"""Quality measures against plain Python, policies and ablations on small texts."""

from __future__ import annotations

from marketlens.llm import quality

TEXTS = [
    None, "", "  \n", "one", "a b c a b c", "a b c d a b c", "x x x x", "é ß #$ | <b>\nsame line\nsame line\n\n\nother\nsame line",
    "word " * 200, " ".join(f"word{i}" for i in range(80)), "\n".join(["the same line of words"] * 20 + [f"line {i}" for i in range(60)]),
]


def plain(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines), len(lines) - len(set(lines)), len(twice))


def test_measures_match_plain_counts(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in quality.ledger(rows).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_policies_read_the_same_bits(spark):
    rows = spark.createDataFrame([(i, t, 1, "m") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, row string")
    entries = quality.ledger(rows)
    kept = {r.doc_id for r in entries.where(~quality.fails(entries.failures, quality.CURRENT.mask)).collect()}
    assert kept == {9, 10}
    filtered = quality.kept_documents(rows)
    assert filtered.columns == rows.columns and {r.doc_id for r in filtered.collect()} == kept
    report = {r.rule: r for r in quality.ablation(entries).collect()}
    assert set(report) == set(quality.CURRENT.rules)
    assert report["few_words"].failed == sum(plain(t)[0] < 50 for t in TEXTS)
    assert report["repeated_windows"].only_this_rule == 1


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert quality.ledger(rows).count() == 0 and quality.kept_documents(rows).count() == 0
