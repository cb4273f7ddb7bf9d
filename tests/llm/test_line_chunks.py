"""Removed line chunks against plain Python over small texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.llm import line_chunks

SCHEMA = "doc_id long, text string, key string, spans int, lines int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "k", 2, 3) for i, t in texts], SCHEMA).repartition(3)


def plain(texts):
    """Remove two neighbouring lines with text, and blank ones between them, if their first copy ends before them."""
    first, left = {}, {}
    for i, text in sorted(texts):
        if text is None:
            left[i] = None
            continue
        lines, gone = text.split("\n"), set()
        written = [k for k, line in enumerate(lines) if line.strip()]
        for a, b in zip(written, written[1:]):
            copy, end = first.setdefault(tuple(lines[a:b + 1]), ((i, a), (i, b)))
            if copy < (i, a) and end < (i, a):
                gone |= set(range(a, b + 1))
        left[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


def texts():
    rng = random.Random(11)
    passage = [f"shared line {i}" for i in range(12)]
    made = [None, "", "\n", "\n\n\n\n", "one line", "a\nb", "a\nb", "a\nb\n", "é\n日本\n", "same\nsame\nsame\nsame\nsame\nsame\nsame"]
    for i in range(40):
        own = [f"text {i} line {k} {rng.random()}" for k in range(rng.randrange(12))]
        at = rng.randrange(len(own) + 1)
        made.append("\n".join(own[:at] + (passage if i % 3 else []) + own[at:]))
    return [*enumerate(made), (90, made[20]), (91, made[21])]


def test_repeated_chunks_go_and_first_copies_stay(spark):
    rows = frame(spark, texts())
    cleaned = line_chunks.remove_repeated_chunks(rows)
    assert cleaned.columns == rows.columns
    want = plain(texts())
    assert {r.doc_id: r.text for r in cleaned.collect()} == want
    assert want[90] == "" and sum("shared line 5" in (t or "") for t in want.values()) == 1
    report = {r.doc_id: r for r in line_chunks.chunk_report(rows).collect()}
    assert report[0].n_lines == 0 and report[90].n_removed == report[90].n_lines > 0


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = frame(spark, [(3, "a\nb"), (3, "a\nb"), (None, "c\nd"), (7, "c\nd"), (8, "a\nb")])
    got = sorted((r.doc_id or 0, r.text) for r in line_chunks.remove_repeated_chunks(rows).collect())
    assert got == [(0, "c\nd"), (3, "a\nb"), (3, "a\nb"), (7, ""), (8, "")]
    assert line_chunks.remove_repeated_chunks(rows.limit(0)).count() == 0


def test_short_runs_go_whatever_surrounds_them(spark):
    made, want = [], {}
    for n in range(2, 9):
        run = [f"run {n} line {k}" for k in range(n)]
        for copy in range(12):
            i = 100 * n + copy
            before, after = ([f"{side} {i} {k}" for k in range((copy + shift) % 4)] for side, shift in (("before", 0), ("after", 2)))
            made.append((i, "\n".join(before + run + after)))
            want[i] = "\n".join(before + run * (copy == 0) + after)
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame(spark, made)).collect()} == want


def test_a_single_repeated_line_stays(spark):
    made = [(i, f"own {i}\nshared\nlast {i}") for i in range(4)]
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame(spark, made)).collect()} == dict(made)


def test_blank_lines_keep_paragraphs_apart(spark):
    made = [(i, f"one {i}\n\n \t\n\ntwo {i}\n\nshared a\n\n\nshared b\n\nthree {i}") for i in range(3)]
    want = {i: text if i == 0 else text.replace("shared a\n\n\nshared b\n", "") for i, text in made}
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame(spark, made)).collect()} == want


def test_lines_stay_where_only_hashes_are_equal(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda text: F.length(text) % 3)
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame(spark, texts())).collect()} == plain(texts())
