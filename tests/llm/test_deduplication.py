"""Fingerprints, removed word windows and removed line chunks against plain Python over small texts."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash

from marketlens.llm import simhash, substrings

SCHEMA = "doc_id long, text string, fingerprint string, node int"


def frame(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "other", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    rng = random.Random(5)
    words = ["a", "B", "c,", "é", "ß", " x", "the", "THE", "日本", "z z"]
    texts = [None, "", " \n\t", "one", "One  two", "one two\x0bthree", "x " * 70, "x y " * 300]
    base = [rng.choice(words) + str(rng.randrange(40)) for _ in range(200)]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = f"new{i}"
        texts.append((" " if i % 2 else "\n").join(copy))
    for _ in range(20):
        texts.append(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))))
    return list(enumerate(texts, start=3))


def words(text):
    return (text or "").encode().split()


def plain_fingerprint(text):
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def unsigned(value):
    return value & (1 << 64) - 1


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts}
    assert {i: unsigned(r.fingerprint) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


@pytest.mark.parametrize("paired", [1, 64])
def test_large_groups_link_like_small_ones(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_BLOCK", paired)
    rng = random.Random(2)
    prints = {0: 0, 1: (1 << 63) | 1, 2: (1 << 64) - 1}
    for start in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints[len(prints)] = value
            if rng.random() < 0.2:
                value ^= rng.getrandbits(6) << 40
    prints = {i: p for i, p in prints.items() if p not in list(prints.values())[:i]}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    found = simhash.connected_components(simhash.links(spark.createDataFrame(signed, "node long, fingerprint long")))
    component = dict(zip(prints, prints)) | {r.node: r.component for r in found.collect()}
    assert component == plain_components(prints)


def test_repeated_rows_missing_ids_and_no_rows_have_groups(spark):
    rows = frame(spark, [(None, "same text here"), (4, "same text here"), (4, "same text here"), (None, "lonely words indeed"), (1, None)])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(rows).collect())
    assert got == [(0, 0), (0, 4), (1, 1), (4, 4), (4, 4)]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(rows, max_distance=7)


def test_one_row_of_each_group_is_kept(spark):
    rows = frame(spark, [(None, "same text here")] * 3 + [(4, "other words indeed")] * 2 + [(5, "other words indeed")])
    kept = simhash.keep_first(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "same text here"), (4, "other words indeed")]


def plain_repeats(texts, width):
    seen, kept = set(), {}
    for i, text in sorted(texts):
        parts = words(text)
        covered = set()
        for s in range(len(parts) - width + 1):
            window = tuple(parts[s:s + width])
            if window in seen:
                covered.update(range(s, s + width))
            seen.add(window)
        kept[i] = (len(parts), len(covered), b" ".join(w for k, w in enumerate(parts) if k not in covered).decode())
    return kept


@pytest.mark.parametrize("group,counted,dealt", [(1_000_000, 16 << 20, 2048), (300, 500, 2048), (300, 500, 4)])
def test_repeated_windows_match_plain_search(spark, monkeypatch, group, counted, dealt):
    monkeypatch.setattr(substrings, "READ_WORDS", group)
    monkeypatch.setattr(substrings, "COUNTED_BYTES", counted)
    monkeypatch.setattr(substrings, "DEALT_PARTS", dealt)
    texts = odd_texts()
    result = substrings.remove_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result} == plain_repeats(texts, 20)
    for r in result:
        assert sum(s.last - s.first + 1 for s in r.spans) == r.n_removed


def test_equal_hashes_of_different_words_are_no_repeat():
    hashes, checksums = np.array([5, 5, 7, 5, 5], np.uint64), np.array([1, 2, 1, 1, 2], np.uint32)
    assert substrings.later_windows(hashes, checksums, np.array([3, 1, 0, 2, 4])).tolist() == [True, False, False, False, True]


def test_a_very_long_text_that_repeats_itself(spark):
    passage = " ".join(f"w{i}" for i in range(1000))
    rows = frame(spark, [(1, " ".join([passage] * 1200)), (2, "x " + passage)])
    assert sorted((r.doc_id, r.n_removed) for r in substrings.remove_repeats(rows).collect()) == [(1, 1_199_000), (2, 1000)]


def test_windows_of_repeated_rows_and_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = frame(spark, [(5, passage), (5, passage), (9, "start " + passage), (None, passage + " end"), (6, None)])
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substrings.remove_repeats(rows).collect())
    assert got == [(0, 26, 0), (5, 25, 25), (5, 25, 25), (6, 0, 0), (9, 26, 25)]
    assert substrings.remove_repeats(rows.limit(0)).count() == 0
