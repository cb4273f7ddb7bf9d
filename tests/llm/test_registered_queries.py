"""The queries over a folder of tables, column by column, against plain Python.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from marketlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_texts() -> dict[int, str | None]:
    rng = random.Random(12)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(300)] + ["Straße", "日本語", "it's", "A,"]
    texts = {i: "\n".join(" ".join(rng.choices(words, k=rng.randrange(5, 30))) for _ in range(rng.randrange(1, 9))) for i in range(60)}
    texts |= {100 + i: texts[i] for i in range(8)} | {200 + i: texts[i] + " end" for i in range(8)}
    texts |= {300: None, 301: "", 302: " \n\t ", 303: "one", 304: "x y", 305: "# $ % & " * 20, 306: "same line here\n" * 40, 307: "so it goes " * 30000, 308: "A b c" * 30}
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("en", "de")[i % 2] if i != 300 else None, "s") for i, t in made_texts().items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, made_texts()[5])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, "u", "<nav><a>x</a></nav><article><p>Ünder &amp; over</p><p>b</p></article>"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_of(spark, query, folder) -> dict:
    rows = query(spark, folder).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r for r in rows}


def words_of(text):
    return WORD.findall(text or "")


def test_near_duplicate_groups(spark, folder):
    def fingerprint(text):
        words = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = {i: fingerprint(t) for i, t in made_texts().items()}
    group = {i: i for i in prints}
    for _ in prints:
        smallest = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if smallest == group:
            break
        group = smallest
    got = rows_of(spark, queries.near_duplicate_groups, folder)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_quality_ledger(spark, folder):
    got = rows_of(spark, queries.quality_ledger, folder)
    for i, text in made_texts().items():
        words = words_of(text)
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)


def test_repeated_passages(spark, folder):
    seen, want = set(), {}
    for i, text in sorted(made_texts().items()):
        words, gone = words_of(text), set()
        for k in range(len(words) - 19):
            window = hashlib.md5(" ".join(words[k: k + 20]).encode()).digest()
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {i: tuple(r) for i, r in rows_of(spark, queries.repeated_passages, folder).items()} == want


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_token_digests(spark, folder):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    got = rows_of(spark, queries.token_digests, folder)
    for i, text in made_texts().items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


@pytest.mark.parametrize("query, folds, held", [(queries.toxicity_scores, 3, 1), (queries.languages, 4, 2), (queries.quality_scores, 4, 2)])
def test_folds_and_scores(spark, folder, query, folds, held):
    got = rows_of(spark, query, folder)
    assert got.keys() == made_texts().keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == held) and 0 <= r.score <= 1 for i, r in got.items())
    if query is queries.languages:
        assert {got[i].lang_pred for i in (300, 301, 302, 305)} == {"und"}
    else:
        assert all(r.predicted == (r.score >= 0.7) for r in got.values())


def test_other_queries(spark, folder):
    pages = rows_of(spark, queries.page_texts, folder)
    assert [tuple(pages[i]) for i in (1, 2)] == [(1, "u", "Ünder & over\n\nb", 15), (2, None, "", 0)]
    found = rows_of(spark, queries.benchmark_contamination, folder)
    assert {i for i, r in found.items() if r.contaminated} == {5, 105, 205}
    assert rows_of(spark, queries.repeated_line_chunks, folder).keys() == made_texts().keys()
    scored = rows_of(spark, queries.masked_likelihood, folder)
    assert {i: r.n_words for i, r in scored.items()} == {i: len(words_of(t)) for i, t in made_texts().items()}
