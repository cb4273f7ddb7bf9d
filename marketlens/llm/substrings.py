"""Remove word sequences that an earlier text, or an earlier part of the same text, already has."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tokens import BASE, OTHER_BASE, WordHashes, window_hashes, words_of

WINDOW = 20
#: Words whose windows are compared at once while reading; bounds a reader's memory.
READ_WORDS = 1_000_000
#: Bytes of text whose windows one task counts; bounds a counter's memory.
COUNTED_BYTES = 16 << 20

#: Parts that one task deals windows to; beyond that they reach their part in two steps.
DEALT_PARTS = 2048

_BINARY = ("hashes", "checksums", "ids", "checks", "counts", "starts")
CLAIMS = "part int, " + ", ".join(f"{name} binary" for name in _BINARY)
RECORDS = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in _BINARY)])
REPEATS = "id long, check long, starts binary"


@dataclass
class Windows:
    """Windows by text and start.  Those beyond the last hash are settled: an equal one is known to start earlier."""

    hashes: np.ndarray
    #: Half of a second hash: only windows that agree in both are equal.
    checksums: np.ndarray
    text: np.ndarray
    start: np.ndarray
    ids: np.ndarray
    checks: np.ndarray

    def homes(self, parts: int) -> np.ndarray:
        """Part that gathers what is removed from each text."""
        return (self.ids.view(np.uint64) * np.uint64(BASE) >> np.uint64(32)) % np.uint64(parts)


def _packed(values: np.ndarray, kind: str) -> bytes:
    """Bytes of the values by significance, so that high bytes of small numbers compress to nothing."""
    values = values.astype(kind)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _records(windows: Windows, chosen: np.ndarray, part: np.ndarray, settled: bool) -> Iterator[tuple]:
    """One record per part of the chosen windows; starts are kept as steps within a text."""
    order = np.argsort(part, kind="stable")
    chosen, part = chosen[order], part[order].astype(np.int64)
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        taken = chosen[a:b]
        text, start = windows.text[taken].astype(np.int64), windows.start[taken].astype(np.int64)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        steps = np.diff(start, prepend=0)
        steps[first] = start[first]
        hashed = taken[:0] if settled else taken
        yield (int(part[a]), windows.hashes[hashed].tobytes(), windows.checksums[hashed].tobytes(), _packed(windows.ids[text[first]], "<i8"),
               _packed(windows.checks[text[first]], "<u4"), _packed(np.diff(first, append=len(text)), "<u4"), _packed(steps, "<u4"))


def later_windows(hashes: np.ndarray, checksums: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each window has an equal one at a lower place."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(hashes), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    order = order[np.lexsort((place[order], checksums[order], hashes[order]))]
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (checksums[order[1:]] == checksums[order[:-1]])
    return later


def _claims(windows: Windows, place: np.ndarray, parts: int, joined: int) -> Iterator[tuple]:
    """First windows of a group of texts, dealt out by hash with ``joined`` parts in one; then the settled ones."""
    later = later_windows(windows.hashes, windows.checksums, place)
    first = np.flatnonzero(~later)
    part = ((windows.hashes[first] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    yield from _records(windows, first, part // np.uint64(joined), settled=False)
    again = np.concatenate([np.flatnonzero(later), np.arange(len(later), len(windows.start))])
    if len(again):
        anywhere = int(windows.homes(parts)[windows.text[again[0]]]) // joined
        yield from _records(windows, again, np.full(len(again), anywhere), settled=True)


def _text_windows(texts: dict[tuple[int, int], np.ndarray], width: int) -> Windows:
    keys = sorted(texts)
    ids, checks = (np.array(x, np.int64) for x in zip(*keys))
    sizes = np.array([len(texts[k]) for k in keys])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
    words = np.concatenate([texts[k] for k in keys])
    hashes = window_hashes(words, width)
    at = np.flatnonzero(np.arange(len(hashes)) + width <= ends[text[: len(hashes)]])
    checksums = (window_hashes(words, width, OTHER_BASE) >> np.uint64(32)).astype(np.uint32)
    text = text[at]
    return Windows(hashes[at], checksums[at], text, at - (ends - sizes)[text], ids, checks)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _reader(width: int, parts: int, joined: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def claims() -> Iterator[pa.RecordBatch]:
            windows = _text_windows(texts, width)
            for row in _claims(windows, np.arange(len(windows.start)), parts, joined):
                yield _batch([row], RECORDS)

        known, texts, held = WordHashes(), {}, 0
        for batch in batches:
            for i, check, text in zip(*batch.columns):
                words = words_of(text.as_py())
                if len(words) < width:
                    continue
                texts[i.as_py(), check.as_py()] = known.of(words)
                held += len(words)
                if held >= READ_WORDS:
                    yield from claims()
                    texts, held = {}, 0
        if texts:
            yield from claims()

    return read


def _windows(table: pa.Table) -> Windows:
    """All windows in a table of records."""
    rows = list(zip(*(table[c].to_pylist() for c in _BINARY)))
    rows.sort(key=lambda r: not r[0])  # those without hashes are settled and come last
    hashes = np.concatenate([np.frombuffer(r[0], np.uint64) for r in rows])
    checksums = np.concatenate([np.frombuffer(r[1], np.uint32) for r in rows])
    ids = np.concatenate([_unpacked(r[2], "<i8") for r in rows])
    checks = np.concatenate([_unpacked(r[3], "<u4") for r in rows]).astype(np.int64)
    counts = np.concatenate([_unpacked(r[4], "<u4") for r in rows]).astype(np.int64)
    steps = np.concatenate([_unpacked(r[5], "<u4") for r in rows])
    first = np.cumsum(counts) - counts
    sums = np.cumsum(steps, dtype=np.int64)
    start = (sums - np.repeat(sums[first] - steps[first], counts)).astype(np.uint32)
    return Windows(hashes, checksums, np.repeat(np.arange(len(ids), dtype=np.uint32), counts), start, ids, checks)


def _places(windows: Windows) -> np.ndarray:
    """Order of the windows that are not settled, by doc_id, text and start."""
    ids, checks = windows.ids, windows.checks
    by_id = np.lexsort((checks, ids))
    rank = np.zeros(len(ids), np.int64)
    rank[by_id[1:]] = np.cumsum((np.diff(ids[by_id]) != 0) | (np.diff(checks[by_id]) != 0))
    n = len(windows.hashes)
    return (rank[windows.text[:n]] << 32) | windows.start[:n]


def _table(rows: Iterator[tuple]) -> pa.Table:
    return pa.Table.from_batches([_batch([row], RECORDS) for row in rows], RECORDS)


def _split(parts: int):
    def split(table: pa.Table) -> pa.Table:
        """Claims on joined parts, dealt out to each; of equal windows only the first goes on."""
        windows = _windows(table)
        return _table(_claims(windows, _places(windows), parts, 1))

    return split


def _repeats(parts: int, joined: int):
    def compare(table: pa.Table) -> pa.Table:
        """Of all claims to the same window, each but the first by (doc_id, start), dealt out by text."""
        windows = _windows(table)
        later = later_windows(windows.hashes, windows.checksums, _places(windows))
        removed = np.concatenate([np.flatnonzero(later), np.arange(len(later), len(windows.start))])
        home = windows.homes(parts) // np.uint64(joined)
        return _table(_records(windows, removed, home[windows.text[removed]], settled=True))

    return compare


def _by_text(table: pa.Table) -> pa.Table:
    """One row per text with the starts of all windows to remove."""
    windows = _windows(table)
    text, start, ids, checks = windows.text, windows.start, windows.ids, windows.checks
    order = np.lexsort((checks[text], ids[text]))
    text, start = text[order], start[order]
    opens = np.flatnonzero((np.diff(ids[text], prepend=ids[text[0]] - 1) != 0) | (np.diff(checks[text], prepend=-1) != 0))
    offsets = np.append(opens, len(text)).astype(np.int32) * 4
    data = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(offsets), pa.py_buffer(start)])
    return pa.table({"id": ids[text[opens]], "check": checks[text[opens]], "starts": data})


def _without(width: int):
    @F.arrow_udf("n_words long, n_removed long, spans array<struct<first: int, last: int>>, kept string")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        sizes, spans, offsets, kept = [], [], [0], []
        for text, found in zip(texts, starts):
            words = words_of(text.as_py())
            covered = np.zeros(len(words) + 1, np.int32)
            at = np.frombuffer(found.as_py() or b"", np.uint32)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + width, -1)
            inside = np.cumsum(covered)[:-1] > 0
            edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)) if len(words) else np.empty(0, np.int64)
            spans.append(edges.reshape(-1, 2) - [0, 1])
            offsets.append(offsets[-1] + len(edges) // 2)
            sizes.append((len(words), int(inside.sum())))
            kept.append(b" ".join(compress(words, ~inside) if len(edges) else words))
        first, last = np.concatenate(spans).astype(np.int32).T
        pairs = pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["first", "last"])
        n_words, n_removed = np.array(sizes, np.int64).T
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_removed), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "spans", "kept"])

    return remove


def _check(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def remove_repeats(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which starts earlier too.

    Earlier means a smaller doc_id, or the same text and an earlier start.
    Windows are judged on the input.  Takes ``doc_id`` (whole numbers) and
    ``text``; returns per input row ``doc_id, n_words, n_removed``, ``spans``
    (maximal runs of removed words, first and last position) and ``kept``, the
    other words joined by single spaces.  A null text has no words.  A null
    doc_id comes before all others.  Rows that repeat an id and text count as
    one text; different texts with the same id are ordered by checksum.

    Readers hash all windows, settle those that repeat within their own group
    of texts, and send each remaining hash once, so a passage found everywhere
    reaches its counter once per group.  Counters answer with the starts to
    remove, which are gathered by text.  Windows count as equal if 96 bits of
    two hashes are.

    Where there are more parts than a task can deal to in records of a useful
    size, windows first go to joined parts.  Each of these is split by several
    tasks, which settle repeated windows once more: no counter meets all claims
    to a passage that is in every text.
    """
    lowest = -(1 << 63)
    identified = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"), _check(F.col("text")).alias("check"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // COUNTED_BYTES
    joined = 1 if parts <= DEALT_PARTS else isqrt(parts - 1) + 1
    share = F.pmod(F.xxhash64("ids", "starts"), F.lit(joined)).alias("share")
    claims = identified.select("id", "check", F.col("text").cast("binary").alias("text")).mapInArrow(_reader(width, parts, joined), CLAIMS)
    if joined > 1:
        claims = claims.groupBy("part", share).applyInArrow(_split(parts), CLAIMS)
    later = claims.groupBy("part").applyInArrow(_repeats(parts, joined), CLAIMS)
    if joined > 1:
        later = later.groupBy("part", share).applyInArrow(_repeats(parts, 1), CLAIMS)
    repeats = stored(later.groupBy("part").applyInArrow(_by_text, REPEATS), "repeats")
    found = identified.join(repeats, ["id", "check"], "left").select(
        F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"), _without(width)(F.col("text").cast("binary"), "starts").alias("r"))
    return found.select("doc_id", "r.*")
