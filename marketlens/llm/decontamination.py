"""Find texts that contain benchmark items, in one piece or in reordered parts, by greedy string tiling."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tokens import WordHashes, window_hashes

SEED_WORDS = 5
MIN_COVERAGE = 0.8
#: So many words of an item in one piece count as contained, however long the item is.
LONG_PIECE = 50
#: Words of benchmark items that are compared in one pass over the texts.
BLOCK_WORDS = 1_000_000
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MATCHES = "array<struct<item_id: long, coverage: double>>"
_TABLE_BITS = 22
# Thai to Khmer, Japanese and Chinese are written without spaces; U+3000 to U+303F and U+FF00 to U+FF0F are their punctuation.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])|[\u3000-\u303f\uff00-\uff0f]")
_MAYBE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")


def _words(text: bytes | None) -> list[bytes]:
    """Words without ASCII case and punctuation; in scripts without spaces, every character is one."""
    if not text:
        return []
    if _MAYBE_UNSPACED.search(text):
        text = _UNSPACED.sub(lambda m: f" {m[1] or ''} ", text.decode("utf-8", "replace")).encode("utf-8", "replace")
    return text.lower().translate(None, PUNCTUATION).split()


def common_runs(text: np.ndarray, item: np.ndarray, width: int) -> np.ndarray:
    """Longest runs of equal window hashes: their lengths in words, and where they start in the item and in the text.

    A run begins where the windows before differ and ends where the next ones
    do.  Only those places are kept, so a text that repeats itself takes no more
    memory than it has runs.
    """
    order = np.argsort(text, kind="stable")
    low, high = (np.searchsorted(text[order], item, side) for side in ("left", "right"))
    edges = ([], [])
    for i in np.flatnonzero(high > low):
        at = order[low[i]: high[i]]
        for found, step, last in ((edges[0], -1, (0, 0)), (edges[1], 1, (len(item) - 1, len(text) - 1))):
            if i == last[0]:
                outer = at
            else:
                outer = at[(at == last[1]) | (text[np.clip(at + step, 0, len(text) - 1)] != item[i + step])]
            found.append(np.column_stack([outer - i, outer]))
    if not edges[0]:
        return np.empty((0, 3), np.int64)
    begins, ends = (rows[np.lexsort((rows[:, 1], rows[:, 0]))] for rows in map(np.concatenate, edges))
    return np.column_stack([ends[:, 1] - begins[:, 1] + width, begins[:, 1] - begins[:, 0], begins[:, 1]])


def tiles(text: np.ndarray, item: np.ndarray, runs: np.ndarray, width: int) -> list[int]:
    """Lengths of the tiles that greedy string tiling lays over ``item`` with words of ``text``.

    The longest run whose words are free on both sides becomes a tile, until
    no free run of ``width`` words is left.
    """
    queue = [(-n, i, t) for n, i, t in runs.tolist()]
    heapq.heapify(queue)
    free_item, free_text, laid = np.ones(len(item), bool), np.ones(len(text), bool), []
    while queue:
        n, i, t = heapq.heappop(queue)
        free = free_item[i: i - n] & free_text[t: t - n]
        if not free.any() or not np.array_equal(text[t: t - n], item[i: i - n]):  # equal hashes may have different words
            continue
        if free.all():
            free_item[i: i - n] = free_text[t: t - n] = False
            laid.append(-n)
            if np.diff(np.flatnonzero(~free_item), prepend=-1, append=len(item)).max() <= width:
                break
            continue
        edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= width:
                heapq.heappush(queue, (a - b, i + a, t + a))
    return laid


class Items:
    """Benchmark items with an index of their word windows.

    An item with fewer words than a window is one window of its own length.
    """

    def __init__(self, rows: list[tuple[int, bytes]], width: int = SEED_WORDS, coverage: float = MIN_COVERAGE):
        known = WordHashes()
        self.width, self.coverage = width, coverage
        self.ids = [i for i, _ in rows]
        self.words = [known.of(_words(text)) for _, text in rows]
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, words in enumerate(self.words):
            if 0 < len(words) < width:
                self.short[len(words)][words.tobytes()].append(k)
        self.windows = [window_hashes(words, width) for words in self.words]
        hashes = np.concatenate([np.empty(0, np.uint64), *self.windows])
        order = np.argsort(hashes, kind="stable")
        self.seeds = hashes[order]
        self.item = np.repeat(np.arange(len(self.windows)), [len(s) for s in self.windows])[order]
        self.start = np.concatenate([np.empty(0, np.int64), *(np.arange(len(s)) for s in self.windows)])[order]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - _TABLE_BITS)] = True
        self.short_seeds = {n: np.unique([window_hashes(np.frombuffer(w, np.uint64), n)[0] for w in found]) for n, found in self.short.items()}

    def _short_items(self, words: np.ndarray) -> Iterator[int]:
        for n, seeds in self.short_seeds.items():
            at = np.flatnonzero(np.isin(window_hashes(words, n), seeds))
            for found in {words[t: t + n].tobytes() for t in at}:
                yield from self.short[n].get(found, ())

    def found_in(self, words: np.ndarray) -> list[dict]:
        """Items of which tiles from the text cover the required share or make up a long piece."""
        found = [{"item_id": self.ids[k], "coverage": 1.0} for k in self._short_items(words)]
        hashes = window_hashes(words, self.width)
        seen = np.unique(hashes[self.present[hashes >> np.uint64(64 - _TABLE_BITS)]])
        low = np.searchsorted(self.seeds, seen, "left")
        count = np.searchsorted(self.seeds, seen, "right") - low
        if not count.any():
            return found
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        entry = entry[np.argsort(self.item[entry], kind="stable")]
        bounds = np.flatnonzero(np.diff(self.item[entry], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            k = self.item[entry[a]]
            target = self.words[k]
            needed = self.coverage * len(target)
            # No tiling covers more than the item's windows that occur anywhere in the text.
            covered = np.zeros(len(target) + self.width, bool)
            for step in range(self.width):
                covered[self.start[entry[a:b]] + step] = True
            if covered.sum() < min(needed, LONG_PIECE):
                continue
            laid = tiles(words, target, common_runs(hashes, self.windows[k], self.width), self.width)
            if sum(laid) >= needed or max(laid, default=0) >= LONG_PIECE:
                found.append({"item_id": self.ids[k], "coverage": sum(laid) / len(target)})
        return found


def _blocks(benchmark: DataFrame, words: int) -> Iterator[list[tuple[int, bytes]]]:
    rows, held = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        rows.append((item_id, bytes(text or b"")))
        held += len(text or b"") // 5
        if held >= words:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def _search(items: Broadcast):
    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, known = Items(items.value), WordHashes()
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
        for texts in batches:
            yield pa.array([index.found_in(known.of(_words(t.as_py()))) for t in texts], kind)

    return search.asNondeterministic()  # so that a filter on its result runs where it stands


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` as ``row`` and, for each, the benchmark items it contains as ``matches``.

    An item counts as contained when tiles of at least five words cover 80% of
    its words, in any order, or when LONG_PIECE of its words stand in one piece,
    without regard to ASCII case and punctuation.  Shorter items must occur as
    they are.  In scripts without spaces, characters count as words.  Null and
    empty texts contain nothing; repeated rows and null ids stay as they are.

    The items are compared in blocks of bounded size, one pass over the texts for
    each.  Between passes only the matches are kept, by a digest of the text.
    """
    blocks = _blocks(benchmark, BLOCK_WORDS)
    first = next(blocks, [])
    matches = lambda rows: _search(documents.sparkSession.sparkContext.broadcast(rows))(F.col("text").cast("binary"))
    rows = documents.select(F.struct("*").alias("row"), "text")
    digest = F.sha2("text", 256).alias("digest")
    passes = [stored(documents.select(digest, matches(block).alias("found")).where(F.size("found") > 0), "matches") for block in blocks]
    if not passes:
        return rows.select("row", matches(first).alias("matches"))
    earlier = reduce(DataFrame.union, passes).select("digest", F.explode("found").alias("found")).groupBy("digest").agg(F.collect_set("found").alias("found"))
    joined = rows.select("row", digest, matches(first).alias("matches")).join(earlier, "digest", "left")
    return joined.select("row", F.concat("matches", F.coalesce("found", F.array().cast(MATCHES))).alias("matches"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that contain no benchmark item, with their own columns."""
    return benchmark_matches(documents, benchmark).where(F.size("matches") == 0).select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row ``doc_id, contaminated``, the ids of the items found and the largest share covered."""
    matches = F.col("matches")
    return benchmark_matches(documents, benchmark).select(
        "row.doc_id", (F.size(matches) > 0).alias("contaminated"),
        F.array_sort(matches["item_id"]).alias("item_ids"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"))
