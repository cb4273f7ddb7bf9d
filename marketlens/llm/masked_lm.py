"""Score documents by masked pseudo-likelihood: every word is predicted from the words on both sides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tokens import words_of

#: The model has this many vectors per square root of the corpus's distinct words, for frequent words and again for the rest.
VECTORS = 64
SIDES = (-2, -1, 1, 2)
HIDDEN = 16
BATCH = 1024
#: Words drawn from the corpus that each predicted word is told from while training.
DRAWN = 32
#: Words over which probabilities are normalised: the most frequent ones, and a sample that stands for the others.
TOP, SAMPLE = 64, 128
RATE = 0.1
#: A task with few words reads them again until it has made so many steps.
LEAST_STEPS = 100
HELD_WORDS = 500_000
#: Vectors that are averaged together.
BLOCK = 512
#: Copies that meet in one task; more are averaged in three rounds, enough for 16 million tasks.
COPIES = 256


class WordIds(dict):
    """Place of each frequent word; any other word has a negative number made from its hash."""

    def __missing__(self, word: bytes) -> int:
        return -(xxhash.xxh64_intdigest(word, 42) >> 1) - 1

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Words:
    """The frequent words with their counts, and the words over which probabilities are normalised."""

    frequent: list[bytes]
    counts: np.ndarray
    total: int
    compared: np.ndarray
    shares: np.ndarray

    @property
    def edge(self) -> int:
        """Vector that stands for the ends of a text; those of frequent words and of the others come before it."""
        return 2 * max(1, len(self.frequent))

    def ids(self) -> WordIds:
        return WordIds(zip(self.frequent, range(len(self.frequent))))

    def vectors(self, ids: np.ndarray) -> np.ndarray:
        half = self.edge // 2
        return np.where(ids >= 0, ids, half + -(ids + 1) % half)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) >= HELD_WORDS:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n`` for every word of the corpus."""
    counts = documents.select(F.col("text").cast("binary")).mapInArrow(_count, "word binary, n long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def vocabulary(counts: DataFrame) -> Words:
    """What every task needs to know of the words; it grows with the square root of their number."""
    # Sizes of narrow ranges of counts tell which words can be among the most frequent, so only those are sorted.
    magnitude = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(magnitude).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    distinct, total = sum(r[1] for r in sizes), sum(r[2] for r in sizes)
    held = min(distinct, VECTORS * (isqrt(distinct) + 1))
    needed, lowest = held, 0
    for size, words, _ in sizes:
        lowest = size
        needed -= words
        if needed <= 0:
            break
    top = counts.where(magnitude >= lowest).orderBy(F.desc("n"), "word").limit(held).collect()
    words = Words([bytes(r.word) for r in top], np.array([r.n for r in top], np.int64), total, np.empty(0, np.int64), np.empty(0))
    # The lowest of -log(u) / n, with u from the word's hash, are a sample in proportion to n.
    chance = (F.pmod(F.xxhash64("word", F.lit(1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    often = set(words.frequent[:TOP])
    drawn = [r for r in counts.orderBy(-F.log(chance) / F.col("n")).limit(TOP + SAMPLE).collect() if bytes(r.word) not in often][:SAMPLE]
    share = words.counts[:TOP] / max(1, total)
    tail = np.array([r.n for r in drawn]) / max(1, total)
    if TOP + len(drawn) < distinct:
        tail = np.full(len(drawn), (1 - share.sum()) / len(drawn))
    words.compared = words.vectors(np.concatenate([np.arange(len(share)), words.ids().of([bytes(r.word) for r in drawn])]))
    words.shares = np.concatenate([share, tail]).astype(np.float32)
    return words


class WindowNetwork:
    """Tells how much likelier a word is between two words on each side than anywhere.

    ``weights`` has the vectors of all words as neighbours, then as predicted
    words.  The last rows weigh the neighbours by their side.
    """

    def __init__(self, edge: int, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(3).standard_normal((2, edge + 1 + len(SIDES), HIDDEN), np.float32)
            weights[0, :-len(SIDES)] *= 0.5
            weights[1] = 0
        self.edge, self.weights = edge, weights
        self.near, self.out, self.sides = weights[0], weights[1], weights[0, -len(SIDES):]
        self.squares = np.full(weights.shape[:2], 0.1, np.float32)
        self.seen = np.zeros(weights.shape[1], np.int64)

    def around(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Vectors on each side of every word; texts are kept apart by edge marks."""
        starts = np.cumsum(lengths + 2) - lengths
        place = np.arange(len(vectors)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        padded = np.full(len(vectors) + 2 * len(lengths) + 2, self.edge, np.int64)
        padded[place] = vectors
        return np.stack([padded[place + side] for side in SIDES])

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        return np.tanh(np.einsum("sbh,sh->bh", near, self.sides))

    def log_ratios(self, around: np.ndarray, vectors: np.ndarray, compared: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Log of each word's probability here over its share of the corpus."""
        found = np.empty(len(vectors), np.float32)
        others = self.out[compared].T
        for at in range(0, len(vectors), BATCH):
            hidden = self._hidden(self.near.take(around[:, at: at + BATCH], axis=0))
            mine = np.einsum("bh,bh->b", hidden, self.out.take(vectors[at: at + BATCH], axis=0))
            found[at: at + BATCH] = mine - np.log(np.exp(hidden @ others) @ shares)
        return found

    def learn(self, around: np.ndarray, vectors: np.ndarray) -> None:
        """Passes of Adagrad over the words in shuffled batches; each word is told from words drawn from the same texts."""
        rng = np.random.default_rng(len(vectors))
        np.add.at(self.seen, vectors, 1)
        self.seen[self.edge:] += len(vectors)
        steps = -(-len(vectors) // BATCH)
        for _ in range(-(-LEAST_STEPS // max(1, steps)) if len(vectors) else 0):
            order = rng.permutation(len(vectors))
            for at in range(0, len(order), BATCH):
                chosen = order[at: at + BATCH]
                sides, target, drawn = around[:, chosen], vectors[chosen], vectors[rng.integers(0, len(vectors), DRAWN)]
                near, mine, others = (table.take(rows, axis=0) for table, rows in ((self.near, sides), (self.out, target), (self.out, drawn)))
                hidden = self._hidden(near)
                right = np.exp(np.einsum("bh,bh->b", hidden, mine))
                wrong = np.exp(hidden @ others.T)
                whole = right + wrong.sum(axis=1)
                missed = (right / whole - 1)[:, None]
                wrong /= whole[:, None]
                inner = (missed * mine + wrong @ others) * (1 - hidden * hidden)
                self._step(1, np.concatenate([target, drawn]), np.concatenate([missed * hidden, wrong.T @ hidden]))
                self._step(0, np.arange(self.edge + 1, self.edge + 1 + len(SIDES)), np.einsum("sbh,bh->sh", near, inner) / len(target))
                self._step(0, sides.ravel(), (inner * self.sides[:, None]).reshape(-1, HIDDEN))

    def _step(self, part: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        squares = self.squares[part]
        np.add.at(squares, rows, np.einsum("bh,bh->b", gradient, gradient))
        gradient *= (-RATE / np.sqrt(squares.take(rows)))[:, None]
        places = (rows * HIDDEN)[:, None] + np.arange(HIDDEN)
        np.add.at(self.weights[part].reshape(-1), places.ravel(), gradient.ravel())


def _groups(texts: Iterator, known: WordIds) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids and text lengths of consecutive texts, up to a bounded number of words at a time."""
    held, size = [], 0
    for text in texts:
        held.append(known.of(words_of(text.as_py())))
        size += len(held[-1])
        if size >= HELD_WORDS:
            yield np.concatenate(held), np.array([len(x) for x in held])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.array([len(x) for x in held])


@dataclass
class MaskedModel:
    """A window network with the words that it was trained for and the counts of all words."""

    words: Words
    weights: np.ndarray
    counts: DataFrame


def _mean(table: pa.Table) -> pa.Table:
    """Mean of some copies of a block of vectors, each weighted by how often its tasks met the word."""
    total, seen = 0, 0
    for weights, met in zip(table["weights"], table["seen"]):
        met = np.frombuffer(met.as_py(), np.int64)
        weights = weights.as_py()
        kind = np.dtype(f"f{len(weights) // (2 * len(met) * HIDDEN)}")  # tasks send half the digits that means have
        total = total + np.frombuffer(weights, kind).reshape(2, len(met), HIDDEN).astype(np.float64) * met[:, None]
        seen = seen + met
    return pa.table({"block": table["block"][:1], "task": table["task"][:1], "seen": pa.array([seen.tobytes()], pa.binary()),
                     "weights": pa.array([(total / np.maximum(seen, 1)[:, None]).astype(np.float32).tobytes()], pa.binary())})


def fit(documents: DataFrame) -> MaskedModel:
    """Train on every word of the corpus.

    Each task trains a copy of one initial network on its own texts.  A
    vector's result is the start plus the mean change of its copies, weighted
    by how often each task has met the word.  Copies are averaged a bounded
    number at a time.
    """
    counts = word_counts(documents)
    words = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        known, net, task = words.ids(), WindowNetwork(words.edge), TaskContext.get().partitionId()
        for batch in batches:
            for ids, lengths in _groups(batch.column(0), known):
                vectors = words.vectors(ids)
                net.learn(net.around(vectors, lengths), vectors)
        if net.seen.any():
            change = (net.weights - WindowNetwork(words.edge).weights).astype(np.float16)
            for block, at in enumerate(range(0, change.shape[1], BLOCK)):
                if net.seen[at: at + BLOCK].any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block], pa.int32()), pa.array([task], pa.int32()),
                         pa.array([net.seen[at: at + BLOCK].tobytes()], pa.binary()), pa.array([change[:, at: at + BLOCK].tobytes()], pa.binary())],
                        ["block", "task", "seen", "weights"])

    kind = "block int, task int, seen binary, weights binary"
    copies = documents.select(F.col("text").cast("binary")).mapInArrow(learn, kind)
    for together in (COPIES, COPIES * COPIES):
        copies = copies.groupBy("block", F.floor(F.col("task") / together)).applyInArrow(_mean, kind)
    weights = WindowNetwork(words.edge).weights
    for block, change in copies.groupBy("block").applyInArrow(_mean, kind).select("block", "weights").collect():
        weights[:, block * BLOCK: (block + 1) * BLOCK] += np.frombuffer(change, np.float32).reshape(2, -1, HIDDEN)
    return MaskedModel(words, weights, counts)


def score(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Per row ``doc_id, n_words, log_likelihood``, the sum over all words, and ``per_word``, its mean.

    A word's probability is its share of the corpus times what the network
    makes of its neighbours.  Counts of words that are not frequent are joined.
    A null text and one without words have a sum of 0 and no mean.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.words, model.weights))

    @F.arrow_udf("n_words long, log_likelihood double, others array<long>")
    def likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, weights = shared.value
        known, net = words.ids(), WindowNetwork(words.edge, weights)
        shares = np.log(np.append(words.counts, 1) / (words.total + 1))
        for texts in batches:
            sizes, sums, others, counts = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
            for ids, lengths in _groups(texts, known):
                vectors = words.vectors(ids)
                single = net.log_ratios(net.around(vectors, lengths), vectors, words.compared, words.shares) + shares[np.maximum(ids, -1)]
                ends = np.cumsum(lengths)
                total, rare = np.append(0.0, np.cumsum(single, dtype=np.float64)), np.append(0, np.cumsum(ids < 0))
                sizes.append(lengths)
                sums.append(total[ends] - total[ends - lengths])
                others.append(ids[ids < 0])
                counts.append(rare[ends] - rare[ends - lengths])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(others)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(sums)), lists], ["n_words", "log_likelihood", "others"])

    scored = documents.select("doc_id", likelihood(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # The same number that WordIds gives to a word.
    counts = model.counts.select((-F.shiftrightunsigned(F.xxhash64("word"), 1) - 1).alias("other"), F.log("n").alias("more"))
    more = scored.select("row", F.explode("others").alias("other")).join(counts.hint("merge"), "other").groupBy("row").agg(F.sum("more").alias("more"))
    found = scored.drop("others").join(more, "row", "left")
    return found.select("doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "per_word", F.expr("log_likelihood / nullif(n_words, 0)"))
