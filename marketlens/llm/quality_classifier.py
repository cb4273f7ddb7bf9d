"""Quality of texts learned from trusted good ones and unlabelled texts alone (positive-unlabelled learning)."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.quality import measure_text
from marketlens.llm.storage import stored
from marketlens.llm.tokens import words_of

#: Trusted and unlabelled texts that a model is fitted on, about.
TRUSTED, UNLABELLED = 3000, 6000
HIDDEN = 16
PASSES = 200
BATCH = 512
RATE = 0.01
DECAY = 1e-4
#: Steps of a score, for the distribution of all texts.
BINS = 1000


def _byte_kinds() -> np.ndarray:
    """Kind of every byte: each ASCII sign is its own; letters, digits, blanks and others are one each."""
    kinds = np.zeros(256, np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    groups = [range(97, 123), range(65, 91), range(48, 58), (32,), (10,), range(128, 256)]
    for i, group in enumerate([*groups, *([b] for b in signs)], 1):
        kinds[list(group)] = i
    return kinds


_KINDS = _byte_kinds()
INPUTS = 7 + int(_KINDS.max()) + 1


def text_inputs(text: bytes | None) -> np.ndarray:
    """What the network sees of a whole UTF-8 text: lengths, repetition and the share of every kind of byte."""
    words, chars, _, lines, repeated_lines, repeated_words = measure_text(text)
    listed = words_of(text)
    doubled = sum(map(eq, listed, listed[1:]))
    data = np.frombuffer(text or b"", np.uint8)
    shares = np.bincount(_KINDS, np.bincount(data, minlength=256), minlength=INPUTS - 7) / max(len(data), 1)
    per_word = 1 / max(words, 1)
    measured = [np.log1p(words) / 10, min(chars * per_word, 50) / 10, lines * per_word, repeated_lines / max(lines, 1), repeated_words * per_word,
                doubled * per_word, float(words > 0)]
    return np.concatenate([measured, np.sqrt(shares)]).astype(np.float32)


def measured_texts(documents: DataFrame) -> DataFrame:
    """Rows ``doc_id, inputs``; a null text is measured as an empty one."""
    @F.arrow_udf("binary")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_inputs(t.as_py()).tobytes() for t in texts], pa.binary())

    return documents.select("doc_id", measure(F.col("text").cast("binary")).alias("inputs"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {"W": rng.normal(0, 0.5, (INPUTS, HIDDEN)), "b": np.zeros(HIDDEN), "v": rng.normal(0, 0.3, HIDDEN), "c": np.zeros(1)}


def logits(net: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ net["W"] + net["b"])
    return hidden @ net["v"] + net["c"], hidden


def risk(net: dict, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """Unbiased estimates of the risk on good texts and on bad ones, with the logistic loss.

    Bad texts are never seen: their risk is that of the unlabelled texts taken as
    bad, less the share that good texts have in it.
    """
    g, u = logits(net, good)[0], logits(net, unlabelled)[0]
    return prior * np.logaddexp(0, -g).mean(), np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()


def gradients(net: dict, good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> dict[str, np.ndarray]:
    """Gradients of the non-negative risk; without a prior, of telling trusted texts from unlabelled ones.

    An estimate for bad texts below zero means that the network fits the sample
    rather than the texts; the step then undoes that instead of going on.
    """
    x = np.concatenate([good, unlabelled])
    z, hidden = logits(net, x)
    n, p = len(good), _sigmoid(z)
    if prior is None:
        d = np.concatenate([(p[:n] - 1) / n, p[n:] / len(unlabelled)])
    else:
        for_bad = np.concatenate([-prior * p[:n] / n, p[n:] / len(unlabelled)])
        d = -for_bad
        if risk(net, good, unlabelled, prior)[1] >= 0:
            d = for_bad + np.concatenate([prior * (p[:n] - 1) / n, np.zeros(len(unlabelled))])
    d_hidden = d[:, None] * net["v"] * (1 - hidden * hidden)
    return {"W": x.T @ d_hidden, "b": d_hidden.sum(axis=0), "v": hidden.T @ d, "c": d.sum(keepdims=True)}


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> dict[str, np.ndarray]:
    """Fit a network to random batches with Adam."""
    rng = np.random.default_rng(11)
    net = new_network(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, PASSES * len(unlabelled) // BATCH + 2):
        batches = (rows[rng.integers(0, len(rows), BATCH)] for rows in (good, unlabelled))
        for name, g in gradients(net, *batches, prior).items():
            g = g + DECAY * net[name]
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.999 * square[name] + 0.001 * g * g
            net[name] = net[name] - RATE * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return net


def class_prior(trusted: np.ndarray, every: np.ndarray) -> float:
    """Share of good texts among all, from counts per score step (lowest first) of trusted and of all texts.

    Where a network that tells the two apart scores highest, hardly any bad text
    is left: there, the share of all texts over the share of trusted ones is the
    prior.  The cut is chosen where that ratio plus its sampling error is least.
    """
    above = [np.cumsum(counts[::-1]) for counts in (trusted, every)]
    shares = [a / a[-1] for a in above]
    used = shares[0] > 0
    ratio = shares[1][used] / shares[0][used]
    error = sum(np.sqrt(np.log(40) / (2 * a[-1])) for a in above) / shares[0][used]
    return float(np.clip(ratio[np.argmin(ratio + error)], 0.01, 0.99))


def score(measured: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """``measured`` with a ``score`` from 0 to 1."""
    shared = measured.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def apply(rows: pa.Array) -> pa.Array:
        x = np.frombuffer(b"".join(row.as_py() for row in rows), np.float32).reshape(-1, INPUTS)
        return pa.array(_sigmoid(logits(shared.value, x)[0]))

    return measured.withColumn("score", apply("inputs"))


def _half() -> Column:
    """0 or 1 for each row, by a hash of it."""
    return F.pmod(F.xxhash64("doc_id", "inputs"), F.lit(2))


def _sample(texts: DataFrame, size: int, seed: int) -> list[np.ndarray]:
    """About ``size`` of ``texts`` in two halves, by a hash of the row; exact repeats of a row count once."""
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "inputs"), F.lit(1 << 20))
    chosen = texts.where(place < min(1.0, size / max(texts.count(), 1)) * (1 << 20))
    halves = [[], []]
    for _, inputs, half in chosen.select("doc_id", "inputs", _half()).distinct().collect():
        halves[half].append(bytes(inputs))
    return [np.frombuffer(b"".join(sorted(half)), np.float32).reshape(-1, INPUTS) for half in halves]


def fit(measured: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Learn from the rows of ``measured`` that ``labels`` marks by ``doc_id`` with ``quality`` 1.

    Labels other than 1 are not used: all texts are the unlabelled ones.  The
    networks are fitted on about TRUSTED and UNLABELLED texts.  The class prior
    is read from the scores of half of all texts by a network that learned from
    the other half.  With too few texts to do so, every score is 0.5.
    """
    trusted = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    good, unlabelled = _sample(trusted, TRUSTED, 1), _sample(measured, UNLABELLED, 2)
    if not all(map(len, good + unlabelled)):
        return {name: np.zeros_like(value) for name, value in new_network(np.random.default_rng()).items()}
    apart = train(good[0], unlabelled[0])
    counts = np.zeros((2, BINS + 1), np.int64)
    for i, texts in enumerate((trusted, measured)):
        for step, n in score(texts.where(_half() == 1), apart).groupBy(F.floor(F.col("score") * BINS)).count().collect():
            counts[i, step] = n
    return train(np.concatenate(good), np.concatenate(unlabelled), class_prior(*counts))


def text_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row ``doc_id, score``, from 0 to 1: how likely the whole text is a good one.

    Texts are measured once; null and empty texts are scored like any other.
    Repeated rows and null ids stay as they are, other columns are ignored.
    """
    measured = stored(measured_texts(documents), "quality-inputs")
    return score(measured, fit(measured, labels)).select("doc_id", "score")
