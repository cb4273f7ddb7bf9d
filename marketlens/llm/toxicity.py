"""Toxicity of texts: a bidirectional gated recurrent network with attention over overlapping word windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each kind that a model is fitted on, and the longest text taken for that.
SAMPLE = 3000
SAMPLED_BYTES = 1 << 16
WINDOW, STEP = 16, 8
HIDDEN = 8
TABLE_BITS = 18
UPDATES = 300
PRIOR_TEXTS = 6
BATCH = 256
#: Words and windows that are scored at once; bounds a task's memory.
HELD_WORDS = 400_000
HELD_WINDOWS = 4096
_SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 or b == 39 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and apostrophes."""
    return text.lower().translate(_SEPARATORS).split() if text else []


def _word_slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)) >> np.uint32(32 - TABLE_BITS)


def _run_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of four characters, word ends marked, and where each word's runs begin."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer(b"<" + b"><".join(words) + b">   ", np.uint8).astype(np.uint32)
    hashes = codes[:-3]
    for n in range(1, 4):
        hashes = hashes * np.uint32(0x01000193) + codes[n: len(codes) - 3 + n]
    runs = np.maximum(sizes - 3, 1)
    begins = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) + np.repeat(np.cumsum(sizes) - sizes - begins, runs)
    return hashes[at] * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS), begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityModel:
    """Log-odds of words and character runs, and the weights of the network that reads them."""

    words: np.ndarray
    runs: np.ndarray
    net: dict[str, np.ndarray]

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Per word: its own log-odds, the highest and the mean of its character runs."""
        slots, begins = _run_slots(words)
        values = self.runs[slots]
        counts = np.diff(begins, append=len(values))
        return np.column_stack([self.words[_word_slots(words)], np.maximum.reduceat(values, begins), np.add.reduceat(values, begins) / counts]).astype(np.float32)

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Highest window score of each text."""
        known = {b"": 0}
        ids = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)) for words in texts]
        inputs = np.zeros((len(known), 3), np.float32)
        if len(known) > 1:
            inputs[1:] = self.inputs(list(known)[1:])
        gates = [inputs @ self.net[f"W{d}"] + self.net[f"b{d}"] for d in "fb"]
        windows = np.concatenate([windows_of(x) for x in ids])
        counts = np.array([window_count(len(x)) for x in ids])
        scores = np.concatenate([
            forward(self.net, *(g[windows[at: at + HELD_WINDOWS].T] for g in gates))[0] for at in range(0, len(windows), HELD_WINDOWS)])
        return np.maximum.reduceat(scores, np.cumsum(counts) - counts)


def window_count(words: int) -> int:
    return max(0, words - WINDOW + STEP - 1) // STEP + 1


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows that cover a text; the last one is filled up with 0."""
    count = window_count(len(ids))
    padded = np.zeros((count - 1) * STEP + WINDOW, np.int32)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _run(gates: np.ndarray, recurrent: np.ndarray, trace: list | None) -> np.ndarray:
    """Hidden states of one direction; ``gates`` are the projected inputs by step."""
    n = HIDDEN
    state = np.zeros((gates.shape[1], n), np.float32)
    states = np.empty((*gates.shape[:2], n), np.float32)
    for t, x in enumerate(gates):
        a = state @ recurrent
        both = _sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
        reset, keep = both[:, :n], both[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * a[:, 2 * n:])
        if trace is not None:
            trace.append((state, reset, keep, new, a[:, 2 * n:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def forward(net: dict, ahead: np.ndarray, back: np.ndarray, traces: tuple | None = None) -> tuple:
    """Window scores; with them the states, attention and pooled vectors that learning needs."""
    traces = traces or (None, None)
    states = np.concatenate([_run(ahead, net["Uf"], traces[0]), _run(back[::-1], net["Ub"], traces[1])[::-1]], axis=2)
    attention = np.exp(states @ net["v"])
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    return _sigmoid(pooled @ net["w"] + net["c"]), states, attention, pooled


def _run_back(trace: list, recurrent: np.ndarray, grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and the recurrent weights of one direction."""
    carried, d_recurrent, d_gates = 0, np.zeros_like(recurrent), [None] * len(trace)
    for t in reversed(range(len(trace))):
        state, reset, keep, new, candidate = trace[t]
        d = grads[t] + carried
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (state - new) * keep * (1 - keep)
        d_reset = d_new * candidate * reset * (1 - reset)
        d_gates[t] = np.concatenate([d_reset, d_keep, d_new], axis=1)
        d_a = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        d_recurrent += state.T @ d_a
        carried = d * keep + d_a @ recurrent.T
    return np.stack(d_gates), d_recurrent


def gradients(net: dict, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy; ``x`` has steps, windows and inputs."""
    traces = ([], [])
    scores, states, attention, pooled = forward(net, x @ net["Wf"] + net["bf"], x @ net["Wb"] + net["bb"], traces)
    d_logit = (scores - labels) / len(labels)
    d_pooled = d_logit[:, None] * net["w"]
    d_attention = np.einsum("tbh,bh->tb", states, d_pooled)
    d_energy = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_pooled + d_energy[:, :, None] * net["v"]
    found = {"w": pooled.T @ d_logit, "c": d_logit.sum(), "v": np.einsum("tb,tbh->h", d_energy, states)}
    for d, inputs, trace, part in (("f", x, traces[0], d_states[:, :, :HIDDEN]), ("b", x[::-1], traces[1], d_states[::-1, :, HIDDEN:])):
        d_gates, found[f"U{d}"] = _run_back(trace, net[f"U{d}"], part)
        found[f"W{d}"] = np.einsum("tbi,tbg->ig", inputs, d_gates)
        found[f"b{d}"] = d_gates.sum(axis=(0, 1))
    return found


def new_network(rng: np.random.Generator, inputs: int = 3) -> dict[str, np.ndarray]:
    shapes = {"v": 2 * HIDDEN, "w": 2 * HIDDEN, **{f"{k}{d}": s for d in "fb" for k, s in (("W", (inputs, 3 * HIDDEN)), ("U", (HIDDEN, 3 * HIDDEN)))}}
    net = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    return net | {"c": np.float32(0), "bf": np.zeros(3 * HIDDEN, np.float32), "bb": np.zeros(3 * HIDDEN, np.float32)}


def train(x: np.ndarray, labels: np.ndarray, updates: int = UPDATES, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit the network to labelled windows with Adam."""
    rng = np.random.default_rng(5)
    net = new_network(rng, x.shape[2])
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    while step < updates:
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen = order[at: at + BATCH]
            step += 1
            for name, g in gradients(net, x[:, chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                net[name] = (net[name] - rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def _log_odds(slots: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Smoothed log-odds that a text with an entry is toxic, against the share of toxic texts."""
    counts = np.zeros((2, 1 << TABLE_BITS))
    for found, label in zip(slots, labels):
        counts[int(label), np.unique(found)] += 1
    texts = np.array([[(~labels).sum()], [labels.sum()]])
    prior = PRIOR_TEXTS * texts / texts.sum()  # as many texts in which both kinds have the entry equally often
    rates = (counts + prior) / (texts + prior)
    return np.where(counts.sum(axis=0) > 1, np.log(rates[1] / rates[0]), 0).astype(np.float32)


def fit_texts(texts: list[bytes], toxic: list[bool]) -> ToxicityModel:
    """Learn from labelled texts; the order of the texts does not matter.

    Two thirds of the texts give the log-odds.  The network learns from the
    others, for which the log-odds are as new as for any later text: of each
    text it sees the window with the highest input, of clean ones also the first.
    """
    order = sorted(range(len(texts)), key=lambda i: xxhash.xxh64_intdigest(texts[i]))
    words = [split_words(texts[i]) for i in order]
    labels = np.array([toxic[i] for i in order], bool)
    counted = np.arange(len(order)) % 3 > 0
    empty = np.zeros(1 << TABLE_BITS, np.float32)
    counting = [w for w, c in zip(words, counted) if c]
    model = ToxicityModel(empty, empty, {})
    if labels.any() and counting:
        model.words = _log_odds([_word_slots(w) for w in counting], labels[counted])
        model.runs = _log_odds([_run_slots(w)[0] if w else np.empty(0, np.uint32) for w in counting], labels[counted])
    windows, marks = [np.zeros((1, WINDOW, 3), np.float32)], [0.0]
    for text, label in ((w, y) for w, y, c in zip(words, labels, counted) if not c and w):
        x = np.concatenate([np.zeros((1, 3), np.float32), model.inputs(text)])
        found = x[windows_of(np.arange(1, len(x), dtype=np.int32))]
        strongest = int(np.argmax(found.sum(axis=2).max(axis=1)))
        for at in {strongest} if label else {strongest, 0}:
            windows.append(found[at: at + 1])
            marks.append(float(label))
    model.net = train(np.concatenate(windows).transpose(1, 0, 2), np.array(marks, np.float32))
    return model


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of ``documents`` that ``labels`` marks by ``doc_id`` as ``toxic`` (0 or 1).

    About ``sample`` labels of each kind are taken by a hash of the id, so that
    the join and the driver's share are bounded; null labels and texts over
    64 KB are left out.
    """
    marks = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).where("toxic IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, sample / sizes.get(True, 1))).otherwise(min(1.0, sample / sizes.get(False, 1)))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") <= SAMPLED_BYTES)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    return fit_texts([bytes(text) for text, _ in rows], [toxic for _, toxic in rows])


def toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row ``doc_id, score``, from 0 to 1: the highest score of any window of the whole text.

    A null text and one without words are scored as an empty window.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, held, size = [np.empty(0)], [], 0
            for text in texts:
                held.append(split_words(text.as_py()))
                size += len(held[-1])
                if size >= HELD_WORDS:
                    scores.append(shared.value.score(held))
                    held, size = [], 0
            if held:
                scores.append(shared.value.score(held))
            yield pa.array(np.concatenate(scores), pa.float64())

    return documents.select("doc_id", score(F.col("text").cast("binary")).alias("score"))
