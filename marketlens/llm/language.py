"""Language of a text by its nearest centroid of normalised TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
#: Labelled texts per language from which centroids are made; the frequencies use all of them.
SAMPLE = 600
CENTROIDS = 4
ROUNDS = 12
#: Texts below this quantile of the learned texts' cosine are too far from every centroid.
REJECTED_SHARE = 0.005
UNKNOWN = "und"
_CHUNK = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the runs of 1 to 3 lower-cased letters, by hash; other signs count as one space."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), _CHUNK):
        # The next chunk's first two characters close this one's last runs.
        codes = np.frombuffer(f" {text[at: at + _CHUNK + 2].lower()} ".encode("utf-32-le", "replace"), np.uint32)
        letters = ((codes >= 97) & (codes <= 122)) | (codes >= 0xC0)
        codes = np.where(letters, codes, np.uint32(32))[letters | np.roll(letters, 1)]
        hashes, found = np.zeros(len(codes), np.uint32), []
        for n in range(min(3, len(codes))):
            hashes = hashes[: len(codes) - n] * np.uint32(31) + codes[n:] * _FACTORS[n]
            found.append(hashes)
        if found:
            counts += np.bincount((np.concatenate(found) * _FACTORS[0] >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of every language with the weights and the least cosine they were fitted with."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is near enough."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ _vector(text, self.weights)
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[self.owner[best]], score, score >= self.least


def _vector(text: str, weights: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(ngram_counts(text)).astype(np.float32) * weights)


def _clusters(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            total += ngram_counts(text.as_py()) > 0
            texts += 1
    if texts:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate([[texts], total]))], ["feature", "texts"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.sqrt(ngram_counts(t.as_py())).astype(np.float32).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Document frequencies cover every labelled text.  Centroids come from about
    ``sample`` different texts per language, chosen by a hash of the text;
    copies of a text count once there, however many there are.
    """
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    sizes = dict(rows.groupBy("lang").agg(F.approx_count_distinct("text")).collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), np.zeros(0, int), 0.0)
    seen = dict(rows.select("text").mapInArrow(_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect())
    frequency = np.array([seen[i] for i in range(FEATURES)])
    weights = np.log((1 + seen[-1]) / (1 + frequency)).astype(np.float32) + np.float32(1)

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    by_language = {lang: [] for lang in languages}
    for lang, counts in chosen.mapInArrow(_counts, "lang string, counts binary").collect():
        by_language[lang].append(np.frombuffer(counts, np.float32))
    rng = np.random.default_rng(7)
    centroids, owner, nearest = [], [], []
    for i, lang in enumerate(languages):
        if by_language[lang]:
            vectors = _unit(np.stack(sorted(by_language[lang], key=bytes)) * weights)
            centroids.append(_clusters(vectors, CENTROIDS, rng))
            owner += [i] * len(centroids[-1])
            nearest.append((vectors @ centroids[-1].T).max(axis=1))
    least = float(np.quantile(np.concatenate(nearest), REJECTED_SHARE))
    return LanguageModel(languages, weights, np.concatenate(centroids), np.array(owner), least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is a learned language, or ``und`` for texts that are null or
    have no letter.  ``score`` is the cosine to the nearest centroid;
    ``accepted`` is false where that is too low to trust.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        columns = zip(*(shared.value.predict(t.as_py()) for t in texts)) if len(texts) else ([], [], [])
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang_pred", "score", "accepted"])

    return documents.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")
