"""Draw documents whose word runs look like a target's: importance resampling over hashed features."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Bytes of a feature that one look-up table covers; longer features fold in blocks of this size.
REACH = 64
#: Feature bytes that are looked up at once; bounds a task's memory.
HELD_BYTES = 1 << 20
_POLYNOMIAL = 0xEDB88320
_ONES = 0xFFFFFFFF
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def _contributions() -> np.ndarray:
    """What a byte adds to a CRC-32, by its distance from the end of the feature."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(_POLYNOMIAL), table >> 1)
    rows = [table]
    while len(rows) < REACH:
        rows.append(rows[-1] >> 8 ^ table[rows[-1] & 255])
    return np.concatenate(rows)


CONTRIBUTIONS = _contributions()
#: The CRC-32 of as many zero bytes: the share that depends on the length alone.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
# Moves a register by one block: its four bytes stand at the block's far end.
_MOVE = [CONTRIBUTIONS[256 * d: 256 * (d + 1)].tolist() for d in range(REACH - 1, REACH - 5, -1)]


def _long_checksum(span: np.ndarray) -> int:
    """CRC-32 of a feature over REACH bytes: its first block is filled up to a whole number of the others."""
    first = len(span) % REACH or REACH
    register = int(checksums(span, np.array([0]), np.array([first]))[0]) ^ _ONES
    rest = span[first:].reshape(-1, REACH)
    by_distance = np.arange(REACH - 1, -1, -1) * 256
    for at in range(0, len(rest), HELD_BYTES // REACH):
        blocks = np.bitwise_xor.reduce(CONTRIBUTIONS[by_distance + rest[at: at + HELD_BYTES // REACH]], axis=1)
        for block in blocks.tolist():
            moved = _MOVE[0][register & 255] ^ _MOVE[1][register >> 8 & 255] ^ _MOVE[2][register >> 16 & 255] ^ _MOVE[3][register >> 24]
            register = moved ^ block
    return register ^ _ONES


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start:end]`` of at least one byte; spans may overlap."""
    sizes = ends - starts
    found = np.zeros(len(starts), np.uint32)
    for i in np.flatnonzero(sizes > REACH):
        found[i] = _long_checksum(data[starts[i]: ends[i]])
    short = np.flatnonzero(sizes <= REACH)
    step = HELD_BYTES // REACH
    for part in (short[at: at + step] for at in range(0, len(short), step)):
        n = sizes[part]
        after = np.cumsum(n)
        begins, at = after - n, np.arange(after[-1])
        codes = data[at + np.repeat(starts[part] - begins, n)]
        distance = np.repeat(after, n) - 1 - at
        found[part] = np.bitwise_xor.reduceat(CONTRIBUTIONS[distance * 256 + codes], begins) ^ LENGTHS[n]
    return found


def feature_buckets(text: bytes | None, runs: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``runs`` words, of a UTF-8 text.

    Words are runs of ASCII letters, digits and any other non-ASCII characters,
    with A-Z lower-cased.
    """
    words = b" ".join(text.translate(_LETTERS).split()) if text else b""
    if not words:
        return 0, np.empty(0, np.int64)
    data = np.frombuffer(words, np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)]))
    found = [checksums(data, starts[: len(starts) - n], ends[n:]) for n in range(min(runs, len(starts)))]
    return len(starts), np.concatenate(found).astype(np.int64) % buckets


def bucket_counts(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), runs, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "features"])

    sums = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, features long")
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        sums[bucket] = features
    return sums


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, thousandths of the log of how much likelier a feature is in the target."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int, runs: int = 1, buckets: int = 10000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per row ``doc_id, n_words, n_features, weight, score, rank``; the drawn rows have a rank, from 1.

    ``weight`` sums the gains of a text's features, counted over all of
    ``documents`` and all of ``target`` (each with a ``text`` column).  ``score``
    adds noise, so that taking the ``percent`` highest scores draws without
    replacement in proportion to the weights.  Texts with fewer than
    ``least_words`` words are scored but never drawn; ties go to the smaller id.
    A null text has no words and weight 0.  Repeated rows are drawn one by one.

    Only the counts per bucket reach the driver.  Ranks come from a range
    partitioning that is written once, so no task sorts more than its range.
    """
    value = documents.sparkSession.sparkContext.broadcast(gains(bucket_counts(documents, runs, buckets), bucket_counts(target, runs, buckets)))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            words, found = feature_buckets(text.as_py(), runs, buckets)
            rows[i] = words, len(found), value.value[found].sum()
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["n_words", "n_features", "weight"])

    weighed = documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "resampling-scores")
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col("doc_id")]
    # The id counts rows within a partition in its lower 33 bits and partitions above them.
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "resampling-order")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count_if(F.col("n_words") >= least_words).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(Window.partitionBy()).alias("_all"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = (F.col("n_words") >= least_words) & (rank <= F.floor(F.col("_all") * percent / 100))
    return placed.withColumn("_part", part).join(offsets, "_part").select("doc_id", "n_words", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))
