"""Near-duplicate texts by SimHash fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.storage import stored

SEED = 42
REFERENCES = 16
# Two fingerprints that differ in 2 bits agree on at least 2 of 4 blocks of 16 bits.
BLOCK_BITS = 16
MAX_DISTANCE = 2
# Above so many fingerprints with the same two blocks, pairs are not formed.
PAIRED_BLOCK = 64
_CHUNK = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at: at + _CHUNK], ends[at: at + _CHUNK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    shingle's hash is its XXH64.  A bit is set if more than half of the
    shingles, repeats included, have it.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash(text.cast("binary"))


def _reference_distances(value: Column) -> Column:
    """Hamming distances to reference fingerprints that are spread by hashing 0, 1, 2, ..."""
    return F.array(*[F.bit_count(value.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte") for i in range(REFERENCES)])


def _block_pairs(value: Column) -> Column:
    """The fingerprint's bits in each choice of two blocks, with the choice's number."""
    blocks = [F.shiftrightunsigned(value, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(4)]
    keys = [F.shiftleft(F.lit(n).cast("long"), 32) + F.shiftleft(a, BLOCK_BITS) + b
            for n, (a, b) in enumerate(combinations(blocks, 2))]
    return F.array(*keys)


def links(fingerprints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that differ in at most 2 bits.

    ``fingerprints`` has one row per value: ``node, fingerprint``.  The result
    (``a, b``) connects the same nodes as all such pairs would.  Fingerprints
    that share two blocks are compared: first their tables of distances to the
    reference fingerprints, where any coordinate that differs by more than 2
    rules a pair out, then the bits themselves.

    A large group of near copies shares blocks as a whole.  Its fingerprints
    meet at the values one bit away from them instead: two fingerprints have
    such a value in common exactly if they differ in at most 2 bits, so 65 rows
    for each take the place of the group's pairs.
    """
    keyed = fingerprints.select("node", "fingerprint", F.explode(_block_pairs(F.col("fingerprint"))).alias("block"))
    shared = stored(keyed.groupBy("block").count().where("count > 1"), "blocks")
    members = stored(keyed.join(shared, "block"), "members")

    few = members.where(F.col("count") <= PAIRED_BLOCK).withColumn("distances", _reference_distances(F.col("fingerprint")))
    a, b = few.alias("a"), few.alias("b")
    apart = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    pairs = (
        a.join(b, F.expr("a.block = b.block AND a.node < b.node"))
        .where(apart <= MAX_DISTANCE)
        .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_DISTANCE)
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )

    many = members.where(F.col("count") > PAIRED_BLOCK).select("node", "fingerprint").distinct()
    around = F.array("fingerprint", *[F.col("fingerprint").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    meeting = (
        many.select("node", F.explode(around).alias("value"))
        .groupBy("value").agg(F.collect_list("node").alias("nodes"))  # at most 65 are one bit away
        .where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
        .where("a < b")
    )
    return pairs.unionByName(meeting).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most 2 bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id, text_hash, fingerprint`` (signed longs),
    ``component_id``, the smallest doc_id that can be reached, and ``is_first``
    for the document that has this id.  Texts without words, null ones too,
    have fingerprint 0 and are linked like any other.  Rows without a doc_id
    come after those with one; a component of such rows only has no id.  Of
    different texts with the same id, the one with the lowest hash is first.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"links are built for a distance of {MAX_DISTANCE} bits")
    marked = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    place = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_hash")
    # A fingerprint is its own node; rows that repeat it take no part in the search.
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct")
    found = connected_components(links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint")))
    labelled = stored(
        distinct.join(found, distinct["fingerprint"] == found["node"], "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "labelled")
    first = stored(labelled.groupBy("component").agg(F.min("first").alias("first")), "first")
    groups = stored(labelled.drop("first").join(first, "component").select("fingerprint", "first"), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"), (place == F.col("first")).alias("is_first"))


def keep_first(documents: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns.

    Of rows that repeat both its id and its text, one stays.
    """
    first = near_duplicates(documents, shingle, max_distance).where("is_first").select("doc_id", "text_hash")
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    kept = rows.join(first.hint("merge"), same, "left_semi")
    return kept.groupBy("row.doc_id", F.xxhash64("row.text")).agg(F.any_value("row").alias("row")).select("row.*")


def hexadecimal(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
