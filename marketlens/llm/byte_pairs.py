"""Byte-pair encoding and decoding with a published vocabulary file."""

from __future__ import annotations

import heapq
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_PIECES = 300_000
#: Longer pieces are encoded each time, so that the memory for known pieces is bounded.
CACHED_CHARS = 64
#: Characters of text whose tokens are held at once.
HELD_CHARS = 4 << 20
#: Contractions, then words, numbers and other signs with a leading space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class BytePairCodec(dict):
    """Encoder and decoder; as a dict, it holds the packed ids of pieces met before."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items() if token not in specials}
        self.bytes_of |= {i: token.encode() for token, i in specials.items()}
        self.first = [0] * 256
        for char, byte in symbols.items():
            self.first[byte] = vocabulary[char]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.specials = {token: struct.pack("<I", i) for token, i in specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.pieces = regex.compile(PIECES).findall

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one piece.

        The symbols form a doubly linked list; a queue holds the possible merges
        by rank, then position.  An entry whose symbols have changed since it
        was made is skipped.
        """
        ids = [self.first[b] for b in data]
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        merges = self.merges
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*found, i, merged, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*found, h, ids[h], merged))
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens in the text keep their own id."""
        if self.special is None or not self.special.search(text):
            return b"".join(map(self.__getitem__, self.pieces(text)))
        return b"".join(self.specials.get(part) or b"".join(map(self.__getitem__, self.pieces(part))) for part in self.special.split(text))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's bytes for each id, joined; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns per row ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``.  A null text counts as empty.  ``tokenizer`` is
    a vocabulary file, by default the 50k byte-level one in TOKENIZER_DIR; the
    driver reads it and sends it to the executors.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(definition.value)
        names = ["doc_id", "n_tokens", "ids", "decoded"]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*batch.columns):
                text = text.as_py() or ""
                ids = codec.encode(text)
                rows.append((doc_id.as_py(), len(ids) // 4, ids, codec.decode(ids)))
                held += len(text)
                if held >= HELD_CHARS:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)
