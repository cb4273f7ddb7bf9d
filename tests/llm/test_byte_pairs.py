"""Byte-pair ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct
import sys

import pytest
from tokenizers import Tokenizer

from marketlens.llm.byte_pairs import BytePairCodec, round_trip

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR has no vocabulary")

ODD = ["", " ", "  a  b ", "it's IT'S we'll\n\n\tx  y　", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext|",
       "日本語テキスト 👩‍👩‍👧 é", "x" * 3000, "1234 5,678.90", "\x00\x1c\x1d\x85 z", "ab " * 5000]


def library(text):
    tokenizer = Tokenizer.from_file(FILE)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_every_character_splits_like_the_library():
    tokenizer = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    texts = [f"a{chr(c)} {chr(c)}{chr(c)}1 {chr(c)}" for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and not 0x20000 <= c < 0xE0000]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if codec.encode(t) != struct.pack(f"<{len(e.ids)}I", *e.ids)]
    assert not wrong, (len(wrong), [hex(ord(t[1])) for t in wrong[:20]])


def test_long_pieces_are_not_remembered():
    with open(FILE, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    text = "short " + "z" * 5000
    assert codec.encode(text) == codec.encode(text) == struct.pack(f"<{len(library(text)[0])}I", *library(text)[0])
    assert max(map(len, codec)) < 100


def test_texts_round_trip(spark):
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choice("abc THE the.,'s 12é\n") for _ in range(300)) for _ in range(50))]
    rows = spark.createDataFrame([(i, t, "i", 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string, n_tokens int")
    got = {r.doc_id: r for r in round_trip(rows, FILE).collect()}
    for i, text in enumerate([*texts, ""]):
        ids, decoded = library(text)
        assert struct.unpack(f"<{got[i].n_tokens}I", bytes(got[i].ids)) == tuple(ids), text[:50]
        assert got[i].decoded == decoded == text
    assert round_trip(rows.limit(0), FILE).count() == 0
