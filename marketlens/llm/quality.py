"""Quality rules as a ledger: measure each text once, keep one failure bit per rule, apply policies later."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tokens import words_of

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: One bit per rule, in this order; the condition says when a text fails. Add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 14 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}
BASE_RULES = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that reject a text."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return bits_of(self.rules)


def bits_of(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


POLICIES = {
    "length-and-repetition-1": Policy("length-and-repetition-1", BASE_RULES),
    "web-text-1": Policy("web-text-1", tuple(RULES)),
}
CURRENT = POLICIES["web-text-1"]


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    windows = ids[:n]
    for i in range(1, width):
        windows = windows * len(seen) + ids[i: i + n]
        if i + 1 < width and len(seen) > 1_000_000:  # keeps the next product below 2**63
            windows = np.unique(windows, return_inverse=True)[1]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        for i in range(width):
            covered[at + i] = True
    return int(covered.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one UTF-8 text."""
    words = words_of(text)
    if not words:
        return (0, 0, len(text or b"") - len((text or b"").translate(None, SYMBOLS)), 0, 0, 0)
    inside = np.frombuffer(b"".join(words), np.uint8)
    chars = len(inside) - int(np.count_nonzero((inside & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    # Counted once where it stands, not again in filters that the optimizer moves.
    return _measure.asNondeterministic()(text.cast("binary"))


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, every measure and ``failures``, a bit per failed rule.

    Other columns are ignored; repeated rows and null ids stay as they are.  A
    text without words fails only ``few_words``.
    """
    measured = documents.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    return measured.withColumn("failures", failure_bits())


def failure_bits() -> Column:
    """A bit per rule that the measures of a row fail."""
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0])


def fails(failures: Column, mask: int) -> Column:
    return failures.bitwiseAND(F.lit(mask)) != 0


def kept_documents(documents: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """The rows that a policy does not reject, with their own columns only."""
    measured = documents.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m")).select("row", "m.*")
    return measured.where(~fails(failure_bits(), policy.mask)).select("row.*")


def ablation(entries: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    active = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = []
    for rule in policy.rules:
        bit = bits_of((rule,))
        counts.append(F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(fails(F.col("failures"), bit)).alias("failed"),
            F.count_if(active == bit).alias("only_this_rule"),
        ))
    return entries.agg(F.array(*counts).alias("r")).select(F.inline("r"))
