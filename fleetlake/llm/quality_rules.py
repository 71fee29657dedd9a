"""A ledger of quality rules: measure a text once, decide as often as needed.

Every rule is evaluated once per document and its failure stored as one bit beside
the measurements. A policy is a versioned set of rules that reject; applying another
version, or asking what a policy would do without one of its rules, reads only the
stored bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from fleetlake.llm.tables import text_bytes

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER + UPPER.lower()
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_letters", "n_upper", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    name: str
    fails: str  # SQL condition over the measurements


# The order fixes each rule's bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("mostly_capitals", "2 * n_upper > n_letters"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

# Rules that reject a document, by policy version.
POLICIES = {
    "basic-1": ("too_few_words", "repeated_passages"),
    "prose-1": ("too_few_words", "repeated_passages", "many_symbols", "mostly_capitals", "repeated_lines",
                "odd_word_length"),
}


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(runs, again))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    return (len(words), size - _count(text, CONTINUATION), _count(text, LETTERS), _count(text, UPPER),
            _count(text, SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated_words(words))


@pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measurements(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, every measurement and ``failures``: bit i is set when rule i fails.

    One row per input row; a NULL text is measured as an empty one. Other columns are
    ignored, whatever their names.
    """
    measured = docs.select("doc_id", _measurements(text_bytes()).alias("m")).select("doc_id", "m.*")
    bits = " | ".join(f"IF({r.fails}, {1 << i}L, 0L)" for i, r in enumerate(RULES))
    return measured.withColumn("failures", F.expr(bits))


def policy_mask(policy: str) -> int:
    """The bits of the rules that reject under a policy version."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def fails(policy: str, failures: Column | str = "failures") -> Column:
    """True where the ledger's bits reject a document under ``policy``."""
    bits = F.col(failures) if isinstance(failures, str) else failures
    return bits.bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those no other rule rejects.

    The ledger is reduced to one count per combination of bits before anything is
    compared, so the cost beyond one pass doesn't depend on the number of documents.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = ", ".join(f"struct('{r.name}' AS rule, {1 << i}L AS bit)" for i, r in enumerate(RULES)
                      if mask >> i & 1)
    return (combinations.selectExpr("bits", "count", f"inline(array({rules}))").groupBy("rule")
            .agg(F.expr("coalesce(sum(count) FILTER (WHERE bits & bit != 0), 0)").alias("failed"),
                 F.expr("coalesce(sum(count) FILTER (WHERE bits = bit), 0)").alias("failed_alone")))
