"""Hashed text features and the fitting of small linear models on labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import text_bytes

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
SHORTEST, LONGEST = 3, 5
MAX_SAMPLE_BYTES = 64 << 20  # of the labelled texts that a model is fitted on


def ngram_slots(text: bytes) -> np.ndarray:
    """The slot of every run of three to five bytes, with white space as one blank."""
    codes = np.frombuffer(b" " + b" ".join(text.split()) + b" ", np.uint8).astype(np.uint32)
    mixed, found = codes, [np.zeros(0, np.uint32)]
    for n in range(2, min(LONGEST, len(codes)) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
        if n >= SHORTEST:
            found.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found)


def weight_of(slots: np.ndarray, weights: np.ndarray) -> float:
    """The summed weights of the distinct slots of a text; most slots weigh nothing."""
    return float(weights[np.unique(slots[weights[slots] != 0])].sum())


class Presence:
    """Which of the most telling slots each of a few texts has, as a sparse matrix.

    Each text's slots are computed twice and dropped at once, so that only the telling
    ones of all texts are ever held together.
    """

    def __init__(self, texts: Sequence[bytes], slots_of: Callable[[bytes], np.ndarray], classes: np.ndarray, keep: int):
        counts = np.zeros((len(classes), 2, SLOTS))  # texts with the slot, without and with each class
        for i, text in enumerate(texts):
            slots = np.unique(slots_of(text))
            for k, one_class in enumerate(classes):
                counts[k, int(one_class[i]), slots] += 1
        score = np.zeros(SLOTS)
        for per_label, one_class in zip(counts, classes, strict=True):  # telling if it tells any class from the rest
            size = np.maximum([[np.sum(one_class == 0)], [np.sum(one_class == 1)]], 1)
            share = per_label.sum(0) / len(texts)
            spread = np.sqrt(share * (1 - share) * (1 / size).sum() + 1e-9)
            score = np.maximum(score, np.abs(np.subtract(*(per_label / size))) / spread)
        self.counts = counts[-1]
        self.slots = np.argsort(-score, kind="stable")[:keep]
        place = np.full(SLOTS, -1, np.int32)
        place[self.slots] = np.arange(keep)
        found = [p[p >= 0] for p in (place[np.unique(slots_of(text))] for text in texts)]
        self.columns, self.n = np.concatenate(found), len(texts)
        self.rows = np.repeat(np.arange(self.n, dtype=np.int32), [len(f) for f in found])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n)

    def back(self, per_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, per_text[self.rows], len(self.slots)) / self.n


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 300,
            rate: float = 0.05) -> np.ndarray:
    """Minimise by gradient descent with moment estimates (Adam)."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        g = gradient(at)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        at = at - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_on_sample(docs: DataFrame, labels: DataFrame, fit: Callable[[pd.DataFrame], dict],
                  schema: str, max_rows: int, max_bytes: int = MAX_SAMPLE_BYTES) -> dict | None:
    """Fit a model in one task on at most ``max_rows`` labelled texts of ``max_bytes`` together.

    ``labels`` has ``doc_id`` and ``label``; rows with a NULL in either are left out and
    repeated ids count with their highest label and their smallest text. Texts larger than a
    sixteenth of ``max_bytes`` are not used. The sample is the same on every run. The result
    of ``fit`` comes back as one row, or None without any labelled text.
    """
    known = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id")
             .agg(F.max("label").cast("int").alias("label")))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = (docs.select("doc_id", text_bytes().alias("bytes")).where(f"octet_length(bytes) <= {max_bytes // 16}")
              .join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.min("bytes").alias("bytes")))
    # Cheap to add up in one place: there are at most max_rows of them.
    bounded = (sample.withColumn("upto", F.expr("sum(octet_length(bytes)) OVER (ORDER BY xxhash64(doc_id), doc_id)"))
               .where(f"upto <= {max_bytes}").drop("upto"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([fit(rows.sort_values("doc_id", ignore_index=True))])

    row = bounded.groupBy(F.lit("all").alias("sample")).applyInPandas(run, schema).first()
    return row.asDict() if row else None
