"""Quality grades by ordinal cumulative-link regression on hashed text.

One set of weights places a text on a line that ordered thresholds cut into grades. The
model gives the expected grade and the probability of reaching at least each grade, and
documents are selected by such a tail probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetlake.llm.linear import SLOTS, Presence, descend, fit_on_sample, ngram_slots, sigmoid, weight_of
from fleetlake.llm.tables import text_bytes

FEATURES = 4096
MAX_RATED = 6000
PENALTY = 1e-3
LEAST_PROBABILITY = 0.2  # of an acceptable grade; rejects only what is clearly below


def text_slots(text: bytes) -> np.ndarray:
    """Slots of the text's n-grams, of its share of repeated and distinct words, and of its length."""
    words = text.split()
    n = max(len(words), 1)
    again, distinct = sum(map(bytes.__eq__, words[1:], words)), len(set(words))
    shape = [1000 + 20 * again // n, 2000 + 20 * distinct // n, 3000 + min(n.bit_length(), 30)]
    return np.concatenate([ngram_slots(text), np.array(shape, np.uint32)])


def fit_cumulative_link(rows: pd.DataFrame, grades: int) -> dict:
    """Slots, shared weights and ``grades - 1`` ascending thresholds."""
    rated = np.clip(rows["label"].to_numpy(), 0, grades - 1)
    reached = np.array([rated >= k for k in range(1, grades)])
    seen = Presence(rows["bytes"].array, text_slots, reached, FEATURES)

    def thresholds(at: np.ndarray) -> np.ndarray:  # the first, then steps that can't be negative
        return np.cumsum(np.append(at[FEATURES], np.exp(at[FEATURES + 1:])))

    def gradient(at: np.ndarray) -> np.ndarray:
        place, cuts = seen.times(at[:FEATURES]), np.concatenate(([-1e3], thresholds(at), [1e3]))
        above, below = sigmoid(cuts[rated + 1] - place), sigmoid(cuts[rated] - place)
        likely = np.maximum(above - below, 1e-9)
        by_upper, by_lower = above * (1 - above) / likely, below * (1 - below) / likely
        cut = np.array([by_lower[rated == k].sum() - by_upper[rated == k - 1].sum()
                        for k in range(1, grades)]) / seen.n
        steps = np.cumsum(cut[::-1])[::-1]
        steps[1:] *= np.exp(at[FEATURES + 1:])
        return np.concatenate((seen.back(by_upper - by_lower) + PENALTY * at[:FEATURES], steps))

    found = descend(gradient, np.append(np.zeros(FEATURES), [-1.0] + [0.0] * (grades - 2)))
    return {"slots": seen.slots, "weights": found[:FEATURES], "thresholds": thresholds(found)}


def quality_model(docs: DataFrame, ratings: DataFrame, grades: int, max_rows: int = MAX_RATED) -> dict:
    """Fit on at most ``max_rows`` of ``ratings`` (``doc_id`` and ``label``, a grade from 0).

    Without any rated text every document is taken to reach the highest grade.
    """
    found = fit_on_sample(docs, ratings, lambda rows: fit_cumulative_link(rows, grades),
                          "slots array<int>, weights array<double>, thresholds array<double>", max_rows)
    return found or {"slots": [], "weights": [], "thresholds": [-1e3] * (grades - 1)}


def grade_tails(model: dict, text: Column | str = "text") -> Column:
    """An array with the probability of at least grade 1, 2, ...; a NULL text counts as empty.

    Their sum is the expected grade.
    """
    weights = np.zeros(SLOTS)
    weights[np.array(model["slots"], int)] = model["weights"]
    thresholds = np.array(model["thresholds"])

    @pandas_udf("array<double>")
    def tails(texts: pd.Series) -> pd.Series:
        return pd.Series([sigmoid(weight_of(text_slots(t), weights) - thresholds) for t in texts], dtype=object)

    return tails(text_bytes(text))


def keep_acceptable(docs: DataFrame, model: dict, grade: int = 1,
                    least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``docs``, all columns, without those unlikely to reach ``grade``."""
    return docs.where(F.element_at(grade_tails(model, docs["text"]), grade) >= least_probability)
