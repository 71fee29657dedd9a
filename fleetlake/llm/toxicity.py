"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's presence is weighed first by how much more often it occurs in toxic than
in other labelled texts, then by a logistic regression over these scaled features.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from fleetlake.llm.linear import SLOTS, Presence, descend, fit_on_sample, ngram_slots, sigmoid, weight_of
from fleetlake.llm.tables import text_bytes

FEATURES = 1024
MAX_LABELLED = 6000
PENALTY = 1.0


def fit_ratio_scaled(rows: pd.DataFrame) -> dict:
    """Slots, their weights and the intercept, from ``bytes`` and a 0/1 ``label``."""
    labels = rows["label"].to_numpy() > 0
    seen = Presence(rows["bytes"].array, lambda t: ngram_slots(t.lower()), np.array([labels]), FEATURES)
    size = np.array([np.sum(~labels), np.sum(labels)])
    clean, toxic = (seen.counts[:, seen.slots] + 1) / (size[:, None] + 2)
    ratio = np.log(toxic / clean)

    def gradient(at: np.ndarray) -> np.ndarray:
        off = sigmoid(seen.times(at[:-1] * ratio) + at[-1]) - labels
        return np.append(seen.back(off) * ratio + PENALTY / seen.n * at[:-1], off.mean())

    found = descend(gradient, np.zeros(FEATURES + 1))
    return {"slots": seen.slots, "weights": found[:-1] * ratio, "intercept": found[-1]}


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> dict:
    """Fit on at most ``max_rows`` of ``labels`` (``doc_id``, ``label``).

    Without any labelled text the model scores every text 0.5.
    """
    found = fit_on_sample(docs, labels, fit_ratio_scaled,
                          "slots array<int>, weights array<double>, intercept double", max_rows)
    return found or {"slots": [], "weights": [], "intercept": 0.0}


def toxicity_score(model: dict, text: Column | str = "text") -> Column:
    """The probability that a text is toxic; a NULL text is scored as an empty one."""
    weights = np.zeros(SLOTS)
    weights[np.array(model["slots"], int)] = model["weights"]
    intercept = model["intercept"]

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(np.array(
            [weight_of(ngram_slots(t.lower()), weights) + intercept for t in texts], float)))

    return score(text_bytes(text))
