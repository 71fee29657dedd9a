"""Dimension enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(df: DataFrame, dim: DataFrame, key: str = "truck_id",
           attrs: Sequence[str] | None = None) -> DataFrame:
    """Left join to the dimension on exact key equality; unknown keys keep NULLs.

    No broadcast hint: the dimension grows with the fleet, so Spark decides from
    its measured size (adaptive execution turns the join into a broadcast only
    below ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed partitions
    of a hot truck otherwise). The dimension key is unique, so rows never
    multiply.
    """
    cols = [c for c in (attrs if attrs is not None else dim.columns) if c != key]
    return df.join(dim.select(key, *cols), key, "left")
