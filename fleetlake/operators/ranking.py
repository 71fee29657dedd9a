"""Exact rank of values within large groups without sorting a group in one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each whole group in one
task. Here the rank is computed as 1 + the number of rows with a strictly greater
value: ties are first collapsed to one row per distinct value (combined
map-side), values are cut into fixed-width ranges, the count of rows above each
range comes from a small per-range histogram, and only the distinct values of
one range are sorted together. NULL values rank last, all tied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, groups: Sequence[str], value: str, out: str = "rank",
              width: float = 1.0) -> DataFrame:
    """``df`` plus ``out``: 1 + rows of the same group with a greater ``value``."""
    g = list(groups)
    part = ", ".join(g)
    vals = (df.groupBy(*g, value).agg(F.expr("count(1)").alias("_n"))
            .selectExpr("*", f"CAST(floor({value} / {width}) AS BIGINT) AS _slot"))
    slots = vals.groupBy(*g, "_slot").agg(F.expr("sum(_n)").alias("_slot_n")).selectExpr(
        *[f"{c} AS _s_{c}" for c in g], "_slot AS _s_slot",
        f"coalesce(sum(_slot_n) OVER (PARTITION BY {part} ORDER BY _slot DESC NULLS LAST "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS _above")
    on = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in g] + [F.col("_slot").eqNullSafe(F.col("_s_slot"))]
    ranked = vals.join(slots, on, "left").selectExpr(
        *[f"{c} AS _r_{c}" for c in g], f"{value} AS _r_value",
        f"_above + coalesce(sum(_n) OVER (PARTITION BY {part}, _slot ORDER BY {value} DESC NULLS LAST "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) + 1 AS _r_rank")
    on = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in g] + [F.col(value).eqNullSafe(F.col("_r_value"))]
    return df.join(ranked, on, "left").selectExpr(*df.columns, f"CAST(_r_rank AS INT) AS {out}")
