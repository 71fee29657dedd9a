"""Duplicate detection and deterministic survivor choice.

Delivered records repeat: exact copies inside one file, redeliveries in a later
file, and rarely the same id with a different payload. All operators here are
declared as window functions or aggregates over a hash partitioning by the key,
so a cluster spreads the work by event id; NULL ids never share one partition
with the whole table (they are handled per batch, or by partial aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.quality import coordinates_valid


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# Survivor order inside one batch: earliest time, then smallest truck, position
# and speed, NULLs last; delivery order breaks any remaining tie.
SURVIVOR_ORDER = ["event_ts", "truck_id", "lat", "lon", "speed_kmh", "landed_at", "source_file"]


def duplicate_keys(df: DataFrame, key: str = "event_id", batch: str = "batch_no") -> DataFrame:
    """Non-NULL keys occurring more than once in a batch, with their copy count."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(batch, key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def duplicate_rows(df: DataFrame, key: str = "event_id", batch: str = "batch_no") -> DataFrame:
    """Every copy of a row whose non-NULL key repeats within its batch."""
    w = Window.partitionBy(batch, key)
    return (df.filter(F.col(key).isNotNull())
            .withColumn("_copies", F.count(F.lit(1)).over(w))
            .filter(F.col("_copies") > 1).drop("_copies"))


def valid_only(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    return df.filter(coordinates_valid(lat, lon))


def dedup_by_key(df: DataFrame, key: str, order: Sequence[Column],
                 count_col: str | None = None) -> DataFrame:
    """One survivor per ``key`` value (NULL one group): the first row of ``order``.

    ``row_number() = 1`` over a window keeps the choice deterministic, unlike
    ``dropDuplicates``. With ``count_col`` the group's row count is kept.
    """
    w = Window.partitionBy(key).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(key)))
    return out.filter(F.col("_rn") == 1).drop("_rn")


def order_sql(cols: Sequence[str], nulls: str = "LAST") -> str:
    return ", ".join(f"{c} ASC NULLS {nulls}" for c in cols)


def mark_batch_survivors(rows: DataFrame, history_ids: DataFrame | None = None,
                         key: str = "event_id", batch: str = "batch_no",
                         valid: str | None = None) -> DataFrame:
    """Label rows for the per-batch refinement in one scan and one shuffle.

    Adds:
      _copies      rows with this key in the same batch (1 for a NULL key)
      _batch_kept  the row survives its batch's deduplication
      _inserted    the row is its batch's survivor in the key's earliest batch,
                   and the key is absent from ``history_ids``
    NULL keys collapse to one survivor per batch and are always inserted. With
    ``valid`` (a boolean column), rows where it is false are carried along in
    groups of their own and are never kept, so one pass serves every count.

    Rows are hash-partitioned once on ``(key, batch if key is NULL else -1)``:
    a real key keeps all its batches together, while NULL keys are spread one
    group per batch instead of forming a single huge partition. The history
    join and all three windows use that same partitioning.
    """
    cols = rows.columns
    order = order_sql(SURVIVOR_ORDER)
    ok = valid or "true"
    group_key = (f"named_struct('k', {key}, 'b', CASE WHEN {key} IS NULL OR NOT {ok} THEN {batch} "
                 f"ELSE -1L END, 'v', {ok})")
    # The key travels inside the group only.
    rows = rows.selectExpr(*[c for c in cols if c not in (key, valid)], f"{group_key} AS _grp").repartition("_grp")
    restored = [f"_grp.k AS {c}" if c == key else f"_grp.v AS {c}" if c == valid else c for c in cols]
    if history_ids is not None:
        seen = (history_ids.where(f"{key} IS NOT NULL")
                .selectExpr(f"named_struct('k', {key}, 'b', -1L, 'v', true) AS _grp")
                .distinct().selectExpr("_grp", "true AS _seen"))
        rows = rows.join(seen, "_grp", "left")
    else:
        rows = rows.selectExpr("*", "CAST(NULL AS BOOLEAN) AS _seen")
    per_batch = f"PARTITION BY _grp, {batch}"
    return rows.selectExpr(
        *restored, f"_grp.v AND row_number() OVER ({per_batch} ORDER BY {order}) = 1 AS _batch_kept",
        f"CASE WHEN _grp.k IS NULL OR NOT _grp.v THEN 1L ELSE count(1) OVER ({per_batch}) END AS _copies",
        f"min({batch}) OVER (PARTITION BY _grp) AS _first_batch", "_seen",
    ).selectExpr(*cols, "_copies", "_batch_kept",
                 f"_batch_kept AND {batch} = _first_batch AND _seen IS NULL AS _inserted")
