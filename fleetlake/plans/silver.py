"""Refinement of delivered records into quarantine, clean events and metrics.

Semantics are defined per batch (all files landed in one UTC hour, processed in
hour order): invalid positions go to quarantine; each batch keeps one row per
event id; an id kept by an earlier batch is dropped; the rest is enriched from
the truck dimension. :func:`refine` evaluates those rules for any number of
batches at once as one declarative plan, so a backfill over the whole history
and a streaming micro-batch holding several hours use the same code. Given
``history_ids`` (ids already in the clean table from earlier batches) it behaves
as a continuation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.quality import REASON_SQL, VALID_SQL
from fleetlake.functions.time import batch_no_sql, parse_event_ts_sql
from fleetlake.operators.dedup import mark_batch_survivors
from fleetlake.operators.enrich import enrich
from fleetlake.schemas import DIMENSION_ATTRS

RECORD_COLS = ["event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh", "source_file",
               "landed_at", "batch_no"]


class Refined:
    """The three outputs of a refinement, each built only when first used."""

    def __init__(self, records: DataFrame, dim: DataFrame, history_ids: DataFrame | None,
                 clock: str, vehicle_type: bool):
        self._args = (records, dim, history_ids, clock, vehicle_type)

    @cached_property
    def _recs(self) -> DataFrame:
        return with_batch(self._args[0])

    @cached_property
    def _labelled(self) -> DataFrame:
        return labelled_rows(self._recs, self._args[2])

    @cached_property
    def silver(self) -> DataFrame:
        return silver_rows(self._labelled, self._args[1], self._args[4])

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self._recs, self._args[3])

    @cached_property
    def metrics(self) -> DataFrame:
        return batch_metrics(self._labelled, self._args[3])


def with_batch(records: DataFrame) -> DataFrame:
    """Records with ``batch_no`` (landing hour) and ``event_ts`` parsed to UTC."""
    types = dict(records.dtypes)
    ts = parse_event_ts_sql("event_ts") if types["event_ts"] == "string" else "event_ts"
    batch = "batch_no" if "batch_no" in types else batch_no_sql("landed_at")
    return records.selectExpr("event_id", "truck_id", f"{ts} AS event_ts", "lat", "lon", "speed_kmh",
                              "source_file", "landed_at", f"{batch} AS batch_no")


def quarantine_rows(records: DataFrame, clock: str = "current_timestamp()") -> DataFrame:
    """Rows with an invalid position, labelled with the first failing rule."""
    return records.where(f"NOT {VALID_SQL}").selectExpr(
        *RECORD_COLS, f"{REASON_SQL} AS rejection_reason", f"{clock} AS quarantine_ts")


def labelled_valid(records: DataFrame, history_ids: DataFrame | None = None) -> DataFrame:
    """Valid rows with the deduplication labels."""
    return mark_batch_survivors(records.where(VALID_SQL), history_ids)


def labelled_rows(records: DataFrame, history_ids: DataFrame | None = None) -> DataFrame:
    """Every row with ``_valid`` and the deduplication labels (one scan, one shuffle)."""
    return mark_batch_survivors(records.selectExpr("*", f"{VALID_SQL} AS _valid"), history_ids,
                                valid="_valid")


def silver_rows(labelled: DataFrame, dim: DataFrame, vehicle_type: bool = False) -> DataFrame:
    attrs = DIMENSION_ATTRS + (["vehicle_type"] if vehicle_type else [])
    kept = labelled.where("_inserted").select(*RECORD_COLS)
    return enrich(kept, dim, "truck_id", attrs).select(*RECORD_COLS, *attrs)


def batch_metrics(labelled: DataFrame, clock: str = "current_timestamp()") -> DataFrame:
    """One row per non-empty batch with its quality counts, from :func:`labelled_rows`.

    invalid + duplicates_removed + already_seen + inserted = processed.
    """
    counts = labelled.groupBy("batch_no").agg(
        F.expr("count(DISTINCT source_file)").alias("files"),
        F.expr("count(1)").alias("processed_count"),
        F.expr("count_if(NOT _valid)").alias("invalid_coordinate_count"),
        F.expr("count_if(_valid AND event_id IS NOT NULL AND _copies > 1)").alias("duplicate_count"),
        F.expr("count_if(_valid)").alias("_n_valid"),
        F.expr("count_if(_batch_kept)").alias("_kept"),
        F.expr("count_if(_inserted)").alias("silver_inserted_count"))
    return counts.selectExpr(
        "batch_no AS batch_id", "files", "processed_count", "invalid_coordinate_count", "duplicate_count",
        "_n_valid - _kept AS duplicates_removed_count", "_kept - silver_inserted_count AS already_seen_count",
        "silver_inserted_count", f"{clock} AS processed_ts")


def refine(records: DataFrame, dim: DataFrame, history_ids: DataFrame | None = None,
           clock: str = "current_timestamp()", vehicle_type: bool = False) -> Refined:
    """Quarantine, clean rows and metrics for the batches present in ``records``."""
    return Refined(records, dim, history_ids, clock, vehicle_type)
