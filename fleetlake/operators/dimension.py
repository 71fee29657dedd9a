"""Truck dimension loads: validation and insert-only application.

A load is refused whole when it has a NULL key or any key twice; that test is
local to the load, so every load's fate is known without applying the earlier
ones. The rows a sequence of loads inserts are then, per truck id absent from
the dimension, the row of the earliest accepted load offering it. Everything is
one declarative plan (aggregates and anti joins), however many loads there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.schemas import TRUCK_DIMENSION_V2

DIM_COLS = [f.name for f in TRUCK_DIMENSION_V2.fields]


def with_vehicle_type(dim: DataFrame) -> DataFrame:
    """The dimension with a NULL ``vehicle_type`` unless it already has one
    (compared case-insensitively)."""
    if any(c.lower() == "vehicle_type" for c in dim.columns):
        return dim
    return dim.withColumn("vehicle_type", F.lit(None).cast("string"))


def load_checks(loads: DataFrame) -> DataFrame:
    """Per load: row_count, null_key_count, repeated_key_count, accepted."""
    per_key = loads.groupBy("load_id", "truck_id").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.groupBy("load_id").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("truck_id").isNull(), F.col("_n")).otherwise(0)).alias("null_key_count"),
        F.count_if(F.col("truck_id").isNotNull() & (F.col("_n") > 1)).alias("repeated_key_count"))
    return stats.withColumn("accepted", (F.col("null_key_count") == 0) & (F.col("repeated_key_count") == 0))


def inserted_rows(dim: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows the loads insert, in dimension columns plus ``load_id``."""
    accepted = load_checks(loads).filter("accepted").select("load_id")
    offered = loads.join(accepted, "load_id", "left_semi").join(dim.select("truck_id"), "truck_id", "left_anti")
    first = Window.partitionBy("truck_id").orderBy("load_id")
    return (offered.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1)
            .select(*DIM_COLS, "load_id"))


def apply_loads(dim: DataFrame, loads: DataFrame) -> DataFrame:
    """The dimension after applying every load in ascending ``load_id``."""
    base = with_vehicle_type(dim).select(*DIM_COLS)
    return base.unionByName(inserted_rows(base, loads).select(*DIM_COLS))


def validate_loads(dim: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: the checks plus how many new trucks it adds when applied."""
    adds = inserted_rows(with_vehicle_type(dim).select(*DIM_COLS), loads) \
        .groupBy("load_id").agg(F.count(F.lit(1)).alias("_new"))
    return (load_checks(loads).join(adds, "load_id", "left")
            .select("load_id", "row_count", "null_key_count", "repeated_key_count", "accepted",
                    F.coalesce("_new", F.lit(0)).cast("long").alias("new_truck_count")))
