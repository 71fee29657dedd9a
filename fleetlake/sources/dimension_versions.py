"""The truck dimension with its history: every version of a truck's attributes.

The table holds one partition per load with the rows that it changed. Applying a load again
gives the same partition again, so nothing changes; a refused load has none. Version numbers
and the end of each version follow from the order of the loads and are added on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from fleetlake.operators.dimension import DIM_COLS, load_checks, with_vehicle_type
from fleetlake.schemas import TRUCK_DIMENSION_V2
from fleetlake.sources.tables import table_exists
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table

FIRST = -1  # stands for the rows that were there before any load
VERSIONS = StructType([*(StructField(f.name, f.dataType) for f in TRUCK_DIMENSION_V2.fields),
                       StructField("valid_from", TimestampType()), StructField("load_id", LongType())])
CHAIN = "OVER (PARTITION BY truck_id ORDER BY load_id)"


def changed_rows(offered: DataFrame) -> DataFrame:
    """Of rows in the order of ``load_id``, those that differ from their truck's row before."""
    attrs = f"struct({', '.join(c for c in DIM_COLS if c != 'truck_id')})"
    return (offered.selectExpr("*", f"lag({attrs}) {CHAIN} AS _before", f"{attrs} AS _now")
            .where("_before IS NULL OR NOT (_before <=> _now)").drop("_before", "_now"))


def apply_loads_as_versions(spark: SparkSession, path: str, dim: DataFrame, loads: DataFrame) -> None:
    """Store ``dim`` as the first versions, if there are none, and what ``loads`` change.

    Loads apply in ascending ``load_id``. One with a NULL or repeated truck is refused whole.
    """
    if not table_exists(spark, path):
        first = with_vehicle_type(dim).selectExpr(*DIM_COLS, "CAST(NULL AS TIMESTAMP) AS valid_from", f"{FIRST}L AS load_id")
        overwrite_partitions(first, path, "load_id")
    accepted = load_checks(loads).where("accepted").select("load_id")
    times = loads.groupBy("load_id").agg(F.min("loaded_at").alias("valid_from"))
    offered = loads.join(accepted, "load_id").join(times, "load_id").select(*VERSIONS.fieldNames())
    known = read_parquet_table(spark, path, VERSIONS)
    # Stored versions of these loads are computed anew, from those before them.
    earlier = known.join(loads.select("load_id").distinct(), "load_id", "left_anti").select(*VERSIONS.fieldNames())
    changed = changed_rows(earlier.unionByName(offered)).join(accepted, "load_id", "left_semi").checkpoint()
    overwrite_partitions(changed, path, "load_id")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """``(truck_id, version, attributes, valid_from, valid_to)``; the latest has no end."""
    return read_parquet_table(spark, path, VERSIONS).selectExpr(
        "truck_id", f"CAST(row_number() {CHAIN} AS BIGINT) AS version", *[c for c in DIM_COLS if c != "truck_id"],
        "valid_from", f"lead(valid_from) {CHAIN} AS valid_to")
