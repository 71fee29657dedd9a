"""The stored truck dimension: creation, column addition and insert-only loads.

The table is a Parquet folder read with schema merging. Adding a column writes
one empty file carrying the wider schema, so the change is durable without
rewriting rows, and rows written earlier read NULL in the new column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from fleetlake.operators.dimension import DIM_COLS, inserted_rows
from fleetlake.schemas import TRUCK_DIMENSION
from fleetlake.sources.tables import table_exists


def require_not_null(df: DataFrame, cols=("truck_id",)) -> DataFrame:
    """Fail the write if a key column is NULL (Parquet does not enforce NOT NULL)."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.raise_error(F.lit(f"NULL {c} refused"))))
    return out


def require_unique(df: DataFrame, key: str = "truck_id") -> None:
    dup = df.groupBy(key).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{key} {dup[0][0]!r} occurs more than once")


def create_dimension_if_absent(spark: SparkSession, path: str, seed: DataFrame | None = None) -> bool:
    """Create the dimension at ``path`` (from ``seed`` rows, else empty); return
    True when it was created, False when it already existed."""
    if table_exists(spark, path):
        return False
    rows = seed if seed is not None else spark.createDataFrame([], TRUCK_DIMENSION)
    rows = require_not_null(rows)
    require_unique(rows)
    rows.write.mode("errorifexists").parquet(path)
    return True


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the stored table; those of loads first, under their usual names.

    Names are compared without letter case, so ``Vehicle_Type`` is ``vehicle_type``.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    own = {c.lower(): c for c in df.columns}
    known = [F.col(own[c]).alias(c) for c in DIM_COLS if c in own]
    return df.select(*known, *[c for c in df.columns if c.lower() not in DIM_COLS])


def add_column_if_missing(spark: SparkSession, path: str, name: str, dtype: str = "string") -> bool:
    """Add a nullable column unless one exists in any letter case; True if added."""
    current = spark.read.option("mergeSchema", "true").parquet(path).schema
    if any(f.name.lower() == name.lower() for f in current.fields):
        return False
    wider = StructType(current.fields + [StructField(name, _parse_datatype_string(dtype), True)])
    spark.createDataFrame([], wider).write.mode("append").parquet(path)
    return True


def apply_loads_to_table(spark: SparkSession, path: str, loads: DataFrame) -> None:
    """Append the rows the loads insert (new trucks of accepted loads only).

    Re-applying a load inserts nothing, since its trucks are then present.
    """
    current = read_dimension(spark, path)
    if "vehicle_type" not in current.columns:
        current = current.withColumn("vehicle_type", F.lit(None).cast("string"))
    new = inserted_rows(current.select(*DIM_COLS), loads).select(*DIM_COLS)
    new.write.mode("append").parquet(path)
