"""Exports of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import TRUCK_DAY
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table


def export_by_date(days: DataFrame, path: str) -> None:
    """One folder per ``event_date`` (NULL dates in their own folder); a rewrite
    replaces only the dates present in ``days`` and leaves the others."""
    overwrite_partitions(days, path, "event_date")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    df = read_parquet_table(spark, path, TRUCK_DAY)
    return df.withColumn("event_date", F.col("event_date").cast("date")).select(*TRUCK_DAY.fieldNames())
