"""The flow as separate jobs that meet only in named tables of one schema.

Every environment has a schema (dev, test, prod) with the same five table names. Jobs may
be started separately, in any session: each one registers the tables over their folders
first. Readers of a name see finished batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from fleetlake.plans.gold import summarize_truck_days
from fleetlake.schemas import BATCH_METRICS, QUARANTINE, RAW_RECORD, SILVER, TRUCK_DAY
from fleetlake.sources.tables import table_exists
from fleetlake.streaming import ingest as I
from fleetlake.streaming import refine as RF

BRONZE, REJECTED, CLEAN = "bronze_gps_events", "quarantine_gps_events", "silver_gps_events"
METRICS, SUMMARY = "gps_quality_metrics", "truck_daily_summary"
TABLES = (BRONZE, REJECTED, CLEAN, METRICS, SUMMARY)


@dataclass
class Lake:
    """The tables of ``schema``, stored below ``root``/``schema``."""

    spark: SparkSession
    schema: str
    root: str

    def __post_init__(self) -> None:
        folder = f"{self.root}/{self.schema}"
        self.ingest, self.refined = I.IngestPaths.under(folder), RF.RefinePaths.under(folder)
        self.summary = f"{folder}/{SUMMARY}"

    def name(self, table: str) -> str:
        return f"`{self.schema}`.`{table}`"

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The table of that name; a missing one reads as empty."""
        if not self.spark.catalog.tableExists(f"{self.schema}.{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.table(self.name(table))

    def rows(self, table: str) -> int:
        return self.read(table, StructType()).count()

    def _files(self, table: str, path: str, schema: StructType, partition: str) -> str:
        """Register the files of a table that grows by partitions; returns their name."""
        name = self.name(f"{table}_files")
        columns = StructType([*schema.fields, StructField(partition, LongType())]).toDDL()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({partition})"
                       f" LOCATION '{path}'")
        if table_exists(self.spark, path):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {name}")
        return name

    def _view(self, table: str, schema: StructType, source: str) -> None:
        columns = ", ".join(schema.fieldNames())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT {columns} FROM {source}")

    def publish(self) -> None:
        """Make what the jobs have stored so far readable under the tables' names."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.schema}`")
        self._view(BRONZE, RAW_RECORD, self._files(BRONZE, self.ingest.raw, RAW_RECORD, I.BATCH_COL))
        measured = StructType([*BATCH_METRICS.fields, StructField(RF.REPLACES, BooleanType())])
        batches = self._files(METRICS, self.refined.metrics, measured, RF.COMMIT)
        # A later version of a landing hour that holds all its rows replaces the earlier ones.
        since = f"max(IF({RF.REPLACES}, {RF.COMMIT}, 0)) OVER (PARTITION BY batch_id)"
        current = f"(SELECT *, {since} AS since FROM {batches}) WHERE {RF.COMMIT} >= since"
        self._view(METRICS, BATCH_METRICS, current)
        for table, path, schema in ((REJECTED, self.refined.quarantine, QUARANTINE), (CLEAN, self.refined.silver, SILVER)):
            files = self._files(table, path, schema, RF.COMMIT)
            self._view(table, schema, f"{files} AS f LEFT SEMI JOIN (SELECT batch_id, {RF.COMMIT} AS done FROM {current}) AS m"
                                      f" ON f.batch_no = m.batch_id AND f.{RF.COMMIT} = m.done")


def ingest_job(lake: Lake, files: DataFrame) -> None:
    """Take all landing files that no earlier run took."""
    I.ingest_landing(lake.spark, files, lake.ingest)
    lake.publish()


def refine_job(lake: Lake, dimension: str) -> None:
    """Refine the ingested records that no earlier run refined.

    ``dimension`` is the folder of the truck dimension, which must exist before anything is written.
    """
    lake.spark.read.parquet(dimension)
    RF.refine_stream(lake.spark, RF.delivered_stream(lake.spark, lake.ingest.raw),
                     lambda: lake.spark.read.parquet(dimension), lake.refined)
    lake.publish()


def summary_job(lake: Lake) -> None:
    """Replace the truck-day summary from the stored clean events, which is all it reads."""
    summarize_truck_days(lake.read(CLEAN, SILVER)).write.mode("overwrite").parquet(lake.summary)
    name = lake.name(SUMMARY)
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRUCK_DAY.toDDL()}) USING parquet LOCATION '{lake.summary}'")
    lake.spark.sql(f"REFRESH TABLE {name}")


def run_all(lake: Lake, files: DataFrame, dimension: str) -> None:
    """One run of the three jobs; a missing dimension stops it before any write."""
    lake.spark.read.parquet(dimension)
    ingest_job(lake, files)
    refine_job(lake, dimension)
    summary_job(lake)
