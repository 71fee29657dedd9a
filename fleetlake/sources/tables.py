"""Reading the input tables and managing Parquet tables by path.

Tables are identified by their folder; nothing depends on a persistent catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INPUT_TABLES = ("gps_pings", "landing_files", "truck_details", "truck_loads")


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the delivered input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(input_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (with at least its folder) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def scan_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty typed frame when it was never written."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   schema: StructType | None = None) -> str:
    """Create the database if needed and register ``database.name`` over the
    Parquet folder at ``path`` unless it is already registered.

    The session catalog may be in-memory, so paths stay the durable identity and
    tables are registered again when a job starts; returns the qualified name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(name, database):
        cols = f"({schema.toDDL()}) " if schema is not None else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} {cols}USING parquet LOCATION '{path}'")
    return qualified


def rows_source(spark: SparkSession, rows, schema: StructType | str, view: str | None = None) -> DataFrame:
    """Literal rows as a relation, optionally visible to SQL under ``view``."""
    df = spark.createDataFrame(rows, schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_input_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream over the files of input table ``name`` (a file or a folder).

    The glob form lets the file source take a single-file table as well as a
    folder that keeps receiving files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{input_path(data_dir, name)}*")
