"""Tables kept current per micro-batch by replacing only what a batch touched.

Parquet has no MERGE, so these tables are partitioned by a hash bucket of the
truck id and a batch rewrites only the buckets of the trucks it touched
(copy-on-write at bucket granularity, via dynamic partition overwrite). Rows of
other buckets are never rewritten. Reads that feed a rewrite of the same
buckets go through ``checkpoint()`` so the write never reads its own output.
Re-running a batch produces the same buckets, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetlake.plans.gold import summarize_truck_days
from fleetlake.schemas import TRUCK_DAY
from fleetlake.sources.tables import table_exists
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table

BUCKET = "truck_bucket"
DEFAULT_BUCKETS = 64
LATEST_COLS = ["truck_id", "event_id", "event_ts", "lat", "lon", "speed_kmh"]
LATEST_TABLE = StructType([StructField("truck_id", StringType()), StructField("event_id", StringType()),
                           StructField("event_ts", TimestampType()), StructField("lat", DoubleType()),
                           StructField("lon", DoubleType()), StructField("speed_kmh", DoubleType()),
                           StructField(BUCKET, IntegerType())])
TRUCK_DAY_TABLE = StructType(TRUCK_DAY.fields + [StructField(BUCKET, IntegerType())])
FIRST_SEEN_TABLE = StructType([StructField("truck_id", StringType()),
                               StructField("rows_in_first_batch", LongType()),
                               StructField("first_batch_no", LongType())])


def truck_bucket(n_buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64("truck_id"), F.lit(n_buckets)).cast("int")


def _touched(rows: DataFrame, n_buckets: int) -> DataFrame:
    """The buckets of ``rows``: so few that the table they select from needs no shuffle."""
    return F.broadcast(rows.select(truck_bucket(n_buckets).alias(BUCKET)).distinct())


def upsert_latest_positions(spark: SparkSession, new_rows: DataFrame, path: str,
                            n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of clean events into the latest-position table.

    Per truck the kept row has the greatest event time, then event id (NULL
    lowest), lat, lon and speed; an older late row never replaces a newer one.
    """
    rows = new_rows.filter(F.col("event_ts").isNotNull() & F.col("truck_id").isNotNull()) \
        .select(*LATEST_COLS).withColumn(BUCKET, truck_bucket(n_buckets))
    if table_exists(spark, path):
        existing = read_parquet_table(spark, path, LATEST_TABLE).select(*LATEST_COLS, BUCKET) \
            .join(_touched(rows, n_buckets), BUCKET, "left_semi")
        rows = rows.unionByName(existing)
    best = F.max(F.struct("event_ts", "event_id", "lat", "lon", "speed_kmh"))
    merged = (rows.groupBy(BUCKET, "truck_id").agg(best.alias("_b"))
              .select(BUCKET, "truck_id", "_b.event_id", "_b.event_ts", "_b.lat", "_b.lon", "_b.speed_kmh"))
    overwrite_partitions(merged.checkpoint(), path, BUCKET)


def read_latest_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, LATEST_TABLE).select(*LATEST_COLS)


def upsert_truck_days(spark: SparkSession, touched_rows: DataFrame, silver: DataFrame, path: str,
                      n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Recompute the truck-day rows of every truck in the touched buckets from
    all of its clean events, replacing those buckets' rows (superseded days
    disappear with them)."""
    touched = _touched(touched_rows, n_buckets)
    scope = silver.withColumn(BUCKET, truck_bucket(n_buckets)).join(touched, BUCKET, "left_semi")
    days = summarize_truck_days(scope).withColumn(BUCKET, truck_bucket(n_buckets))
    overwrite_partitions(days, path, BUCKET)


def write_truck_days(days: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    overwrite_partitions(days.withColumn(BUCKET, truck_bucket(n_buckets)), path, BUCKET)


def read_truck_days(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, TRUCK_DAY_TABLE).select(*TRUCK_DAY.fieldNames())


def record_first_sightings(spark: SparkSession, new_rows: DataFrame, dim: DataFrame, path: str) -> None:
    """Append unknown truck ids seen for the first time in this batch.

    Ids already recorded by earlier batches are skipped; the batch's own
    partitions are replaced, so a replay does not repeat or lose an id.
    """
    unknown = new_rows.filter(F.col("truck_id").isNotNull()) \
        .join(dim.select("truck_id"), "truck_id", "left_anti")
    per_batch = unknown.groupBy("truck_id", "batch_no").agg(F.count(F.lit(1)).alias("_n"))
    first = per_batch.groupBy("truck_id").agg(F.min(F.struct("batch_no", "_n")).alias("_f")) \
        .select("truck_id", F.col("_f.batch_no").alias("first_batch_no"),
                F.col("_f._n").alias("rows_in_first_batch"))
    if table_exists(spark, path):
        low = new_rows.agg(F.min("batch_no").alias("_low"))
        seen = read_parquet_table(spark, path, FIRST_SEEN_TABLE).crossJoin(low) \
            .filter(F.col("first_batch_no") < F.col("_low")).select("truck_id")
        first = first.join(seen, "truck_id", "left_anti")
    overwrite_partitions(first.checkpoint(), path, "first_batch_no")


def read_first_sightings(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, FIRST_SEEN_TABLE) \
        .select("truck_id", "first_batch_no", "rows_in_first_batch")
