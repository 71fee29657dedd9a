"""Landing files -> raw record table, each file taken exactly once.

The source is a stream of raw files ``(source_file, landed_at, payload)``, for
example ``readStream`` over a folder of Parquet-wrapped deliveries or
:func:`raw_json_files` over a folder of JSON files. Progress lives in the
checkpoint; outputs are partitioned by micro-batch id and overwritten per
partition, so a replay after a failure replaces its own rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from fleetlake.schemas import CORRUPT_FILE, PING_FIELDS, RAW_FILE, RAW_RECORD
from fleetlake.sources.landing import file_outcomes, landing_records, with_parsed_payload
from fleetlake.sources.tables import table_exists
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table, read_text_file, write_text_file

BATCH_COL = "ingest_batch"


@dataclass
class IngestPaths:
    raw: str
    corrupt: str
    file_log: str
    schema: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(raw=f"{root}/raw_records", corrupt=f"{root}/corrupt_files",
                   file_log=f"{root}/ingested_files", schema=f"{root}/_schema/records",
                   checkpoint=f"{root}/_checkpoints/ingest")


def raw_parquet_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw landing files stored as Parquet rows under ``folder``."""
    reader = spark.readStream.schema(RAW_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of whole JSON files from a landing folder, one row per file."""
    s = spark.readStream.option("wholetext", "true").text(folder)
    return s.select(F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_modification_time").alias("landed_at"),
                    F.col("value").alias("payload"))


def pin_record_schema(spark: SparkSession, path: str, default: StructType = PING_FIELDS) -> StructType:
    """Load the pinned record schema, storing ``default`` on the first run."""
    stored = read_text_file(spark, path)
    if stored:
        return StructType.fromJson(json.loads(stored))
    write_text_file(spark, path, default.json())
    return default


def ingest_landing(spark: SparkSession, files: DataFrame, paths: IngestPaths) -> None:
    """Drain the landing stream into the raw record table, then stop.

    A new checkpoint over existing outputs is refused: it would take every file again.
    """
    if table_exists(spark, paths.raw) and not table_exists(spark, f"{paths.checkpoint}/offsets"):
        raise RuntimeError(f"refusing to start a new checkpoint at {paths.checkpoint}: {paths.raw} exists")
    schema = pin_record_schema(spark, paths.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for all three outputs; a lost part is parsed again.
        parsed = with_parsed_payload(batch).drop("payload").persist()
        try:
            write_outputs(parsed, batch_id)
        finally:
            parsed.unpersist()

    def write_outputs(parsed: DataFrame, batch_id: int) -> None:
        outcomes = file_outcomes(parsed).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        records = landing_records(parsed, schema=schema).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        overwrite_partitions(records, paths.raw, BATCH_COL, cluster=False)
        overwrite_partitions(outcomes.filter(F.col("reason").isNotNull())
                             .select("source_file", "landed_at", "reason", "payload_chars",
                                     F.current_timestamp().alias("ingest_ts"), BATCH_COL),
                             paths.corrupt, BATCH_COL, cluster=False)
        overwrite_partitions(outcomes.select("source_file", "landed_at", "records", "corrupt", BATCH_COL),
                             paths.file_log, BATCH_COL, cluster=False)

    q = (files.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _with_batch_col(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BATCH_COL, LongType())])


def raw_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    cols = [f.name for f in RAW_RECORD.fields]
    return read_parquet_table(spark, paths.raw, _with_batch_col(RAW_RECORD)).select(*cols)


def corrupt_file_log(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    cols = [f.name for f in CORRUPT_FILE.fields]
    return read_parquet_table(spark, paths.corrupt, _with_batch_col(CORRUPT_FILE)).select(*cols)


def ingested_files(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    schema = StructType([StructField("source_file", StringType()), StructField("landed_at", TimestampType()),
                         StructField("records", LongType()), StructField("corrupt", BooleanType()),
                         StructField(BATCH_COL, LongType())])
    return read_parquet_table(spark, paths.file_log, schema).select("source_file", "landed_at", "records", "corrupt")
