"""Landing ingest under a schema that is inferred, stored and widened.

The first run types one column per key from its records and stores the schema. Later runs
read it, keep the types of known columns and add a column for each new key. A value that
its column can't hold stays with its record as text. Files are taken once each, and a run
that is repeated after a failure replaces its own rows and columns.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.landing import infer_record_schema, object_texts
from fleetlake.streaming.ingest import BATCH_COL, IngestPaths
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table, read_text_file, write_text_file

LINEAGE = "source_file string, landed_at timestamp, ingest_ts timestamp"
RESCUED = "rescued"  # map from a key to the text of a value that didn't fit
NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


@dataclass
class Field:
    name: str  # the key in the records, compared exactly
    column: str  # its column, unique whatever the letter case
    type: str
    added_in: int  # the run that added it, from 1


def stored_fields(spark: SparkSession, paths: IngestPaths) -> list[Field]:
    text = read_text_file(spark, paths.schema)
    return [Field(**f) for f in json.loads(text)] if text else []


def widened(known: list[Field], inferred: list, run: int) -> list[Field]:
    """``known`` and a field for each further key, in the order of names."""
    taken = {f.column.lower() for f in known} | {"source_file", "landed_at", "ingest_ts", RESCUED, BATCH_COL}
    fields, names = list(known), {f.name for f in known}
    for row in sorted(inferred, key=lambda r: r["field_name"]):
        if row["field_name"] in names:
            continue
        column, n = row["field_name"], 1
        while column.lower() in taken:
            n += 1
            column = f"{row['field_name']}_{n}"
        taken.add(column.lower())
        fields.append(Field(row["field_name"], column, row["field_type"], run))
    return fields


def typed_records(files: DataFrame, fields: list[Field]) -> DataFrame:
    """One row per record with its lineage, a column per field and the ``rescued`` values."""
    values = object_texts(files).select(
        "source_file", "landed_at", F.current_timestamp().alias("ingest_ts"),
        F.from_json("_text", "map<string,string>").alias("_raw"),
        F.try_variant_get(F.try_parse_json("_text"), "$", "map<string,variant>").alias("_kinds"))
    held, rescued = [], []
    for f in fields:
        key = F.lit(f.name)
        text = F.col("_raw")[key]
        fits = _fits(f.type, text, F.schema_of_variant(F.col("_kinds")[key]))
        held.append(F.when(fits, text.try_cast(f.type)).alias(f.column))
        rescued.append(F.when(text.isNotNull() & ~fits, F.struct(key.alias("key"), text.alias("value"))))
    left = F.map_from_entries(F.array_compact(F.array(*rescued))) if rescued else F.create_map().cast("map<string,string>")
    return values.select("source_file", "landed_at", "ingest_ts", *held, left.alias(RESCUED))


def _fits(dtype: str, text: Column, kind: Column) -> Column:
    """Whether a column of ``dtype`` can hold a JSON value, given its text and kind."""
    number = kind.rlike(NUMBER)
    whole = number & text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    rule = {"bigint": whole, "double": number, "boolean": kind == "BOOLEAN", "string": F.lit(True)}[dtype]
    return F.coalesce(rule, F.lit(False))


def ingest_inferred(spark: SparkSession, files: DataFrame, paths: IngestPaths) -> None:
    """Take all files that no earlier run took, as one run, then stop."""
    def process(batch: DataFrame, batch_id: int) -> None:
        run = batch_id + 1
        known = [f for f in stored_fields(spark, paths) if f.added_in < run]
        fields = widened(known, infer_record_schema(batch).collect(), run)
        write_text_file(spark, paths.schema, json.dumps([asdict(f) for f in fields]))
        rows = typed_records(batch, fields).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        overwrite_partitions(rows, paths.raw, BATCH_COL, cluster=False)

    query = (files.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def inferred_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The raw table with all columns; rows from before a column was added read NULL there."""
    columns = "".join(f", `{f.column.replace('`', '``')}` {f.type}" for f in stored_fields(spark, paths))
    schema = StructType.fromDDL(f"{LINEAGE}{columns}, {RESCUED} map<string,string>, {BATCH_COL} bigint")
    return read_parquet_table(spark, paths.raw, schema).drop(BATCH_COL)


def column_report(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """``(field_name, field_type, added_in_run, filled_count, rescued_count)``, one row per column."""
    fields = stored_fields(spark, paths)
    counts = [F.struct(F.lit(f.name).alias("field_name"), F.lit(f.type).alias("field_type"),
                       F.lit(f.added_in).cast("long").alias("added_in_run"),
                       F.count(F.col(f"`{f.column.replace('`', '``')}`")).alias("filled_count"),
                       F.count(F.col(RESCUED)[F.lit(f.name)]).alias("rescued_count")) for f in fields]
    if not counts:
        return spark.createDataFrame([], "field_name string, field_type string, added_in_run long,"
                                         " filled_count long, rescued_count long")
    return inferred_records(spark, paths).agg(F.array(*counts).alias("c")).select(F.inline("c"))
