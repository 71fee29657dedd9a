"""Replay-safe Parquet writes used inside ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.tables import table_exists


def overwrite_partitions(df: DataFrame, path: str, partition_col: str,
                         spread: Sequence[str] = (), cluster: bool = True) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    A replayed micro-batch computes the same partitions and so replaces its
    earlier attempt instead of adding to it. Rows are range-partitioned on the
    partition column (then ``spread``), so each task writes a contiguous run of
    partitions: about one file per partition instead of one per task and
    partition, while a very large partition can still be split across tasks
    by the ``spread`` columns. ``cluster=False`` skips that shuffle, for writes
    whose rows all share one partition value (a micro-batch's own partition).
    """
    if cluster:
        df = df.repartitionByRange(*([F.col(partition_col)] + [F.col(c) for c in spread]))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_parquet_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table folder.

    With a ``schema`` (which may include the partition column) files are read
    under it: columns a file lacks, such as one added later, read NULL, and no
    footers need merging. Without one, file schemas are merged.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not table_exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return "\n".join(r[0] for r in rows) if rows else None
