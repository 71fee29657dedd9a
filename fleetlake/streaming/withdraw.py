"""Withdrawal of faulty files from the tables that the refinement has written.

Only events that a withdrawn file delivered are decided anew, from the other files that
carry them. Quality counts add up over event ids, so the metrics change by the difference
that these events make. New versions of the changed partitions are first written aside and
then put in place, so a withdrawal that was stopped is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetlake.functions.quality import VALID_SQL
from fleetlake.operators.dedup import mark_batch_survivors
from fleetlake.plans.silver import batch_metrics, silver_rows, with_batch
from fleetlake.schemas import BATCH_METRICS, DELIVERED, QUARANTINE, SILVER
from fleetlake.sources.tables import table_exists
from fleetlake.streaming.refine import COMMIT, REPLACES, RefinePaths, _current_metrics, _stored
from fleetlake.streaming.sinks import overwrite_partitions, read_parquet_table, write_text_file

COUNTS = ["files", "processed_count", "invalid_coordinate_count", "duplicate_count", "duplicates_removed_count",
          "already_seen_count", "silver_inserted_count"]
# Rows that compete with each other: those of one id, or those without an id in one batch.
GROUP = "coalesce(concat('+', event_id), concat('-', batch_no))"
FILES = "source_file string, withdrawal string"


def _files_path(paths: RefinePaths) -> str:
    return f"{paths.silver}_withdrawn_files"


def _changed_tables(spark: SparkSession, paths: RefinePaths, delivered: DataFrame, dim: DataFrame,
                    withdrawn: DataFrame, name: str) -> dict[str, DataFrame]:
    """New rows of every micro-batch that changes, by table."""
    files = read_parquet_table(spark, _files_path(paths), StructType.fromDDL(FILES))
    earlier = files.where(F.col("withdrawal") != name).select("source_file")
    known = (with_batch(delivered.select(*DELIVERED.fieldNames())).join(earlier, "source_file", "left_anti")
             .selectExpr("*", f"{VALID_SQL} AS _valid", f"{GROUP} AS _group"))
    gone = known.join(withdrawn, "source_file", "left_semi")
    groups = gone.where("_valid").select("_group").distinct().checkpoint()
    before = (known.where("_valid").join(groups, "_group", "left_semi")
              .unionByName(gone.where("NOT _valid")).drop("_group").checkpoint())
    after = mark_batch_survivors(before.join(withdrawn, "source_file", "left_anti"), valid="_valid")

    # The micro-batch in which each landing hour was last written keeps its rows.
    metrics = _current_metrics(spark, paths)
    commits = metrics.groupBy(F.col("batch_id").alias("batch_no")).agg(F.max(COMMIT).alias(COMMIT))
    silver = read_parquet_table(spark, paths.silver, _stored(SILVER)).withColumn("_group", F.expr(GROUP))
    fresh = silver_rows(after, dim).join(commits, "batch_no")
    changed = silver.join(groups, "_group", "left_semi").select(COMMIT).union(fresh.select(COMMIT)).distinct()
    kept = silver.join(groups, "_group", "left_anti").drop("_group").join(F.broadcast(changed), COMMIT, "left_semi")

    quarantine = read_parquet_table(spark, paths.quarantine, _stored(QUARANTINE))
    rejected = quarantine.join(withdrawn, "source_file", "left_semi").select(COMMIT).distinct()
    difference = batch_metrics(after).select("batch_id", *COUNTS).union(
        batch_metrics(mark_batch_survivors(before, valid="_valid")).selectExpr("batch_id", *[f"-{c}" for c in COUNTS]))
    # Files are counted by themselves: most rows of the others take no part in the comparison.
    difference = difference.withColumn("files", F.lit(0)).union(
        gone.groupBy("batch_no").agg(-F.countDistinct("source_file")).select("*", *[F.lit(0)] * (len(COUNTS) - 1)))
    difference = difference.groupBy(F.col("batch_id").alias("_batch")).agg(*[F.sum(c).alias(f"_{c}") for c in COUNTS])
    latest = F.expr(f"max({COMMIT}) OVER (PARTITION BY batch_id) = {COMMIT}")
    counted = metrics.withColumn("_latest", latest).join(difference, F.expr("_latest AND batch_id = _batch"), "left")
    return {
        "silver": kept.unionByName(fresh),
        "quarantine": quarantine.join(F.broadcast(rejected), COMMIT, "left_semi").join(withdrawn, "source_file", "left_anti"),
        "metrics": counted.withColumns({c: F.expr(f"{c} + coalesce(_{c}, 0L)") for c in COUNTS})
                          .where("processed_count > 0").select(*BATCH_METRICS.fieldNames(), REPLACES, COMMIT),
    }


def withdraw_files(spark: SparkSession, paths: RefinePaths, delivered: DataFrame, dim: DataFrame,
                   withdrawn: DataFrame, name: str) -> bool:
    """Bring silver, quarantine and metrics into the state without the ``withdrawn`` files.

    ``delivered`` holds all delivered records and ``withdrawn`` has ``source_file``. ``name``
    stands for this withdrawal: one that was finished changes nothing when it is asked for
    again, and returns False. Summaries of the clean events have to be refreshed afterwards.
    Withdraw files only of landing hours that are complete.
    """
    aside = f"{paths.silver}_withdrawals/{name}"
    if table_exists(spark, f"{aside}/finished"):
        return False
    if not table_exists(spark, f"{aside}/prepared"):
        withdrawn = withdrawn.select("source_file").distinct().checkpoint()
        for table, rows in _changed_tables(spark, paths, delivered, dim, withdrawn, name).items():
            rows.write.mode("overwrite").parquet(f"{aside}/{table}")
        overwrite_partitions(withdrawn.withColumn("withdrawal", F.lit(name)), _files_path(paths), "withdrawal")
        write_text_file(spark, f"{aside}/prepared", name)
    for table in ("quarantine", "silver"):
        schema = _stored(SILVER if table == "silver" else QUARANTINE)
        overwrite_partitions(spark.read.schema(schema).parquet(f"{aside}/{table}"), getattr(paths, table), COMMIT,
                             spread=("truck_id", "event_ts"))  # one micro-batch may hold a whole backlog
    # Metrics are replaced whole: a batch without a row there has no rows for readers of the others.
    schema = _stored(StructType(BATCH_METRICS.fields + [StructField(REPLACES, BooleanType())]))
    (spark.read.schema(schema).parquet(f"{aside}/metrics").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(COMMIT).parquet(paths.metrics))
    write_text_file(spark, f"{aside}/finished", name)
    return True


def withdrawal_report(before: DataFrame, after: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """What became of each event whose clean row came from a withdrawn file.

    ``(event_id, change, old_batch_no, new_batch_no)``: REPLACED by a copy that another file
    delivered, or REMOVED. Events without an id are not listed.
    """
    lost = (before.where("event_id IS NOT NULL").join(withdrawn, "source_file", "left_semi")
            .selectExpr("event_id", "batch_no AS old_batch_no"))
    return lost.join(after.selectExpr("event_id", "batch_no AS new_batch_no"), "event_id", "left").selectExpr(
        "event_id", "IF(new_batch_no IS NULL, 'REMOVED', 'REPLACED') AS change", "old_batch_no", "new_batch_no")
