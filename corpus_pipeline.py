"""From raw documents to packed training sequences.

``run(spark, data_dir)`` takes the documents through five stages: reject poor quality,
keep one of each group of near-duplicates, cut passages that other documents have too,
drop documents that contain benchmark items, and pack the rest into sequences. Each
stage's result is stored before the next one reads it, so a stage is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.decontaminate import drop_contaminated
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.passages import drop_repeated_passages
from fleetlake.llm.quality import keep_acceptable, quality_model
from fleetlake.llm.queries import graded_labels
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_input


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text probably reaches an acceptable grade."""
    ratings = graded_labels(read_input(spark, data_dir, "labels"))
    return keep_acceptable(docs, quality_model(docs, ratings, grades=3))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark items to five percent or more."""
    return drop_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, with their places in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [("quality", select_quality), ("near_duplicates", deduplicate), ("repeated_passages", cut_repeats),
          ("benchmark", decontaminate), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
