"""The corpus operators applied to a folder of tables, one function per job.

Each takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet, and returns one result row per document
(or page, passage or piece) of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe
from fleetlake.llm.decontaminate import contamination
from fleetlake.llm.licenses import license_scan
from fleetlake.llm.manifest import folded, merkle_manifest
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.passages import repeated_passages
from fleetlake.llm.phrases import collocations
from fleetlake.llm.quality import LEAST_PROBABILITY, grade_tails, quality_model
from fleetlake.llm.quality_rules import fails, rule_ledger
from fleetlake.llm.shards import balanced_shards
from fleetlake.llm.simhash import simhash_groups
from fleetlake.llm.toxicity import toxicity_model, toxicity_score
from fleetlake.llm.url_trust import UrlRule, judge_urls
from fleetlake.sources.tables import read_input


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash_groups(read_input(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.selectExpr("doc_id", "lower(lpad(hex(fp), 16, '0')) AS fingerprint", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return pack_documents(read_input(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's rule measurements and whether the current policies keep it."""
    ledger = rule_ledger(read_input(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("basic-1").alias("base_failed"), (~fails("prose-1")).alias("kept"), "failures")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is covered by word windows of the benchmark's items."""
    found = contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.selectExpr(
        "doc_id", "n_words", "n_hit", "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(array_sort(transform(item_ids, i -> CAST(i AS STRING))), ','), 256) AS items_sha256",
        "contaminated")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that never sees the labels of a third of the ids."""
    docs = read_input(spark, data_dir, "documents")
    held_out = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
    labels = read_input(spark, data_dir, "labels").where(f"NOT {held_out}")
    model = toxicity_model(docs, labels.selectExpr("doc_id", "toxic AS label"))
    return (docs.select("doc_id", toxicity_score(model).alias("score"))
            .selectExpr("doc_id", f"coalesce({held_out}, false) AS held_out", "score",
                        "CAST(score >= 0.7 AS INT) AS predicted"))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 poor, 1 well written but toxic, 2 well written and clean."""
    return labels.selectExpr("doc_id", "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - coalesce(toxic, 0)"
                                       " END AS label")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected quality grade and whether the selection keeps it."""
    docs = read_input(spark, data_dir, "documents")
    model = quality_model(docs, graded_labels(read_input(spark, data_dir, "labels")), grades=3)
    return (docs.select("doc_id", grade_tails(model).alias("tails"))
            .selectExpr("doc_id", "tails[0] + tails[1] AS expected_grade", "tails[0] AS p_acceptable",
                        "tails[1] AS p_clean", f"tails[0] >= {LEAST_PROBABILITY} AS kept"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat text of an earlier document."""
    return repeated_passages(read_input(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in eight shards of near equal size."""
    placed = balanced_shards(read_input(spark, data_dir, "documents"), shards=8)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot",
                             "CAST(NULL AS INT) AS grown_shard")


URL_RULES = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the url rules or by the trust its host has earned."""
    return judge_urls(read_input(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document."""
    found = license_scan(read_input(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, checked against a copy that has lost line breaks.

    The copy's documents with an even checksum of their id have no line feeds in their text.
    Those whose digest no longer leads to the root are not verified.
    """
    found = {"text": "IF(crc32(CAST(doc_id AS STRING)) % 2 = 0, replace(text, '\n', ''), text)"}
    manifest = merkle_manifest(read_input(spark, data_dir, "documents"), found=found)
    siblings = "array_join(flatten(transform(path, s -> array(s.before, s.after))), '')"
    return (manifest.selectExpr("doc_id", "leaf", "subroot", "root", f"sha2({siblings}, 256) AS proof_sha256",
                                f"{folded('path', 'found_leaf')} AS folded_root")
            .selectExpr("*", "folded_root = root AS verified"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    ids = read_input(spark, data_dir, "documents").select("doc_id", bpe.encode().alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.expr("sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)").alias("ids_sha256"),
                      F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def closest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations(read_input(spark, data_dir, "documents"))
