"""Shards of near equal size by k-d tree partitioning, in DataFrame operations only.

Every level splits all nodes at once, each at the weighted median of the dimension in
which it is widest, until the leaves have the target size. Medians come from sums per
value, combined before each shuffle, so neither a node nor a frequent value is ever
gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored

STEPS = 65536  # values of a scaled dimension, and of the text hash that splits equal values
RANK_BUCKETS = 1024


def _scaled(rows: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Each dimension as ``d0``, ``d1``, ...: whole numbers from 0 to STEPS - 1."""
    ranges = rows.agg(*[f(F.expr(e)) for e in dimensions.values() for f in (F.min, F.max)]).first()
    for i, expression in enumerate(dimensions.values()):
        low, high = ranges[2 * i] or 0.0, ranges[2 * i + 1] or 0.0
        width = (high - low) or 1.0
        rows = rows.withColumn(f"d{i}", F.expr(
            f"CAST(coalesce(({expression} - {low!r}D) / {width!r}D, 0) * {STEPS - 1} AS INT)"))
    return rows


def _cuts(rows: DataFrame, n_dimensions: int) -> DataFrame:
    """Per node its widest dimension and where to cut it: ``(node, axis, at, tie)``.

    Rows go right beyond the value ``at``, or at this value beyond the text hash ``tie``,
    which is -1 where all rows of the value go right.
    """
    widths = ", ".join(f"struct(max(d{i}) - min(d{i}) AS width, {-i} AS axis)" for i in range(n_dimensions))
    widest = stored(rows.groupBy("node").agg(F.sum("size").alias("total"), F.expr(
        f"-array_max(array({widths})).axis").alias("axis")), "nodes")
    value = f"element_at(array({', '.join(f'd{i}' for i in range(n_dimensions))}), axis + 1)"
    placed = rows.join(widest, "node").withColumn("value", F.expr(value))
    by_value = placed.groupBy("node", "value").agg(
        F.sum("size").alias("here"), F.first("total").alias("total"), F.first("axis").alias("axis"))
    middle = stored(by_value.selectExpr(
        "*", "sum(here) OVER (PARTITION BY node ORDER BY value) - here AS before")
        .where("2 * before < total AND 2 * (before + here) >= total")
        .selectExpr("node", "axis", "value", "before", "total"), "middles")
    by_tie = placed.join(middle.select("node", "value", "before"), ["node", "value"]).groupBy("node", "axis", "value", "tie").agg(
        F.sum("size").alias("here"), F.first("before").alias("before"), F.first("total").alias("total"))
    left = by_tie.selectExpr("node", "axis", "value", "tie", "total",
                             "before + sum(here) OVER (PARTITION BY node ORDER BY tie) AS upto")
    whole = middle.selectExpr("node", "axis", "value", "-1 AS tie", "total", "before AS upto")
    return left.union(whole).groupBy("node").agg(F.expr(
        "min_by(struct(axis, value AS at, tie), struct(abs(2 * upto - total), tie)) AS c")).select("node", "c.*")


def kd_shards(rows: DataFrame, dimensions: dict[str, str], target_bytes: int) -> DataFrame:
    """``rows`` with ``shard``, a leaf number from 0.

    ``rows`` has ``size`` and ``tie``, a whole number from 0 to STEPS - 1 that is equal for
    rows that must stay together; ``dimensions`` maps names to numeric expressions.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total, 1) / target_bytes) - 1e-9))
    tree = stored(_scaled(rows, dimensions).withColumn("node", F.lit(0)), "tree")
    for _ in range(depth):
        cuts = stored(_cuts(tree, len(dimensions)), "cuts")
        value = f"element_at(array({', '.join(f'd{i}' for i in range(len(dimensions)))}), axis + 1)"
        right = f"{value} > at OR ({value} = at AND t.tie > c.tie)"
        tree = stored(tree.alias("t").join(cuts.alias("c"), "node").selectExpr(
            *[f"t.{c}" for c in tree.columns if c != "node"], f"2 * node + IF({right}, 1, 0) AS node"), "tree")
    return tree.select(*rows.columns, F.col("node").alias("shard"))


def with_slot(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each shard from 0 without gaps.

    Rows are counted in many small buckets whose starts are then added up.
    """
    bucketed = rows.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, text_crc32), {RANK_BUCKETS})"))
    starts = bucketed.groupBy("shard", "bucket").count().selectExpr(
        "shard", "bucket", "sum(count) OVER (PARTITION BY shard ORDER BY bucket) - count AS start")
    place = "row_number() OVER (PARTITION BY shard, bucket ORDER BY doc_id, text_crc32)"
    return (bucketed.selectExpr("*", f"{place} AS place").join(starts, ["shard", "bucket"])
            .selectExpr(*rows.columns, "start + place - 1 AS slot"))


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``shards`` is a power of two. The dimensions are a text's length and its share of
    characters beyond ASCII, and equal texts share a shard, so shards differ by no more
    than such a group. A NULL text counts as an empty one; ``size`` is its bytes plus one.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("a tree of halves has a power of two of leaves")
    rows = stored(docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "doc_id", "CAST(octet_length(text) + 1 AS BIGINT) AS size", "crc32(CAST(text AS BINARY)) AS text_crc32",
        f"CAST(pmod(xxhash64(text), {STEPS}) AS INT) AS tie",
        "(octet_length(text) - char_length(text)) / (octet_length(text) + 1.0D) AS beyond_ascii"), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    split = kd_shards(rows, {"length": "ln(size)", "script": "beyond_ascii"}, math.ceil(total / shards))
    return with_slot(split.select("doc_id", "size", "text_crc32", "shard"))
