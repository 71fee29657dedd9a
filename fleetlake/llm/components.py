"""Connected components of a large graph by alternating star contractions.

Every round rewires each node to the smallest node it can see, first from the
larger neighbours and then from the smaller ones, until the graph consists of
stars around the smallest node of each component. Rounds use only minimum
aggregates (combined before the shuffle) and equi-joins, so a node with very many
links is never gathered in one place; each round is stored, so a lost executor
costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(least, "u").where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("u", "m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node that has a link to another node.

    ``edges`` holds two integer columns, in either direction, with repeats and
    self-links allowed; rows with a NULL end are ignored. ``root`` is the smallest
    node of the component, which has a row of its own too.
    """
    first = edges.toDF("a", "b").where("a != b").distinct()
    edges = stored(first, "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)).where("a != b").distinct(), "stars")
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
