"""A Merkle manifest: one digest for a dataset, and a proof for each of its rows.

Each row is a leaf. The leaves of a source are ordered by id, and runs of neighbours are
hashed into parents until one node is left; the sources' top nodes are then hashed the
same way into the root. A level is made by self-joins: every node looks up its siblings by
their computed places, and the first node of each run emits the parent. Siblings are then
handed down from the root by joins with the level above, so neither a tree nor a frequent
source is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored, with_position

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def row_digest(values: list[str]) -> str:
    """SQL for the digest of a row with these ``values``, which are SQL too.

    Each is written with its length in bytes, or as a dash for NULL, so no two rows read alike.
    """
    written = [f"coalesce(concat(octet_length(CAST({v} AS STRING)), ':', CAST({v} AS STRING)), '-')" for v in values]
    return f"sha2(concat({', '.join(written)}), 256)"


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``before`` and ``after``: the digests next to theirs in the hashed run.

    A node is ``(tree, at, digest)``, with ``at`` its place in the tree's level.
    """
    found = nodes.withColumn("slot", F.expr(f"at % {arity}"))
    for shift in range(1, arity):
        others = nodes.selectExpr("tree", "at AS sibling", f"digest AS shifted_{shift}")
        found = (found.withColumn("sibling", F.expr(f"at - slot + (slot + {shift}) % {arity}"))
                 .join(others, ["tree", "sibling"], "left").drop("sibling"))
    # From the first slot on, a shift by k leads k slots onwards, or around to the beginning.
    after = [f"IF(slot + {k} < {arity}, shifted_{k}, NULL)" for k in range(1, arity)]
    before = [f"IF(slot + {k} >= {arity}, shifted_{k}, NULL)" for k in range(1, arity)]
    return found.selectExpr(*nodes.columns, f"concat_ws('', {', '.join(before)}) AS before",
                            f"concat_ws('', {', '.join(after)}) AS after")


def hash_upwards(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels with siblings, lowest first, and each tree's last node ``(tree, digest, height)``.

    ``leaves`` are nodes with ``size``, the number of leaves of their tree.
    """
    largest, levels = leaves.agg(F.max("size")).first()[0] or 0, []
    nodes, tops = leaves, leaves.where("size = 1").selectExpr("tree", "digest", "0 AS height")
    while largest > 1:
        levels.append(stored(with_siblings(nodes.where("size > 1"), arity), "level"))
        nodes = levels[-1].where(f"at % {arity} = 0").selectExpr(
            "tree", f"at DIV {arity} AS at", f"(size + {arity - 1}) DIV {arity} AS size",
            "sha2(concat(before, digest, after), 256) AS digest")
        tops = tops.union(nodes.where("size = 1").selectExpr("tree", "digest", f"{len(levels)} AS height"))
        largest = -(-largest // arity)
    return levels, stored(tops, "tops")


def hand_down(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with the further columns of ``tops`` and a whole ``path`` up to where those end.

    ``tops`` has the last node of each tree with the ``path`` that leads on from there.
    """
    given = [c for c in tops.columns if c not in ("tree", "height", "path")]
    single = leaves.where("size = 1").join(tops.where("height = 0").drop("height"), "tree")
    above = None
    for height in range(len(levels), 0, -1):
        here = tops.where(f"height = {height}").selectExpr("tree", "0L AS parent", *given, "path")
        above = here if above is None else stored(above.selectExpr("tree", "at AS parent", *given, "path").union(here), "paths")
        level = levels[height - 1]
        above = level.withColumn("parent", F.expr(f"at DIV {arity}")).join(above, ["tree", "parent"]).selectExpr(
            *[c for c in level.columns if c not in ("before", "after")], *given,
            "concat(array(struct(before, after)), path) AS path")
    single = single.select(*leaves.columns, *given, "path")
    return single if above is None else above.select(*single.columns).union(single)


def folded(path: str, digest: str) -> str:
    """SQL for the root that ``digest`` leads to with the siblings on ``path``."""
    return f"aggregate({path}, {digest}, (node, s) -> sha2(concat(s.before, node, s.after), 256))"


def merkle_manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", key: str = "doc_id",
                    arity: int = ARITY, found: dict[str, str] | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, path, found_leaf)``, one row per input row.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its ``group`` and
    ``root`` that of the whole table. ``path`` holds the siblings from the leaf to the root:
    ``folded('path', 'leaf')`` is the root. ``found`` maps fields to SQL for their values in a
    copy that is to be checked; ``found_leaf`` is the digest with these.

    Groups are ordered by value and rows by ``key``, NULL first; rows with equal keys are
    ordered by their digests, so repeated rows and missing keys each keep a row. A single
    row's leaf is the root, and an empty table gives no rows.
    """
    found = found or {}
    leaves = with_position(rows.selectExpr(
        # A NULL group sorts before all others, the empty text included.
        f"coalesce(concat('+', CAST({group} AS STRING)), '') AS _group", f"{key} AS _key",
        f"{row_digest(list(fields))} AS digest", f"{row_digest([found.get(f, f) for f in fields])} AS found_leaf"),
        ["_group", "_key", "digest"], "leaves")
    # A group's start and size, per task that holds some of it: a frequent group is then no hot key.
    shares = leaves.groupBy("_group", "part").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    whole = shares.groupBy("_group").agg(F.min("first").alias("tree"), F.sum("n").alias("size"))
    starts = shares.join(whole, "_group").select("_group", "part", "tree", "size")
    leaves = stored(leaves.join(starts, ["_group", "part"]).selectExpr(
        "tree", "position - tree AS at", "size", "digest", "_key", "found_leaf"), "placed")

    levels, tops = hash_upwards(leaves, arity)
    groups = with_position(tops, ["tree"], "groups")
    outer = stored(groups.selectExpr("0L AS tree", "position AS at", f"{groups.count()}L AS size", "digest",
                                     "tree AS group_tree", "height AS group_height"), "group-leaves")
    outer_levels, root = hash_upwards(outer, arity)
    ends = hand_down(outer, outer_levels, root.selectExpr("tree", "height", "digest AS root", f"{NO_PATH} AS path"), arity)
    ends = stored(ends.selectExpr("group_tree AS tree", "group_height AS height", "digest AS subroot", "root", "path"), "ends")
    return hand_down(leaves, levels, ends, arity).selectExpr(
        f"_key AS {key}", "digest AS leaf", "subroot", "root", "path", "found_leaf")
