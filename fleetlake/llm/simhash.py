"""SimHash near-duplicate groups by multi-index hashing.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles. Two fingerprints that differ in at most three bits differ in at
most one bit in one of their two 32-bit halves, so each half is a table: looking up
a half and the 32 values one bit away from it finds every close fingerprint, and the
full distance of each find is then checked.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetlake.llm.components import connected_components
from fleetlake.llm.tables import stored, text_bytes

HASH_SEED = 42
SEGMENT_BITS = 32


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """Unsigned XXH64 of each run of ``length`` words, repeats included.

    Words are separated by ASCII white space and compared without ASCII case; a text
    with fewer words is one shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= length:
        return [digest(joined, HASH_SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    stop = len(words) - length + 1
    return [digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:stop].tolist(), ends[length - 1:].tolist(), strict=True)]


def fingerprint(hashes: Iterable[int]) -> int:
    """Bit i is set when it is set in more than half of the hashes; signed 64 bits."""
    values = np.array(hashes, np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):  # bounds the bit matrix of a very long text
        part = values[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(values), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, *keys: str) -> DataFrame:
    """``(doc_id, *keys, fp)`` for every row; a NULL or wordless text has fingerprint zero."""
    @pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(shingle_hashes(t, shingle_words)) for t in texts], dtype="int64")

    return docs.select("doc_id", *keys, of_text(text_bytes()).alias("fp"))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_bits`` (up to 3) apart.

    ``prints`` has one distinct column ``fp``. A half one bit away has the other
    parity, so only halves of even parity enumerate their neighbours; each pair is
    still found, with half the look-ups.
    """
    if not 0 <= max_bits < 4:
        raise ValueError("two segments with balls of one bit find distances up to 3")
    halves = prints.selectExpr(
        "fp", f"explode(array(struct(0 AS seg, fp & 4294967295L AS half),"
              f" struct(1 AS seg, shiftrightunsigned(fp, {SEGMENT_BITS}) AS half))) AS s").select("fp", "s.*")
    ball = halves.selectExpr(
        "fp AS a", "seg",
        "explode(IF(bit_count(half) % 2 = 0,"
        f" concat(array(half), transform(sequence(0, {SEGMENT_BITS - 1}), i -> half ^ shiftleft(1L, i))),"
        " array(half))) AS half")
    # Equal halves are met from both sides and kept once; halves a bit apart are met once.
    return (ball.join(halves.withColumnRenamed("fp", "b"), ["seg", "half"])
            .where(f"a != b AND bit_count(a ^ b) <= {max_bits}")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b"))


def _with_root(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints``, one row per fingerprint, with ``root``, the same for a whole group."""
    roots = connected_components(close_fingerprints(prints.select("fp"), max_bits)).toDF("fp", "root")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups: ``(doc_id, fp, component_id)``, one row per input row.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` apart, the document's own included. Equal
    fingerprints are one node of the graph, so groups of copies cost one look-up.
    Rows with a NULL id take part but never name a group (a group without any id has a
    NULL name); repeated rows stay repeated, and an empty table gives an empty result.
    """
    prints = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    placed = _with_root(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), max_bits)
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = placed.join(named, "root").select("fp", "component_id")
    return prints.join(names, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: that of the smallest id.

    All columns are kept. Rows are told apart by their place in the table, not by id, so
    missing and repeated ids are safe. A row without an id stays only where no row of its
    group has one; among rows of the same id the smallest hash of the text decides.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    prints = stored(with_fingerprint(numbered.withColumn("_hash", F.xxhash64("text")), shingle_words, "_row", "_hash"),
                    "fingerprints")
    first = prints.groupBy("fp").agg(F.expr("min(struct(doc_id IS NULL AS no_id, doc_id, _hash, _row)) AS first"))
    placed = _with_root(first, max_bits)
    kept = placed.groupBy("root").agg(F.min("first").getField("_row").alias("_kept_row"))
    extra = prints.join(placed.join(kept, "root").select("fp", "_kept_row"), "fp").where("_row != _kept_row")
    return numbered.join(extra.select("_row"), "_row", "left_anti").select(*docs.columns)
