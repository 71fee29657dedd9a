"""Passages that repeat across documents, found by compact windows over min-hashes.

Tokens are runs of five words. In the Cartesian tree over a document's token hashes,
each node is the minimum of every subsequence that lies in its span and contains it, so
a few windows stand for all subsequences. Only nodes whose span holds a subsequence of
the least passage length matter, and these are exactly the minima of a sliding window of
that length. The start intervals of the windows of several hash functions are joined
within the document: where they overlap, the subsequences share one signature.

Equal signatures anywhere in the corpus are candidates. Each is linked to the first
occurrence of its signature, never to all others, and then verified word by word. Where
that fails, as after a common phrase, the passages that failed are compared once more among
themselves: by min-hashes of the tokens that they don't share with that first occurrence, and
finally by all of their words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from fleetlake.llm.tables import stored, text_bytes

TOKEN_WORDS = 5
LEAST_WORDS = 50
SPAN = LEAST_WORDS - TOKEN_WORDS + 1  # tokens in the shortest passage
SIMILARITY = 0.8
# Of SPAN tokens in each of two passages, so many in common make the similarity.
LEAST_SHARED = int(np.ceil(2 * SPAN * SIMILARITY / (1 + SIMILARITY)))
# Each signature joins two hash functions; a passage is found if one signature agrees.
# Two alone missed 32 of 400 50-word passages with one changed word; five missed none.
SIGNATURES = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0x165667B19E3779F9, 0xD6E8FEB86659FD93),
              (0xA0761D6478BD642F, 0xE7037ED1A0B428DB), (0x8EBC6AF09C88C6E3, 0x589965CC75374CC3),
              (0x1D8E4E27C47D124F, 0xEB44ACCAB455D165))
BLOCK = 1 << 20  # tokens of a very long text that are handled at once
STRIDE = 32  # tokens between places of one signature in a row; less than SPAN
ROWS_AT_ONCE = 1 << 17  # found rows that a task holds before it hands them on
CLIP = 64  # clips of the first occurrence are aligned to so many words and so shared


def tokens(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each run of ``TOKEN_WORDS`` words."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    runs = np.zeros(max(len(words) - TOKEN_WORDS + 1, 0), np.uint64)
    for i in range(TOKEN_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(runs)]
    return runs ^ (runs >> np.uint64(31))


def minimum_places(runs: np.ndarray, seed: int, without: np.ndarray | None = None) -> np.ndarray:
    """For each subsequence of ``SPAN`` tokens, the place of its smallest hash.

    Tokens marked in ``without`` count only where there are no others.
    """
    mixed = (runs ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    if without is not None:
        mixed = np.where(without, ~np.uint64(0), mixed)
    # The low bits hold the place, so that a minimum carries it and the first of equals wins.
    least = (mixed & ~np.uint64(2 * BLOCK - 1)) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < SPAN:
        least = np.minimum(least[:width - SPAN], least[SPAN - width:])
    return (least & np.uint64(2 * BLOCK - 1)).astype(np.int64)


def signature_groups(runs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(code, at, first, last)``: subsequences starting in first..last share a signature.

    ``at`` is the place of the first hash function's minimum, by which copies are aligned.
    """
    for block in range(0, max(len(runs) - SPAN + 1, 0), BLOCK):
        part = runs[block:block + BLOCK + SPAN - 1]
        for seeds in SIGNATURES:
            one, two = (minimum_places(part, seed) for seed in seeds)
            new = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
            last = np.append(new[1:], len(one)) - 1
            code = (part[one[new]] * np.uint64(seeds[0]) ^ part[two[new]]) * np.uint64(seeds[1])
            # Text that repeats itself has one signature over and over; a few places cover it.
            kept = np.append(True, (code[1:] != code[:-1]) | (new[1:] // STRIDE != new[:-1] // STRIDE))
            yield code[kept].view(np.int64), one[new[kept]] + block, new[kept] + block, last[kept] + block


def whole_codes(runs: np.ndarray) -> np.ndarray:
    """A 64-bit code for all words of each subsequence of ``SPAN`` tokens."""
    codes = np.zeros(max(len(runs) - SPAN + 1, 0), np.uint64)
    for i in [*range(0, SPAN - 1, TOKEN_WORDS), SPAN - 1]:
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + runs[i:i + len(codes)]
    return codes


def spot(at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number for the three places of a signature: both distances are below SPAN < 64."""
    return at * 4096 + (at - first) * 64 + at - last


def leftover_groups(runs: np.ndarray, known: np.ndarray, failed: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """As :func:`signature_groups`, by the tokens that are not ``known``, for the ``failed`` subsequences."""
    starts = np.flatnonzero(failed)
    for seed, _ in SIGNATURES:
        at = minimum_places(runs, seed, known)[starts]
        new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
        last = starts[np.append(new[1:], len(starts)) - 1]
        code = (runs[at[new]] ^ np.uint64(seed)) * np.uint64(0xC4CEB9FE1A85EC53)
        yield code.view(np.int64), at[new], starts[new], last


def _frames(found: Iterable[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of all arrays, handed on as soon as there are ``ROWS_AT_ONCE``."""
    def frame() -> pd.DataFrame:
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))

    held, rows = [], 0
    for arrays in found:
        held.append(arrays)
        rows += len(arrays[0])
        if rows >= ROWS_AT_ONCE:
            yield frame()
            held, rows = [], 0
    if held:
        yield frame()


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["bytes"], strict=True):
                words = text.lower().split()
                if len(words) >= LEAST_WORDS:
                    for code, at, first, last in signature_groups(tokens(words)):
                        yield code, np.full(len(code), doc), spot(at, first, last)

    return _frames(found(), ["code", "doc_id", "spot"])


def repeated_words(member: list[bytes], source: list[bytes]) -> list[tuple[int, int]]:
    """Stretches ``[from, to)`` of ``member`` made of passages that ``source`` holds too.

    A passage is ``LEAST_WORDS`` words of which enough tokens occur in the source.
    """
    known = np.isin(tokens(member), tokens(source))
    if len(known) < SPAN:
        return []
    total = np.append(0, np.cumsum(known))
    starts = np.flatnonzero(total[SPAN:] - total[:-SPAN] >= LEAST_SHARED)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > LEAST_WORDS)
    firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
    shared = np.flatnonzero(known)
    # Up to the outermost tokens in common; what the passages don't share around them stays.
    return [(int(shared[np.searchsorted(shared, first)]),
             int(shared[np.searchsorted(shared, last + SPAN) - 1]) + TOKEN_WORDS)
            for first, last in zip(firsts, lasts, strict=True)]


def candidate_regions(windows: DataFrame) -> DataFrame:
    """Where a document shares signatures ``(code, doc_id, spot)`` with the first document that has them.

    Rows ``(doc_id, from_word, to_word, source_id, source_from, source_to)``, one per
    stretch of the source that they align with. A signature that very many documents have costs one link for
    each of them; sorting finds its first occurrence without holding the group in memory.
    """
    return (windows.selectExpr(
                "doc_id", "spot",
                "first(struct(doc_id, spot)) OVER (PARTITION BY code ORDER BY doc_id, spot) AS source")
            .where("source.doc_id != doc_id")
            .selectExpr("doc_id", "source.doc_id AS source_id",
                        "shiftright(spot, 12) - shiftright(source.spot, 12) AS shift",
                        "shiftright(spot, 12) - (shiftright(spot, 6) & 63) AS first",
                        "shiftright(spot, 12) - (spot & 63) AS last")
            .groupBy("doc_id", "source_id", "shift")
            .agg(F.min("first").alias("from_word"), (F.max("last") + LEAST_WORDS).alias("to_word"))
            .selectExpr("doc_id", "from_word", "to_word", "source_id",
                        f"greatest(0, floor((from_word - shift) / {CLIP}) * {CLIP}) AS source_from",
                        f"ceil((to_word - shift) / {CLIP}) * {CLIP} AS source_to")
            # Text that repeats one word has an alignment at every place, all with the same source.
            .groupBy("doc_id", "source_id", "source_from", "source_to")
            .agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word")))


def _clips(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of each distinct place ``(doc_id, from_word, to_word)`` as one text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["doc_id"], batch["bytes"], batch["spans"], strict=True):
                words = text.lower().split()
                rows += [(doc, s["from_word"], s["to_word"], b" ".join(words[s["from_word"]:s["to_word"]]))
                         for s in spans]
            yield pd.DataFrame(rows, columns=["doc_id", "from_word", "to_word", "clip"])

    # As many places as texts: both are dealt by id, whatever their size.
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("from_word", "to_word")).alias("spans")).hint("merge")
    return (docs.join(wanted, "doc_id").select("doc_id", "bytes", "spans")
            .mapInPandas(cut, "doc_id long, from_word long, to_word long, clip binary"))


VERIFIED = "spot < 0"  # of the rows that _verified gives


def _verified(last: bool):
    """Verified stretches, and for all other passages the codes by which to compare them again.

    These stand for what a passage doesn't share with its source, or the ``last`` time for all
    of its words.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, at, source, own, other in zip(batch["doc_id"], batch["from_word"], batch["source_id"],
                                                   batch["own"], batch["other"], strict=True):
                words, shared = own.split(), other.split()
                runs = tokens(words)
                failed = np.ones(max(len(runs) - SPAN + 1, 0), bool)
                for a, b in repeated_words(words, shared):
                    failed[a:max(b - LEAST_WORDS + 1, a)] = False
                    yield of_pair(doc, source, [at + a], [at + b], [0], [-1])
                starts = np.flatnonzero(failed)
                if last and len(starts):
                    codes = whole_codes(runs)[starts].view(np.int64)
                    yield of_pair(doc, source, at + starts, at + starts + LEAST_WORDS, codes, 0 * starts)
                elif len(starts):
                    for code, place, low, high in leftover_groups(runs, np.isin(runs, tokens(shared)), failed):
                        yield of_pair(doc, source, at + low, at + high, code, spot(at + place, at + low, at + high))

    def of_pair(doc: int, source: int, start, end, code, spots) -> tuple[np.ndarray, ...]:
        return np.full(len(start), doc), np.full(len(start), source), start, end, code, spots

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(found(batches), ["doc_id", "source_id", "from_word", "to_word", "code", "spot"])

    return verify


def _checked(texts: DataFrame, windows: DataFrame, last: bool) -> DataFrame:
    """The rows of :func:`_verified` for all candidates that ``windows`` give."""
    regions = stored(candidate_regions(windows), "regions")
    own = regions.select("doc_id", "from_word", "to_word")
    source = regions.select("source_id", "source_from", "source_to").toDF(*own.columns)
    clips = stored(_clips(texts, own.union(source)), "clips")
    pairs = (regions.join(clips.withColumnRenamed("clip", "own"), own.columns)
             .join(clips.toDF("source_id", "source_from", "source_to", "other"),
                   ["source_id", "source_from", "source_to"]))
    return stored(pairs.select("doc_id", "from_word", "source_id", "own", "other").mapInPandas(
        _verified(last), "doc_id long, source_id long, from_word long, to_word long, code long, spot long"), "checked")


def _equal_passages(failed: DataFrame) -> DataFrame:
    """Stretches of passages whose ``code`` an earlier document has, as verified ones are given."""
    places = failed.select("code", "doc_id", "from_word").distinct()
    first = (places.groupBy("code").agg(F.min(F.struct("doc_id", "from_word")).alias("source"),
                                        F.max("doc_id").alias("last_id"))
             .where("last_id != source.doc_id").select("code", "source"))
    return (places.join(first, "code").where("doc_id != source.doc_id")
            .selectExpr("doc_id", "from_word", "source.doc_id AS source_id", "from_word - source.from_word AS shift")
            .selectExpr("*", "from_word - row_number() OVER"
                             " (PARTITION BY doc_id, source_id, shift ORDER BY from_word) AS run")
            .groupBy("doc_id", "source_id", "shift", "run")
            .agg(F.min("from_word").alias("from_word"), (F.max("from_word") + LEAST_WORDS).alias("to_word"))
            .select("doc_id", "from_word", "to_word", "source_id"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that an earlier document has as well.

    Rows ``(doc_id, from_word, to_word, source_id)``: the words ``from_word`` up to but not
    including ``to_word`` repeat text of ``source_id``, a smaller id, with a Jaccard
    similarity of 0.8 or more over runs of five words. Words lie between ASCII white space,
    from 0, and ASCII case is ignored. Repeats within one document are not reported. Rows
    without an id or a text are left out, and repeated rows count once.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes().alias("bytes"))
    first = _checked(texts, texts.mapInPandas(_windows, "code long, doc_id long, spot long"), last=False)
    again = _checked(texts, first.where(f"NOT {VERIFIED}").select("code", "doc_id", "spot").distinct(), last=True)
    return (first.union(again).where(VERIFIED).select("doc_id", "from_word", "to_word", "source_id")
            .union(_equal_passages(again.where(f"NOT {VERIFIED}"))).distinct())


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of the spans, which may overlap."""
    words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    kept, at = [], 0
    for first, end in sorted(spans):
        start, stop = words[first][0], words[min(end, len(words)) - 1][1]
        kept.append(text[at:max(start, at)])
        at = max(at, stop)
    return b"".join([*kept, text[at:]])


def _cut_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else t.decode() if s is None else
                      cut_words(t, [(x["first"], x["end"]) for x in s]).decode()
                      for t, s in zip(texts, spans, strict=True)], dtype=object)


# Spark would repeat a deterministic function where its result is filtered: each text cut twice, by two processes.
_without = pandas_udf(_cut_texts, StringType()).asNondeterministic()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut except where it occurs first.

    All columns are kept, and ``n_chars`` is counted anew for cut texts if there is one.
    Documents of which nothing is left go. Where ids are missing or repeated, rows are told
    apart by their place in the order of ids, those without an id last. ``docs`` is read
    several times, so it should be a stored table.
    """
    columns = docs.columns
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        docs = docs.withColumn("_row", F.col("doc_id").cast("long"))
    else:
        docs = stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn(
            "_row", F.monotonically_increasing_id()), "numbered")
    found = repeated_passages(docs.select(F.col("_row").alias("doc_id"), "text"))
    spans = stored(found.groupBy(F.col("doc_id").alias("_cut_row")).agg(
        F.collect_set(F.struct(F.col("from_word").alias("first"), F.col("to_word").alias("end"))).alias("_spans")),
        "spans")
    joined = docs.join(spans.hint("merge"), docs["_row"] == spans["_cut_row"], "left")
    cut = joined.withColumn("text", _without(docs["text"].cast("binary"), F.col("_spans")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.expr("IF(_spans IS NULL, n_chars, length(text))").cast(
            docs.schema["n_chars"].dataType))
    return cut.where("_spans IS NULL OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select(*columns)
