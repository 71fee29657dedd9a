"""Benchmark decontamination by exact word windows, in DataFrame operations only.

Every run of 13 words of a test item goes into a small table that each executor holds.
One pass over the documents looks up the beginning of every window in a bit table, writes
out only the windows that may be known, and verifies these word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored, text_key

WINDOW_WORDS = 13
# A table of at most so many windows (some 200 bytes each) is sent to every executor;
# a larger one is joined by shuffling instead.
BROADCAST_WINDOWS = 500_000
# The bit table has eight slots or more for each window, within these bounds. Only beyond some
# 500,000 windows does it get fuller, and lets more of the corpus through to verification.
LEAST_SLOTS, MOST_SLOTS = 1 << 18, 1 << 22
HEAD_WORDS = 3

# Words are ASCII letters and digits and everything beyond ASCII, with A-Z folded.
_GAPS = "[\\\\x00-\\\\x2F\\\\x3A-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F]+"
WORDS = ("array_remove(split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
         f" '{_GAPS}'), '')")
N_WORDS = f"CAST(IF(text IS NULL, 0, size(array_remove(split(text, '{_GAPS}'), ''))) AS BIGINT)"


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(passage, length, item_ids)`` for every distinct window of the test items.

    An item shorter than the window is one window; one without words has none. The windows
    of an item without an id count like all others, but name no item.
    """
    return (benchmark.selectExpr("item_id", f"{WORDS} AS words")
            .where("size(words) > 0").selectExpr("*", f"least({window}, size(words)) AS length")
            .selectExpr("*", "explode(sequence(0, size(words) - length)) AS at")
            .selectExpr("item_id", "length", "array_join(slice(words, at + 1, length), ' ') AS passage")
            .groupBy("passage", "length").agg(F.collect_set("item_id").alias("item_ids")))


def slots_for(n_windows: int) -> int:
    """Size of the bit table for so many test windows, a power of two."""
    return min(max(LEAST_SLOTS, 1 << (8 * n_windows).bit_length()), MOST_SLOTS)


def _slot(words: str, at: str, head: int, slots: int) -> str:
    return f"pmod(xxhash64({', '.join(f'{words}[{at} + {k}]' for k in range(head))}), {slots})"


def _bit_table(windows: DataFrame, head: int, slots: int) -> DataFrame:
    """One row: an array that is true at the slots where some window begins."""
    taken = (windows.selectExpr("split(passage, ' ') AS words").selectExpr(f"{_slot('words', '0', head, slots)} AS id")
             .distinct().withColumn("taken", F.lit(True)))
    return (windows.sparkSession.range(slots).join(taken, "id", "left")
            .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("taken", F.lit(False)).alias("taken"))))
                 .alias("slots")).selectExpr("slots.taken AS taken"))


def window_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per distinct text with a hit: ``(text_key, n_hit, item_ids)``.

    ``n_hit`` counts the words inside any occurrence of a test window.
    """
    windows = stored(item_windows(benchmark, window), "item-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # as many as a window has words
    head = min([HEAD_WORDS, *lengths])
    n_windows = windows.count()
    slots = slots_for(n_windows)
    taken = stored(_bit_table(windows, head, slots), "item-slots").scalar()
    if n_windows <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = docs.select(text_key().alias("text_key"), F.expr(WORDS).alias("words"), taken.alias("taken"))
    maybe = texts.selectExpr(
        "text_key", "words",
        f"filter(IF(size(words) >= {head}, sequence(0, size(words) - {head}), array()),"
        f" i -> taken[{_slot('words', 'i', head, slots)}]) AS starts")
    sizes = ", ".join(map(str, lengths)) or "0"
    passages = maybe.selectExpr("text_key", f"""inline(flatten(transform(starts, i -> transform(
        filter(array({sizes}), n -> i + n <= size(words)),
        n -> struct(i AS at, n AS n, array_join(slice(words, i + 1, n), ' ') AS passage)))))""")
    found = passages.join(windows, "passage").where("n = length")
    return (found.groupBy("text_key")
            .agg(F.collect_set(F.struct("at", "n")).alias("places"), F.collect_set("item_ids").alias("ids"))
            .selectExpr("text_key", "array_distinct(flatten(ids)) AS item_ids",
                        "size(array_distinct(flatten(transform(places, p -> sequence(p.at, p.at + p.n - 1)))))"
                        " AS n_hit"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  least_percent: int = 5) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)``, one row per input row.

    A document is contaminated when test windows cover at least ``least_percent`` of its
    words. A NULL or wordless text has no words and is clean; without test items every
    document is clean. Repeated rows and rows without an id each keep a row of their own.
    """
    hits = window_hits(docs, benchmark, window)
    return (docs.select("doc_id", text_key().alias("text_key"), F.expr(N_WORDS).alias("n_words"))
            .join(hits, "text_key", "left")
            .selectExpr("doc_id", "n_words", "CAST(coalesce(n_hit, 0) AS BIGINT) AS n_hit",
                        "coalesce(item_ids, array()) AS item_ids",
                        f"coalesce(100L * n_hit >= {least_percent}L * n_words, false) AS contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      least_percent: int = 5) -> DataFrame:
    """``docs`` without the contaminated ones; all columns are kept."""
    hits = stored(window_hits(docs, benchmark, window).selectExpr("text_key AS _hit_key", "n_hit AS _n_hit"), "hits")
    return (docs.join(hits, text_key(docs["text"]) == hits["_hit_key"], "left")
            .where(F.expr(f"_n_hit IS NULL OR 100L * _n_hit < {least_percent}L * {N_WORDS}"))
            .drop("_hit_key", "_n_hit"))
