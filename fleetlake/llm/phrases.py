"""Phrases whose words belong together, mined with a compressed text index per shard.

Each shard of texts gets a bidirectional FM-index over its word ids. A phrase is an interval
of the index; extending all intervals by a word at once, to either side, lists every longer
phrase with its count. Counts are summed over the shards.

A phrase can't be more frequent than its parts. So words are counted first, then pairs of
frequent words, then longer phrases made of frequent pairs. What is frequent goes to the
shards as a bit table of fixed size: a full table lets more through to the sums, where the
exact limit is applied, and loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored, text_bytes

LONGEST = 4
LEAST_COUNT = 30
SHARD_BYTES = 3 << 20  # of text under one index
BATCH_ROWS = 500
TABLE_BITS = 25
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
BREAK = 0  # the word id between pieces of text


class WordIndex:
    """A bidirectional FM-index of word ids for phrases of up to ``depth`` words.

    Row i of a side stands for the i-th place of the text, ordered by the words from there on
    (or, on the other side, by the words before it), and holds the word next to it. A phrase is
    ``(start, other, size)``: where its rows begin on each side, and their number.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        ids = np.append(ids, BREAK)
        self.ids, self.n, self.depth, self.sides = ids, len(ids), depth, {}
        count = np.bincount(ids)
        start = np.cumsum(count) - count
        self.words = np.flatnonzero(count[1:]) + 1
        self.phrases = np.array([start[self.words], start[self.words], count[self.words]])

    def side(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The neighbour of each row, and all ``neighbour * n + row``, sorted; made when first used."""
        if side not in self.sides:
            self.sides[side] = self._sorted_side(side)
        return self.sides[side]

    def _sorted_side(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids[::-1] if side else self.ids
        rank, length = ids.astype(np.int64), 1
        while True:  # from ranks by so many words to ranks by twice as many
            rank = rank * (rank.max() + 1) + np.roll(rank, -length)
            length *= 2
            if length >= self.depth:
                break
            _, rank = np.unique(rank, return_inverse=True)
        neighbour = np.roll(ids, 1)[np.argsort(rank)].astype(np.int64)
        return neighbour, np.sort(neighbour * self.n + np.arange(self.n))

    def extended(self, phrases: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases with one word more, before (side 0) or behind (side 1).

        Returns the new phrases, the word of each, and the place of the one that it extends.
        """
        neighbour, by_word = self.side(side)
        start, other, size = phrases if side == 0 else phrases[[1, 0, 2]]
        place = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + start[place]
        width = int(neighbour.max()) + 1
        pairs, count = np.unique(place * width + neighbour[rows], return_counts=True)
        origin, word = pairs // width, pairs % width
        before = np.cumsum(count) - count  # of the same phrase with smaller words, after the next line
        before -= before[np.searchsorted(origin, origin)]
        new = np.array([np.searchsorted(by_word, word * self.n + start[origin]), other[origin] + before, count])
        real = word != BREAK
        return (new if side == 0 else new[[1, 0, 2]])[:, real], word[real], origin[real]


def _word_slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (second >> np.uint64(TABLE_BITS))) & np.uint64((1 << TABLE_BITS) - 1)


def _bit_table(slots: DataFrame) -> np.ndarray:
    """A table of 2 ** TABLE_BITS bits that is set at each ``slot``; 64 of them make a row."""
    rows = slots.groupBy(F.expr("slot DIV 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    rows = rows.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def _known(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """``(lang, word ids, words)`` of each shard; id 0 is a break, and id k the word k - 1."""
    waiting: dict[str, list[bytes]] = {}
    size = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["bytes"], strict=True):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] += len(waiting[lang][-1])
            if size[lang] >= SHARD_BYTES:
                yield lang, *_word_ids(waiting.pop(lang))
                size[lang] = 0
    for lang, texts in waiting.items():
        yield lang, *_word_ids(texts)


def _word_ids(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    # Every sign that ends a piece becomes a full stop, which no word holds.
    text = (b". " + b". ".join(texts)).translate(LOWER).replace(b".", b" . ").strip()
    coded = pc.ascii_split_whitespace(pa.array([text.decode()])).flatten().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary[1:].cast(pa.binary()).to_pylist()


Found = Iterator[tuple[list[np.ndarray], np.ndarray]]  # the words of each phrase, first to last, and its count


def _all_words(ids: np.ndarray, words: list[bytes]) -> Found:
    yield [np.arange(1, len(words) + 1)], np.bincount(ids, minlength=len(words) + 1)[1:]


def _pairs(known_words: np.ndarray) -> Callable[[np.ndarray, list[bytes]], Found]:
    def pairs(ids: np.ndarray, words: list[bytes]) -> Found:
        known = np.append(False, _known(known_words, _word_slots(words) & np.uint64((1 << TABLE_BITS) - 1)))
        index = WordIndex(np.where(known[ids], ids, BREAK), 2)
        found, first, second = index.extended(index.phrases, 0)
        yield [first, index.words[second]], found[2]

    return pairs


def _longer(known_pairs: np.ndarray) -> Callable[[np.ndarray, list[bytes]], Found]:
    def longer(ids: np.ndarray, words: list[bytes]) -> Found:
        slots = np.append(np.uint64(0), _word_slots(words))

        def fits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return _known(known_pairs, _pair_slots(slots[first], slots[second]))

        together = fits(ids[:-1], ids[1:]) & (ids[:-1] != BREAK) & (ids[1:] != BREAK)
        index = WordIndex(np.where(np.append(together, False) | np.append(False, together), ids, BREAK), LONGEST)
        found, first, origin = index.extended(index.phrases, 0)
        phrase = [first, index.words[origin]]
        for side in (0, 1):  # three words by one before a pair, four by one behind these
            keep = fits(*phrase[:2]) if side == 0 else slice(None)
            phrase = [w[keep] for w in phrase]
            found, word, origin = index.extended(found[:, keep], side)
            phrase = [w[origin] for w in phrase]
            keep = fits(word, phrase[0]) if side == 0 else fits(phrase[-1], word)
            phrase = [w[keep] for w in ([word, *phrase] if side == 0 else [*phrase, word])]
            found = found[:, keep]
            yield phrase, found[2]

    return longer


def _summed(texts: DataFrame, count: Callable[[np.ndarray, list[bytes]], Found]) -> DataFrame:
    """``(lang, phrase, length, f)``: what ``count`` finds in each shard, added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _shards(batches):
            strings = pa.array(words, pa.binary())
            for phrase, f in count(ids, words):
                text = [strings.take(pa.array(w - 1)) for w in phrase]
                text = pc.binary_join_element_wise(*text, b" ") if len(text) > 1 else text[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(f)), text.cast(pa.string()), pa.repeat(np.int32(len(phrase)), len(f)),
                     pa.array(f, pa.int64())], ["lang", "phrase", "length", "f"])

    found = texts.mapInArrow(run, "lang string, phrase string, length int, f long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least_count`` times, and each language's words.

    ``(lang, phrase, length, f)`` and ``(lang, n)``.
    """
    # Texts reach Python in small batches, so that a worker holds little besides its index.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("bytes"))
    mask = (1 << TABLE_BITS) - 1
    all_words = stored(_summed(texts, _all_words), "words")
    frequent = all_words.where(f"f >= {least_count}")
    known = _bit_table(frequent.selectExpr(f"xxhash64(phrase) & {mask} AS slot"))
    pairs = stored(_summed(texts, _pairs(known)).where(f"f >= {least_count}"), "pairs")
    known = _bit_table(pairs.selectExpr("split(phrase, ' ') AS w").selectExpr(
        f"(xxhash64(w[0]) ^ shiftrightunsigned(xxhash64(w[1]), {TABLE_BITS})) & {mask} AS slot"))
    longer = stored(_summed(texts, _longer(known)).where(f"f >= {least_count}"), "longer-phrases")
    return frequent.union(pairs).union(longer), all_words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, most: int = 2000) -> DataFrame:
    """Each language's ``most`` closest phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts a phrase of two to four words. Cut in two, its parts occur ``l`` and ``r``
    times, and the score is the share that ``a`` has in their mean, in millionths, at the cut
    where that is least. A phrase is left out if four fifths of its places lie in one longer
    phrase. ``n`` counts the language's words.

    Words lie between blanks and tabs, A-Z is folded, and no phrase crosses a full stop,
    comma, colon, semicolon, exclamation or question mark or a line's end. A NULL language
    is ``und``, a NULL text is empty, and repeated rows count each time.
    """
    counts, sizes = phrase_counts(docs, least_count)
    candidates = counts.where("length > 1").selectExpr("lang", "phrase", "length", "f AS a", "split(phrase, ' ') AS w")
    parts = candidates.selectExpr("*", "explode(sequence(1, length - 1)) AS cut").selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(w, 1, cut), ' ') AS first",
        "array_join(slice(w, cut + 1, length), ' ') AS rest")
    part = counts.select("lang", "phrase", "f")
    # The quotient of two decimals by DIV is exact and rounded down.
    scored = (parts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
              .selectExpr("lang", "phrase", "a", "struct((2000000 * CAST(a AS DECIMAL(20,0))) DIV"
                          " (CAST(l AS DECIMAL(20,0)) + r) AS score, cut, l, r) AS at")
              .groupBy("lang", "phrase", "a").agg(F.min("at").alias("at")))
    # A longer phrase is no more frequent than one between the two, so one word more is enough.
    inside = (candidates.where("length > 2").selectExpr(
        "lang", "a AS longer", "explode(array(array_join(slice(w, 1, length - 1), ' '),"
                               " array_join(slice(w, 2, length), ' '))) AS phrase")
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 5 * CAST(longer AS DECIMAL(20,0)) < 4 * CAST(a AS DECIMAL(20,0))")
    ranked = kept.selectExpr("lang", "phrase", "a", "at.l", "at.r", "at.score").selectExpr(
        "*", "CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS BIGINT) AS rank")
    return ranked.where(f"rank <= {most}").join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
