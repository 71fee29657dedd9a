"""Packing documents into token sequences of a fixed length by sums of squares.

Each piece goes to the open sequence that leaves the smallest sum of squared counts of
open sequences per remaining gap. That keeps a mixed stock of gaps, so that nearly every
later piece finds one that it fills.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlake.llm.tables import stored, text_bytes

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PIECES_PER_PART = 100_000
ROWS_AT_ONCE = 1000
CACHED_WORDS = 250_000
SHORT_WORD = 12  # longer words with punctuation after them are rare and not kept
PUNCTUATION = b".,;:!?*#$%&|()\"-"


class ByteSigns(dict):
    """The characters by which the merge table writes the bytes of a character."""

    def __missing__(self, character: str) -> str:
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        signs = self[character] = level.pre_tokenize_str(character)[0][0]
        return signs


class WordTokens(dict):
    """Token ids (little-endian, 4 bytes each) by word, filled as words are met.

    The vocabulary lower-cases, drops white space and splits letters from everything
    else, so a word's ids don't depend on its neighbours. Plain words, with or without
    punctuation after them, go straight to the merge table; all others take the
    tokenizer's whole path.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.signs = ByteSigns()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        letters = unicodedata.normalize("NFC", stem.decode()).lower()
        if not letters.isalpha() or "σ" in letters or "ς" in letters:
            ids = self._encode(word)
        elif len(stem) < len(word):
            ids = self[stem] + self._tail(word[len(stem):])
            if len(word) > SHORT_WORD:
                return ids
        else:
            signs = letters if letters.isascii() else "".join(map(self.signs.__getitem__, letters))
            ids = np.array([t.id for t in self.merge(signs)], "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _tail(self, marks: bytes) -> bytes:
        ids = self.get(marks)
        if ids is None:
            ids = self[marks] = self._encode(marks)
        return ids

    def _encode(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Every document's tokens, ended by id 0, cut into pieces of at most ``capacity``.

    Rows ``(doc_id, piece, start, length, ids_crc32)``, plus ``ids`` when asked for. A
    NULL or empty text is one piece that holds only the end token.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["bytes"], strict=True):
                if len(rows) >= ROWS_AT_ONCE:
                    yield frame(rows)
                    rows = []
                ids = words.of_text(text) + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype("int32")) if with_ids else row)
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("bytes")).mapInPandas(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int, weigh: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece, placed in the given order.

    A piece takes a gap that it fills, else the gap whose use leaves the smallest sum of
    squares, and a new sequence only where it fits nowhere. Without ``weigh`` it takes the
    smallest gap that holds it.
    """
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        gap = size if counts[size] else 0
        if not gap:
            # Half the growth of the sum: a gap g loses one sequence, g - size gains one.
            gaps = counts[size:]
            growth = np.where(gaps > 0, counts[:len(gaps)] - gaps if weigh else 0, capacity * len(lengths))
            best = int(np.argmin(growth))
            gap = best + size if gaps[best] else 0
        if gap:
            place = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, place, used = capacity, used, used + 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(place)
            counts[gap - size] += 1
    return sequence, offset


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece, longest first by sums of squares.

    The pieces of all sequences that stay unfilled are then placed once more, each in the
    smallest gap that holds it, which is kept where it takes fewer sequences.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[order], offset[order] = sum_of_squares(lengths[order], capacity)
    unfilled = np.bincount(sequence, lengths) < capacity
    loose = order[unfilled[sequence[order]]]
    again, at = sum_of_squares(lengths[loose], capacity, weigh=False)
    if len(loose) and again.max() + 1 < unfilled.sum():
        sequence[loose], offset[loose] = np.flatnonzero(unfilled)[again], at
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is filled from 0 on.

    ``pieces`` is a stored table whose column ``piece_key`` tells all rows apart. They are
    dealt at random into parts of about ``PIECES_PER_PART``, packed by length alone, and get
    their places by a join. The parts are so large that their few unfilled sequences don't
    count, and their number grows with the input.
    """
    parts = pieces.count() // PIECES_PER_PART + 1

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_pieces(part["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece_key": part["piece_key"], "sequence_id": sequence * parts + part["part"],
                             "offset": offset})

    dealt = pieces.selectExpr("piece_key", "length", f"pmod(xxhash64(piece_key), {parts}) AS part")
    placed = dealt.groupBy("part").applyInPandas(pack, "piece_key long, sequence_id long, offset long")
    return pieces.join(placed, "piece_key").drop("piece_key")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    ``vocabulary`` is the file of a word-level BPE tokenizer; without it, that of the
    folder in ``TOKENIZER_DIR`` is taken. Every row of ``docs`` is packed, repeated ids
    and missing ones included; an empty table gives no pieces.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(docs, path, capacity, with_ids).withColumn("piece_key", F.monotonically_increasing_id())
    return pack_pieces(stored(pieces, "pieces"), capacity)
