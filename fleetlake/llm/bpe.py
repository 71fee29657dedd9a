"""Byte-pair encoding and decoding of whole texts with a vocabulary file.

A word starts as a doubly linked list of symbols. A priority queue holds the ranks of the
pairs that can be merged; the lowest rank is merged first, and entries whose pair has gone
meanwhile are skipped. Words are encoded once and then looked up. Decoding puts the
vocabulary's strings together again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fleetlake.llm.tables import text_bytes

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 400_000
LONGEST_CACHED = 64  # bytes; longer words are rare
SHORT_WORD = 10  # only so long are words with capitals or marks kept as they are
PUNCTUATION = b".,;:!?*#$%&|()\"-"


class Merges:
    """The merge table: symbols of a word in, token ids out."""

    def __init__(self, model: dict):
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.merged = {(self.ids[left], self.ids[right]): (rank, self.ids[left + right])  # by the two symbols
                       for rank, (left, right) in enumerate(model["merges"])}

    def encode(self, word: str) -> list[int]:
        ids, rank_of = self.ids, self.merged.get
        symbols = [ids[c] for c in word[:-1]]
        symbols.append(ids[word[-1] + self.end])
        n = len(symbols)
        queue = []
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            found = rank_of(pair)
            if found:
                queue.append((found, at))
        if not queue:
            return symbols
        heapify(queue)
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        symbols.append(-1)  # stands beyond the end, where nothing merges
        while queue:
            found, at = heappop(queue)
            right = after[at]
            # A merge of either symbol has changed the pair; ranks are unique, so equal ones mean the same pair.
            if rank_of((symbols[at], symbols[right])) is not found:
                continue
            merged = symbols[at] = found[1]
            symbols[right] = -1
            right = after[at] = after[right]
            before[right] = at
            found = rank_of((merged, symbols[right]))
            if found:
                heappush(queue, (found, at))
            left = before[at]
            if left >= 0:
                found = rank_of((symbols[left], merged))
                if found:
                    heappush(queue, (found, left))
        return [s for s in symbols if s >= 0]


class WordEncoder(dict):
    """Token ids by word as little-endian bytes, filled as words are met.

    Words lie between ASCII white space, which the vocabulary drops, so a word's tokens
    don't depend on its neighbours. Special tokens inside a text become their own ids.
    """

    def __init__(self, path: str):
        super().__init__()
        rules = Tokenizer.from_file(path)
        self.normalized, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.merges = Merges(content["model"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else "(?!)")

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if stem.isalpha() and (len(stem) < len(word) or not word.islower()):
            # ASCII letters, then marks: two pieces, of which each comes back in many words.
            found = self[stem.lower()] + (self[word[len(stem):]] if len(stem) < len(word) else b"")
            if len(word) <= SHORT_WORD:
                self[word] = found
            return found
        if word.isalpha():
            ids = self.merges.encode(word.decode())
        else:
            ids = []
            for part in self.special_pattern.split(word.decode()):
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for piece, _ in self.split(self.normalized(part)):
                        ids += self.merges.encode(piece)
        found = array("i", ids).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from one task to the next."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def token_strings(path: str) -> pa.Array:
    known = Tokenizer.from_file(path)
    return pa.array([known.id_to_token(i) for i in range(known.get_vocab_size())])


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column | str = "text", vocabulary: str | None = None) -> Column:
    """The token ids of each text as an array; a NULL, empty or blank text has none.

    ``vocabulary`` is the file of a word-level BPE tokenizer that drops white space; without
    it, that of the folder in ``TOKENIZER_DIR`` is taken.
    """
    path = vocabulary_path(vocabulary)

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        words = word_encoder(path)
        found = [words.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text_bytes(text))


def decode(ids: Column | str, vocabulary: str | None = None) -> Column:
    """The text of each array of token ids: their strings with a blank between them.

    The vocabulary marks word ends itself, and special tokens are written out. NULL and
    an empty array give an empty text.
    """
    path = vocabulary_path(vocabulary)

    @arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        strings = token_strings(path).take(arrays.flatten())
        offsets = pc.subtract(arrays.offsets, arrays.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), " ")

    return texts(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))
