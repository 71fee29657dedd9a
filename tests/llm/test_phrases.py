"""Collocations against a count of all phrases, on made-up texts with frequent word groups."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import phrases


def all_phrases(texts):
    """The count of each phrase of up to four words, by language."""
    found = Counter()
    for lang, text in texts:
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", low):
            w = re.findall("[^ \t]+", piece)
            found.update(("und" if lang is None else lang, " ".join(w[i:i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    return found


def closest(found, least, most):
    candidates, out = {k: a for k, a in found.items() if " " in k[1] and a >= least}, {}
    for (lang, phrase), a in candidates.items():
        w = phrase.split(" ")
        if any(o[0] == lang and f" {phrase} " in f" {o[1]} " and o[1] != phrase and 100 * f >= 80 * a
               for o, f in candidates.items()):
            continue
        cuts = [(found[lang, " ".join(w[:k])], found[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, phrase.encode(), *cuts[k]))
    n = Counter()
    for (lang, phrase), f in found.items():
        n[lang] += f * (" " not in phrase)
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for lang, rows in out.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most]))


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(6), []
    vocabulary = ["New", "york", "city", "of", "THE", "über", "a\x00b", "語", "x-y", " z"]
    for i in range(300):
        words = [rng.choice(["new York", "the city of", "a b c d e", *vocabulary]) + rng.choice([" ", "  ", "\t", " ", ", ", ".\n"])
                 for _ in range(rng.randint(0, 60))]
        out.append((rng.choice(["en", "en", "de", None, ""]), "".join(words)))
    return out + [("en", None), (None, "..."), ("en", "same same same " * 50), ("solo", "once only")]


def test_collocations_equal_a_full_count(spark, texts):
    docs = spark.createDataFrame([(*t, 1, "f") for t in texts], "lang string, text string, a int, f string").repartition(7)
    found = all_phrases(texts)
    for least, most in ((30, 2000), (5, 11)):
        got = sorted(map(tuple, phrases.collocations(docs, least, most).collect()))
        assert got == closest(found, least, most) and len(got) > 10
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_index_counts_by_extension_to_either_side():
    ids = np.random.default_rng(2).integers(0, 6, 500)
    index = phrases.WordIndex(ids, 4)
    text = [*ids.tolist(), 0]
    for sides in ((0, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 1)):
        found, names = index.phrases, [[w] for w in index.words.tolist()]
        for side in sides:
            found, word, origin = index.extended(found, side)
            names = [([w, *names[o]] if side == 0 else [*names[o], w]) for w, o in zip(word.tolist(), origin, strict=True)]
        want = Counter(tuple(text[i:i + 4]) for i in range(len(text) - 3) if 0 not in text[i:i + 4])
        assert {tuple(n): int(f) for n, f in zip(names, found[2], strict=True)} == want
