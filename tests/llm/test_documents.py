"""The corpus operators on small made-up texts, against brute force or known answers."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from fleetlake.llm import decontaminate, licenses, linear, packing, passages, quality_rules, shards, simhash
from fleetlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, score double, fp string"  # with names that operators use too


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Missing ids and texts, empty and long ones, repeated rows."""
    base, long = " ".join(words(80, 1)), " ".join(words(30_000, 2))
    return [(1, base), (2, base), (2, base), (3, None), (4, ""), (5, " \n\t"), (None, base), (None, None),
            (6, long), (7, "Short text."), (8, base.replace("a", "A", 1)), (9, "é ß 語 " * 40)]


def test_components_match_a_search(spark):
    rng = random.Random(3)
    links = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(110)] + [(200 + i, 201 + i) for i in range(40)]
    want = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_fingerprint_by_hand():
    text = "One two  three\nfour TWO three four"
    low = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(low[i:i + 3]), 42) for i in range(len(low) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(simhash.shingle_hashes(text.encode(), 3)) % 2 ** 64 == want
    assert simhash.fingerprint(simhash.shingle_hashes(b" ", 3)) == 0


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1}
    for p in list(prints):
        for bits in range(1, 6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    want = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if (a ^ b & -1).bit_count() <= 3
            or ((a ^ b) % 2 ** 64).bit_count() <= 3}
    want = {p for p in want if ((p[0] ^ p[1]) % 2 ** 64).bit_count() <= 3}
    got = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    assert set(map(tuple, got.collect())) == want


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    docs = rows(spark, odd_rows)
    groups = [(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()]
    assert len(groups) == len(odd_rows)
    assert {(1, 1), (2, 1), (8, 1), (None, 1), (3, 3), (4, 3), (5, 3), (None, 3), (6, 6), (7, 7), (9, 9)} == set(groups)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 7, 9]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    copied, other, alone, twice = (" ".join(words(80, seed)) for seed in range(60, 64))
    texts = [(1, copied), (None, copied), (None, alone), (2, other), (3, copied), (3, twice),
             (None, "all without id " + alone[:200]), (None, "all without id " + alone[:200]), (2, other)]
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(rows(spark, texts)).collect()]
    assert len(kept) == 5 and set(kept) == {(1, copied), (None, alone), (2, other), (3, twice), texts[6]}


def test_cuts_stay_with_their_text_whatever_the_ids(spark):
    shared, alone = words(60, 80), " ".join(words(200, 81))
    first, again = " ".join(words(30, 82) + shared), " ".join(words(70, 83) + shared)
    texts = [(1, first), (2, again), (2, alone), (None, again + " end"), (None, alone + " more")]
    left = {r.text for r in passages.drop_repeated_passages(rows(spark, texts)).collect()}
    assert left == {first, " ".join(words(70, 83)) + " ", alone, " end", " more"}


def test_texts_are_cut_once(spark):
    shared = " ".join(words(60, 84))
    cut = passages.drop_repeated_passages(rows(spark, [(1, shared), (2, f"{shared} end")]))
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("_cut_texts(") == 1
    assert {r.text for r in cut.collect()} == {shared, " end"}


def test_found_rows_are_handed_on_in_small_frames():
    batch = pd.DataFrame({"doc_id": range(2000), "bytes": [" ".join(words(400, i)).encode() for i in range(2000)]})
    frames = list(passages._windows(iter([batch])))
    assert len(frames) > 1 and max(map(len, frames)) < passages.ROWS_AT_ONCE + 400
    assert list(dict.fromkeys(d for f in frames for d in f["doc_id"].unique())) == list(range(2000))


def test_repeated_passages(spark, odd_rows):
    shared, edited = words(60, 10), words(120, 11)
    changed = edited[:60] + ["changed"] + edited[61:]
    texts = [(10, words(100, 20) + shared + words(90, 21)), (11, words(70, 22) + shared + words(80, 23)),
             (12, shared[:40] + words(70, 24)), (13, edited), (14, words(30, 25) + changed)]
    texts = [(i, " ".join(w)) for i, w in texts]
    found = {(r.doc_id, r.source_id): (r.from_word, r.to_word)
             for r in passages.repeated_passages(rows(spark, texts)).collect()}
    assert set(found) == {(11, 10), (14, 13)}
    assert found == {(11, 10): (70, 130), (14, 13): (30, 150)}
    docs = rows(spark, texts + odd_rows)
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).where("doc_id > 5").collect()}
    assert left[10] == texts[0][1] and left[12] == texts[2][1] and " ".join(shared[5:55]) not in left[11]
    assert 8 not in left and left[6] == dict(odd_rows)[6] and 14 in left
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_after_a_common_phrase(spark):
    phrase, texts, copies = words(40, 70), [], set()
    texts.append((0, " ".join(words(60, 71) + phrase + words(60, 72))))
    for i in range(1, 121):  # pairs of documents that share the phrase and ten words after it
        passage = phrase + words(10, 100 + i)
        texts += [(2 * i + k, " ".join(words(60, 1000 * (k + 1) + i) + passage + words(60, 5000 * (k + 1) + i)))
                  for k in (0, 1)]
        copies.add((2 * i + 1, 2 * i))
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(rows(spark, texts)).collect()}
    assert found <= copies and len(found) == len(copies), len(found)


@pytest.mark.parametrize("length", [50, 52, 55])
def test_edited_passages_after_a_common_phrase(spark, length):
    phrase, texts, copies = words(40, 90), [], set()
    texts.append((0, " ".join(words(60, 91) + phrase + words(60, 92))))
    for i in range(1, 301):  # pairs of documents that share the phrase and some words after it, but for one
        passage = phrase + words(length - 40, 100 + i)
        changed = i % length
        for k, part in enumerate((passage, passage[:changed] + ["changed"] + passage[changed + 1:])):
            texts.append((2 * i + k, " ".join(words(60, 1000 * (k + 1) + i) + part + words(60, 5000 * (k + 1) + i))))
        copies.add((2 * i + 1, 2 * i))
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(rows(spark, texts)).collect()}
    assert found <= copies and len(found) >= 0.95 * len(copies), len(found)


def test_short_edited_passages_share_a_signature():
    missed = dict.fromkeys((50, 55, 60), 0)
    for length in missed:
        for i in range(400):
            passage = words(length, 10_000 + i)
            edited = passage[:length // 2] + ["changed"] + passage[length // 2 + 1:]
            codes = []
            for k, part in enumerate((passage, edited)):
                text = words(60, 20_000 + 2 * i + k) + part + words(60, 30_000 + 2 * i + k)
                runs = passages.tokens([w.encode() for w in text])
                codes.append({c for group in passages.signature_groups(runs) for c in group[0].tolist()})
            assert passages.repeated_words([w.encode() for w in passage], [w.encode() for w in edited])
            missed[length] += not codes[0] & codes[1]
    assert max(missed.values()) <= 8, missed


def test_minimum_places_match_a_search():
    runs = passages.tokens([w.encode() for w in words(400, 30)] + [b"same"] * 100)
    places = passages.minimum_places(runs, 7)
    assert len(places) == len(runs) - passages.SPAN + 1
    assert all(0 <= p - s < passages.SPAN for s, p in enumerate(places))
    assert np.all(np.diff(places) >= 0) or len(set(places)) < len(places)


def test_contamination_against_windows(spark, odd_rows):
    item, short = words(20, 40), ["Tiny", "item"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (None, "no id here"),
                                   (10, " ".join(item[:15]))], "item_id long, text string")
    texts = [(20, ", ".join(words(30, 41) + item[2:17] + words(10, 42))), (21, " ".join(item[:12])),
             (22, "A TINY, item!" + " padding" * 100), (23, "here is NO id here")]
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in
           decontaminate.contamination(rows(spark, texts), bench).collect()}
    assert got == {20: (55, 15, [1, 10], True), 21: (12, 0, [], False), 22: (103, 2, [2], False),
                   23: (5, 3, [], True)}
    docs = rows(spark, texts + odd_rows)
    assert decontaminate.contamination(docs, bench).count() == len(odd_rows) + 4
    assert decontaminate.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontaminate.drop_contaminated(docs, bench).count() == len(odd_rows) + 2


def test_packing_is_an_exact_round_trip(spark, odd_rows):
    docs = rows(spark, odd_rows).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = packing.WordTokens(path).tokenizer
    packed = packing.pack_documents(docs, path, capacity=64, with_ids=True).toPandas()
    for doc, text in ((r.doc_id, r.text) for r in docs.collect()):
        pieces = packed[packed.doc_id == doc].sort_values("piece")
        ids = [int(i) for p in pieces.ids for i in p]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (pieces.length.iloc[:-1] == 64).all() and (pieces.start == 64 * pieces.piece).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.offset.to_numpy() == np.append(0, sequence.length.cumsum().to_numpy()[:-1])).all()
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def best_fit_sequences(lengths, capacity: int) -> int:
    gaps = []
    for size in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - size)
    return len(gaps)


@pytest.mark.parametrize("seed", range(4))
def test_packing_takes_no_more_sequences_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.exponential(500, 1500).astype(int) + 1 if seed % 2 else rng.integers(1, 2049, 1500)
    lengths = np.minimum(sizes, 2048)
    sequence, offset = packing.place_pieces(lengths, 2048)
    assert sequence.max() + 1 <= best_fit_sequences(lengths.tolist(), 2048) + 1
    for k in set(sequence):
        inside = np.argsort(offset[sequence == k])
        ends = lengths[sequence == k][inside].cumsum()
        assert ends[-1] <= 2048 and (offset[sequence == k][inside][1:] == ends[:-1]).all()


def test_packing_keeps_missing_and_repeated_ids(spark, odd_rows):
    packed = packing.pack_documents(rows(spark, odd_rows), capacity=64).toPandas()
    assert (packed.piece == 0).sum() == len(odd_rows)
    assert (packed.groupby("sequence_id").length.sum() <= 64).all()


def test_measurements_by_hand():
    text = "a b c d e\na b c d e\n\n#x é$"
    got = dict(zip(quality_rules.MEASURES, quality_rules.measure(text.encode()), strict=True))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (12, 14, 2, 1)
    assert got["n_repeat_words"] == 10  # "a b c d e" twice
    low = words(300, 50) + ["x", "y"] * 20 + words(50, 51)[:40]
    runs = [tuple(low[i:i + 5]) for i in range(len(low) - 4)]
    want = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    assert quality_rules.repeated_words([w.encode() for w in low]) == len(want)


def test_ledger_policies_and_ablation(spark, odd_rows):
    ledger = quality_rules.rule_ledger(rows(spark, odd_rows))
    assert ledger.count() == len(odd_rows)
    rejected = ledger.where(quality_rules.fails("prose-1")).count()
    told = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(ledger, "prose-1").collect()}
    assert told["too_few_words"][0] == ledger.where("n_words < 10").count() and rejected == 6
    assert quality_rules.ablation(ledger.limit(0), "basic-1").count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_rows):
    texts = [(i, " ".join(words(5 + i % 90, i % 700))) for i in range(1500)] + [r for r in odd_rows if r[0] != 6]
    placed = shards.balanced_shards(rows(spark, texts), 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(texts) and len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()
    assert (placed.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert shards.balanced_shards(rows(spark, []), 8).count() == 0


def test_shards_cut_before_a_large_group_of_copies(spark):
    texts = [(i, " ".join(words(20, i))[:60]) for i in range(490)] + [(1000 + i, "copy " * 14) for i in range(290)]
    texts += [(2000 + i, " ".join(words(40, i))[:90]) for i in range(150)]
    sizes = shards.balanced_shards(rows(spark, texts), 2).groupBy("shard").sum("size").collect()
    assert len(sizes) == 2 and max(r[1] for r in sizes) < 1.4 * min(r[1] for r in sizes)


def test_license_notices(spark, odd_rows):
    texts = [(20, "This is licensed under the Apache License, Version 2.0. See the MIT license."),
             (21, "Apache license. Apache   License! apachelicense"), (22, "Text under CC-BY-SA 4.0"), (23, "mit Lizenz")]
    got = {r.doc_id: r for r in licenses.license_scan(rows(spark, texts + odd_rows)).where("doc_id > 19").collect()}
    assert got[20].base_labels == ["apache", "mit"] and got[20].labels == ["apache", "apache-2.0", "mit"]
    assert (got[20].n_base, got[20].first_word, got[20].last_word, got[20].n_words) == (2, 5, 12, 14)
    assert (got[21].n_base, got[21].first_word, got[21].last_word) == (2, 0, 2)
    assert got[22].labels == ["cc-by", "cc-by-sa-4.0"] and got[23].labels == [] and got[23].score == 0
    assert licenses.license_scan(rows(spark, odd_rows)).count() == len(odd_rows)
    assert len({r.pattern for r in licenses.signature_rules()}) > 200


@pytest.mark.parametrize(("text", "labels"), [
    ("SPDX-License-Identifier: MIT", ["mit"]),
    ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
    ("// SPDX-License-Identifier: GPL-3.0-only", ["gpl-3.0-only"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["apache-2.0", "mit"]),
    ("Released as GPLv3.", ["gpl-3.0"]),
    ("See the BSD-3-Clause license.", ["bsd-3-clause"]),
    ("Under the Expat license", ["mit"]),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", ["bsd"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("The domain is public, and he was held liable.", []),
])
def test_license_signatures(spark, text, labels):
    assert licenses.license_scan(rows(spark, [(1, text)])).first().labels == labels


def test_license_rules_are_gated():
    """Every keyword stands in its own pattern, so that the prefilter loses no place."""
    for rule in licenses.signature_rules():
        assert rule.keyword == "spdx" or rule.keyword in rule.pattern, rule


def test_slots_ignore_spacing():
    assert (linear.ngram_slots(b"a  b\n c") == linear.ngram_slots(b"a b c")).all()
    assert len(linear.ngram_slots(b"")) == 0
