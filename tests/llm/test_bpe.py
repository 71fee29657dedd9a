"""Encoding and decoding against the tokenizer library, on made-up odd texts."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from fleetlake.llm import bpe, queries

ODD = ["", "  ", None, "Hello,  world's 12 café <|endoftext|> x<|startoftext|>y 😀", "a\x00b İ STRASSE ΣΣ ΑΣ", "<|ENDOFTEXT|>",
       "don't they'll 'S 'lll I'M", "é ́x  y z\x85w", "((a.b))..., \"Quoted\"!? x-y_z 3.14", "語語 한국어 ﬁ ½ ²",
       "\x1ca\x1f b\x7f", "aaaaaaaaaaaaaaaaaaaaaaaaaaa " * 3, "x" * 5000, "!" * 300, "Word," * 200]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_odd_texts_equal_the_library(spark, library):
    rng = random.Random(4)
    signs = "abcdeXYZ' .,<|>ndoftextéß́\n\t9"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = docs.select("doc_id", bpe.encode().alias("found"))
    got = {r.doc_id: (r.found, r.text) for r in encoded.select("*", bpe.decode("found").alias("text")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text
    assert docs.limit(0).select(bpe.encode()).count() == 0


def test_digests_of_stored_documents(spark, library, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in queries.encoded_documents(spark, odd_dir).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
