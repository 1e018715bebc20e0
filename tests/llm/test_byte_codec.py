import os
import random

import pytest

from addrsync.llm import byte_codec
from addrsync.llm.byte_codec import SPLIT, ByteCodec, encode_bytes

PARTS = ["a", "th", "ing", "'", "r", "'ll", "re", " ", "  ", "\n", "\t", "1", "23", "!", "?!", "é", "漢", "🎉", "İ", "é", "x\x00", "aaaa", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    from tiktoken import Encoding

    codec = ByteCodec(ranks)
    return Encoding("whole texts", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(codec.tokens) if t}, special_tokens={})


@pytest.mark.parametrize("leaf", [1, 2, 3, 7, 64])
def test_halves_join_to_the_library_ids(ranks, library, monkeypatch, leaf):
    monkeypatch.setattr(byte_codec, "LEAF_CHARS", leaf)
    monkeypatch.setattr(byte_codec, "LEAF_IDS", leaf)
    codec, rng = ByteCodec(ranks), random.Random(leaf)
    for _ in range(1500):
        parts = rng.sample(PARTS, rng.choice([1, 2, 4, 12]))
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_001, "漢字" * 40_000, " " * 50_000 + "x", "ab" * 30_001 + "'ll"])
def test_one_very_long_word(ranks, library, text):
    assert ByteCodec(ranks).encode(text) == library.encode_ordinary(text)


def test_odd_rows(odd_docs, no_docs, ranks, library):
    want = sorted((str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect())
    rows = encode_bytes(odd_docs, ranks).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in rows) == want
    assert encode_bytes(no_docs, ranks).count() == 0
