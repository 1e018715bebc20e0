import os
from collections import Counter

import numpy as np
import pytest

from addrsync.llm.token_links import PairHash, link_tokens


def expected_links(texts, tokenizers):
    """Both libraries' tokens compared byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    groups = []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False)
        b = right.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(right.id_to_piece, b), strict=True)]
        own = []
        if text and b"".join(pieces) == b" " + text.encode():
            # Byte-level entries hold one character for each byte.
            left_ids = a.ids
            ends_a, ends_b = np.cumsum([len(t) for t in a.tokens]).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
            assert ends_a[-1] == len(text.encode()) + 1
            i = j = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
                own.append((left_ids[i:k], b[j:m]))
                i, j = k, m
        groups.append(own)
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for own in groups:
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        best = sum(counts[p] == highest[p[1]] for p in links)
        yield sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), best, sum(counts[p] for p in links), text


@pytest.fixture(scope="module")
def files(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model")


def test_links_equal_a_comparison_byte_by_byte(spark, odd_docs, prose, tokenizers, files):
    texts = [r.text for r in odd_docs.collect()] + [prose(60, k) for k in range(30)]
    texts += ["a▁b and more", "a\xa0b \u3000 c", "x \r\n\t y\n\n", "a \x1c!b", "<|endoftext|> x", "<s> y </s>", "internationalisation, naïveté; 12,345.67!", "İstanbul\tДом №5\r\n", " lead", "ends ", " \t\n ", "\x00", "  a  ", "\n\n\nx", "a\x85\n b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sorted(tuple(r) for r in link_tokens(docs, *files).collect())
    assert rows == [(i, *x) for i, x in enumerate(expected_links(texts, tokenizers))]


def test_no_rows(no_docs, files):
    assert link_tokens(no_docs, *files).count() == 0


def test_every_pair_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 50_000).astype(np.uint64))
    slots = PairHash(keys)
    assert sorted(slots.slots(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        slots.slots(np.array([(1 << 61) + 5], np.uint64))


def test_each_text_is_encoded_once(spark, prose, files):
    encoded = spark.sparkContext.accumulator(0)
    docs = spark.createDataFrame([(k, prose(20, k)) for k in range(10)], "doc_id long, text string")

    def met(batches):
        for batch in batches:
            encoded.add(batch.num_rows)
            yield batch

    assert link_tokens(docs.mapInArrow(met, docs.schema), *files).count() == 10
    assert encoded.value == 10
