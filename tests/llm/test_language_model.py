import math
import os
import re
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest

from addrsync.llm import restaurant_lm


@pytest.mark.parametrize("listed", [5, 200_000])
def test_scores(spark, prose, monkeypatch, listed):
    monkeypatch.setattr(restaurant_lm, "LISTED_WORDS", listed)
    texts = {i: prose(40, i) for i in range(60)} | {60: None, 61: ""}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t or ""), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    seen = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(seen.values())
    rows = restaurant_lm.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score for r in rows if r.held_out) > 1.1 * sum(r.base_score for r in rows if r.held_out)


@pytest.mark.parametrize("listed", [5, 200_000])
def test_rare_words_keep_their_own_contexts(spark, monkeypatch, listed):
    """Each of 1,500 made-up words is always followed by its partner, so swapped partners are far less likely."""
    monkeypatch.setattr(restaurant_lm, "LISTED_WORDS", listed)
    monkeypatch.setattr(restaurant_lm, "LISTED_PAIRS", listed)
    held = [i for i in range(20_000) if zlib.crc32(str(i).encode()) % 5 == 1]
    learned = [i for i in range(20_000) if zlib.crc32(str(i).encode()) % 5 != 1]
    rows = [(learned[4 * k + j], f"left{k} right{k}") for k in range(1500) for j in range(4)]
    rows += [(held[2 * k], f"left{k} right{k}") for k in range(1400, 1450)] + [(held[2 * k + 1], f"left{k} right{k + 1}") for k in range(1400, 1450)]
    scores = {r.doc_id: r.score for r in restaurant_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(scores[held[2 * k]] > scores[held[2 * k + 1]] + 2 for k in range(1400, 1450))


def test_odd_rows(odd_docs, no_docs):
    assert restaurant_lm.score_texts(odd_docs).count() == odd_docs.count()
    assert restaurant_lm.score_texts(no_docs).count() == 0


def test_only_the_newest_tables_stay_on_disk(spark, prose):
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = set(os.listdir(folder))
    restaurant_lm.score_texts(spark.createDataFrame([(i, prose(40, i)) for i in range(20)], "doc_id long, text string"))
    left = [name.rpartition("-")[0] for name in set(os.listdir(folder)) - before]
    assert sorted(left) == ["pair-tables", "word-pairs", "word-tables", "words"]


def test_tables_do_not_depend_on_the_dishes_beside():
    customers, seeds = np.array([1.25, 2.5, 500.0]), np.arange(3, dtype=np.uint64)
    together = restaurant_lm.seat(customers, np.full(3, 1e6), 0.5, seeds)
    alone = [restaurant_lm.seat(customers[i : i + 1], np.full(1, 1e6), 0.5, seeds[i : i + 1])[0] for i in range(3)]
    assert together.tolist() == alone and all(together <= customers)
