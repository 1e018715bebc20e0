import random
import re
from collections import Counter

import pytest

from addrsync.llm import spelling_variants as variants
from addrsync.llm.spelling_variants import spelling_variants, words_of


def one_apart(a, b):
    """Whether exactly one inserted, deleted or replaced character lies between two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= 2 * counts[w]:
                form[w] = best
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))


@pytest.mark.parametrize("symbols", [None, 2])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, symbols):
    if symbols:
        monkeypatch.setattr(variants, "symbols_for", lambda *_: symbols)
    rng = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcdeéßñ漢") for _ in range(rng.randrange(4, 9)))
        for _ in range(12):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", "z"]) + word[at + rng.randrange(2) :]
            words += [word] * rng.choice([1, 3, 3, 5, 12, 40])
    words += ["aaaaa", "aaaaaa", "aaaaaaa"] * 3 + [None, "", "x"] * 4 + ["long" * 40] * 9 + ["long" * 40 + "s"] * 3
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    rows = spelling_variants(table).collect()
    assert sorted(tuple(r) for r in rows) == sorted(expected_variants(w for w in words if w))


def test_words_are_runs_of_letters(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()} | {20: "Ärger ÀB×c÷d, it's ĀbcĿKelvin", 21: "end", 22: "start", 23: "é", 24: "ÿ9ß"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    want = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[i, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert Counter((r.doc_id, r.word) for r in words_of(docs).collect()) == want
    assert spelling_variants(words_of(no_docs)).count() == 0
