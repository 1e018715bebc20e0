import re
from collections import defaultdict
from addrsync.llm.components import connected_components
from addrsync.llm.parity_join import near_duplicates

import numpy as np
import pytest


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_groups_equal_brute_force(spark, prose):
    texts, shared = {}, prose(60, 99)
    for k in range(12):
        base = prose(20 + 37 * k, k).split()
        for copy in range(5):
            words = list(base)
            for at in range(copy * 3):
                words[(at * 17 + copy) % len(words)] = f"new{copy}{at}"
            texts[10 * k + copy] = " ".join(words)
    texts |= {200 + k: f"{shared} {prose(50, 300 + k)}" for k in range(25)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == expected_components(texts)


def test_a_large_group_with_outsiders_equals_brute_force(spark, prose):
    """More texts share a key than the first turns compare; some differ too much to link with all of the others."""
    texts = {}
    for k in range(220):
        words = prose(100, 5).split()
        for at in range(1 + k % 7):
            words[(at * 13 + k * 5) % 100] = f"own{k}x{at}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == expected_components(texts)


def test_odd_rows(odd_docs, no_docs):
    found = defaultdict(set)
    for r in near_duplicates(odd_docs).collect():
        found[r.doc_id].add((r.n_shingles, r.component_id))
    assert found[1] == found[1] | {(0, 1)} and found[2] == {(0, 2)} and found[3] == {(0, 3)} and found[4] == {(1, 4)}
    assert {c for i in (5, 6, 7) for _, c in found[i]} == {5} and {c for _, c in found[12]} == {8}
    assert {c for _, c in found[None]} == {None}
    assert near_duplicates(no_docs).count() == 0


def expected_rest(texts, length):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(own)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return out
