"""Benchmark decontamination: find passages of a corpus that repeat test items.

Test items are cut into short parts and held in an inverted index with BM25 weights.
Every passage of every text is a query against it, and all parts above a threshold are
retrieved. Parts lie in blocks, each with the largest weight of every term. A block is
scored in full only if those weights could reach the threshold. What is retrieved is then
verified: enough of an item's question and of its answer must stand in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrsync.llm.words import PUNCTUATED, shingle_hashes, text_bytes, text_chunks, word_hashes

PART_WORDS = 48
PASSAGE_WORDS = 2 * PART_WORDS
"""Passages begin every ``PART_WORDS`` words, so every part that is in a text is whole in one of them."""

BLOCK_PARTS = 4
SHARD_ITEMS = 2000
"""Items in one index. Each index goes to all executors; more items make more indexes, used in turn."""

COMMON_SHARE = 0.05
"""Terms in more than this share of the parts cannot bring up a part alone and are scored last."""

K1, B = 1.2, 0.75
ANSWER_SHARE = 0.25
"""Share of an item's words, at its end, that count as the answer."""

RUN_WORDS = 3


class ItemIndex:
    """BM25 weights of the terms of item parts, as a share of what the part itself would score."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        column = pa.array([t for _, t in items], pa.string())
        words, _, _, first = word_hashes(*text_bytes(pc.utf8_lower(column)), PUNCTUATED)
        self.sides = []
        owners, parts = [], []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            own = words[a:b]
            cut = max(len(own) - max(int(len(own) * ANSWER_SHARE), RUN_WORDS), 0)
            self.sides.append((own[:cut] if cut else own, own[cut:]))
            for part in np.array_split(own, -(-len(own) // PART_WORDS)) if len(own) else []:
                owners.append(i)
                parts.append(part)
        self.owners = np.array(owners, dtype=np.int64)
        self.terms = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        blocks = -(-len(parts) // BLOCK_PARTS)
        weights = np.zeros((len(self.terms), blocks * BLOCK_PARTS), dtype=np.float32)
        mean = np.mean([len(p) for p in parts]) if parts else 1
        for k, part in enumerate(parts):
            at, count = np.unique(np.searchsorted(self.terms, part), return_counts=True)
            weights[at, k] = count * (K1 + 1) / (count + K1 * (1 - B + B * len(part) / mean))
        having = (weights > 0).sum(1)
        weights *= np.log1p((len(parts) - having + 0.5) / (having + 0.5))[:, None]
        self.weights = weights / np.maximum(weights.sum(0), 1e-9)
        self.common = having > max(COMMON_SHARE * len(parts), 1)
        self.block_most = self.weights.reshape(len(self.terms), blocks, BLOCK_PARTS).max(2)
        self.block_common = (self.weights * self.common[:, None]).sum(0).reshape(blocks, BLOCK_PARTS).max(1, initial=0)

    def search(self, words: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word of the passage, item and score of every part that scores ``least`` or more."""
        if not len(self.terms) or not len(words):
            return
        slot = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[slot] == words)
        at = at[~self.common[slot[at]]]
        text = np.searchsorted(first, at, side="right") - 1
        # Passages are numbered on through the texts. A word belongs to the one that begins in its own stretch and to the one before.
        stretches = -(-np.diff(first) // PART_WORDS)
        begins = np.r_[0, np.cumsum(stretches)]
        own = begins[text] + (at - first[text]) // PART_WORDS
        if not len(own):
            return
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        most = np.zeros((begins[-1] + 1, self.block_most.shape[1]), dtype=np.float32)
        most[own[starts]] = np.add.reduceat(self.block_most[slot[at]], starts)
        following = most[1:].copy()
        following[begins[1:] - 1] = 0  # the next text's words are not in this one's last passage
        most[:-1] += following
        for p in np.flatnonzero((most[:-1] + self.block_common >= least).any(1)):
            text = int(np.searchsorted(begins, p, side="right")) - 1
            start = int(p - begins[text]) * PART_WORDS
            end = min(first[text] + start + PASSAGE_WORDS, first[text + 1])
            here = slice(first[text] + start, end)
            terms = np.array(sorted(set(slot[here][self.terms[slot[here]] == words[here]].tolist())))
            blocks = np.flatnonzero(most[p] + self.block_common >= least)
            columns = (blocks[:, None] * BLOCK_PARTS + np.arange(BLOCK_PARTS)).ravel()
            scores = self.weights[np.ix_(terms, columns)].sum(0)
            for k in np.flatnonzero(scores >= least):
                yield text, start, int(self.owners[columns[k]]), float(scores[k])

    def overlap(self, item: int, words: np.ndarray, start: int) -> tuple[float, float]:
        """Shares of the question's and the answer's word runs that stand in the text around a passage."""
        question, answer = self.sides[item]
        length = len(question) + len(answer)
        near = words[max(start - length, 0) : start + PASSAGE_WORDS + length]
        return _found(question, near), _found(answer, near)


def _found(side: np.ndarray, near: np.ndarray) -> float:
    """Share of a side's word runs that are in a text; a side shorter than a run is one run of its own length."""
    width = min(len(side), RUN_WORDS)
    return float(np.isin(_runs(side, width), _runs(near, width)).mean())


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), width)[0])


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.5) -> DataFrame:
    """Find the test items that texts contain.

    ``items`` has ``item_id`` and ``text``. Returns one row for each row of ``docs`` and
    item found in it: ``doc_id``, ``item_id``, ``score`` (best share of a part's BM25
    weight in one passage), ``question_overlap`` and ``answer_overlap``. Null and empty
    texts and items match nothing, and a repeated row is reported again. Other columns
    are ignored.
    """
    items = items.select("item_id", "text").filter("text is not null")
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    sharded = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    found = None
    for shard in range(shards):
        index = ItemIndex([(r["item_id"], r["text"]) for r in sharded.filter(F.col("shard") == shard).orderBy("item_id").collect()])
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in text_chunks(batches):
                words, _, _, first = word_hashes(*text_bytes(pc.utf8_lower(batch.column("text"))), PUNCTUATED)
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for text, start, item, score in index.search(words, first, least_score):
                    if score > best.get((text, item), (0,))[0]:
                        overlap = index.overlap(item, words[first[text] : first[text + 1]], start)
                        if min(overlap) >= least_overlap:
                            best[text, item] = score, *overlap
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([t for t, _ in rows], pa.int64())),
                        pa.array([index.ids[i] for _, i in rows], pa.int64() if item_type == "bigint" else None),
                        *(pa.array([best[r][k] for r in rows], pa.float64()) for k in range(3)),
                    ],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        schema = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.5) -> DataFrame:
    """``docs`` without the documents that contain a test item; rows with a null ``doc_id`` stay."""
    leaks = find_leaks(docs, items, least_score, least_overlap).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking"], "left_anti")
