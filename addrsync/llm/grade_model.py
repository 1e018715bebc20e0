"""Graded text quality: ordinal regression with cumulative links over hashed text.

One set of weights places every text on a line, and ordered thresholds cut the line into
grades. So "at least good" and "at least fair" cannot contradict each other, and a grade
with few ratings still profits from all the others. Texts are selected by the probability
of reaching the wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrsync.llm.words import PUNCTUATED, mix, text_bytes, text_chunks, word_hashes

SLOT_BITS = 18
RATED_ROWS = 20_000
"""Rated texts that the model is fitted on: those with the smallest hash of their id, if there are more."""

STEPS = 150
RATE = 0.05
PENALTY = 1.0
"""Pull of every weight towards 0, against ratings that each count 1."""

_MARKS = np.frombuffer(b"#*$%&|<>!", dtype=np.uint8)


def text_slots(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed traits of each text, and the index of each text's first one.

    Traits are its words, and in steps the shares of marks, capitals, digits and repeated words.
    """
    data, offsets = text_bytes(batch.column("text"))
    words, _, _, first = word_hashes(*text_bytes(pc.utf8_lower(batch.column("text"))), PUNCTUATED)
    size = np.maximum(np.diff(offsets), 1)

    def share(hit: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(hit)]
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
    both = np.unique(owner << SLOT_BITS | (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    distinct = np.bincount(both >> SLOT_BITS, minlength=batch.num_rows) / np.maximum(np.diff(first), 1)
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    shares = [share(np.isin(data, _MARKS)), share(capital), share(digit), 1 - distinct, np.log2(size) / 16]
    extra = []
    for kind, value in enumerate(shares):
        step = np.minimum(value * 16, 15).astype(np.uint64) + np.uint64(1000 * (kind + 1))
        extra.append(np.arange(batch.num_rows) << SLOT_BITS | (mix(step) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    both = np.unique(np.concatenate([both, *extra]))
    return both & (1 << SLOT_BITS) - 1, np.searchsorted(both >> SLOT_BITS, np.arange(batch.num_rows + 1))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(slots: np.ndarray, first: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the most likely model, by gradient steps over all rows."""
    top = int(grades.max(initial=1))
    counts = np.bincount(grades, minlength=top + 1) + 1.0
    below = np.cumsum(counts)[:-1] / counts.sum()
    cuts = np.log(below / (1 - below))
    params = np.concatenate([np.zeros(1 << SLOT_BITS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    owner = np.repeat(np.arange(len(grades)), np.diff(first))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, cuts = params[: 1 << SLOT_BITS], _cuts(params)
        place = np.bincount(owner, weights[slots], len(grades))
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = _logistic(bounds[grades + 1] - place), _logistic(bounds[grades] - place)
        share = np.maximum(upper - lower, 1e-9)
        slope = np.zeros_like(params)
        slope[: 1 << SLOT_BITS] = np.bincount(slots, (upper + lower - 1)[owner], 1 << SLOT_BITS)
        at_cut = np.bincount(grades, upper * (1 - upper) / share, top + 1)[:-1] - np.bincount(grades, lower * (1 - lower) / share, top + 1)[1:]
        # A threshold moves all that follow, which keeps them in order.
        moved = np.cumsum(at_cut[::-1])[::-1]
        slope[1 << SLOT_BITS :] = moved * np.concatenate([[1], np.diff(cuts)])
        slope /= max(len(grades), 1)
        slope[: 1 << SLOT_BITS] -= PENALTY * weights / max(len(grades), 1)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params = params + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return params[: 1 << SLOT_BITS].astype(np.float32), _cuts(params)


def _cuts(params: np.ndarray) -> np.ndarray:
    own = params[1 << SLOT_BITS :]
    return own[0] + np.concatenate([[0], np.cumsum(np.exp(own[1:]))])


def grade_texts(docs: DataFrame, ratings: DataFrame, least: float = 0.5, rated_rows: int = RATED_ROWS) -> DataFrame:
    """Fit the model on rated texts and grade every text.

    ``ratings`` has ``doc_id`` and ``grade``, whole numbers from 0 (worst). Returns one
    row for each row of ``docs``: ``doc_id``, ``expected_grade``, ``p_top`` (probability
    of the highest grade) and ``selected``, ``p_top`` of at least ``least``. A null text
    counts as empty. Null grades are left out; without ratings every text is as likely
    to be in the lower as in the upper of two grades. Other columns are ignored.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).filter("grade >= 0 and doc_id is not null")
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rated_rows)

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            slots, first = text_slots(batch)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(slots, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], names=["grade", "slots"])

    rows = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("text", "grade").mapInArrow(traits, "grade int, slots array<int>")
    rows = rows.toArrow().combine_chunks()
    slots = rows.column("slots").combine_chunks()
    first = np.r_[0, np.cumsum(pc.list_value_length(slots).to_numpy(zero_copy_only=False))].astype(np.int64)
    weights, cuts = fit_grades(slots.flatten().to_numpy(), first, rows.column("grade").to_numpy())

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            slots, first = text_slots(batch)
            sums = np.r_[0, np.cumsum(weights[slots], dtype=np.float64)]
            reach = _logistic((sums[first[1:]] - sums[first[:-1]])[:, None] - cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(reach.sum(1)), pa.array(reach[:, -1])], names=["doc_id", "expected_grade", "p_top"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    graded = docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {id_type}, expected_grade double, p_top double")
    return graded.withColumn("selected", F.col("p_top") >= least)
