"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

Comparing all words is out of the question, and so is joining on every one-letter change over
a full alphabet. So each letter is hashed to one of a few symbols. Two words one edit apart
stay at most one edit apart when written in symbols, and all changes over so few symbols are
quickly listed. Most of them are no word's symbols and go at once. Words are joined on the
rest, and candidates are compared as they are spelt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrsync.llm.components import FILTER_BITS, maybe_member, membership_filter
from addrsync.llm.words import mix, text_bytes, text_chunks
from addrsync.session import cut_lineage, cut_lineage_counted

U64 = np.uint64
LEAST_SYMBOLS, MOST_SYMBOLS = 4, 32
WORDS_AT_ONCE = 5_000
"""Words whose changes are listed together; each has some hundreds."""

_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with only A-Z lower-cased."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            folded = data | 0x20
            letter = (folded >= 0x61) & (folded <= 0x7A)
            # The letters from U+00C0 on are the byte C3 with any byte after it.
            wide = np.flatnonzero(data == 0xC3)
            letter[wide] = letter[wide + 1] = True
            data = np.where((data >= 0x41) & (data <= 0x5A), folded, data)
            start = letter.copy()
            start[1:] &= ~letter[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            start[inner] = letter[inner]
            starts = np.flatnonzero(start)
            before = np.concatenate([[0], np.cumsum(letter, dtype=np.int32)]).astype(np.int32)
            bounds = np.append(before[starts], before[-1])
            found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[letter]))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), found], names=["doc_id", "word"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(words, f"doc_id {id_type}, word string")


def frequent_words(words: DataFrame, least_letters: int, least_rows: int) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words long and frequent enough."""
    long = words.filter(F.char_length("word") >= max(least_letters, 1))
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_rows)


def symbols_for(n_words: int, least_letters: int) -> int:
    """Enough symbols to tell most of the shortest words apart. Any number gives the same result."""
    return min(max(math.ceil(max(n_words, 1) ** (1 / max(least_letters, 1))), LEAST_SYMBOLS), MOST_SYMBOLS)


class SymbolWords:
    """Some words written in ``symbols`` symbols, each as the hash of its sequence."""

    def __init__(self, words: pa.Array, symbols: int):
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.symbols = symbols
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        first = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(points)) - first[self.owner]
        self.symbol = mix(points.astype(U64)) % U64(symbols) + U64(1)
        self.powers = np.cumprod(np.concatenate([np.ones(1, U64), np.full(int(self.lengths.max(initial=0)) + 1, _BASE)]))
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(self.symbol * self.powers[self.place])])
        self.before = sums[:-1] - sums[first][self.owner]
        self.whole = sums[first + self.lengths] - sums[first]

    def one_edit(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all that one deleted, replaced or inserted symbol makes of each word, with the word's index."""
        power, own = self.powers[self.place], self.symbol * self.powers[self.place]
        after = self.whole[self.owner] - self.before - own
        every = np.arange(1, self.symbols + 1, dtype=U64)[:, None]
        deleted = self.before + after * _BASE_INVERSE
        replaced = self.before + after + every * power
        inserted = self.before + every * power + (after + own) * _BASE
        appended = self.whole + every * self.powers[self.lengths]
        hashes = np.concatenate([x.ravel() for x in (deleted, replaced, inserted, appended)])
        owners = np.concatenate([self.owner, np.tile(self.owner, 2 * self.symbols), np.tile(np.arange(len(self.lengths)), self.symbols)])
        return hashes, owners


def _place(hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for a hash in a filter."""
    return (mix(hashes) % U64(FILTER_BITS)).astype(np.int64)


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """``word, n, near, near_n`` for all ordered pairs of ``words`` (word, n) that differ by exactly one letter."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = SymbolWords(batch.column("near"), symbols).whole
            columns = [pa.array(hashes.view(np.int64)), pa.array(_place(hashes)), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["short", "place", "near", "near_n"])

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, WORDS_AT_ONCE):
                batch = whole.slice(at, WORDS_AT_ONCE)
                hashes, owner = SymbolWords(batch.column("word"), symbols).one_edit()
                known = maybe_member(written_places, _place(hashes))
                found = np.unique(np.stack([owner[known].astype(U64), hashes[known]], 1), axis=0)
                rows = batch.take(pa.array(found[:, 0].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 1].view(np.int64)), *rows.columns], names=["short", "word", "n"])

    written = cut_lineage(words.toDF("near", "near_n").mapInArrow(write, "short long, place long, near string, near_n long"))
    written_places = membership_filter(written.select("place"))
    changed = words.mapInArrow(change, "short long, word string, n long")
    one_apart = F.levenshtein(F.col("word"), F.col("near"), 1) == 1
    return changed.join(written.drop("place"), "short").filter(one_apart).select("word", "n", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends. Each round doubles the steps taken."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = found.join(onward, "root", "left")
        found = cut_lineage(ahead.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if found.filter("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_rows: int = 3, ratio: int = 2) -> DataFrame:
    """Group each word with the frequent word it is a variant of.

    ``words`` has one row for each time a ``word`` occurs. Those with at least
    ``least_letters`` letters and ``least_rows`` rows are returned, one row each: ``word``,
    ``n`` (its rows), ``n_near`` (words one letter away), ``form`` (the most frequent of
    these, the first by code points among equals, if it has ``ratio`` times as many rows;
    else null), ``form_n`` and ``root`` (where following ``form`` ends; the word itself if it
    has none). Null words are left out, other columns are ignored, and no rows give no rows.
    """
    known, n_words = cut_lineage_counted(frequent_words(words, least_letters, least_rows))
    near = near_words(known, symbols_for(n_words, least_letters))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    close = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = known.join(close, "word", "left").withColumn("form_n", -F.col("best.n"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    out = cut_lineage(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
        )
    )
    ends = roots(out.filter("form is not null"))
    return out.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
