"""Which tokens of two vocabularies stand for the same text, counted over a whole corpus.

Two tokenizers cut a text at different bytes. Where both cut, the tokens that end there are
linked. One of two linked tokens always ends with the other, so the number of different
pairs is bounded by the lengths of the vocabularies' tokens, however large the corpus. That
makes it safe to hold a slot for every pair in each task: a minimal perfect hash gives each
pair found its own place in a dense vector of counts, and the tasks' vectors are summed
over a tree.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrsync.llm.byte_codec import load_byte_codec
from addrsync.llm.piece_codec import SPACE, load_codec
from addrsync.llm.words import mix, text_chunks
from addrsync.session import cut_lineage

U64 = np.uint64
PAGE_SLOTS = 1 << 16
"""Slots of the count vector that are summed as one piece."""

FAN_IN = 64
"""Groups that the first level of the sum deals vectors to."""

CACHED_STRETCHES = 250_000
"""Distinct stretches of text whose ids a task keeps in memory; it starts anew beyond them."""

CODED_BYTES = 1 << 19
"""Packed ids of the left side that are aligned at once."""


class PairHash:
    """A minimal perfect hash: ``n`` different keys get the slots 0 to n - 1.

    Each level is a field of bits. Keys that fall on a bit alone are placed there, in the
    order of the bits; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed = [], 0
        left = keys.astype(U64)
        while len(left):
            width = len(left) // 32 + 1
            at = self._bits(left, len(self.levels), width)
            alone = np.bincount(at, minlength=64 * width) == 1
            fields = np.packbits(alone, bitorder="little").view("<u8")
            before = placed + np.cumsum(np.bitwise_count(fields), dtype=np.int64) - np.bitwise_count(fields)
            self.levels.append((fields, before))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros(placed, U64)
        self.keys[self._slots(keys.astype(U64))] = keys

    @staticmethod
    def _bits(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], U64))) % U64(64 * width)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        open_keys = np.arange(len(keys))
        for level, (fields, before) in enumerate(self.levels):
            bit = self._bits(keys[open_keys], level, len(fields))
            field, place = fields[bit >> 6], (bit & 63).astype(U64)
            hit = field >> place & U64(1) == 1
            slots[open_keys[hit]] = (before[bit >> 6] + np.bitwise_count(field & ((U64(1) << place) - U64(1))))[hit]
            open_keys = open_keys[~hit]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. The keys kept there are compared, so an unknown key fails."""
        slots = self._slots(keys)
        if len(keys) and (not len(self.keys) or (slots < 0).any() or (self.keys[slots] != keys).any()):
            raise KeyError("a pair that was not there when the pairs were counted")
        return slots


class StretchCodec:
    """Encodes texts with both vocabularies by short stretches, and keeps the ids of those seen before.

    A stretch begins with a space, tab or line end after other than white space. No token of
    either side crosses such a place, so a text's tokens are those of its stretches in a row.
    """

    def __init__(self, ranks_path: str, model_path: str):
        self.left, self.right = load_byte_codec(ranks_path), load_codec(model_path)
        library = self.right.library
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.right_bytes = [
            bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = tuple(np.array([len(t) for t in table]) for table in (self.left.tokens, self.right_bytes))
        self.formats = tuple("H" if len(n) <= 1 << 16 else "I" for n in self.lengths)
        # Every id as text with what may follow it: another id of its side, or else the other side or the next group.
        self.names = [f"{i}{mark}" for n, last in zip(self.lengths, "|;", strict=True) for mark in (",", last) for i in range(len(n))]
        self.by_stretches = self.right.by_words and not any(len(p) > 1 and re.search(r"[\t\n]", p) for p in pieces)
        self.stretches = re.compile(r"(?s:.)[^ \t\n]*(?:(?<=\s)[ \t\n]+[^ \t\n]*)*").findall
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def learn(self, stretches: list[str]) -> None:
        """Keep the packed ids of new stretches; none if either side does not give the stretch back."""
        # The model puts a space before each text, but not before an empty one.
        right = self.right.library.encode([s.removeprefix(" ") for s in stretches], num_threads=1)
        for stretch, ids in zip(stretches, right, strict=True):
            ids = (ids or [self.right.space_id]) if stretch[0] == " " else ids[1:]
            left, whole = self.left.encode(stretch), stretch.encode()
            alike = b"".join(map(self.right_bytes.__getitem__, ids)) == whole == b"".join(map(self.left.tokens.__getitem__, left))
            for known, code, found in zip(self.known, self.formats, (left, ids), strict=True):
                known[stretch] = array(code, found).tobytes() if alike else b""

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of every text on both sides; none if it is empty or some stretch of it can't be given back."""
        if len(self.known[0]) > CACHED_STRETCHES:
            for cache in (*self.known, self.left):
                cache.clear()
        cut = [(self.stretches(" " + t) if self.by_stretches else [" " + t]) if t else [] for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known[0])
        if new:
            self.learn(list(new))
        coded: tuple[list[bytes], list[bytes]] = ([], [])
        for stretches in cut:
            parts = list(map(self.known[0].__getitem__, stretches))
            whole = b"" not in parts
            coded[0].append(b"".join(parts) if whole else b"")
            coded[1].append(b"".join(map(self.known[1].__getitem__, stretches)) if whole else b"")
        return coded


@functools.lru_cache(2)
def load_stretch_codec(ranks_path: str, model_path: str) -> StretchCodec:
    return StretchCodec(ranks_path, model_path)


class Alignment:
    """Both sides' tokens of some encoded texts end to end, and which of them end at the same byte."""

    def __init__(self, codec: StretchCodec, batch: pa.RecordBatch):
        columns = [batch.column(c).to_pylist() for c in ("left", "right")]
        self.codec = codec
        self.ids = [np.frombuffer(b"".join(c), code).astype(np.int64) for c, code in zip(columns, codec.formats, strict=True)]
        sizes = [np.array([len(x) for x in c], np.int64) // np.dtype(code).itemsize for c, code in zip(columns, codec.formats, strict=True)]
        self.firsts = np.stack([np.concatenate([[0], np.cumsum(n)]) for n in sizes])
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(codec.lengths, self.ids, strict=True)]
        cuts = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 0), bool)
        for side in (0, 1):
            cuts[side, ends[side]] = True
        self.is_last = [cuts[1 - side, ends[side]] for side in (0, 1)]
        self.last = [np.flatnonzero(x) for x in self.is_last]
        self.first_links = np.searchsorted(self.last[0], self.firsts[0])

    def pairs(self) -> np.ndarray:
        """The linked ids, in the order of the texts."""
        left, right = (ids[last].astype(U64) for ids, last in zip(self.ids, self.last, strict=True))
        return left << U64(32) | right

    def groups(self) -> list[str]:
        """Every text's ids by group."""
        order, offset = np.zeros(self.firsts[:, -1].sum(), np.int64), 0
        for side in (0, 1):
            group = np.cumsum(self.is_last[side]) - self.is_last[side]
            # Before a token come those of the other side in earlier groups; before a right one, also those of its own group.
            before = np.concatenate([[0], self.last[1 - side] + 1])[group + side]
            size = len(self.codec.lengths[side])
            order[np.arange(len(group)) + before] = offset + self.is_last[side] * size + self.ids[side]
            offset += 2 * size
        text = list(map(self.codec.names.__getitem__, order.tolist()))
        bounds = self.firsts.sum(0).tolist()
        return ["".join(text[a:b])[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _encoded(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Every text's ids on both sides, packed."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_stretch_codec(ranks_path, model_path)
        for batch in text_chunks(batches):
            sides = [pa.array(side, pa.binary()) for side in codec.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sides], names=["doc_id", "left", "right"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, left binary, right binary")


def _pair_counts(coded: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Each task's own pairs and how often it met them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_stretch_codec(ranks_path, model_path)
        pairs, counts = np.zeros(0, U64), np.zeros(0, np.int64)
        for batch in text_chunks(batches, CODED_BYTES, "left"):
            found, n = np.unique(Alignment(codec, batch).pairs(), return_counts=True)
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            old = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            counts[at[old]] += n[old]
            where = np.searchsorted(pairs, found[~old])
            pairs, counts = np.insert(pairs, where, found[~old]), np.insert(counts, where, n[~old])
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])

    return coded.mapInArrow(count, "pair long, n long")


def _sum_vectors(counts: DataFrame, slots: PairHash) -> np.ndarray:
    """One count per slot, from every task's own vector: summed within groups of tasks first, then over the groups."""
    size = len(slots.keys)

    def pages(vectors: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = pa.array([v.tobytes() for v in vectors.values()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(list(vectors), pa.int32()), data], names=["page", "counts"])

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(-(-size // PAGE_SLOTS) * PAGE_SLOTS, dtype=np.int64)
        for batch in batches:
            np.add.at(own, slots.slots(batch.column("pair").to_numpy().view(U64)), batch.column("n").to_numpy())
        yield pages({k: page for k, page in enumerate(own.reshape(-1, PAGE_SLOTS)) if page.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, data in zip(batch.column("page").to_pylist(), batch.column("counts"), strict=True):
                part = np.frombuffer(data.as_buffer(), np.int64)
                sums[page] = sums[page] + part if page in sums else part.copy()
        yield pages(sums)

    schema = "page int, counts binary"
    vectors = counts.mapInArrow(vector, schema).withColumn("branch", F.spark_partition_id() % FAN_IN)
    branches = vectors.repartition("page", "branch").select("page", "counts").mapInArrow(add, schema)
    total = np.zeros(size, dtype=np.int64)
    for row in branches.repartition("page").mapInArrow(add, schema).toLocalIterator():
        first = row["page"] * PAGE_SLOTS
        total[first : first + PAGE_SLOTS] = np.frombuffer(row["counts"], np.int64)[: size - first]
    return total


def link_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Align every text's tokens of a byte-level vocabulary with those of a SentencePiece model.

    The text is encoded with a space before it, which the model adds by itself. A group is a
    stretch between neighbouring bytes where both sides end a token; the two tokens that end
    it are linked. Returns one row for each row of ``docs``:

    * ``doc_id`` as given, ``n_left`` and ``n_right`` tokens, ``n_groups``, ``n_links``;
    * ``n_best``: links whose pair is the most frequent in the corpus for its right token, ties included;
    * ``count_sum``: how often the corpus has each link's pair, summed over the text's links;
    * ``groups``: the ids by group, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose tokens don't give the text back on both sides, have
    no tokens: zeros and an empty string. Repeated rows each count, other columns are ignored,
    and no rows give no rows. Both files must be readable on every executor.
    """
    # Encoding is most of the work, so it is done once and the ids are kept for both passes over them.
    coded = cut_lineage(_encoded(docs, ranks_path, model_path))
    counts = cut_lineage(_pair_counts(coded, ranks_path, model_path))
    pairs = counts.select("pair").distinct().toArrow().column("pair").to_numpy().view(U64)
    slots = PairHash(np.sort(pairs))
    total = _sum_vectors(counts, slots)
    right = (slots.keys & U64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(int(right.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, right, total)
    best = total == highest[right]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_stretch_codec(ranks_path, model_path)
        for batch in text_chunks(batches, CODED_BYTES, "left"):
            aligned = Alignment(codec, batch)
            at, first = slots.slots(aligned.pairs()), aligned.first_links
            n_links = np.diff(first)
            scores = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[first]) for x in (best, total)]
            sums = [*np.diff(aligned.firsts), n_links, n_links, *scores]
            groups = pa.array(aligned.groups(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums), groups], names=names)

    names = ["doc_id", "n_left", "n_right", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{n} long' for n in names[1:-1])}, groups string"
    return coded.mapInArrow(look_up, schema)
