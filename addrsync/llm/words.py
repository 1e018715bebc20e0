"""Word hashing over whole Arrow batches, shared by the operators that compare texts.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with
A-Z folded to lower case. Texts are UTF-8, in which those bytes never occur inside
another character, so all work is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
"""Text handled at once; the arrays built from it take about 50 times as much memory."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATED = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])
"""Bytes between words if punctuation separates them too."""

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text (or of another ``column``), or one longer text.

    After each batch, memory that Arrow no longer uses goes back to the system: a worker outlives its task and would keep it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        at, total = 0, np.cumsum(sizes)
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
        del batch
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more for the end); null is empty."""
    whole = pa.concat_arrays([pc.fill_null(column, "").cast(pa.large_binary())])
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if not len(whole) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    data = np.frombuffer(whole.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def prefix_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of ``codes``, and the factors that move a difference of two to position 0."""
    global _powers, _inverses
    n = len(codes)
    if len(_powers) < n + 1:
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]))
        _inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE_INVERSE)]))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _powers[:n], out=sums[1:])
    return sums, _inverses


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word, and the index of each text's first word (one more for the end).

    ``between`` says for each byte whether it separates words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    after = np.ones(len(data) + 1, dtype=bool)
    after[:-1] = ~inside
    after[offsets] = True
    ends = np.flatnonzero(inside & after[1:]) + 1
    sums, inverse = prefix_hash(_FOLDED[data])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words, each with its text's index; a shorter text gives one run of all its words."""
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][owner]
    length = np.minimum(counts, width)[owner]
    sums, inverse = prefix_hash(words)
    return mix((sums[at + length] - sums[at]) * inverse[at] + length.astype(np.uint64)), owner
