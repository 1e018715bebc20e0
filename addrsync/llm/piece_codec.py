"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

A text is normalised by the longest matching entries of the model's compiled character
map while the source position of every byte written is recorded. Pieces are cut from the
normalised text, so these records lead each piece back to its span in the original.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from addrsync.llm.words import text_chunks

SPACE = "▁"
CACHED_SEGMENTS = 500_000
"""Distinct segments whose ids a task keeps in memory; it starts anew beyond them."""

_BYTE_PIECE = 6
"""Type of the pieces that stand for a single byte."""


class CharacterMap:
    """The compiled map: a double-array trie over source bytes, then the zero-ended replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that begins at ``at``, and its replacement."""
        units, found = self.units, None
        node = self._child(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(units) or units[node] & 0x800000FF != data[end]:
                break
            leaf = units[node] >> 8 & 1
            node ^= self._child(units[node])
            if leaf:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]
        return None

    @staticmethod
    def _child(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class PieceCodec(dict):
    """Encodes and decodes texts; as a dict it holds the ids of segments seen before."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__()
        with open(path, "rb") as file:
            content = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.library = SentencePieceProcessor(model_proto=content)
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.lengths = np.array([1 if p.type == _BYTE_PIECE else len(p.piece.encode()) for p in model.pieces])
        self.space_id = self.library.piece_to_id(SPACE)
        self.shared = list(range(len(model.pieces)))  # one object for each id, however many segments have it
        # No piece crosses into a following word, so words can be encoded one by one.
        self.by_words = (
            not self.map
            and self.rules.add_dummy_prefix
            and not self.rules.remove_extra_whitespaces
            and not any(SPACE in p.piece.lstrip(SPACE) or p.type == 4 for p in model.pieces)
        )
        self.segments = re.compile(f"{SPACE}+[^{SPACE}]*").findall

    def __missing__(self, segment: str) -> tuple[int, ...]:
        ids = (self.space_id,) if segment == SPACE else tuple(map(self.shared.__getitem__, self.library.encode(segment[1:], num_threads=1)))
        if len(self) >= CACHED_SEGMENTS:
            self.clear()
        self[segment] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text or not self.by_words:
            return self.library.encode(text, num_threads=1)
        return list(chain.from_iterable(map(self.__getitem__, self.segments(SPACE + text.replace(" ", SPACE)))))

    def alignment(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Source byte at which each byte of the normalised text begins and ends."""
        data = text.encode()
        if self.map:
            chunks = self._mapped(data)
        else:
            source = np.frombuffer(data, dtype=np.uint8)
            wide = np.where(source == 0x20, len(SPACE.encode()), 1) if self.rules.escape_whitespaces else np.ones(len(source), int)
            begins = np.repeat(np.arange(len(source)), wide)
            chunks = begins, begins + 1
        if not (len(chunks[0]) and self.rules.add_dummy_prefix):
            return chunks
        prefix = np.full(len(SPACE.encode()), chunks[0][0])
        return np.concatenate([prefix, chunks[0]]), np.concatenate([prefix, chunks[1]])

    def _mapped(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        begins, ends = [], []
        at, after_space = 0, self.rules.remove_extra_whitespaces
        kept = 0
        while at < len(data):
            size = next(n for n in (1, 2, 3, 4) if at + n == len(data) or data[at + n] & 0xC0 != 0x80)
            size, new = self.map.longest(data, at) or (size, data[at : at + size])
            if self.rules.remove_extra_whitespaces:
                new = new.lstrip(b" ") if after_space else new
                after_space = new.endswith(b" ") if new else after_space
            width = len(new) + 2 * new.count(b" ") if self.rules.escape_whitespaces else len(new)
            begins += [at] * width
            ends += [at + size] * width
            if new.strip(b" "):
                tail = len(new) - len(new.rstrip(b" "))
                kept = len(begins) - tail * (3 if self.rules.escape_whitespaces else 1)
            at += size
        if self.rules.remove_extra_whitespaces:
            begins, ends = begins[:kept], ends[:kept]
        return np.array(begins, dtype=np.int64), np.array(ends, dtype=np.int64)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte in ``text`` of every piece."""
        if not ids:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        begins, ends = self.alignment(text)
        to = np.cumsum(self.lengths[ids])
        return begins[np.concatenate([[0], to[:-1]])], ends[to - 1]


@functools.lru_cache(2)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row for each row of ``docs``: ``doc_id`` as given, ``ids`` with the end
    id last, ``starts`` and ``ends`` (the span of each piece in the text's UTF-8 bytes;
    the end id has an empty span at the end) and ``decoded``, the text that the ids give
    back. A null text counts as empty: it has the end id alone. Repeated rows stay, other
    columns are ignored. ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in text_chunks(batches):
            ids, starts, ends, decoded = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                pieces = codec.encode(text)
                begin, end = codec.spans(text, pieces)
                size = len(text.encode())
                pieces.append(codec.library.eos_id())
                ids.append(np.array(pieces, dtype=np.int32))
                starts.append(np.append(begin, size).astype(np.int32))
                ends.append(np.append(end, size).astype(np.int32))
                decoded.append(codec.library.decode(pieces))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (ids, starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "starts", "ends", "decoded"]
            )
        codec.clear()  # the worker outlives the task

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
