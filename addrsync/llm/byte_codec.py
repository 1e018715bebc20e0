"""Byte-level BPE by halves: a text's tokens come from the tokens of its two halves.

Encoded texts form a monoid. Two neighbours are joined by encoding a window around their
boundary anew, and the window grows until what lies outside is certain to stay:

* The split pattern looks at most one character past a word, or two past an apostrophe.
  So the left text keeps its words up to there. The right one keeps its words from the
  first place where a new word ends and one of its own begins.
* Within a word, a sequence of tokens is its encoding if every pair of neighbours is. So
  the window is wide enough once its first and last token are those that stood there.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from addrsync.llm.words import text_chunks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The published split pattern of the vocabularies in the rank format."""

LEAF_CHARS = 512
LEAF_IDS = 512
"""Texts and lists of ids up to this long are not halved further."""

CACHED_WORDS = 300_000
"""Distinct words whose ids a task keeps in memory; it starts anew beyond them."""

Encoded = tuple[list[str], list[tuple[int, ...]]]
"""The words of a text, and the ids of each."""


class ByteCodec(dict):
    """Encodes and decodes texts; as a dict it holds the ids of words seen before."""

    def __init__(self, path: str, split: str = SPLIT):
        from tiktoken import Encoding

        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.words = regex.compile(split).findall
        self.single = Encoding("single words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.single.encode_ordinary(word))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self._halves(text)[1]))

    def _halves(self, text: str) -> Encoded:
        if len(text) <= LEAF_CHARS:
            words = self.words(text)
            return words, list(map(self.__getitem__, words))
        middle = len(text) // 2
        return self.join(self._halves(text[:middle]), self._halves(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The words and ids of two neighbouring texts as one; ``left`` is used up."""
        words, ids = left
        open_words, length = len(words), 0
        while open_words and (length < 1 or length + len(words[open_words - 1]) < 3):
            open_words -= 1
            length += len(words[open_words])
        taken = 2
        while True:
            old = words[open_words:] + right[0][:taken]
            places = {at: k for k, at in enumerate(accumulate(map(len, old), initial=0))}
            window = "".join(old)
            whole = taken >= len(right[0])
            at, new = 0, []
            for word in self.words(window):
                after = at + len(word)
                if not whole and (after >= len(window) or at + 3 > len(window)):
                    break
                new.append((word, at, after))
                at = after
                if at >= length and at in places:
                    whole = True
                    break
            if whole:
                break
            taken *= 2
        old_ids = ids[open_words:] + right[1][:taken]
        rest = places[at] - (len(words) - open_words)
        del words[open_words:], ids[open_words:]
        for word, first, after in new:
            words.append(word)
            if len(word) > LEAF_CHARS and first in places and after in places:
                ids.append(functools.reduce(self.join_word, old_ids[places[first] : places[after]]))
            else:
                ids.append(self[word] if len(word) <= LEAF_CHARS else tuple(self.single.encode_ordinary(word)))
        words += right[0][rest:]
        ids += right[1][rest:]
        return words, ids

    def join_word(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The ids of two neighbouring parts of one word as one."""
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            while before < len(left) and self._inside(left[-before]):
                before += 1
            while after < len(right) and self._inside(right[after]):
                after += 1
            window = b"".join(map(self.tokens.__getitem__, left[len(left) - before :] + right[:after]))
            new = tuple(self.single.encode_ordinary(window.decode()))
            more_before = before < len(left) and new[0] != left[-before]
            more_after = after < len(right) and new[-1] != right[after - 1]
            if not (more_before or more_after):
                return left[: len(left) - before] + new + right[after:]
            before, after = before << more_before, after << more_after

    def _inside(self, token: int) -> bool:
        """Whether a token begins inside a character."""
        return self.tokens[token][0] & 0xC0 == 0x80

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(2)
def load_byte_codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def encode_bytes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text by the ranks of a byte-level vocabulary, and decode it again.

    Returns one row for each row of ``docs``: ``doc_id`` as given, ``ids`` and ``decoded``,
    the bytes that the ids give back. Strings of special tokens are ordinary text. A null
    text counts as empty and has no ids. Repeated rows stay, other columns are ignored, and
    no rows give no rows. ``ranks_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_byte_codec(ranks_path)
        for batch in text_chunks(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(map(codec.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded binary")
