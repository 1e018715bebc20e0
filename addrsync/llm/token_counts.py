"""Exact token counts of texts and of their prefixes, for byte-pair vocabularies with word ends.

Every part of a byte-pair encoding is itself the encoding of its own text. So the
encoding of a prefix ends in the one token that fits behind the encoding of a shorter
prefix, and a table over a word's prefixes holds the count of each of them. Budget and
truncation questions are then read from the table, without encoding again.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from addrsync.llm.words import text_chunks

WORD_END = "</w>"
CACHED_WORDS = 1_000_000
"""Distinct words whose counts a task keeps in memory; it starts anew beyond them."""

_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_PLAIN = re.compile("[!-~\xa1-\xac\xae-įı-ž]*")


class PrefixCounts(dict):
    """Token count of each white-space free piece of text, filled in as pieces are asked for."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = {b: self.library.pre_tokenizer.pre_tokenize_str(chr(b))[0][0] for b in range(33, 127)}
        for lead in range(0xA1, 0x180):  # two-byte characters give the letters of all other bytes used here
            if _PLAIN.fullmatch(chr(lead)):
                self.letters |= dict(zip(chr(lead).encode(), self.library.pre_tokenizer.pre_tokenize_str(chr(lead))[0][0], strict=True))
        self.rank, self.made, self.parts = {}, {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[left, right] = rank
            self.made[left + right], self.parts[left + right] = rank, (left, right)
        self.fits = functools.lru_cache(1 << 20)(self._fits)
        tokens = {t for t in spec["model"]["vocab"] if t not in self.made or self._fits(*self.parts[t], self.made[t])}
        self.endings = {t[i:]: False for t in tokens for i in range(len(t.removesuffix(WORD_END)))} | dict.fromkeys(tokens, True)

    def _fits(self, left: str, right: str, limit: float = float("inf")) -> bool:
        """Whether two neighbouring tokens stay apart: undo their merges, latest first, and look for an earlier merge across."""
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.parts[left][1]
            else:
                limit, right = b + 1, self.parts[right][0]  # of equal merges the left one comes first

    def ending(self, word: str, end: int, last: list[str], mark: str = "") -> int:
        """Start of the one token that ends at ``end`` behind the encoding of what precedes it."""
        start, endings, fits = end - 1, self.endings, self.fits
        while start >= 0:
            piece = word[start:end] + mark
            is_token = endings.get(piece)
            if is_token and (not start or fits(last[start], piece)):
                return start
            if is_token is None:
                break
            start -= 1
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def word_counts(self, word: str, every: bool = False) -> list[int]:
        """Token count of a word, or of each of its prefixes taken as a word."""
        last, count = [""], [0]
        for end in range(1, len(word)):
            start = self.ending(word, end, last)
            last.append(word[start:end])
            count.append(count[start] + 1)
        ends = range(1, len(word) + 1) if every else [len(word)]
        return [count[self.ending(word, end, last, WORD_END)] + 1 for end in ends]

    def words(self, piece: str) -> list[str]:
        """The vocabulary's own words in a piece of text, in its byte letters."""
        if _PLAIN.fullmatch(piece):
            return ["".join(map(self.letters.__getitem__, w.encode())) for w in self.split(piece.lower())]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))]

    def fresh(self, piece: str) -> int:
        """Token count of a piece, worked out without keeping it."""
        rest = self.special.split(piece)
        return len(rest) - 1 + sum(self.word_counts(w)[-1] for part in rest if part for w in self.words(part))

    def prefix_counts(self, piece: str) -> Iterator[int]:
        """Token counts of all prefixes of a piece, from the empty one to the piece itself.

        Each word is encoded once. Only where a prefix is not made of the same letters or
        words as the piece (marks that join the letter before them, "'re", special tokens)
        is it counted anew.
        """
        plain = self.library.normalizer.normalize_str(piece)
        if len(plain) != len(piece) or not unicodedata.is_normalized("NFC", piece) or self.special.search(piece):
            yield from (self.fresh(piece[:n]) for n in range(len(piece) + 1))
            return
        before = 0
        yield before
        for letters, (first, after) in self.library.pre_tokenizer.pre_tokenize_str(plain):
            if after - first <= 3:
                counts = [self.fresh(piece[first:n]) for n in range(first + 1, after + 1)]
            else:
                every = self.word_counts(letters, every=True)
                counts = [every[end - 1] for end in accumulate(len(c.encode()) for c in plain[first:after])]
            yield from (before + n for n in counts)
            before += counts[-1]

    def __missing__(self, piece: str) -> int:
        count = self.fresh(piece)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[piece] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, _SPACES.split(text)))

    def cut(self, text: str, budget: int) -> int:
        """Characters of the longest prefix within ``budget`` tokens after which no longer one fits up to its next word."""
        starts = [0, *(m.end() for m in _SPACES.finditer(text))]
        pieces = _SPACES.split(text)
        before = 0
        for k, total in enumerate(accumulate(map(self.__getitem__, pieces))):
            if total > budget:
                return starts[k] + max((n for n, count in enumerate(self.prefix_counts(pieces[k])) if before + count <= budget), default=0)
            before = total
        return len(text)


@functools.lru_cache(2)
def load_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def token_counts(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Count the tokens of every text and find where a token budget cuts it.

    Returns one row for each row of ``docs``: ``doc_id`` as given, ``n_bytes``,
    ``n_tokens`` and ``n_kept_chars``, the length of the prefix that fits ``budget``.
    A null or empty text has 0 of each. Repeated rows stay, other columns are ignored.
    ``tokenizer_path`` must be readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load_counts(tokenizer_path)
        for batch in text_chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [counts.count(t) for t in texts]
            kept = [len(t) if n <= budget else counts.cut(t, budget) for t, n in zip(texts, tokens, strict=True)]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, tokens, kept))],
                names=["doc_id", "n_bytes", "n_tokens", "n_kept_chars"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, n_kept_chars long")
