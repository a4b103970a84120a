"""Encode text with a byte-pair vocabulary that marks word ends, and decode it again.

Each word starts as its bytes. Its parts and the ranks of neighbouring parts lie
in two arrays: the lowest rank is looked for, its boundary deleted and the ranks
beside it refreshed, until no neighbours can merge. Scanning a short array is
cheaper than any queue; words over :data:`SCANNED` bytes take a queue instead,
which merges the same pairs in the same order.

The vocabulary file says how text is normalised and split. It is read once, where
the columns are built, and sent to the workers (under 2 MB).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Longest word whose ranks are scanned.
SCANNED = 256
#: Characters of words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1 << 24
#: Ranges whose letters and capitals no newer Unicode version has changed.
SETTLED = ((0, 0x557), (0x1E00, 0x206F), (0x20A0, 0x20FF), (0x3000, 0x9FFF), (0xAC00, 0xD7A3), (0xFF00, 0xFFEF))
#: Texts with other characters are split by the file's own rules.
UNSETTLED = regex.compile("[^" + "".join(f"{chr(low)}-{chr(high)}" for low, high in SETTLED) + "]")
_NEVER = 1 << 40


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _plain_pattern(pattern: str) -> re.Pattern:
    """A splitting pattern with its character classes written out for the settled ranges, which matches faster."""
    settled = "".join(chr(c) for low, high in SETTLED for c in range(low, high + 1))
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind}+", settled)))
    return re.compile(pattern)


class WordPieces:
    """Encoder and decoder for the JSON text of a vocabulary file."""

    def __init__(self, config: str) -> None:
        told = json.loads(config)
        model, self._own = told["model"], Tokenizer.from_str(config)
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self._split = _plain_pattern(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._inside = [ids[s] for s in _byte_symbols()]
        self._last = [ids[s + end] for s in _byte_symbols()]
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self._merged = [ids[a + b] for a, b in model["merges"]]
        added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self._added = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self._mark = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._names = {i: name for name, i in [*ids.items(), *added.items()]}
        self._known: dict[str, bytes] = {}
        self._held = 0

    def words(self, text: str) -> list[str]:
        """The normalised words of a text."""
        # A capital sigma has one small form here, also at the end of a word.
        plain = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()
        if not UNSETTLED.search(plain):
            return self._split.findall(plain)
        text = self._own.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self._own.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can merge."""
        if len(parts) > SCANNED:
            return self._merge_long(parts)
        rank = self._rank.get
        ranks = [rank(pair, _NEVER) for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < _NEVER:
            at = ranks.index(least)
            parts[at] = self._merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, with the ranks in a queue and the parts linked to each other."""
        size, rank = len(parts), self._rank.get
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [(r, at) for at, pair in enumerate(pairwise(parts)) if (r := rank(pair)) is not None]
        heapify(queue)
        while queue:
            least, at = heappop(queue)
            then = after[at]
            if parts[at] < 0 or then == size or rank((parts[at], parts[then])) != least:
                continue  # one of the two has merged since
            parts[at], parts[then], after[at] = self._merged[least], -1, after[then]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (r := rank((parts[left], parts[after[left]]))) is not None:
                    heappush(queue, (r, left))
        return [part for part in parts if part >= 0]

    def _word(self, word: str) -> bytes:
        *inside, last = word.encode()
        return np.asarray(self.merge([*map(self._inside.__getitem__, inside), self._last[last]]), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token IDs as little-endian unsigned 32-bit integers."""
        if self._mark and self._mark.search(text):
            return b"".join(self._added.get(part) or self.encode(part) for part in self._mark.split(text) if part)
        if self._held > REMEMBERED:
            self._known.clear()
            self._held = 0
        words, known = self.words(text), self._known
        for word in {*words}.difference(known):
            known[word] = self._word(word)
            self._held += len(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The tokens' names, joined by spaces; word ends stay marked."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _pieces(config: str) -> WordPieces:
    """One encoder for each worker process."""
    return WordPieces(config)


class Codec:
    """Columns that encode and decode with one vocabulary file."""

    def __init__(self, spark: SparkSession, vocabulary_file: str) -> None:
        with open(vocabulary_file, encoding="utf-8") as file:
            self._config = spark.sparkContext.broadcast(file.read())

    def encode(self, text: str | Column = "text") -> Column:
        """A text's token IDs as binary (little-endian, unsigned, 32 bits each).

        Special tokens spelled out in a text are read as such. Null and empty texts,
        and those of white space alone, give no IDs. Rows do not depend on each other.
        """
        config = self._config

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            encode = _pieces(config.value).encode
            return pa.array([encode(t) if t else b"" for t in texts.to_pylist()], pa.binary())

        return encoded(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of binary token IDs as the vocabulary spells it; null for null."""
        config = self._config

        @F.arrow_udf("string")
        def decoded(column: pa.Array) -> pa.Array:
            decode = _pieces(config.value).decode
            return pa.array([None if i is None else decode(i) for i in column.to_pylist()], pa.string())

        return decoded(ids)


def default_vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary with word ends in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
