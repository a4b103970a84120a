"""Find benchmark items in training text, also when they were edited.

1. Seeds: runs of three words that few benchmark items share, and the rarest of
   each part of an item, however many share it. A text that holds
   a seed is a candidate, and the seed's place says where the item would lie.
2. The item is aligned with that part of the text (Smith-Waterman over words).
   An alignment close to that of the item with itself is contamination.

The benchmark is the query set: its items go to the workers in blocks of bounded
size, and the texts are read where they lie.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import utf8

SEED_WORDS = 3
#: A seed is rare if at most so many items of a block have it.
RARE_ITEMS = 3
#: Every item keeps at least so many seeds, its rarest, even if none is rare.
LEAST_SEEDS = 8
#: Of so many runs in a row the rarest is always a seed, so that each part of an item can be found.
STRETCH = 4
#: Shorter items count only as exact copies, as an edited one cannot be told from chance.
LEAST_WORDS = 8
#: Items shorter still, such as "Yes", occur in any text: they count only where they are all of it.
COPIED_WORDS = 4
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the item's own score that an alignment must reach.
SIMILARITY = 0.5
#: Bytes of benchmark text that go to the workers at once.
BLOCK_BYTES = 16 << 20

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return text.translate(_WORD_BYTES).split()


# UTF-8 of Thai and Lao, Burmese, Khmer, and Chinese and Japanese characters; and of the latter's punctuation.
_UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3\x80[\x84-\x87]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]"
    rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
_MARKS = re.compile(rb"\xe3\x80[\x80-\x83\x88-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")
_MAY_BE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")


def split_words(text: bytes) -> list[bytes]:
    """Words as :func:`words` has them, but each character of a script without spaces is one."""
    if _MAY_BE_UNSPACED.search(text):
        text = _UNSPACED.sub(rb" \g<0> ", _MARKS.sub(b" ", text))
    return words(text)


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best local alignment score of each row of ``items`` with its row of ``passages``.

    Both hold word numbers; -1 in an item is padding, and -2 in a passage a word
    that no item has.
    """
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32) * -GAP
    row = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        moved = np.zeros_like(row)
        step = np.where(passages == word[:, None], MATCH, MISMATCH)
        np.maximum(row[:, :-1] + step, row[:, 1:] + GAP, out=moved[:, 1:])
        np.maximum(moved, 0, out=moved)
        # Gaps in the item: the best start to the left, less one GAP a step.
        row = np.maximum.accumulate(moved + steps, axis=1) - steps
        row[word < 0] = 0
        np.maximum(best, row.max(axis=1), out=best)
    return best


class Benchmark:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        every = [(item, split_words((text or "").encode())) for item, text in items]
        split = [(item, found) for item, found in every if len(found) >= LEAST_WORDS]
        self.numbers: dict[bytes, int] = {}
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, found in every:
            if 0 < len(found) < LEAST_WORDS:
                own = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in found], np.int64)
                self.short[len(own)][own.tobytes()].append(item)
        self.names = [item for item, _ in split]
        self.items = [
            np.array([self.numbers.setdefault(w, len(self.numbers)) for w in found], np.int64) for _, found in split
        ]
        runs = [self._runs(item) for item in self.items]
        shared = Counter(run for own in runs for run in set(own.tolist()))
        places = defaultdict(list)
        for item, own in enumerate(runs):
            ranked = sorted(range(len(own)), key=lambda at: shared[own[at]])
            spread = {min(range(k, min(k + STRETCH, len(own))), key=lambda at: shared[own[at]]) for k in range(0, len(own), STRETCH)}
            for rank, at in enumerate(ranked):
                if shared[own[at]] <= RARE_ITEMS or rank < LEAST_SEEDS or at in spread:
                    places[int(own[at])].append((item, at))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.int64)

    @staticmethod
    def _runs(numbers: np.ndarray) -> np.ndarray:
        """One number for each run of seed words; -1 if a word is unknown. Holds for 2^21 distinct words."""
        parts = [numbers[k : len(numbers) - SEED_WORDS + 1 + k] for k in range(SEED_WORDS)]
        return np.where(np.minimum.reduce(parts) < 0, -1, parts[0] << 42 | parts[1] << 21 | parts[2])

    def _numbered(self, text: bytes) -> np.ndarray:
        found = split_words(text)
        return np.fromiter(map(self.numbers.get, found, repeat(-2)), np.int64, len(found))

    def copies(self, numbers: np.ndarray) -> dict[int, float]:
        """The short items that a text of these words holds word for word."""
        held, data = {}, numbers.tobytes()
        for size, known in self.short.items():
            if size < COPIED_WORDS and size != len(numbers):
                continue
            for at in range(0, len(data) - 8 * size + 1, 8):
                for item in known.get(data[at : at + 8 * size], ()):
                    held[item] = 1.0
        return held

    def candidates(self, numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(item, part of the text where it would lie) for each place that seeds point to."""
        if len(numbers) < SEED_WORDS or not len(self.seeds):
            return []
        runs = self._runs(numbers)
        near = self.seeds[np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)]
        starts = defaultdict(set)
        for at in np.flatnonzero(near == runs):
            for item, place in self.places[int(runs[at])]:
                # Edits shift the start; nearby starts are one place.
                starts[item].add((int(at) - place) // self._slack(item))
        return [
            (item, numbers[max(0, (near - 1) * self._slack(item)) : (near + 2) * self._slack(item) + len(self.items[item])])
            for item, own in starts.items()
            for near in sorted(own)
        ]

    def _slack(self, item: int) -> int:
        return len(self.items[item]) // 4 + 4

    def search(self, texts: list[bytes]) -> list[dict[int, float]]:
        """For each text, the items it contains with the share of their own score reached."""
        numbered = [self._numbered(text) for text in texts]
        pairs = [(row, *pair) for row, numbers in enumerate(numbered) for pair in self.candidates(numbers)]
        pairs.sort(key=lambda p: len(self.items[p[1]]))
        result = [self.copies(numbers) for numbers in numbered]
        at = 0
        while at < len(pairs):
            longest = len(self.items[pairs[at][1]])
            part = pairs[at : at + max(1, 500_000 // (longest * 2))]
            at += len(part)
            items = np.full((len(part), max(len(self.items[p[1]]) for p in part)), -1, np.int64)
            passages = np.full((len(part), max(len(p[2]) for p in part)), -2, np.int64)
            for row, (_, item, passage) in enumerate(part):
                items[row, : len(self.items[item])] = self.items[item]
                passages[row, : len(passage)] = passage
            for (row, item, _), score in zip(part, align(items, passages), strict=True):
                similarity = float(score) / (MATCH * len(self.items[item]))
                if similarity >= SIMILARITY:
                    name = self.names[item]
                    result[row][name] = max(similarity, result[row].get(name, 0))
        return result


def _blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about :data:`BLOCK_BYTES`."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [[tuple(r) for r in items.where(block == at).distinct().collect()] for at in range(count)]


_FOUND = "array<struct<item_id: long, similarity: double>>"


def contamination(benchmark: DataFrame) -> Column:
    """The benchmark items (``item_id``, ``text``) found in the column ``text``: an array of (item_id, similarity).

    Similarity is the alignment's share of the item's own score, 0.5 to 1. Items of
    fewer than eight words are found only word for word, and those without words
    never. A null text holds none. Each further block of the benchmark is one more lookup on
    the same pass.
    """
    context = benchmark.sparkSession.sparkContext

    def lookup(items: list[tuple[int, str]]) -> Column:
        block = context.broadcast(items)
        ready: list[Benchmark] = []

        @F.arrow_udf(_FOUND)
        def search(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(Benchmark(block.value))
            found = [
                [{"item_id": i, "similarity": s} for i, s in sorted(hits.items())]
                for at in range(0, len(texts), 1024)
                for hits in ready[0].search(utf8(texts.slice(at, 1024)))
            ]
            return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))

        return search(F.col("text"))

    return F.concat(*[lookup(items) for items in _blocks(benchmark)])
