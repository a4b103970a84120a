"""Group the spelling variants of a corpus's words.

Letters are hashed to :data:`SYMBOLS` symbols. Words that differ by one letter
then differ by at most one symbol, so the full neighbourhood of a word's reduced
form (each symbol deleted, replaced or inserted, and the form itself) holds the
reduced form of every variant. Joining neighbourhoods to the reduced vocabulary
gives few pairs, and those are compared letter by letter.

A reduced form is known by a 32-bit polynomial hash, which takes one step to update
for each neighbour; equal forms have equal hashes, so no pair is lost. A bitmap of
fixed size tells which hashes the vocabulary has, so that the other neighbours,
nearly all, are dropped where they are made.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage, mix, utf8

SYMBOLS = 8
#: Letters of the scripts that words are taken from; capitals A-Z are lower-cased before.
LETTERS = "a-z\N{LATIN CAPITAL LETTER A WITH GRAVE}-\N{LATIN SMALL LETTER Y WITH DIAERESIS}"
#: Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
#: Bits of the vocabulary's bitmap: 8 MiB, whatever the corpus.
BITMAP_BITS = 1 << 26
#: Letters of words whose neighbourhoods are made together.
CHUNK = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame, least_letters: int, text: str = "text") -> DataFrame:
    """How often each word of at least so many letters occurs: (``word``, ``n``)."""
    words = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in utf8(batch.column(0)):
                found.update(words(value.lower().decode()))  # bytes lower-case A-Z only
                if len(found) > HELD_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: list[str]) -> np.ndarray:
    """The symbols (from 1) of words of one length, a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    return mix(codes) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length + 1, _BASE, np.uint64))


def _short(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(32)).astype(np.uint32)


def reduced_hash(words: list[str]) -> np.ndarray:
    """The hash of each word's reduced form, for words of one length."""
    symbols = _reduced(words)
    return _short((symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def neighbour_hashes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all reduced forms one edit away or none, for words of one length.

    Yields (place of the word, hash) arrays; a form may come up more than once.
    """
    symbols = _reduced(words)
    count, length = symbols.shape
    power, row = _powers(length), np.arange(count)
    before = np.zeros((count, length + 1), np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    whole = before[:, -1:]
    yield row, _short(whole[:, 0])
    yield row.repeat(length), _short(before[:, :-1] + (whole - before[:, 1:]) * _UNBASE).ravel()
    for symbol in range(1, SYMBOLS + 1):
        new = np.uint64(symbol)
        yield row.repeat(length), _short(whole + (new - symbols) * power[:-1]).ravel()
        yield row.repeat(length + 1), _short(before + new * power + (whole - before) * np.uint64(_BASE)).ravel()


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray]]:
    """The words of a batch with their IDs, in runs of one length."""
    words, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places, step = np.flatnonzero(lengths == length), max(1, CHUNK // int(length))
        for at in range(0, len(places), step):
            run = places[at : at + step]
            yield [words[i] for i in run], ids[run]


def _rows(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes.view(np.int32))], ["id", "form"])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, from both sides: (``word``, ``near``, ``near_n``).

    ``words`` holds different words of one letter or more with their counts (``word``, ``n``).
    """
    # Few bytes, much work: a stored table of words may lie in one partition. Words that share an ID are told apart when compared.
    spread_out = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = words.repartition(spread_out, "word").withColumn("id", F.hash("word"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, ids in _by_length(batch):
                yield _rows(ids, reduced_hash(run))

    vocabulary = cut_lineage(words.select("word", "id").mapInArrow(reduce, "id int, form int"))
    place = F.pmod(F.col("form"), F.lit(BITMAP_BITS)).cast("long")
    present = np.zeros(BITMAP_BITS // 8, np.uint8)
    bucket = (F.floor(place / 32768)).alias("bucket")
    for row in vocabulary.groupBy(bucket).agg(F.bitmap_construct_agg(place % 32768).alias("bits")).collect():
        present[row["bucket"] * 4096 : (row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    bitmap = words.sparkSession.sparkContext.broadcast(present)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, ids in _by_length(batch):
                kept = []
                for row, form in neighbour_hashes(run):
                    bit = form & np.uint32(BITMAP_BITS - 1)
                    known = (bitmap.value[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8)) & 1 > 0
                    kept.append(row[known].astype(np.uint64) << np.uint64(32) | form[known])
                pairs = np.unique(np.concatenate(kept))
                yield _rows(ids[(pairs >> np.uint64(32)).astype(np.int64)], pairs.astype(np.uint32))

    around = words.select("word", "id").mapInArrow(spread, "id int, form int")
    candidates = around.join(vocabulary.withColumnRenamed("id", "near_id"), "form").select("id", "near_id")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (
        candidates.repartition("id")
        .distinct()
        .join(words.select("id", "word"), "id")
        .join(near, "near_id")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near", "near_n")
    )


def _follow(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: (``word``, ``root``). A word's form is always more frequent."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = links.join(onward, "root", "left")
        links = cut_lineage(longer.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Each frequent word with the more frequent word that it seems to be a variant of.

    Words are unbroken runs of Latin letters, with A-Z lower-cased; those of fewer
    than ``least_letters`` letters or ``least_count`` occurrences are left out. Returns
    ``word``, ``n`` (occurrences), ``n_near`` (words one inserted, deleted or replaced
    letter away), ``form`` (the most frequent of those, the first in code-point order
    among equals, if at least ``ratio`` times as frequent; else null), ``form_n`` (its
    occurrences) and ``root`` (where following the forms ends; the word itself
    without a form).

    Null and empty texts have no words. Repeated rows count each. Columns other than
    ``text`` are ignored. An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = cut_lineage(count_words(docs, least_letters, text).where(F.col("n") >= least_count))
    near = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("form"))).alias("best")
    )
    judged = words.join(near, "word", "left")
    much = -F.col("best.col1") >= ratio * F.col("n")
    judged = cut_lineage(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, F.col("best.form")).alias("form"), F.when(much, -F.col("best.col1")).alias("form_n"),
    ))
    roots = _follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
