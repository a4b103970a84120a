"""Exact top-k text search by BM25 over an inverted index.

The documents are indexed in shards of bounded size. A search looks only at the
blocks of a shard that can still matter (block-max pruning): for every block of
documents the highest contribution of each word is known, so their sum bounds the
score of all its documents. Blocks are scored from the highest bound down, until
no bound reaches the k-th best score found.

Word frequencies and lengths are those of the whole collection, so the scores of
different shards compare and their best k merge into the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage, utf8
from vitrine.llm.decontamination import words

K1, B = 1.2, 0.75
SHARD_ROWS = 8192
BLOCK_ROWS = 64
#: Blocks scored first, to learn a score that the others must reach.
FIRST_BLOCKS = 8
#: Bytes of query text that go to the workers at once.
QUERY_BYTES = 16 << 20

_INDEX = "ids array<long>, lengths binary, terms binary, ends binary, rows binary, counts binary"


def term_keys(text: bytes) -> np.ndarray:
    """A 64-bit key for each word, in order; case and ASCII punctuation don't count."""
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _index_shard(ids: pa.Array, texts: list[bytes]) -> list[pa.Array]:
    keys = [term_keys(t) for t in texts]
    own = [np.unique(k, return_counts=True) for k in keys]
    terms = np.concatenate([t for t, _ in own])
    order = np.argsort(terms, kind="stable")
    distinct, counts = np.unique(terms, return_counts=True)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) for t, _ in own])[order]
    stored = [
        np.array([len(k) for k in keys], np.uint32), distinct, np.cumsum(counts).astype(np.uint32), rows,
        np.concatenate([c for _, c in own])[order].astype(np.uint32),
    ]
    return [pa.array([ids.to_pylist()], pa.list_(pa.int64())), *[pa.array([a.tobytes()], pa.binary()) for a in stored]]


def build_index(docs: DataFrame) -> DataFrame:
    """Index (doc_id, text) rows: one row for each shard of at most :data:`SHARD_ROWS` documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(at, SHARD_ROWS)
                yield pa.RecordBatch.from_arrays(
                    _index_shard(part.column(0), utf8(part.column(1))),
                    ["ids", "lengths", "terms", "ends", "rows", "counts"],
                )

    return cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX))


class Queries(NamedTuple):
    """A block of queries; query i has the terms from ends[i - 1] to ends[i]."""

    ids: np.ndarray
    ends: np.ndarray
    terms: np.ndarray  # positions in distinct
    distinct: np.ndarray
    weights: np.ndarray  # of distinct, by how rare a word is


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """A shard's postings with their BM25 contributions and the highest one in each block."""

    def __init__(self, row: dict, mean_length: float) -> None:
        self.ids = row["ids"]
        length = np.frombuffer(row["lengths"], np.uint32)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], np.uint32).astype(np.int64)
        self.rows = np.frombuffer(row["rows"], np.uint16).astype(np.int32)
        n = np.frombuffer(row["counts"], np.uint32).astype(np.float32)
        norm = (K1 * (1 - B + B * length / mean_length)).astype(np.float32)
        self.parts = n * np.float32(K1 + 1) / (n + norm[self.rows])
        # A run of postings of one term in one block.
        fresh = np.ones(len(self.rows), bool)
        fresh[1:] = self.rows[1:] // BLOCK_ROWS != self.rows[:-1] // BLOCK_ROWS
        fresh[self.ends[:-1]] = True
        self.run_starts = np.flatnonzero(fresh)
        self.run_sizes = np.diff(self.run_starts, append=len(self.rows))
        self.run_blocks = self.rows[self.run_starts] // BLOCK_ROWS
        self.run_highest = np.maximum.reduceat(self.parts, self.run_starts) if len(self.rows) else self.parts
        self.run_ends = np.searchsorted(self.run_starts, self.ends)

    def find(self, distinct: np.ndarray) -> np.ndarray:
        """The place of each term in this shard; -1 if it has none."""
        if not len(self.terms):
            return np.full(len(distinct), -1)
        near = np.minimum(np.searchsorted(self.terms, distinct), len(self.terms) - 1)
        return np.where(self.terms[near] == distinct, near, -1)

    def best(self, places: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int | None]]:
        """The k best (score, ID) for the terms at ``places``; equal scores by ID, null last."""
        first = np.where(places > 0, self.run_ends[places - 1], 0)
        sizes = self.run_ends[places] - first
        runs, weight = _ranges(first, sizes), np.repeat(weights, sizes)
        blocks = self.run_blocks[runs]
        bounds = np.bincount(blocks, weight * self.run_highest[runs], len(self.ids) // BLOCK_ROWS + 1) * (1 + 1e-6)
        scores = np.zeros(len(self.ids))

        def score(chosen: np.ndarray) -> None:
            own = chosen[blocks]
            size = self.run_sizes[runs[own]]
            at = _ranges(self.run_starts[runs[own]], size)
            scores[:] += np.bincount(self.rows[at], np.repeat(weight[own], size) * self.parts[at], len(scores))

        start = np.zeros(len(bounds), bool)
        start[np.argsort(-bounds)[:FIRST_BLOCKS]] = True
        score(start)
        reached = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        rest = ~start & (bounds >= reached) & (bounds > 0)
        if rest.any():
            score(rest)
            reached = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        found = [(-scores[i], self.ids[i] is None, self.ids[i]) for i in np.flatnonzero((scores >= reached) & (scores > 0))]
        return [(-negative, name) for negative, _, name in sorted(found)[:k]]


def _query_block(rows: list, weights=None) -> Queries:
    own = [np.unique(term_keys((r["text"] or "").encode())) for r in rows]
    distinct, terms = np.unique(np.concatenate(own), return_inverse=True)
    return Queries(np.array([r["query_id"] for r in rows]), np.cumsum([len(t) for t in own]), terms, distinct, weights)


def _frequencies(index: DataFrame, distinct: np.ndarray) -> np.ndarray:
    """In how many documents of the whole index each term occurs."""
    terms = index.sparkSession.sparkContext.broadcast(distinct)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["terms"], np.uint64)
                n = np.diff(np.frombuffer(row["ends"], np.uint32).astype(np.int64), prepend=0)
                _, at, here = np.intersect1d(terms.value, own, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[here])], ["term", "n"])

    found = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    return np.bincount(rows["term"], rows["n"], len(distinct))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``query_id`` and ``text``.
    A query's distinct words count once each. Documents without any of them are
    not listed, so an empty query has no rows and a rare one may have fewer than
    k. Equal scores rank by ID, null IDs last. Repeated rows are documents of
    their own. Queries with a null ID are ignored. Rows with the same ``query_id``
    are one query with the words of all their texts. Queries go to the workers in
    blocks of :data:`QUERY_BYTES`.
    """
    index = build_index(docs)
    size = index.agg(F.sum(F.size("ids"))).first()[0] or 0

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [int(np.frombuffer(b, np.uint32).sum()) for b in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64())], ["total"])

    total = index.select("lengths").mapInArrow(lengths, "total long").agg(F.sum("total")).first()[0] or 0
    mean_length = max(total / max(size, 1), 1.0)
    asked = cut_lineage(
        queries.where("query_id is not null")
        .groupBy(F.col("query_id").cast("long").alias("query_id"))
        .agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    )
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for at in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == at).collect()
        if rows:
            part = _search_block(index, _query_block(rows), size, mean_length, k)
            found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search_block(index: DataFrame, queries: Queries, size: int, mean_length: float, k: int) -> DataFrame:
    """The k best of every shard for each query of a block."""
    n = _frequencies(index, queries.distinct)
    shared = index.sparkSession.sparkContext.broadcast(
        queries._replace(weights=np.log(1 + (size - n + 0.5) / (n + 0.5)))
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard(batch.slice(at, 1).to_pylist()[0], mean_length)
                places = shard.find(asked.distinct)
                result = []
                for query, own in zip(asked.ids.tolist(), np.split(asked.terms, asked.ends[:-1]), strict=True):
                    here = own[places[own] >= 0]
                    result += [(query, name, score) for score, name in shard.best(places[here], asked.weights[here], k)]
                columns = zip(*result) if result else ((), (), ())
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "doc_id", "score"]
                )

    return index.mapInArrow(answer, "query_id long, doc_id long, score double")
