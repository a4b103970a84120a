"""Pack documents into training sequences by power-of-two decomposition.

A document of L tokens is cut into as many full-length pieces as fit and one
piece for each set bit of the rest: 5,000 tokens at a maximum of 2,048 become
2048 + 2048 + 512 + 256 + 128 + 8. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding. Sequences of one length form
a bucket that trains together (:func:`write_buckets`).

The cut needs no other document, so packing is one pass without a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import utf8

#: How a byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words and their tokens that a worker remembers before it starts afresh.
REMEMBERED = 1 << 27
#: Bytes that a remembered word takes besides itself and its tokens.
ENTRY = 100
#: Where a text spells this out, it is one token, numbered after the last rank.
TEXT_END = "<|endoftext|>"


class WordTokenizer:
    """Encodes texts with a byte-level BPE rank file, remembering the tokens of each word.

    A single space between two characters that are not white space always begins
    a new token, so such texts can be encoded word by word.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})
        self._known: dict[str, bytes | None] = {}
        self._held = 0

    def _encode(self, text: str) -> bytes:
        return np.asarray(self._bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token IDs as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self._encode(text)
        known = self._known
        if self._held > REMEMBERED:
            known.clear()
            self._held = 0
        for word in {*words}.difference(known):
            # Next to other white space a space need not begin a token.
            apart = word and not word[0].isspace() and not word[-1].isspace()
            tokens = known[word] = self._encode(" " + word) if apart else None
            self._held += ENTRY + getsizeof(word) + getsizeof(tokens)
        parts = [*map(known.__getitem__, words)]
        return self._encode(text) if None in parts else self._encode(first) + b"".join(parts)


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(ranks_file)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full-length pieces, then the powers of two that sum to the rest, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks_file: str, longest: int = 2048, end_token: int = 1) -> DataFrame:
    """Cut (doc_id, text) rows into sequences whose lengths are powers of two.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit token IDs), ``sequence_id`` (unique) and ``offset`` (always
    0: a piece fills its sequence).

    Every document ends with ``end_token``, so a null or empty text gives one
    piece of one token. Repeated rows are packed each. Columns other than
    ``doc_id`` and ``text`` are ignored. An empty table gives no rows.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    end = np.asarray([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = encode(text) + end if text else end
                    total, start = len(tokens) // 4, 0
                    for length in piece_lengths(total, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(total)
                        ids.append(tokens[4 * start : 4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences in one folder for each length, as training reads them."""
    sequences.write.partitionBy("length").parquet(path)


def default_ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
