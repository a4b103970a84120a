"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's ID and text; equal only for rows equal in both."""
    return F.xxhash64(F.col(doc_id), F.lit("|"), F.col(text))


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """The fold of a row, from the CRC-32 of its ID as text; a null ID is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a result in the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, value: Column, name: str
) -> DataFrame:
    """At most ``rows`` labelled documents as (``name``, label): the lowest by a hash of their ID.

    ``value`` is computed from the documents' columns. The labels are cut to the
    bound first, so the side that is broadcast never exceeds ``rows`` rows; the
    second cut holds the bound where document IDs repeat. Labels that are null
    are ignored, and of several labels for one ID the lowest counts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .select(F.col("doc_id").alias("_id"), "_label")
    )
    return (
        docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select(value.alias(name), F.col("_label").alias("label"), row_key().alias("_order"))
        .orderBy("_order")
        .limit(rows)
        .select(name, "label")
    )
