"""Deduplication by key.

Both forms are plain aggregations, so Spark combines map-side before the
shuffle: a key repeated in a third of all rows costs one partial row per input
partition, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows equal in ``keys`` are copies.

    A NULL key is one value and keeps one row.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``; NULL loses to any value.

    The winner is the maximum of a struct led by (order is not null, order)
    and followed by every other column, so the choice is a total order and
    does not depend on input order or partitioning.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        order.isNotNull().alias("_has_order"),
        order.alias("_order"),
        *[F.col(c) for c in rest],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias("_winner"))
        .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in rest])
    )
