"""Joins that stay balanced when one key holds a large share of the rows.

A many-to-one lookup join shuffles every fact row to the task of its key, so a
key holding a third of the rows (the walk-in customer, a best-selling product)
would land a third of the table in one task. :func:`hot_keys` finds such keys
with one aggregation over the key column alone; :func:`salted_lookup` then
spreads each hot key's fact rows over as many tasks as its share of the rows
needs, by a hash of a row ID (deterministic, so a retried task salts the same
way), and copies only the hot keys' dimension rows. Cold keys join as usual.

Where a bounded number of keys holds most of the rows, as best-sellers do, every
task can hold the dimension rows of these keys (:func:`most_frequent`), so that only
the rows of all other keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot from so many times the rows of an even shuffle partition.
HOT_PARTITIONS = 2
#: Keys whose dimension rows every task may hold: some 20 MB of short texts.
MOST_FREQUENT = 200_000


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict[str, int]:
    """The keys too large for one of ``partitions`` tasks, with the tasks that each needs.

    ``partitions`` is ``spark.sql.shuffle.partitions`` unless given. Counts merge
    map-side, and at most ``partitions / 2`` keys reach the driver. NULL never counts.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    even = df.agg(F.count(F.lit(1)) / partitions).scalar()
    heavy = counts.where(F.col("_n") >= even * HOT_PARTITIONS).select(key, F.ceil(F.col("_n") / even))
    return {value: int(tasks) for value, tasks in heavy.collect()}


def salted_lookup(
    fact: DataFrame, dim: DataFrame, key: str, row_id: Column, hot: dict[str, int] | None, how: str = "left"
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of each ``hot`` key spread over its number of tasks.

    ``dim`` must hold at most one row per key, as a lookup table does, so
    every fact row still meets at most one dimension row.
    """
    if not hot:
        return fact.join(dim, on=key, how=how)
    known = F.create_map(*[F.lit(part) for item in hot.items() for part in item])
    tasks = F.coalesce(F.try_element_at(known, F.col(key)), F.lit(1))
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(row_id), tasks).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), tasks - 1)))
    return salted_fact.join(salted_dim, on=[key, "_salt"], how=how).drop("_salt")


def most_frequent(df: DataFrame, key: str, k: int = MOST_FREQUENT) -> DataFrame:
    """The ``k`` values of ``key`` with the most rows of ``df``; NULL never counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), key).limit(k).select(key)
