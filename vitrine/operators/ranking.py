"""Dense 1..n numbering over a whole table without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the input is checkpointed once (so upstream work runs once, not again for the
range sampling), range-partitioned on the sort key, sorted inside each
partition and checkpointed again; then

1. each partition (and each group inside it) reports its row count, a table
   with at most ``partitions + groups`` rows, and
2. every row gets its position inside the partition plus the number of rows of
   its group in all earlier partitions.

Range bounds are sampled with seeds that differ between executions, so the
partitioned rows are fixed by the second checkpoint before both passes read
them; a retried task then reads the same partition. The sort key must be
unique (the callers append the table key), which makes the numbering
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root


def sequence_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: row_number() over (partition by ``partition_by`` order by ``order_by``).

    The result has ``df``'s columns plus ``name`` (INT). Without
    ``num_partitions`` the range shuffle starts from
    ``spark.sql.shuffle.partitions`` and adaptive execution merges neighbouring
    ranges up to its advisory size, so small tables use few tasks; merged
    ranges stay in order, which is all the numbering needs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = [F.col(c) for c in partition_by]
    sort_key = [*(g.asc_nulls_first() for g in groups), *order_by]

    fixed = df.checkpoint(eager=True)
    if num_partitions:
        ranged = fixed.repartitionByRange(num_partitions, *sort_key)
    else:
        ranged = fixed.repartitionByRange(*sort_key)
    ordered = ranged.sortWithinPartitions(*sort_key)
    ordered = ordered.checkpoint(eager=True)

    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))

    group_keys = ["_part", *partition_by]
    renamed = {k: f"_o{i}" for i, k in enumerate(group_keys)}
    sizes = positioned.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *[F.col(k).alias(renamed[k]) for k in group_keys],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    if not partition_by:
        # At most one row per range partition (no more than the shuffle
        # partition count): a proven, small bound.
        offsets = F.broadcast(offsets)

    condition = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in group_keys]
    joined = positioned.join(offsets, on=condition)
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(name),
    )


def first_ranked(df: DataFrame, order_by: Sequence[Column], name: str, k: int | None) -> DataFrame:
    """The first ``k`` rows in order with their number in ``name``; every row when ``k`` is None.

    Spark keeps only the best k rows of each task, so the table is not sorted.
    """
    if k is None:
        return sequence_number(df, order_by, name)
    return df.orderBy(*order_by).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def top_ranked(df: DataFrame, rank_col: str, k: int | None) -> DataFrame:
    """Rows whose stored rank is at most ``k``; ``k=None`` keeps every row."""
    return df if k is None else df.where(F.col(rank_col) <= k)
