"""Deal records into weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the highest score takes the record. A new shard only takes the
records for which its own score is the highest, so all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that takes a key; each gets records by its weight.

    A shard of weight w scores w / -ln(u) with u uniform in (0, 1), so shard i
    wins with probability w_i over the sum of weights. Equal keys go to one
    shard, also null ones.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")

    def draw(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        return (bits + 0.5) * F.lit(2.0**-53)

    scores = [
        F.struct((F.lit(float(weight)) / -F.log(draw(shard))).alias("score"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
    ]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within each part of the stored input; the parts' counts
    give each its first number. No task holds more than one part's rows of a
    shard, however large the shard.
    """
    place = F.monotonically_increasing_id()
    placed = cut_lineage(rows.withColumns({"_place": place}))
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(F.col(shard).alias("_shard"), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, part).orderBy("_place")) - 1
    numbered = placed.select("*", part.alias("_own"), within.alias("_within"))
    joined = numbered.join(firsts, (F.col(shard) == F.col("_shard")) & (F.col("_own") == F.col("_part")))
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_first") + F.col("_within")).alias(slot))


def shard_records(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Shard, slot and later shard of each (doc_id, text) row.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the
    shard once one more of ``added_weight`` exists). A null text has no bytes.
    Repeated IDs share a shard but not a slot; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return number_slots(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
            rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"),
        )
    )
