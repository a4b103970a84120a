"""What changed between two versions of the gold tables, column by column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.checks import union_all
from vitrine.session import checkpoint_root, shuffles_deleted_early

#: The columns that identify a row of each gold table.
GOLD_KEYS = {
    "vendas_temporais": ("data", "hora", "canal_venda"),
    "vendas_produtos": ("id_produto",),
    "clientes_segmentacao": ("id_cliente",),
    "vendas_detalhadas": ("id_venda",),
    "precos_competitividade": ("id_produto",),
}

#: Tables with a row for every sale are compared in so many parts.
PARTS = {"vendas_detalhadas": 8}


def table_changes(name: str, before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per column: rows added and removed in the table, and values changed in the column.

    Rows are matched on ``keys``, where null equals null; each version has a key once.
    """
    old, new = (
        df.select(*(F.col(c).alias(f"{side}{i}") for i, c in enumerate(after.columns)), F.lit(True).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    same = [F.col(f"old{i}").eqNullSafe(F.col(f"new{i}")) for i in range(len(after.columns))]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = old.join(new, on=[same[after.columns.index(key)] for key in keys], how="full").agg(
        F.count_if(F.col("old").isNull()).alias("adicionadas"),
        F.count_if(F.col("new").isNull()).alias("removidas"),
        F.array(*(F.count_if(both & ~equal) for equal in same)).alias("alteradas"),
    )
    columns = F.arrays_zip(F.array(*map(F.lit, after.columns)).alias("coluna"), F.col("alteradas").alias("alteradas"))
    return counts.select(F.lit(name).alias("tabela"), "adicionadas", "removidas", F.inline(columns)).toDF(
        "tabela", "adicionadas", "removidas", "coluna", "alteradas"
    ).select("tabela", "coluna", "adicionadas", "removidas", "alteradas")


def changes_in_parts(name: str, before: DataFrame, after: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """:func:`table_changes`, worked out for one part of the keys after the other and added up.

    The disk holds the shuffled rows of one part at a time.
    """
    checkpoint_root(after.sparkSession)
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    with shuffles_deleted_early(after.sparkSession):
        found = [
            table_changes(name, before.where(part == i), after.where(part == i), keys).checkpoint() for i in range(parts)
        ]
    sums = [F.sum(c).alias(c) for c in ("adicionadas", "removidas", "alteradas")]
    return union_all(found).groupBy("tabela", "coluna").agg(*sums)


def gold_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """The changes of every gold table between two versions, given by table name."""
    return union_all(
        [changes_in_parts(name, before[name], after[name], keys, PARTS.get(name, 1)) for name, keys in GOLD_KEYS.items()]
    )
