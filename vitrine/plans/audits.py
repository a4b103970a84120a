"""Audit queries: what cleaning removed, flagged or could not match.

They explain the silver tables to the people who fix the sources: repeated raw
keys, superseded quotes, unknown products and customers, early sales, renamed
customers and the rule counts behind every silver table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import functions as fx
from vitrine.operators.checks import side_by_side, union_all
from vitrine.operators.rules import rejected, rule_counts
from vitrine.plans import silver
from vitrine.schemas import MONEY_TOTAL

RAW_KEYS = {
    "produtos": ("id_produto",),
    "clientes": ("id_cliente",),
    "vendas": ("id_venda",),
    "preco_competidores": ("id_produto", "nome_concorrente"),
}


def duplicate_summary(raw: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: rows, distinct keys, repeated keys, surplus rows, exact copies.

    Counts per key and per distinct row are map-side combined aggregations, so
    a key held by a third of the rows is no hot spot.
    """
    per_key = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    key_stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count(F.lit(1)).alias("chaves"),
        F.count_if(F.col("_n") > 1).alias("chaves_repetidas"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return side_by_side(key_stats, distinct_rows).select(
        F.lit(table).alias("tabela"),
        "linhas",
        "chaves",
        "chaves_repetidas",
        (F.col("linhas") - F.col("chaves")).alias("linhas_excedentes"),
        (F.col("linhas") - F.col("_distinct")).alias("copias_exatas"),
    )


def bronze_duplicate_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and exact copies in each raw table, before cleaning."""
    return union_all(
        [duplicate_summary(raw_tables[t], t, keys) for t, keys in RAW_KEYS.items()]
    )


def superseded_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes that cleaning discards: earlier collections and extra copies of the kept row.

    Works on distinct raw rows with their multiplicity, so no group of copies
    is ever gathered: a row that is not kept is emitted as often as it occurs,
    the kept row one time fewer. Kept rows plus these rows equal the raw table.
    """
    cols = raw.columns
    keys = ["id_produto", "nome_concorrente"]
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = silver.latest_quotes(raw).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.struct(*[F.col(c) for c in cols]).alias("_kept"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    is_kept = F.col("_kept").eqNullSafe(F.struct(*[F.col(c) for c in cols]))
    extra = counted.join(kept, on=on, how="left").select(
        *cols, (F.col("_n") - F.when(is_kept, 1).otherwise(0)).alias("_extra")
    )
    return (
        extra.where(F.col("_extra") > 0)
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_i"))
        .drop("_i")
    )


def unregistered_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product ID with unregistered sales: in the catalogue?, sales, revenue, first and last."""
    flagged = sales.where(~F.col("produto_cadastrado"))
    totals = flagged.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        F.min("data_venda").alias("primeira_venda"),
        F.max("data_venda").alias("ultima_venda"),
    )
    known = products.select("id_produto", F.lit(True).alias("_known"))
    return totals.join(known, on="id_produto", how="left").select(
        "id_produto",
        F.coalesce(F.col("_known"), F.lit(False)).alias("no_catalogo"),
        "vendas",
        "receita",
        "primeira_venda",
        "ultima_venda",
    )


def sales_before_registration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales made strictly before their product's registration, with whole days of lead."""
    created = products.select("id_produto", "data_criacao")
    early = sales.where(F.col("venda_antes_do_cadastro")).select(
        "id_venda", "id_produto", "data_venda", "receita"
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("data_venda"), F.col("data_criacao"))
    return early.join(created, on="id_produto", how="inner").select(
        "id_venda",
        "id_produto",
        "data_venda",
        "data_criacao",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("dias_antes"),
        "receita",
    )


def suspicious_quotes(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Quotes flagged as suspicious with our price and the quote-to-price ratio."""
    ours = products.select("id_produto", F.col("preco_atual").alias("nosso_preco"))
    return (
        quotes.where(F.col("preco_suspeito"))
        .join(ours, on="id_produto", how="inner")
        .select(
            "id_produto",
            "nome_concorrente",
            "preco_concorrente",
            "nosso_preco",
            fx.ratio(F.col("preco_concorrente"), F.col("nosso_preco")).alias("razao"),
            "data_coleta",
        )
    )


def orphan_quotes(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Quotes for product IDs that are not in the catalogue."""
    return quotes.join(products.select("id_produto"), on="id_produto", how="left_anti").select(
        "id_produto", "nome_concorrente", "preco_concorrente", "data_coleta"
    )


def customers_without_purchases(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered customers with no sales."""
    signed = customers.select("id_cliente", "data_cadastro")
    return (
        segments.where(F.col("total_compras") == 0)
        .join(signed, on="id_cliente", how="left")
        .select("id_cliente", "nome_cliente", "estado", "regiao", "data_cadastro")
    )


def unknown_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer ID missing from the customer register: sales, revenue, first and last."""
    per_buyer = sales.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        F.min("data_venda").alias("primeira_venda"),
        F.max("data_venda").alias("ultima_venda"),
    )
    return per_buyer.join(customers.select("id_cliente"), on="id_cliente", how="left_anti")


def customer_name_audit(customers: DataFrame) -> DataFrame:
    """Customers whose cleaned name differs from the typed one, and whether a title went."""
    return customers.where(
        F.col("nome_original").isNotNull() & (F.col("nome_cliente") != F.col("nome_original"))
    ).select(
        "id_cliente",
        "nome_original",
        "nome_cliente",
        fx.starts_with_title(F.col("nome_original")).alias("titulo_removido"),
    )


def rule_violation_counts(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """False and NULL counts of every named rule on the four silver outputs."""
    return union_all(
        [rule_counts(silver_tables[t], rules, t) for t, rules in silver.RULES.items()]
    )


def rejected_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The silver rows that break fail rules and so stop a refresh, with every rule they break.

    ``tables`` maps the silver table names to their rows before any rule is enforced.
    """
    return union_all(
        [
            rejected(df, silver.RULES[name]).select(
                F.lit(name).alias("tabela"),
                F.col(RAW_KEYS[name][0]).alias("id"),
                (F.col("nome_concorrente") if "nome_concorrente" in df.columns else F.lit(None).cast("string")).alias("nome_concorrente"),
                "regras",
            )
            for name, df in tables.items()
        ]
    )
