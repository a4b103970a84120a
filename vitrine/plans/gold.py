"""Gold marts over the silver tables.

Aggregations run before joins wherever keys allow, so every join meets at most
one row per key on the aggregated side. Global ranks use the two-pass
:func:`~vitrine.operators.ranking.sequence_number` instead of a one-partition
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import functions as fx
from vitrine.functions.labels import UNKNOWN_LABEL, UNKNOWN_PRODUCT
from vitrine.operators.ranking import sequence_number
from vitrine.operators.skew import salted_lookup
from vitrine.operators.conform import conform
from vitrine.schemas import (
    CUSTOMER_SEGMENTS,
    MONEY,
    MONEY_TOTAL,
    PRICE_COMPETITIVENESS,
    SALES_BY_PRODUCT,
    SALES_BY_TIME,
    SALES_DETAIL,
)


def sales_by_time(sales: DataFrame) -> DataFrame:
    """gold.vendas_temporais: totals and exact distinct buyers per day, hour and channel.

    Weekday columns depend only on the day, so they are added after the shuffles.
    """
    out = sales.groupBy("data", "hora", "canal_venda").agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.sum("quantidade").alias("itens_vendidos"),
        F.sum("receita").alias("receita"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
    )
    weekday = fx.weekday_number(F.col("data"))
    out = out.withColumns({"dia_semana_num": weekday, "dia_semana": fx.weekday_name(weekday)})
    return conform(out, SALES_BY_TIME)


def product_totals(sales: DataFrame) -> DataFrame:
    """Sales count, units and revenue per product ID present in ``sales``."""
    return sales.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.sum("quantidade").alias("itens_vendidos"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
    )


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """gold.vendas_produtos: totals, ticket and ranks per sold product.

    Unsold products are absent; each unknown product ID is its own row,
    labelled as unregistered, and unknown products share one category label.
    """
    return product_mart(product_totals(sales), products)


def product_mart(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart from per-product (total_vendas, itens_vendidos, receita) totals."""
    order = [F.desc("receita"), F.asc("id_produto")]
    ranked = sequence_number(product_figures(totals, products), order, "ranking_receita")
    ranked = sequence_number(ranked, order, "ranking_na_categoria", partition_by=["categoria"])
    return conform(ranked, SALES_BY_PRODUCT)


def product_figures(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart without its ranks."""
    names = products.select("id_produto", "nome_produto", "categoria", "marca")
    return totals.join(names, on="id_produto", how="left").select(
        "id_produto",
        fx.label_unknown(F.col("nome_produto"), UNKNOWN_PRODUCT).alias("nome_produto"),
        fx.label_unknown(F.col("categoria"), UNKNOWN_LABEL).alias("categoria"),
        fx.label_unknown(F.col("marca"), UNKNOWN_LABEL).alias("marca"),
        "total_vendas",
        "itens_vendidos",
        "receita",
        fx.average_ticket(F.col("receita"), F.col("total_vendas")).alias("ticket_medio"),
    )


def purchases_by_customer(sales: DataFrame) -> DataFrame:
    """Purchases, revenue and first and last purchase per buyer ID in ``sales``."""
    return sales.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("total_compras"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        F.min("data_venda").alias("primeira_compra"),
        F.max("data_venda").alias("ultima_compra"),
    )


def customer_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every registered customer with purchases, revenue, ticket, segment and dates (no rank).

    Customers without sales get 0 purchases, 0.00 revenue and ticket and NULL
    purchase times; sales of unregistered customers are left out.
    """
    return customer_figures(customers, purchases_by_customer(sales))


def customer_figures(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """:func:`customer_totals` from the :func:`purchases_by_customer` of all sales."""
    people = customers.select("id_cliente", "nome_cliente", "estado", "nome_estado", "regiao")
    revenue = F.coalesce(F.col("receita"), F.lit(0).cast(MONEY_TOTAL))
    purchases = F.coalesce(F.col("total_compras"), F.lit(0).cast("bigint"))
    return people.join(totals, on="id_cliente", how="left").select(
        "id_cliente",
        "nome_cliente",
        "estado",
        "nome_estado",
        "regiao",
        purchases.alias("total_compras"),
        revenue.alias("receita"),
        F.coalesce(fx.average_ticket(revenue, purchases), F.lit(0).cast(MONEY)).alias("ticket_medio"),
        fx.customer_segment(revenue).alias("segmento_cliente"),
        "primeira_compra",
        "ultima_compra",
    )


def customer_segments(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """gold.clientes_segmentacao: :func:`customer_totals` plus the global revenue rank."""
    return customer_mart(customer_totals(customers, sales))


def customer_mart(totals: DataFrame) -> DataFrame:
    """The customer mart from :func:`customer_totals`."""
    ranked = sequence_number(totals, [F.desc("receita"), F.asc("id_cliente")], "ranking_receita")
    return conform(ranked, CUSTOMER_SEGMENTS)


def sales_detail(
    sales: DataFrame,
    products: DataFrame,
    segments: DataFrame,
    top_products: DataFrame | None = None,
    hot_customers: dict[str, int] | None = None,
) -> DataFrame:
    """gold.vendas_detalhadas: each silver sale with product name and buyer attributes.

    ``segments`` is the customer mart or :func:`customer_totals`: either
    carries the cleaned name, state, region and segment of every registered
    customer, so one join serves all four. Both joins are many-to-one on
    unique keys, so the row count stays silver's. Sales of ``top_products``
    (see :func:`~vitrine.operators.skew.most_frequent`) are not shuffled by product, and those of ``hot_customers`` (IDs holding a large share of the lines,
    such as the walk-in customer) are salted over several join tasks.
    """
    names = products.select("id_produto", F.col("nome_produto").alias("_nome_produto"))
    buyers = segments.select("id_cliente", "nome_cliente", "estado", "regiao", "segmento_cliente")
    # The joins move only what cannot be worked out again afterwards.
    lines = sales.select(
        "quantidade", "produto_cadastrado", "preco_unitario", "data_venda", "data",
        "id_venda", "id_produto", "id_cliente", "canal_venda",
    )
    if top_products is None:
        with_names = lines.join(names, on="id_produto", how="left")
    else:
        # Top products get their names last, when no shuffle has to carry them any more.
        top = F.broadcast(top_products)
        others = lines.join(top, on="id_produto", how="left_anti").join(names, on="id_produto", how="left")
        with_names = others.unionByName(lines.join(top, on="id_produto", how="left_semi"), allowMissingColumns=True)
    joined = salted_lookup(with_names, buyers, "id_cliente", F.col("id_venda"), hot_customers)
    if top_products is not None:
        top_names = top_products.join(names.withColumnRenamed("_nome_produto", "_nome"), on="id_produto")
        joined = joined.join(F.broadcast(top_names), on="id_produto", how="left")
        joined = joined.withColumn("_nome_produto", F.coalesce("_nome_produto", "_nome"))
    parts = fx.calendar_parts(F.col("data_venda"))
    out = joined.withColumns(
        {
            "nome_produto": fx.label_unknown(F.col("_nome_produto"), UNKNOWN_PRODUCT),
            "hora": parts["hora"],
            "dia_semana": parts["dia_semana"],
            "receita": fx.line_revenue("quantidade", "preco_unitario"),
        }
    )
    return conform(out, SALES_DETAIL)


def quote_stats(quotes: DataFrame) -> DataFrame:
    """Rounded mean, extremes and any-suspicious flag of the quotes per product."""
    return quotes.groupBy("id_produto").agg(
        fx.mean_to_cents(F.col("preco_concorrente")).alias("preco_medio_concorrentes"),
        F.min("preco_concorrente").alias("preco_minimo_concorrentes"),
        F.max("preco_concorrente").alias("preco_maximo_concorrentes"),
        F.coalesce(F.bool_or("preco_suspeito"), F.lit(False)).alias("possui_preco_suspeito"),
    )


def price_competitiveness(
    products: DataFrame, quotes: DataFrame, totals: DataFrame
) -> DataFrame:
    """gold.precos_competitividade: our price against the competitors, per quoted product.

    ``totals`` has (id_produto, receita, itens_vendidos) per sold product:
    :func:`product_totals` of silver sales, or the product mart itself.
    Products without quotes and quotes of unknown products are absent.
    """
    stats = quote_stats(quotes)
    ours = products.select("id_produto", "nome_produto", "categoria", F.col("preco_atual").alias("nosso_preco"))
    sold = totals.select("id_produto", "receita", "itens_vendidos")
    mean, low, high = (
        F.col("preco_medio_concorrentes"),
        F.col("preco_minimo_concorrentes"),
        F.col("preco_maximo_concorrentes"),
    )
    nosso = F.col("nosso_preco")
    out = (
        ours.join(stats, on="id_produto", how="inner")
        .join(sold, on="id_produto", how="left")
        .select(
            "id_produto",
            "nome_produto",
            "categoria",
            "nosso_preco",
            "preco_medio_concorrentes",
            "preco_minimo_concorrentes",
            "preco_maximo_concorrentes",
            fx.pct_difference(nosso, mean).alias("diferenca_pct_vs_media"),
            fx.pct_difference(nosso, low).alias("diferenca_pct_vs_minimo"),
            fx.price_position(nosso, low, mean, high).alias("classificacao_preco"),
            "possui_preco_suspeito",
            F.coalesce(F.col("receita"), F.lit(0).cast(MONEY_TOTAL)).alias("receita"),
            F.coalesce(F.col("itens_vendidos"), F.lit(0).cast("bigint")).alias("itens_vendidos"),
        )
    )
    return conform(out, PRICE_COMPETITIVENESS)
