"""Silver tables: the raw inputs deduplicated, typed, cleaned and flagged.

Each builder is a lazy ``DataFrame -> DataFrame`` function; the rules that guard
each table are declared beside it. Dedup runs first, on raw values, so copies
collapse before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import functions as fx
from vitrine.functions.labels import CHANNELS
from vitrine.operators.conform import conform
from vitrine.operators.dedupe import dedupe, latest_per_key
from vitrine.operators.rules import FAIL, WARN, Rule
from vitrine.operators.skew import salted_lookup
from vitrine.schemas import SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_QUOTES, SILVER_SALES
from vitrine.sources.states import state_lookup

PRODUCT_RULES = (
    Rule("id_produto_preenchido", "id_produto IS NOT NULL", FAIL),
    Rule("preco_atual_positivo", "preco_atual > 0", FAIL),
)
CUSTOMER_RULES = (
    Rule("id_cliente_preenchido", "id_cliente IS NOT NULL", FAIL),
    Rule("regiao_preenchida", "regiao IS NOT NULL", FAIL),
)
SALES_RULES = (
    Rule("id_venda_preenchido", "id_venda IS NOT NULL", FAIL),
    Rule("data_venda_preenchida", "data_venda IS NOT NULL", FAIL),
    Rule("id_cliente_preenchido", "id_cliente IS NOT NULL", FAIL),
    Rule("id_produto_preenchido", "id_produto IS NOT NULL", FAIL),
    Rule("quantidade_preenchida", "quantidade IS NOT NULL", FAIL),
    Rule("preco_unitario_preenchido", "preco_unitario IS NOT NULL", FAIL),
    Rule("quantidade_positiva", "quantidade > 0", FAIL),
    Rule("preco_unitario_positivo", "preco_unitario > 0", FAIL),
    Rule(
        "canal_venda_valido",
        "canal_venda IN (" + ", ".join(f"'{c}'" for c in CHANNELS) + ")",
        FAIL,
    ),
    Rule("produto_cadastrado", "produto_cadastrado = true", WARN),
    Rule("venda_depois_do_cadastro", "NOT venda_antes_do_cadastro", WARN),
)
QUOTE_RULES = (
    Rule("id_produto_preenchido", "id_produto IS NOT NULL", FAIL),
    Rule("preco_positivo", "preco_concorrente > 0", FAIL),
    Rule("preco_plausivel", "preco_suspeito = false", WARN),
)

RULES = {
    "produtos": PRODUCT_RULES,
    "clientes": CUSTOMER_RULES,
    "vendas": SALES_RULES,
    "preco_competidores": QUOTE_RULES,
}


def clean_products(raw: DataFrame) -> DataFrame:
    """silver.produtos: one row per product ID, trimmed name, price in cents and tier."""
    price = fx.to_money(F.col("preco_atual"))
    out = dedupe(raw, ["id_produto"]).select(
        "id_produto",
        fx.clean_text(F.col("nome_produto")).alias("nome_produto"),
        "categoria",
        "marca",
        price.alias("preco_atual"),
        "data_criacao",
        fx.price_tier(price).alias("faixa_preco"),
    )
    return conform(out, SILVER_PRODUCTS)


def clean_customers(raw: DataFrame) -> DataFrame:
    """silver.clientes: one row per customer, cleaned name, state name and region."""
    customers = dedupe(raw, ["id_cliente"]).select(
        "id_cliente",
        F.col("nome_cliente").alias("nome_original"),
        fx.normalize_name(F.col("nome_cliente")).alias("nome_cliente"),
        fx.normalize_state(F.col("estado")).alias("estado"),
        "pais",
        "data_cadastro",
    )
    states = state_lookup(raw.sparkSession)
    out = customers.join(states, on="estado", how="left")
    return conform(out, SILVER_CUSTOMERS)


def clean_sales(raw: DataFrame, products: DataFrame, hot_products: dict[str, int] | None = None) -> DataFrame:
    """silver.vendas: one row per sale ID with price, revenue, calendar and product flags.

    ``products`` is silver.produtos; an unknown product keeps the sale. Sales
    of the ``hot_products`` (product IDs holding a large share of the lines,
    see :func:`~vitrine.operators.skew.hot_keys`) are salted over several join
    tasks. Without them the plain join lets Catalyst drop the join when no
    product column is used, and adaptive execution splits skewed partitions.
    """
    # Nearly every ID is new, so lines are not combined before the shuffle: that would
    # sort a whole input split in memory. Afterwards each task sorts one partition.
    sales = dedupe(raw.repartition("id_venda"), ["id_venda"])
    created = products.select("id_produto", "data_criacao")
    if hot_products:
        joined = salted_lookup(sales, created, "id_produto", F.col("id_venda"), hot_products)
    else:
        joined = sales.join(created, on="id_produto", how="left")
    # Derived columns come after the join, which then moves only the raw ones.
    return _sales_columns(joined, fx.to_money(F.col("preco_unitario")), fx.is_registered(F.col("data_criacao")))


def _sales_columns(lines: DataFrame, price: Column, registered: Column) -> DataFrame:
    """silver.vendas from raw sale lines that carry their product's ``data_criacao``."""
    out = lines.select(
        "id_venda",
        "data_venda",
        *[c.alias(n) for n, c in fx.calendar_parts(F.col("data_venda")).items()],
        "id_cliente",
        "id_produto",
        "canal_venda",
        "quantidade",
        price.alias("preco_unitario"),
        fx.line_revenue(F.col("quantidade"), price).alias("receita"),
        registered.alias("produto_cadastrado"),
        fx.sold_before_registration(F.col("data_venda"), F.col("data_criacao")).alias(
            "venda_antes_do_cadastro"
        ),
    )
    return conform(out, SILVER_SALES)


def flagged_products(raw: DataFrame, products: DataFrame) -> DataFrame:
    """The sold products without a registration time, or with a sale before it: (id_produto, data_criacao).

    The lines of all other products carry neither warning.
    """
    first = raw.where("id_produto is not null").groupBy("id_produto").agg(F.min("data_venda").alias("_primeira"))
    created = products.select("id_produto", "data_criacao")
    usual = F.coalesce(F.col("_primeira") >= F.col("data_criacao"), F.lit(False))
    return first.join(created, on="id_produto", how="left").where(~usual).select("id_produto", "data_criacao")


def clean_sales_by_day(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """:func:`clean_sales` laid out by day, for ``flagged`` products few enough for every task to hold.

    One shuffle by day and sale ID brings the copies of a line together and gives each
    task few days. ``flagged`` is the :func:`flagged_products` of ``raw``.
    """
    lookup = F.broadcast(flagged.withColumn("_avisado", F.lit(True)))
    registered = F.col("id_produto").isNotNull() & (F.col("_avisado").isNull() | fx.is_registered(F.col("data_criacao")))
    lines = raw.join(lookup, on="id_produto", how="left").select(
        "quantidade",
        registered.alias("_cadastrado"),
        "data_criacao",
        fx.to_money(F.col("preco_unitario")).alias("preco_unitario"),
        "data_venda",
        # Copies share their day. Lines without an ID count as copies whatever their day.
        F.when(F.col("id_venda").isNotNull(), F.to_date("data_venda")).alias("_dia"),
        "id_venda",
        "id_produto",
        "id_cliente",
        "canal_venda",
    )
    placed = lines.repartitionByRange(F.col("_dia"), F.col("id_venda"))
    return _sales_columns(dedupe(placed, ["_dia", "id_venda"]), F.col("preco_unitario"), F.col("_cadastrado"))


def latest_quotes(raw: DataFrame) -> DataFrame:
    """The raw quote kept for each (product, competitor): the latest collection.

    Adds ``_coleta``, the parsed collection time; malformed text fails the job.
    """
    parsed = raw.withColumn("_coleta", fx.parse_timestamp(F.col("data_coleta")))
    return latest_per_key(parsed, ["id_produto", "nome_concorrente"], F.col("_coleta"))


def clean_competitor_prices(raw: DataFrame, products: DataFrame) -> DataFrame:
    """silver.preco_competidores: latest quote per pair, in cents, with a suspicious flag."""
    kept = latest_quotes(raw).select(
        "id_produto",
        "nome_concorrente",
        fx.to_money(F.col("preco_concorrente")).alias("preco_concorrente"),
        F.col("_coleta").alias("data_coleta"),
    )
    ours = products.select("id_produto", F.col("preco_atual").alias("_nosso"))
    out = kept.join(ours, on="id_produto", how="left").withColumn(
        "preco_suspeito", fx.is_suspicious_price(F.col("preco_concorrente"), F.col("_nosso"))
    )
    return conform(out, SILVER_QUOTES)
