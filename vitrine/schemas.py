"""Declared schemas of the raw inputs and of the silver and gold tables.

Column names and label values are the business's own (Portuguese) and form the
data contract; every silver and gold column carries a description in its field
metadata under the key ``comment``, which survives a Parquet round trip and is
what the column-comment check audits.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
"""Stored money: prices and line revenue, rounded half up to cents."""

MONEY_TOTAL = T.DecimalType(20, 2)
"""Summed money. A sum of DECIMAL(10,2) is DECIMAL(20,2) in Spark, which holds
totals that overflow DECIMAL(10,2) at full size."""

RATIO = T.DecimalType(10, 4)
PERCENT = T.DecimalType(10, 2)

TS = T.TimestampNTZType()


def _field(name: str, dtype: T.DataType, comment: str | None = None) -> T.StructField:
    metadata = {"comment": comment} if comment is not None else {}
    return T.StructField(name, dtype, True, metadata)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([_field(*f) for f in fields])


# --------------------------------------------------------------------------- raw
RAW_PRODUCTS = _struct(
    ("id_produto", T.StringType()),
    ("nome_produto", T.StringType()),
    ("categoria", T.StringType()),
    ("marca", T.StringType()),
    ("preco_atual", T.DoubleType()),
    ("data_criacao", TS),
)
RAW_CUSTOMERS = _struct(
    ("id_cliente", T.StringType()),
    ("nome_cliente", T.StringType()),
    ("estado", T.StringType()),
    ("pais", T.StringType()),
    ("data_cadastro", TS),
)
RAW_SALES = _struct(
    ("id_venda", T.StringType()),
    ("data_venda", TS),
    ("id_cliente", T.StringType()),
    ("id_produto", T.StringType()),
    ("canal_venda", T.StringType()),
    ("quantidade", T.LongType()),
    ("preco_unitario", T.DoubleType()),
)
RAW_QUOTES = _struct(
    ("id_produto", T.StringType()),
    ("nome_concorrente", T.StringType()),
    ("preco_concorrente", T.DoubleType()),
    ("data_coleta", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "produtos": RAW_PRODUCTS,
    "clientes": RAW_CUSTOMERS,
    "vendas": RAW_SALES,
    "preco_competidores": RAW_QUOTES,
}

# ------------------------------------------------------------------------ silver
SILVER_PRODUCTS = _struct(
    ("id_produto", T.StringType(), "Product ID, unique"),
    ("nome_produto", T.StringType(), "Product name without leading or trailing spaces"),
    ("categoria", T.StringType(), "Product category as registered"),
    ("marca", T.StringType(), "Brand as registered"),
    ("preco_atual", MONEY, "Our current price, rounded half up to cents"),
    ("data_criacao", TS, "When the product was registered"),
    ("faixa_preco", T.StringType(), "Price tier: PREMIUM above 1000, MEDIO above 500, else BASICO"),
)
SILVER_CUSTOMERS = _struct(
    ("id_cliente", T.StringType(), "Customer ID, unique"),
    ("nome_original", T.StringType(), "Customer name as typed"),
    ("nome_cliente", T.StringType(), "Customer name without a leading title, in title case"),
    ("estado", T.StringType(), "Two-letter state code in upper case"),
    ("nome_estado", T.StringType(), "State name"),
    ("regiao", T.StringType(), "Region of the state"),
    ("pais", T.StringType(), "Country as registered"),
    ("data_cadastro", TS, "Sign-up time"),
)
SILVER_SALES = _struct(
    ("id_venda", T.StringType(), "Sale line ID, unique"),
    ("data_venda", TS, "Time of sale"),
    ("data", T.DateType(), "Day of sale"),
    ("hora", T.IntegerType(), "Hour of sale, 0-23"),
    ("dia_semana_num", T.IntegerType(), "Weekday number, 1 = Sunday to 7 = Saturday"),
    ("dia_semana", T.StringType(), "Weekday name"),
    ("id_cliente", T.StringType(), "Buyer"),
    ("id_produto", T.StringType(), "Product sold"),
    ("canal_venda", T.StringType(), "Sales channel: ecommerce or loja_fisica"),
    ("quantidade", T.LongType(), "Units sold"),
    ("preco_unitario", MONEY, "Unit price charged, rounded half up to cents"),
    ("receita", MONEY, "Line revenue: quantity times the rounded unit price"),
    ("produto_cadastrado", T.BooleanType(), "The product is in the catalogue with a registration time"),
    ("venda_antes_do_cadastro", T.BooleanType(), "The sale happened strictly before the product's registration"),
)
SILVER_QUOTES = _struct(
    ("id_produto", T.StringType(), "Our product ID the quote is for"),
    ("nome_concorrente", T.StringType(), "Competitor name, compared exactly"),
    ("preco_concorrente", MONEY, "Competitor price, rounded half up to cents"),
    ("data_coleta", TS, "Collection time of the latest quote"),
    ("preco_suspeito", T.BooleanType(), "Quote strictly below 60% of our price; NULL for an unknown product"),
)

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "produtos": SILVER_PRODUCTS,
    "clientes": SILVER_CUSTOMERS,
    "vendas": SILVER_SALES,
    "preco_competidores": SILVER_QUOTES,
}

# -------------------------------------------------------------------------- gold
SALES_BY_TIME = _struct(
    ("data", T.DateType(), "Day of sale"),
    ("dia_semana", T.StringType(), "Weekday name of the day"),
    ("dia_semana_num", T.IntegerType(), "Weekday number, 1 = Sunday"),
    ("hora", T.IntegerType(), "Hour of day, 0-23"),
    ("canal_venda", T.StringType(), "Sales channel"),
    ("total_vendas", T.LongType(), "Number of sale lines"),
    ("itens_vendidos", T.LongType(), "Units sold"),
    ("receita", MONEY_TOTAL, "Revenue"),
    ("clientes_unicos", T.LongType(), "Distinct buyers in the group; does not add up across groups"),
)
SALES_BY_PRODUCT = _struct(
    ("id_produto", T.StringType(), "Product ID"),
    ("nome_produto", T.StringType(), "Product name, or 'Produto não cadastrado'"),
    ("categoria", T.StringType(), "Category, or 'Não cadastrado'"),
    ("marca", T.StringType(), "Brand, or 'Não cadastrado'"),
    ("total_vendas", T.LongType(), "Number of sale lines"),
    ("itens_vendidos", T.LongType(), "Units sold"),
    ("receita", MONEY_TOTAL, "Revenue"),
    ("ticket_medio", MONEY, "Revenue per sale line, rounded half up to cents"),
    ("ranking_receita", T.IntegerType(), "Rank by revenue over all products, ties by ID"),
    ("ranking_na_categoria", T.IntegerType(), "Rank by revenue inside the category, ties by ID"),
)
CUSTOMER_SEGMENTS = _struct(
    ("id_cliente", T.StringType(), "Customer ID"),
    ("nome_cliente", T.StringType(), "Cleaned customer name"),
    ("estado", T.StringType(), "State code"),
    ("nome_estado", T.StringType(), "State name"),
    ("regiao", T.StringType(), "Region"),
    ("total_compras", T.LongType(), "Number of sale lines bought"),
    ("receita", MONEY_TOTAL, "Revenue from the customer"),
    ("ticket_medio", MONEY, "Revenue per sale line, rounded half up to cents"),
    ("segmento_cliente", T.StringType(), "VIP from 22000, TOP_TIER from 17000, else REGULAR"),
    ("ranking_receita", T.IntegerType(), "Rank by revenue over all customers, ties by ID"),
    ("primeira_compra", TS, "First purchase time"),
    ("ultima_compra", TS, "Last purchase time"),
)
SALES_DETAIL = _struct(
    ("id_venda", T.StringType(), "Sale line ID"),
    ("data_venda", TS, "Time of sale"),
    ("data", T.DateType(), "Day of sale; the table is laid out by this column"),
    ("dia_semana", T.StringType(), "Weekday name"),
    ("hora", T.IntegerType(), "Hour of sale"),
    ("canal_venda", T.StringType(), "Sales channel"),
    ("id_produto", T.StringType(), "Product sold"),
    ("nome_produto", T.StringType(), "Product name, or 'Produto não cadastrado'"),
    ("id_cliente", T.StringType(), "Buyer"),
    ("nome_cliente", T.StringType(), "Buyer name; NULL for an unknown customer"),
    ("estado", T.StringType(), "Buyer state; NULL for an unknown customer"),
    ("regiao", T.StringType(), "Buyer region; NULL for an unknown customer"),
    ("segmento_cliente", T.StringType(), "Buyer segment; NULL for an unknown customer"),
    ("quantidade", T.LongType(), "Units sold"),
    ("preco_unitario", MONEY, "Unit price charged"),
    ("receita", MONEY, "Line revenue"),
    ("produto_cadastrado", T.BooleanType(), "The product is registered"),
)
PRICE_COMPETITIVENESS = _struct(
    ("id_produto", T.StringType(), "Product ID"),
    ("nome_produto", T.StringType(), "Product name"),
    ("categoria", T.StringType(), "Category"),
    ("nosso_preco", MONEY, "Our current price"),
    ("preco_medio_concorrentes", MONEY, "Mean competitor quote, rounded half up to cents"),
    ("preco_minimo_concorrentes", MONEY, "Lowest competitor quote"),
    ("preco_maximo_concorrentes", MONEY, "Highest competitor quote"),
    ("diferenca_pct_vs_media", PERCENT, "Percentage gap of our price to the rounded mean quote"),
    ("diferenca_pct_vs_minimo", PERCENT, "Percentage gap of our price to the lowest quote"),
    ("classificacao_preco", T.StringType(), "Price position against the competitors"),
    ("possui_preco_suspeito", T.BooleanType(), "At least one quote is suspiciously low"),
    ("receita", MONEY_TOTAL, "Revenue of the product, 0 if unsold"),
    ("itens_vendidos", T.LongType(), "Units sold of the product, 0 if unsold"),
)

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "vendas_temporais": SALES_BY_TIME,
    "vendas_produtos": SALES_BY_PRODUCT,
    "clientes_segmentacao": CUSTOMER_SEGMENTS,
    "vendas_detalhadas": SALES_DETAIL,
    "precos_competitividade": PRICE_COMPETITIVENESS,
}

CHECK_RESULT = _struct(
    ("teste", T.StringType()),
    ("valor", T.DoubleType()),
    ("status", T.StringType()),
)
