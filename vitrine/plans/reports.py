"""Dashboard and report queries over the gold marts.

Each function takes a mart (and parameters) and returns a small DataFrame; the
marts are already aggregated, so these are cheap re-aggregations. Sums of money
stay DECIMAL(20,2).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import functions as fx
from vitrine.functions.labels import (
    CHEAPER_THAN_ALL,
    DEARER_THAN_ALL,
    VIP,
)
from vitrine.operators.ranking import top_ranked
from vitrine.schemas import MONEY, MONEY_TOTAL, PERCENT, RATIO


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def _sum_long(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


# --------------------------------------------------------------- commercial
def sales_kpis(by_time: DataFrame) -> DataFrame:
    """One row: total revenue, total sales, e-commerce and store sales."""
    sales = F.col("total_vendas")
    return by_time.agg(
        fx.money_total(F.col("receita")).alias("receita_total"),
        _sum_long("total_vendas").alias("total_vendas"),
        F.coalesce(F.sum(F.when(F.col("canal_venda") == "ecommerce", sales)), F.lit(0))
        .cast("bigint")
        .alias("vendas_ecommerce"),
        F.coalesce(F.sum(F.when(F.col("canal_venda") == "loja_fisica", sales)), F.lit(0))
        .cast("bigint")
        .alias("vendas_loja_fisica"),
    )


def _revenue_by(by_time: DataFrame, *keys: str) -> DataFrame:
    return by_time.groupBy(*keys).agg(F.sum("receita").cast(MONEY_TOTAL).alias("receita"))


def revenue_by_channel(by_time: DataFrame) -> DataFrame:
    return _revenue_by(by_time, "canal_venda")


def revenue_by_weekday(by_time: DataFrame) -> DataFrame:
    return _revenue_by(by_time, "dia_semana", "dia_semana_num")


def revenue_by_date(by_time: DataFrame) -> DataFrame:
    return _revenue_by(by_time, "data")


def revenue_by_hour(by_time: DataFrame) -> DataFrame:
    return _revenue_by(by_time, "hora")


TOP_PRODUCT_COLUMNS = (
    "id_produto",
    "nome_produto",
    "categoria",
    "marca",
    "total_vendas",
    "itens_vendidos",
    "receita",
    "ticket_medio",
    "ranking_receita",
)


def top_products(by_product: DataFrame, k: int | None = 15) -> DataFrame:
    """The products ranked 1..k by revenue, with their sales figures."""
    return top_ranked(by_product, "ranking_receita", k).select(*TOP_PRODUCT_COLUMNS)


def revenue_by_category_top(by_product: DataFrame, k: int | None = 15) -> DataFrame:
    """Revenue and product count per category over the top-k products (all when k is None)."""
    return (
        top_ranked(by_product, "ranking_receita", k)
        .groupBy("categoria")
        .agg(
            F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
            F.count(F.lit(1)).alias("produtos"),
        )
    )


def top_products_per_category(by_product: DataFrame, k: int) -> DataFrame:
    """The k best-selling products inside each category, by the stored in-category rank."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return top_ranked(by_product, "ranking_na_categoria", k).select(
        "categoria",
        "ranking_na_categoria",
        "id_produto",
        "nome_produto",
        "marca",
        "total_vendas",
        "receita",
    )


# ------------------------------------------------------------------ filters
def _channel_predicate(channels: Iterable[str] | None) -> Column:
    channels = list(channels or [])
    if not channels:
        return F.lit(True)
    return F.col("canal_venda").isin(*channels)


def _date_predicate(start: dt.date | None, end: dt.date | None) -> Column:
    pred = F.lit(True)
    if start is not None:
        pred = pred & (F.col("data") >= F.lit(start))
    if end is not None:
        pred = pred & (F.col("data") <= F.lit(end))
    return pred


def filter_channels(by_time: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Rows whose channel is one of ``channels``; empty or None keeps every row."""
    return by_time.where(_channel_predicate(channels))


def filter_dates(
    by_time: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Rows with start <= data <= end; a missing bound does not limit."""
    return by_time.where(_date_predicate(start, end))


def channel_filter_options(
    by_time: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Every channel in the mart with its row count inside the date range (0 when none)."""
    return by_time.groupBy("canal_venda").agg(_count_if(_date_predicate(start, end)).alias("linhas"))


def date_filter_options(by_time: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Every date in the mart with its row count under the channel filter (0 when none)."""
    return by_time.groupBy("data").agg(_count_if(_channel_predicate(channels)).alias("linhas"))


def filtered_revenue_by_date(
    by_time: DataFrame,
    channels: Iterable[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Daily revenue, sales and items with both dashboard filters applied."""
    kept = by_time.where(_channel_predicate(channels) & _date_predicate(start, end))
    return kept.groupBy("data").agg(
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        F.sum("total_vendas").cast("bigint").alias("total_vendas"),
        F.sum("itens_vendidos").cast("bigint").alias("itens_vendidos"),
    )


# ------------------------------------------------------------------ pricing
def pricing_kpis(prices: DataFrame) -> DataFrame:
    cls = F.col("classificacao_preco")
    return prices.agg(
        F.count(F.lit(1)).alias("produtos_analisados"),
        _count_if(cls == DEARER_THAN_ALL).alias("mais_caros_que_todos"),
        _count_if(cls == CHEAPER_THAN_ALL).alias("mais_baratos_que_todos"),
        _count_if(F.col("possui_preco_suspeito")).alias("com_preco_suspeito"),
    )


def price_position_counts(prices: DataFrame) -> DataFrame:
    return prices.groupBy("classificacao_preco").agg(F.count(F.lit(1)).alias("produtos"))


def price_gap_by_category(prices: DataFrame) -> DataFrame:
    """Unweighted mean of the gap to the competitor mean per category, half up to 2 places."""
    return prices.groupBy("categoria").agg(
        fx.divide_half_up(
            F.sum("diferenca_pct_vs_media"), F.count("diferenca_pct_vs_media"), PERCENT
        ).alias("diferenca_media_pct"),
        F.count(F.lit(1)).alias("produtos"),
    )


def price_position_by_category(prices: DataFrame) -> DataFrame:
    return prices.groupBy("categoria", "classificacao_preco").agg(
        F.count(F.lit(1)).alias("produtos")
    )


def most_overpriced(prices: DataFrame, k: int = 20) -> DataFrame:
    """The k products furthest above the competitor mean (positive gaps only).

    A top-k: Spark keeps k rows per task before one final merge of at most
    k x tasks rows, so the whole table is never gathered.
    """
    order = [F.desc("diferenca_pct_vs_media"), F.asc("id_produto")]
    top = prices.where(F.col("diferenca_pct_vs_media") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("posicao"),
        "id_produto",
        "nome_produto",
        "categoria",
        "nosso_preco",
        "preco_medio_concorrentes",
        "preco_minimo_concorrentes",
        "diferenca_pct_vs_media",
        "classificacao_preco",
    )


def suspicious_products(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Products with a suspicious quote and how many of their quotes are suspicious."""
    counts = (
        quotes.where(F.col("preco_suspeito"))
        .groupBy("id_produto")
        .agg(F.count(F.lit(1)).alias("cotacoes_suspeitas"))
    )
    return (
        prices.where(F.col("possui_preco_suspeito"))
        .join(counts, on="id_produto", how="left")
        .select(
            "id_produto",
            "nome_produto",
            "categoria",
            "nosso_preco",
            "preco_minimo_concorrentes",
            "preco_medio_concorrentes",
            F.coalesce(F.col("cotacoes_suspeitas"), F.lit(0)).cast("bigint").alias("cotacoes_suspeitas"),
        )
    )


def competitor_price_summary(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Per competitor: quotes of known products, below/above/equal to ours, suspicious, mean ratio."""
    ours = products.select("id_produto", F.col("preco_atual").alias("_nosso"))
    theirs = F.col("preco_concorrente")
    nosso = F.col("_nosso")
    ratio = F.try_divide(theirs, nosso)
    return (
        quotes.join(ours, on="id_produto", how="inner")
        .groupBy("nome_concorrente")
        .agg(
            F.count(F.lit(1)).alias("produtos"),
            _count_if(theirs < nosso).alias("mais_baratos"),
            _count_if(theirs > nosso).alias("mais_caros"),
            _count_if(theirs == nosso).alias("iguais"),
            _count_if(F.col("preco_suspeito")).alias("suspeitas"),
            fx.divide_half_up(F.sum(ratio), F.count(ratio), RATIO).alias("razao_media"),
        )
    )


# ----------------------------------------------------------------- customers
def customer_kpis(segments: DataFrame) -> DataFrame:
    """Customers, VIPs, overall ticket and the customer of highest revenue, in one pass."""
    top = F.min_by(F.struct("nome_cliente", "estado", "receita"), F.struct(-F.col("receita"), "id_cliente"))
    return segments.agg(
        F.count(F.lit(1)).alias("total_clientes"),
        _count_if(F.col("segmento_cliente") == VIP).alias("clientes_vip"),
        fx.divide_half_up(F.sum("receita"), F.sum("total_compras"), MONEY).alias("ticket_medio"),
        top.alias("_top"),
    ).select(
        "total_clientes",
        "clientes_vip",
        "ticket_medio",
        F.col("_top.nome_cliente").alias("maior_cliente"),
        F.col("_top.estado").alias("maior_cliente_estado"),
        F.col("_top.receita").cast(MONEY_TOTAL).alias("maior_cliente_receita"),
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segmento_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
    )


def revenue_by_region(segments: DataFrame) -> DataFrame:
    return segments.groupBy("regiao").agg(
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        F.count(F.lit(1)).alias("clientes"),
    )


def top_customers(segments: DataFrame, k: int | None = 10) -> DataFrame:
    return top_ranked(segments, "ranking_receita", k).select(
        "id_cliente",
        "nome_cliente",
        "estado",
        "regiao",
        "segmento_cliente",
        "total_compras",
        "receita",
        "ranking_receita",
    )


def customer_detail(segments: DataFrame) -> DataFrame:
    """Every customer, ordered by revenue rank (a distributed sort; no driver gather)."""
    return segments.select(
        "ranking_receita",
        "id_cliente",
        "nome_cliente",
        "estado",
        "nome_estado",
        "regiao",
        "segmento_cliente",
        "total_compras",
        "receita",
        "ticket_medio",
        "primeira_compra",
        "ultima_compra",
    ).orderBy("ranking_receita")


# --------------------------------------------------------------- sale detail
def _by_buyer(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sales, items and revenue per buyer and ``keys``.

    Joining buyer attributes to these rows instead of to sale lines keeps a
    buyer with very many sales from filling one task.
    """
    return sales.groupBy("id_cliente", *keys).agg(
        F.count(F.lit(1)).alias("vendas"), F.sum("quantidade").alias("itens"), F.sum("receita").alias("receita")
    )


def revenue_by_state_channel(sales: DataFrame, customers: DataFrame) -> DataFrame:
    buyers = customers.select("id_cliente", "estado", "regiao")
    return (
        _by_buyer(sales, "canal_venda")
        .join(buyers, on="id_cliente", how="left")
        .groupBy("estado", "regiao", "canal_venda")
        .agg(
            F.sum("vendas").cast("bigint").alias("vendas"),
            F.sum("itens").cast("bigint").alias("itens"),
            F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
            F.count("id_cliente").alias("clientes"),
        )
    )


def revenue_by_segment_channel(sales: DataFrame, segments: DataFrame) -> DataFrame:
    return (
        _by_buyer(sales, "canal_venda", F.trunc("data", "month").alias("mes"))
        .join(segments.select("id_cliente", "segmento_cliente"), on="id_cliente", how="left")
        .groupBy("segmento_cliente", "canal_venda", "mes")
        .agg(
            F.sum("vendas").cast("bigint").alias("vendas"),
            F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
            F.count("id_cliente").alias("clientes"),
        )
    )


ALL_CHANNELS = "todos"


def daily_unique_customers(sales: DataFrame) -> DataFrame:
    """Exact distinct buyers per day and channel, plus a 'todos' row per day.

    One grouping-sets aggregation computes both levels from one scan; a buyer
    of both channels counts once in 'todos'.
    """
    grouped = (
        sales.groupingSets([["data", "canal_venda"], ["data"]], "data", "canal_venda")
        .agg(
            F.count_distinct("id_cliente").alias("clientes_unicos"),
            F.count(F.lit(1)).alias("vendas"),
            F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
            F.grouping_id("data", "canal_venda").alias("_gid"),
        )
    )
    return grouped.select(
        "data",
        F.when(F.col("_gid") == 1, F.lit(ALL_CHANNELS)).otherwise(F.col("canal_venda")).alias("canal_venda"),
        "clientes_unicos",
        "vendas",
        "receita",
    )


def price_tier_counts(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalogue size, sales and revenue per price tier (sales of unknown products left out)."""
    per_product = sales.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("_vendas"), F.sum("receita").alias("_receita")
    )
    return (
        products.select("id_produto", "faixa_preco")
        .join(per_product, on="id_produto", how="left")
        .groupBy("faixa_preco")
        .agg(
            F.count(F.lit(1)).alias("produtos"),
            _sum_long("_vendas").alias("vendas"),
            fx.money_total(F.col("_receita")).alias("receita"),
        )
    )


# ------------------------------------------------------------- approximate
SKETCH_LG_K = 16
"""log2 of the HLL sketch size (DataSketches). Small groups are held as an
exact list of hashed IDs; only large ones turn into 2^16 registers, whose
relative standard error is about 0.4%, far inside the 5% the reports allow."""


def _approx_distinct(col: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_unique_customers(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per day: exact sales and revenue, and an estimate of distinct buyers.

    Sketches merge map-side, so no customer ID list is ever shuffled.
    """
    return sales.groupBy("data").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        _approx_distinct("id_cliente", lg_k).alias("clientes_unicos_aprox"),
    )


def approx_unique_customers_by_time(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The time mart's groups with an estimated distinct-buyer count."""
    return sales.groupBy("data", "hora", "canal_venda").agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.sum("quantidade").cast("bigint").alias("itens_vendidos"),
        F.sum("receita").cast(MONEY_TOTAL).alias("receita"),
        _approx_distinct("id_cliente", lg_k).alias("clientes_unicos_aprox"),
    )


# ------------------------------------------------------------ added reports

def customer_recency(segments: DataFrame, sales: DataFrame) -> DataFrame:
    """Per registered customer: last purchase day, days since it, purchases in the last 30 and 90 days.

    "Now" is the last sale day in the data, taken once as a scalar subquery,
    so the report is reproducible for a given input. Customers without sales
    have NULL recency and 0 recent purchases.
    """
    last_day = sales.agg(F.max("data").alias("d")).scalar()
    per_customer = sales.groupBy("id_cliente").agg(
        F.max("data").alias("ultima_data"),
        F.count_if(F.col("data") > F.date_sub(last_day, 30)).alias("_30"),
        F.count_if(F.col("data") > F.date_sub(last_day, 90)).alias("_90"),
    )
    return segments.select("id_cliente", "nome_cliente", "segmento_cliente").join(
        per_customer, on="id_cliente", how="left"
    ).select(
        "id_cliente",
        "nome_cliente",
        "segmento_cliente",
        "ultima_data",
        F.datediff(last_day, F.col("ultima_data")).alias("dias_sem_comprar"),
        F.coalesce(F.col("_30"), F.lit(0)).cast("bigint").alias("compras_30_dias"),
        F.coalesce(F.col("_90"), F.lit(0)).cast("bigint").alias("compras_90_dias"),
    )


def channel_mix_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: revenue online and in stores, and the online share of revenue."""
    online = F.col("canal_venda") == "ecommerce"
    store = F.col("canal_venda") == "loja_fisica"
    per_product = sales.groupBy("id_produto").agg(
        fx.money_total(F.when(online, F.col("receita"))).alias("receita_ecommerce"),
        fx.money_total(F.when(store, F.col("receita"))).alias("receita_loja_fisica"),
        fx.money_total(F.col("receita")).alias("receita"),
    )
    names = products.select("id_produto", "nome_produto", "categoria")
    return per_product.join(names, on="id_produto", how="left").select(
        "id_produto",
        fx.label_unknown(F.col("nome_produto"), fx.labels.UNKNOWN_PRODUCT).alias("nome_produto"),
        fx.label_unknown(F.col("categoria"), fx.labels.UNKNOWN_LABEL).alias("categoria"),
        "receita_ecommerce",
        "receita_loja_fisica",
        fx.divide_half_up(F.col("receita_ecommerce"), F.col("receita"), RATIO).alias("participacao_ecommerce"),
    )


def competitor_coverage(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per category and competitor: catalogue size, products quoted, and the share quoted.

    Categories are those of the catalogue (NULL as 'Não cadastrado');
    competitors are those with at least one quote of a catalogue product. Every
    pair has a row, also one without any quote.
    """
    catalogue = products.select(
        "id_produto", fx.label_unknown(F.col("categoria"), fx.labels.UNKNOWN_LABEL).alias("categoria")
    )
    sizes = catalogue.groupBy("categoria").agg(F.count(F.lit(1)).alias("produtos"))
    quoted = (
        quotes.select("id_produto", "nome_concorrente")
        .join(catalogue, on="id_produto", how="inner")
        .groupBy("categoria", "nome_concorrente")
        .agg(F.count_distinct("id_produto").alias("produtos_cotados"))
    )
    competitors = quoted.agg(F.collect_set("nome_concorrente")).scalar()
    pairs = sizes.select("categoria", "produtos", F.explode(competitors).alias("nome_concorrente"))
    number = F.coalesce("produtos_cotados", F.lit(0))
    return pairs.join(quoted, on=["categoria", "nome_concorrente"], how="left").select(
        "categoria",
        "nome_concorrente",
        "produtos",
        number.alias("produtos_cotados"),
        fx.divide_half_up(number, F.col("produtos"), RATIO).alias("cobertura"),
    )


REPEAT_WINDOWS = (30, 60, 90)


def repeat_purchase_rate(sales: DataFrame, windows: tuple[int, ...] = REPEAT_WINDOWS) -> DataFrame:
    """Per month of first purchase: buyers, and the share who buy again within each window.

    A buyer repeats within a window if any sale comes strictly after the first
    purchase time and at most that many days later. A month's share is NULL while
    the window of any of its buyers reaches past the last sale on record.

    The first and last time of each buyer and day decide every window, so a
    buyer has at most one row for each day however many the sales.
    """
    days = sales.groupBy("id_cliente", F.to_date("data_venda").alias("_day")).agg(
        F.min("data_venda").alias("_from"), F.max("data_venda").alias("_to")
    )
    first = F.min("_from").over(Window.partitionBy("id_cliente"))
    again = F.when(F.col("_from") > F.col("_first"), F.col("_from")).when(F.col("_to") > F.col("_first"), F.col("_first"))
    buyers = (
        days.withColumn("_first", first).groupBy("id_cliente").agg(F.min("_first").alias("_first"), F.min(again).alias("_again"))
    )
    gap = F.timestamp_diff("SECOND", F.col("_first"), F.col("_again"))
    end = sales.agg(F.max("data_venda")).scalar()
    shares = [
        F.when(
            F.max("_first") + F.make_dt_interval(F.lit(days)) <= end,
            fx.divide_half_up(F.count_if(gap <= F.lit(days * 86_400)).cast(MONEY_TOTAL), F.count(F.lit(1)), RATIO),
        ).alias(f"recompra_{days}_dias")
        for days in windows
    ]
    return buyers.groupBy(F.trunc("_first", "month").alias("mes_primeira_compra")).agg(
        F.count(F.lit(1)).alias("clientes"), *shares
    )


ABC_BLOCK = 10_000


def product_abc_curve(by_product: DataFrame) -> DataFrame:
    """Products in revenue order with their accumulated revenue and class A, B or C.

    The class looks at the revenue accumulated before the product: A below 80%
    of the total, B below 95%, else C. Sums run within blocks of ranks; the
    blocks' totals give each its start, so no task holds the whole catalogue.
    """
    money = F.coalesce(F.col("receita"), F.lit(0).cast(MONEY_TOTAL))
    block = F.floor((F.col("ranking_receita") - 1) / ABC_BLOCK)
    blocks = by_product.groupBy(block.alias("_block")).agg(F.sum(money).alias("_sum"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_block",
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_block").orderBy("ranking_receita").rowsBetween(Window.unboundedPreceding, 0)
    summed = (
        by_product.withColumn("_block", block)
        .withColumn("_within", F.sum(money).over(within))
        .join(starts, on="_block")
        .withColumn("receita_acumulada", (F.col("_start") + F.col("_within")).cast(MONEY_TOTAL))
    )
    before, total = (F.col("receita_acumulada") - money) * 100, F.col("_total")
    return summed.select(
        "id_produto",
        "nome_produto",
        "categoria",
        "receita",
        "ranking_receita",
        "receita_acumulada",
        fx.divide_half_up(F.col("receita_acumulada") * 100, total, PERCENT).alias("participacao_acumulada"),
        F.when(before < total * 80, "A").when(before < total * 95, "B").otherwise("C").alias("classe_abc"),
    ).orderBy("ranking_receita")


CUBE_COLUMNS = ("mes", "canal_venda", "regiao", "categoria")


def sales_cube(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, items, revenue and distinct buyers by month, channel, region and category, with all subtotals.

    A subtotal has 'todos' in the columns it sums over. Regions join sales that
    are already added up per buyer, and each buyer's subtotals are built in the
    task that holds all rows of the buyer. They then add up to the cube, so only
    its cells are shuffled and no buyer IDs.
    """
    categories = products.select("id_produto", F.col("categoria").alias("_categoria"))
    lines = sales.join(categories, on="id_produto", how="left").select(
        "id_cliente",
        F.date_format("data", "yyyy-MM").alias("mes"),
        "canal_venda",
        fx.label_unknown(F.col("_categoria"), fx.labels.UNKNOWN_LABEL).alias("categoria"),
        "quantidade",
        "receita",
    )
    buyers = customers.select("id_cliente", "regiao")
    own = [c for c in CUBE_COLUMNS if c != "regiao"]
    levels = [
        F.struct(
            *[F.lit(int(c in summed)).alias(f"_{c}") for c in own],
            *[F.when(F.lit(c not in summed), F.col(c)).alias(c) for c in own],
        )
        for n in range(len(own) + 1)
        for summed in combinations(own, n)
    ]
    cell = [*[f"_{c}" for c in own], *own]
    per_buyer = (
        _by_buyer(lines, *own)
        .repartition("id_cliente")
        .join(buyers, on="id_cliente", how="left")
        .select("id_cliente", "regiao", "vendas", "itens", "receita", F.explode(F.array(*levels)).alias("_nivel"))
        .select("id_cliente", "regiao", "vendas", "itens", "receita", "_nivel.*")
        .groupBy("id_cliente", "regiao", *cell)
        .agg(*[F.sum(c).alias(c) for c in ("vendas", "itens", "receita")])
    )
    # A buyer has one region, so the buyers of all regions add up.
    by_region = per_buyer.groupBy("regiao", *cell).agg(
        *[F.sum(c).alias(c) for c in ("vendas", "itens", "receita")], F.count("id_cliente").alias("clientes")
    )
    cube = by_region.groupingSets([["regiao", *cell], cell], "regiao", *cell).agg(
        F.grouping("regiao").alias("_regiao"),
        _sum_long("vendas").alias("vendas"),
        _sum_long("itens").alias("itens"),
        F.coalesce(F.sum("receita"), F.lit(0)).cast(MONEY_TOTAL).alias("receita"),
        F.sum("clientes").alias("clientes"),
    )
    named = [F.when(F.col(f"_{c}") == 1, ALL_CHANNELS).otherwise(F.col(c)).alias(c) for c in CUBE_COLUMNS]
    return cube.select(*named, "vendas", "itens", "receita", "clientes")
