"""All silver and gold tables over one set of raw inputs, built lazily on demand.

``RetailModel`` wires the builders together in dependency order. Nothing runs
until a table is used, and each table is defined once, so every report built
from the same model shares one plan for each upstream table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import first_ranked, top_ranked
from vitrine.plans import gold, silver
from vitrine.sources.raw import RAW_TABLES, read_raw
from vitrine.sources.store import TableStore


class RetailModel:
    """Lazily built tables over raw inputs given as a folder or as DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        raw: dict[str, DataFrame] | None = None,
    ):
        if source is None and raw is None:
            raise ValueError("give a raw source folder or raw DataFrames")
        self.spark = spark
        self.source = source
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source, name)
        return self._raw[name]

    # ---------------------------------------------------------------- silver
    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.raw("produtos"))

    @cached_property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.raw("clientes"))

    @cached_property
    def sales(self) -> DataFrame:
        return silver.clean_sales(self.raw("vendas"), self.products)

    @cached_property
    def quotes(self) -> DataFrame:
        return silver.clean_competitor_prices(self.raw("preco_competidores"), self.products)

    def silver_table(self, name: str) -> DataFrame:
        return {
            "produtos": lambda: self.products,
            "clientes": lambda: self.customers,
            "vendas": lambda: self.sales,
            "preco_competidores": lambda: self.quotes,
        }[name]()

    # ------------------------------------------------------------------ gold
    @cached_property
    def sales_by_time(self) -> DataFrame:
        return gold.sales_by_time(self.sales)

    @cached_property
    def sales_by_product(self) -> DataFrame:
        return gold.sales_by_product(self.sales, self.products)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return gold.customer_segments(self.customers, self.sales)

    @cached_property
    def customer_totals(self) -> DataFrame:
        """The customer mart without its rank."""
        return gold.customer_totals(self.customers, self.sales)

    @cached_property
    def product_figures(self) -> DataFrame:
        """The product mart without its ranks."""
        return gold.product_figures(gold.product_totals(self.sales), self.products)

    def first_customers(self, k: int | None) -> DataFrame:
        """The k customers of highest revenue, ranked; all when k is None."""
        return first_ranked(self.customer_totals, [F.desc("receita"), F.asc("id_cliente")], "ranking_receita", k)

    def first_products(self, k: int | None) -> DataFrame:
        """The k products of highest revenue, ranked; all when k is None."""
        return first_ranked(self.product_figures, [F.desc("receita"), F.asc("id_produto")], "ranking_receita", k)

    @cached_property
    def sales_detail(self) -> DataFrame:
        return gold.sales_detail(self.sales, self.products, self.customer_totals)

    @cached_property
    def price_competitiveness(self) -> DataFrame:
        return gold.price_competitiveness(
            self.products, self.quotes, gold.product_totals(self.sales)
        )

    def gold_table(self, name: str) -> DataFrame:
        return {
            "vendas_temporais": lambda: self.sales_by_time,
            "vendas_produtos": lambda: self.sales_by_product,
            "clientes_segmentacao": lambda: self.customer_segments,
            "vendas_detalhadas": lambda: self.sales_detail,
            "precos_competitividade": lambda: self.price_competitiveness,
        }[name]()


class PublishedModel(RetailModel):
    """The tables that a refresh has published at a store; any it lacks are built from the raw inputs.

    Reports then read a small mart instead of all sale lines.
    """

    def __init__(self, spark: SparkSession, source: str, store: TableStore):
        super().__init__(spark, source)
        self.published = store.tables()
        for attribute, table in {
            "products": "silver.produtos",
            "customers": "silver.clientes",
            "sales": "silver.vendas",
            "quotes": "silver.preco_competidores",
            "sales_by_time": "gold.vendas_temporais",
            "sales_by_product": "gold.vendas_produtos",
            "customer_segments": "gold.clientes_segmentacao",
            "sales_detail": "gold.vendas_detalhadas",
            "price_competitiveness": "gold.precos_competitividade",
        }.items():
            if table in self.published:
                setattr(self, attribute, store.read_stored(self.published[table]))  # in place of the cached one
        if "gold.clientes_segmentacao" in self.published:
            self.customer_totals = self.customer_segments.drop("ranking_receita")

    def first_customers(self, k: int | None) -> DataFrame:
        if "gold.clientes_segmentacao" not in self.published:
            return super().first_customers(k)
        return top_ranked(self.customer_segments, "ranking_receita", k)

    def first_products(self, k: int | None) -> DataFrame:
        if "gold.vendas_produtos" not in self.published:
            return super().first_products(k)
        return top_ranked(self.sales_by_product, "ranking_receita", k)
