"""Entry points: one function per job, each taking the Spark session and the raw source.

``source`` is the folder (or object-store prefix) holding the four raw tables
as ``<name>.parquet``. Jobs that store tables take a ``target`` store root;
without one they use a fresh folder under the session's checkpoint directory.
Report jobs read the tables published at their ``target``; without one they start
from the raw tables.
Every job returns a DataFrame; none collects its result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.checks import assert_passed
from vitrine.operators.rules import RuleViolation, failures_from, observed
from vitrine.plans import (
    audits,
    buyers,
    changes,
    duplicates,
    hourly,
    incremental,
    quality,
    recommendations,
    refresh,
    reports,
    trends,
)
from vitrine.plans.model import PublishedModel, RetailModel
from vitrine.plans.silver import RULES
from vitrine.schemas import GOLD_SCHEMAS
from vitrine.session import scratch_path
from vitrine.sources.raw import RAW_TABLES, raw_path
from vitrine.sources.store import TableStore
from vitrine.streaming import streams


def _model(spark: SparkSession, source: str, target: str | None = None) -> RetailModel:
    return RetailModel(spark, source) if target is None else PublishedModel(spark, source, TableStore(spark, target))


def _target(spark: SparkSession, target: str | None, purpose: str) -> str:
    return target or scratch_path(spark, purpose)


def _validated(model: RetailModel, name: str) -> DataFrame:
    """The silver table, computed once: rules are observed while it is checkpointed.

    Raises RuleViolation before returning if a fail rule breaks; the caller
    then reads the checkpointed rows instead of recomputing them.
    """
    instrumented, observation = observed(model.silver_table(name), RULES[name], name)
    fixed = instrumented.checkpoint(eager=True)
    failed, _ = failures_from(observation.get, RULES[name])
    if failed:
        raise RuleViolation(name, failed)
    return fixed


def _stored_silver(spark: SparkSession, source: str, target: str | None, name: str) -> DataFrame:
    table = _model(spark, source).silver_table(name)
    return refresh.store_silver(spark, _target(spark, target, "silver"), name, table)


def _stored_mart(spark: SparkSession, source: str, target: str | None, name: str) -> DataFrame:
    table = _model(spark, source).gold_table(name)
    return refresh.store_gold(spark, _target(spark, target, "gold"), name, table)


# ------------------------------------------------------------------ silver
def clean_products(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write silver.produtos if its fail rules pass (raises RuleViolation otherwise) and read it back."""
    return _stored_silver(spark, source, target, "produtos")


def clean_customers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write silver.clientes if its fail rules pass and read it back."""
    return _stored_silver(spark, source, target, "clientes")


def clean_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write silver.vendas if its fail rules pass and read it back; warn rules are counted in reports.regras."""
    return _stored_silver(spark, source, target, "vendas")


def clean_competitor_prices(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write silver.preco_competidores if its fail rules pass and read it back."""
    return _stored_silver(spark, source, target, "preco_competidores")


# -------------------------------------------------------------------- gold
def sales_by_time(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Time mart: sales, items, revenue and exact distinct buyers per day, hour and channel."""
    return _stored_mart(spark, source, target, "vendas_temporais")


def sales_by_product(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Product mart: totals, average ticket, overall and in-category revenue rank per sold product."""
    return _stored_mart(spark, source, target, "vendas_produtos")


def customer_segments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Customer mart: purchases, revenue, ticket, segment, rank and purchase dates per customer."""
    return _stored_mart(spark, source, target, "clientes_segmentacao")


def sales_detail(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Sale-level star join: each silver sale with product name, buyer name, state, region and segment."""
    return _stored_mart(spark, source, target, "vendas_detalhadas")


def price_competitiveness(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Pricing mart: our price against competitor mean, min and max, gaps, class and sales."""
    return _stored_mart(spark, source, target, "precos_competitividade")


# ----------------------------------------------------------------- audits
def bronze_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Repeated keys and exact copies in the four raw tables, before cleaning."""
    m = _model(spark, source)
    return audits.bronze_duplicate_report({t: m.raw(t) for t in RAW_TABLES})


def superseded_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Raw competitor quotes that cleaning discards: earlier collections and extra copies."""
    return audits.superseded_quotes(_model(spark, source).raw("preco_competidores"))


def unregistered_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales figures per product ID whose sales are flagged as not registered, to fix the catalogue."""
    m = _model(spark, source)
    return audits.unregistered_product_sales(m.sales, m.products)


def sales_before_registration(spark: SparkSession, source: str) -> DataFrame:
    """Sales made strictly before their product's registration, with the lead in days."""
    m = _model(spark, source)
    return audits.sales_before_registration(m.sales, m.products)


def suspicious_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Competitor quotes under 60% of our price, with our price and the ratio."""
    m = _model(spark, source)
    return audits.suspicious_quotes(m.quotes, m.products)


def orphan_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Competitor quotes for product IDs missing from the catalogue."""
    m = _model(spark, source)
    return audits.orphan_quotes(m.quotes, m.products)


def customers_without_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Registered customers who never bought."""
    m = _model(spark, source)
    return audits.customers_without_purchases(m.customer_totals, m.customers)


def unknown_customer_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales figures per buyer ID missing from the customer register."""
    m = _model(spark, source)
    return audits.unknown_customer_sales(m.sales, m.customers)


def customer_name_audit(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose cleaned name differs from the typed one, and whether a title was removed."""
    return audits.customer_name_audit(_model(spark, source).customers)


def rule_violation_counts(spark: SparkSession, source: str) -> DataFrame:
    """False and NULL counts of every named rule on the four silver tables, without failing."""
    m = _model(spark, source)
    return audits.rule_violation_counts({t: m.silver_table(t) for t in RAW_TABLES})


# ----------------------------------------------------------------- checks
def _silver(m: RetailModel) -> dict[str, DataFrame]:
    return {t: m.silver_table(t) for t in RAW_TABLES}


def _gold(m: RetailModel) -> dict[str, DataFrame]:
    """The gold tables without ranks, which no check of keys or totals needs."""
    unranked = {"vendas_produtos": m.product_figures, "clientes_segmentacao": m.customer_totals}
    return {t: unranked[t] if t in unranked else m.gold_table(t) for t in GOLD_SCHEMAS}


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Key uniqueness of four silver and three gold tables, as PASS/FAIL rows."""
    m = _model(spark, source)
    return quality.check_unique_keys(_silver(m), _gold(m))


def check_revenue_formula(spark: SparkSession, source: str) -> DataFrame:
    """Silver sales whose revenue is not quantity times unit price."""
    return quality.check_revenue_formula(_model(spark, source).sales)


def check_unregistered_rate(spark: SparkSession, source: str) -> DataFrame:
    """Sales of unregistered products must stay strictly under 1% of silver sales."""
    return quality.check_unregistered_rate(_model(spark, source).sales)


def check_revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Revenue of four gold marts against silver revenue."""
    m = _model(spark, source)
    return quality.check_revenue_reconciliation(m.sales, _gold(m))


def check_segment_values(spark: SparkSession, source: str) -> DataFrame:
    """Segment labels are valid and no VIP is under the revenue floor."""
    return quality.check_segment_values(_model(spark, source).customer_totals)


def check_detail_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sale detail has one row per silver sale, each with a segment and a region."""
    m = _model(spark, source)
    return quality.check_detail_rows(m.sales_detail, m.sales)


def _stored_gold(spark: SparkSession, source: str, target: str | None) -> refresh.StagedRun:
    """Write silver and gold to a store (unpublished) so checks see stored schemas."""
    run = refresh.StagedRun(TableStore(spark, _target(spark, target, "gold")))
    bronze = refresh.stage_bronze(run, source)
    tables = refresh.stage_silver(run, bronze)
    refresh.stage_gold(run, tables)
    return run


def check_column_comments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Descriptions of the five gold tables, as read back from storage."""
    run = _stored_gold(spark, source, target)
    schemas = {n: run.store.schema(f"gold.{n}", run.staged) for n in GOLD_SCHEMAS}
    return quality.check_column_comments(spark, schemas)


def check_gold_schemas(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stored gold columns, order and types against the declared schemas."""
    run = _stored_gold(spark, source, target)
    stored = {n: run.read(f"gold.{n}").schema for n in GOLD_SCHEMAS}
    return quality.check_gold_schemas(spark, stored)


def silver_checks(spark: SparkSession, source: str) -> DataFrame:
    """The six silver checks; raises ChecksFailed once naming every failure."""
    report = quality.silver_checks(_silver(_model(spark, source)))
    assert_passed(report)
    return report


def quality_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The eighteen checks of a full refresh, stored; raises once on any failure."""
    return refresh.refresh(spark, source, _target(spark, target, "quality"))


def headline_numbers(spark: SparkSession, source: str) -> DataFrame:
    """One row of headline figures across the marts, to compare a refresh with known values."""
    m = _model(spark, source)
    return quality.headline_numbers(m.sales, m.customer_totals, m.price_competitiveness)


def check_headline_numbers(spark: SparkSession, source: str, esperados: Mapping | None = None) -> DataFrame:
    """The headline figures against expected ones, as PASS/FAIL rows."""
    expected = quality.EXPECTED_FIGURES if esperados is None else esperados
    return quality.check_headline_numbers(headline_numbers(spark, source), expected)


def gold_data_dictionary(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Every column of the stored gold tables with its description and its NULLs.

    Reads the tables published at ``target``; without any, they are first built from ``source``.
    """
    store = TableStore(spark, _target(spark, target, "gold"))
    staged = None if all(store.has(f"gold.{n}") for n in GOLD_SCHEMAS) else _stored_gold(spark, source, store.root).staged
    return quality.gold_data_dictionary(
        {n: store.read(f"gold.{n}", staged) for n in GOLD_SCHEMAS},
        {n: store.schema(f"gold.{n}", staged) for n in GOLD_SCHEMAS},
    )


# ---------------------------------------------------------------- reports
def sales_kpis(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Commercial dashboard counters: revenue, sales, e-commerce and store sales."""
    return reports.sales_kpis(_model(spark, source, target).sales_by_time)


def revenue_by_channel(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Revenue per sales channel."""
    return reports.revenue_by_channel(_model(spark, source, target).sales_by_time)


def revenue_by_weekday(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Revenue per weekday name."""
    return reports.revenue_by_weekday(_model(spark, source, target).sales_by_time)


def revenue_by_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Revenue per calendar day with sales."""
    return reports.revenue_by_date(_model(spark, source, target).sales_by_time)


def revenue_by_hour(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Revenue per hour of day."""
    return reports.revenue_by_hour(_model(spark, source, target).sales_by_time)


def top_products(spark: SparkSession, source: str, k: int | None = 15, target: str | None = None) -> DataFrame:
    """The k (default 15) highest-revenue products with their sales figures."""
    return reports.top_products(_model(spark, source, target).first_products(k), k)


def revenue_by_category_top(
    spark: SparkSession, source: str, k: int | None = 15, target: str | None = None
) -> DataFrame:
    """Revenue per category over the top-k products only, as the dashboard chart counts it."""
    return reports.revenue_by_category_top(_model(spark, source, target).first_products(k), k)


def top_products_per_category(spark: SparkSession, source: str, k: int = 3, target: str | None = None) -> DataFrame:
    """The k best-selling products by revenue inside each category."""
    return reports.top_products_per_category(_model(spark, source, target).sales_by_product, k)


def filter_channels(
    spark: SparkSession, source: str, canais: Iterable[str] | None = None, target: str | None = None
) -> DataFrame:
    """The time mart under the multi-select channel filter (empty keeps all rows)."""
    return reports.filter_channels(_model(spark, source, target).sales_by_time, canais)


def filter_dates(
    spark: SparkSession, source: str, inicio: dt.date | None = None, fim: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """The time mart under the inclusive date-range filter."""
    return reports.filter_dates(_model(spark, source, target).sales_by_time, inicio, fim)


def channel_filter_options(
    spark: SparkSession, source: str, inicio: dt.date | None = None, fim: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Every channel the filter offers, with its row count under the date filter."""
    return reports.channel_filter_options(_model(spark, source, target).sales_by_time, inicio, fim)


def date_filter_options(
    spark: SparkSession, source: str, canais: Iterable[str] | None = None, target: str | None = None
) -> DataFrame:
    """Every date the filter offers, with its row count under the channel filter."""
    return reports.date_filter_options(_model(spark, source, target).sales_by_time, canais)


def filtered_revenue_by_date(
    spark: SparkSession, source: str, canais: Iterable[str] | None = None, inicio: dt.date | None = None, fim: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Daily revenue, sales and items with both dashboard filters applied."""
    return reports.filtered_revenue_by_date(_model(spark, source, target).sales_by_time, canais, inicio, fim)


def price_tier_counts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Catalogue size, sales and revenue per price tier."""
    m = _model(spark, source, target)
    return reports.price_tier_counts(m.products, m.sales)


def revenue_by_state_channel(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Sales, items, revenue and distinct buyers per customer state and channel."""
    m = _model(spark, source, target)
    return reports.revenue_by_state_channel(m.sales, m.customers)


def revenue_by_segment_channel(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Sales, revenue and distinct buyers per segment, channel and month."""
    m = _model(spark, source, target)
    return reports.revenue_by_segment_channel(m.sales, m.customer_totals)


def daily_unique_customers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Exact distinct buyers per day and channel, plus an all-channel row per day."""
    return reports.daily_unique_customers(_model(spark, source, target).sales)


def pricing_kpis(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Pricing dashboard counters: products analysed, dearer than all, cheaper than all, suspicious."""
    return reports.pricing_kpis(_model(spark, source, target).price_competitiveness)


def price_position_counts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Products per price-position class."""
    return reports.price_position_counts(_model(spark, source, target).price_competitiveness)


def price_gap_by_category(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Mean percentage gap to the competitor mean, per category."""
    return reports.price_gap_by_category(_model(spark, source, target).price_competitiveness)


def price_position_by_category(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Products per category and price-position class."""
    return reports.price_position_by_category(_model(spark, source, target).price_competitiveness)


def most_overpriced(spark: SparkSession, source: str, k: int = 20, target: str | None = None) -> DataFrame:
    """The k (default 20) products furthest above the competitor mean."""
    return reports.most_overpriced(_model(spark, source, target).price_competitiveness, k)


def suspicious_products(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Products with a suspicious quote and how many of their quotes are suspicious."""
    m = _model(spark, source, target)
    return reports.suspicious_products(m.price_competitiveness, m.quotes)


def competitor_price_summary(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per competitor: products quoted, cheaper/dearer/equal quotes, suspicious quotes, mean ratio."""
    m = _model(spark, source, target)
    return reports.competitor_price_summary(m.quotes, m.products)


def customer_kpis(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Customer dashboard counters: customers, VIPs, overall ticket and the largest customer."""
    return reports.customer_kpis(_model(spark, source, target).customer_totals)


def segment_counts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Customers and revenue per segment."""
    return reports.segment_counts(_model(spark, source, target).customer_totals)


def revenue_by_region(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Customer revenue and customers per region."""
    return reports.revenue_by_region(_model(spark, source, target).customer_totals)


def top_customers(spark: SparkSession, source: str, k: int | None = 10, target: str | None = None) -> DataFrame:
    """The k (default 10) highest-revenue customers."""
    return reports.top_customers(_model(spark, source, target).first_customers(k), k)


def customer_detail(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One row per customer in revenue-rank order."""
    return reports.customer_detail(_model(spark, source, target).customer_segments)


# ------------------------------------------------------- stored-table jobs
def ingest_bronze(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy the four raw tables unchanged into bronze after checking their schemas."""
    return refresh.ingest_bronze(spark, source, _target(spark, target, "bronze"))


def refresh_all(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The scheduled job: bronze, silver, gold and checks, published only when all pass."""
    return refresh.refresh(spark, source, _target(spark, target, "refresh"))


def sale_detail_for_dates(
    spark: SparkSession,
    source: str,
    inicio: dt.date | None = None,
    fim: dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Sale detail for a date range, read from the stored day layout.

    Without a published store at ``target``, the tables are first refreshed
    into a fresh one.
    """
    root = _target(spark, target, "detail")
    store = TableStore(spark, root)
    if "gold.vendas_detalhadas" not in store.tables():
        refresh.refresh(spark, source, root)
    return reports.filter_dates(store.read("gold.vendas_detalhadas"), inicio, fim)


def approx_daily_unique_customers(spark: SparkSession, source: str) -> DataFrame:
    """Per day: exact sales and revenue, and an estimate of distinct buyers (within 5%)."""
    return reports.approx_daily_unique_customers(_model(spark, source).sales)


def approx_unique_customers_by_time(spark: SparkSession, source: str) -> DataFrame:
    """The time mart with an estimated distinct-buyer count per group."""
    return reports.approx_unique_customers_by_time(_model(spark, source).sales)


# -------------------------------------------------------------- streaming
def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the raw sale lines into bronze.vendas and read the stored table back."""
    root = _target(spark, target, "stream-ingest")
    _await(streams.ingest_sales(spark, raw_path(source, "vendas"), root, f"{root}/_progress/ingest"))
    return TableStore(spark, root).read("bronze.vendas")


def stream_clean_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the raw sale lines into silver sales and read the stored table back."""
    root = _target(spark, target, "stream-silver")
    products = _validated(_model(spark, source), "produtos")
    _await(streams.clean_sales(spark, raw_path(source, "vendas"), products, root, f"{root}/_progress/silver"))
    return TableStore(spark, root).read(incremental.SALES)


def stream_sales_by_time(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the raw sale lines into silver sales and the time mart; read the mart back."""
    root = _target(spark, target, "stream-time")
    products = _validated(_model(spark, source), "produtos")
    query = streams.clean_sales(
        spark, raw_path(source, "vendas"), products, root, f"{root}/_progress/time", with_time_mart=True
    )
    _await(query)
    return TableStore(spark, root).read(incremental.TIME_MART)


def stream_latest_quotes(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the raw quotes into silver quotes and read the stored table back."""
    root = _target(spark, target, "stream-quotes")
    products = _validated(_model(spark, source), "produtos")
    path = raw_path(source, "preco_competidores")
    _await(streams.latest_quotes(spark, path, products, root, f"{root}/_progress/quotes"))
    return TableStore(spark, root).read(incremental.QUOTES)


def live_hourly_revenue(
    spark: SparkSession, source: str, target: str | None = None, tolerancia: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Stream the raw sale lines and publish each hour's revenue once it is closed, later lines kept apart."""
    root = _target(spark, target, "stream-hours")
    # Every micro-batch looks products up, so they are cleaned once.
    products = _model(spark, source).products.checkpoint()
    path = raw_path(source, "vendas")
    _await(streams.hourly_revenue(spark, path, products, root, f"{root}/_progress/hours", tolerancia))
    store = TableStore(spark, root)
    hourly.close_open_hours(store)
    return hourly.hourly_revenue(store)


# ---------------------------------------------------------- added reports
def customer_recency(spark: SparkSession, source: str) -> DataFrame:
    """Per registered customer: last purchase, days since it, purchases in the last 30 and 90 days."""
    m = _model(spark, source)
    return reports.customer_recency(m.customer_totals, m.sales)


def channel_mix_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Per sold product: revenue online and in stores, and the online share."""
    m = _model(spark, source)
    return reports.channel_mix_by_product(m.sales, m.products)


def competitor_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per category and competitor: catalogue size, products quoted and the share quoted."""
    m = _model(spark, source)
    return reports.competitor_coverage(m.products, m.quotes)


def repeat_purchase_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per first-purchase month: buyers and the share who buy again within 30, 60 and 90 days."""
    return reports.repeat_purchase_rate(_model(spark, source).sales)


def product_abc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Products in revenue order, classed A, B or C by their share of accumulated revenue."""
    return reports.product_abc_curve(_model(spark, source).first_products(None))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Sales by month, channel, region and category in every combination, with all subtotals."""
    m = _model(spark, source)
    return reports.sales_cube(m.sales, m.products, m.customers)


# ----------------------------------------------------------------- trends
def competitor_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Each competitor price with the one collected before it, and the change in percent."""
    return trends.competitor_price_changes(_model(spark, source).raw("preco_competidores"))


def customer_segment_moves(spark: SparkSession, source: str) -> DataFrame:
    """Customers per month by the segment they came from and the one they are in."""
    m = _model(spark, source)
    return trends.customer_segment_moves(m.customers, m.sales)


def products_bought_together(
    spark: SparkSession, source: str, sem_identificacao: str | None = trends.WALK_IN_CUSTOMER
) -> DataFrame:
    """Pairs of products that one customer buys on one day, for cross-selling."""
    return trends.products_bought_together(_model(spark, source).sales, sem_identificacao)


def product_demand_forecast(spark: SparkSession, source: str, corte: dt.date | None = None) -> DataFrame:
    """Units of each product expected in the 28 days from ``corte``, and those really sold."""
    return trends.product_demand_forecast(_model(spark, source).sales, corte)


def competitor_price_at_sale(spark: SparkSession, source: str) -> DataFrame:
    """Each sale with the latest competitor price collected before it, and our distance from it in percent."""
    m = _model(spark, source)
    return trends.competitor_price_at_sale(m.sales, m.raw("preco_competidores"))


def discounts_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Per month and category, what sales at list prices would have brought and what discounts cost."""
    m = _model(spark, source)
    return trends.discounts_by_category(m.sales, m.products)


def unusual_sales_days(spark: SparkSession, source: str, limite: int = 6) -> DataFrame:
    """Every day's revenue against the same weekdays around it, with peaks and drops named."""
    return trends.unusual_sales_days(_model(spark, source).sales, limite)


def spend_percentiles_by_region(spark: SparkSession, source: str) -> DataFrame:
    """What half, 90 % and 99 % of the buyers of each region do not spend more than."""
    return trends.spend_percentiles_by_region(_model(spark, source).customer_totals)


def unique_customers_for_filter(
    spark: SparkSession, source: str, filtros: Iterable[tuple[dt.date, dt.date, str]] | None = None, target: str | None = None
) -> DataFrame:
    """Distinct buyers, sales and revenue for any dates and channels, from the summaries stored at ``target``.

    The summaries are written first if the store has none.
    """
    store = TableStore(spark, _target(spark, target, "buyers"))
    if not store.has(buyers.SUMMARIES):
        buyers.store_summaries(store, _model(spark, source).sales)
    return buyers.unique_customers_for_filter(store.read(buyers.SUMMARIES), filtros)


def price_gap_effect(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per category, how units sold change with our price gap to the competitors' mean."""
    return trends.price_gap_effect(_model(spark, source, target).price_competitiveness)


def duplicate_customers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Pairs of customers of one state with nearly the same name, who may be one person."""
    return duplicates.duplicate_customers(_model(spark, source, target).customers)


def product_recommendations(spark: SparkSession, source: str, corte: dt.date, target: str | None = None) -> DataFrame:
    """Ten products for each customer who bought before ``corte``, none of them bought before."""
    sales = _model(spark, source, target).sales.where(F.col("id_cliente") != trends.WALK_IN_CUSTOMER)
    purchases = sales.select(F.col("id_cliente").alias("comprador"), "id_produto", "data").dropna()
    return recommendations.recommend_products(purchases, corte)


def rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """The rows that stop a refresh, with the fail rules that each breaks."""
    m = _model(spark, source)
    return audits.rejected_rows({name: m.silver_table(name) for name in RULES})


def refresh_changes(spark: SparkSession, target: str, antes: int | None = None, depois: int | None = None) -> DataFrame:
    """What changed in each gold column between two published versions of a store; by default the last two."""
    store = TableStore(spark, target)
    versions = store.versions()
    older, newer = (
        {name: store.read_stored(tables[f"gold.{name}"]) for name in changes.GOLD_KEYS}
        for tables in (store.tables_at(antes or versions[-2]), store.tables_at(depois or versions[-1]))
    )
    return changes.gold_changes(older, newer)


def stored_versions(spark: SparkSession, target: str) -> DataFrame:
    """Per table of a store, the data folders that no snapshot names, with their size."""
    return TableStore(spark, target).leftovers()
