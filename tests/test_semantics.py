"""Edge cases of the cleaning rules, labels, marts and checks, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from vitrine import functions as fx
from vitrine.operators import checks as ck
from vitrine.operators.rules import rule_counts
from vitrine.plans import gold, quality, reports, silver
from vitrine.plans.model import RetailModel
from vitrine.schemas import CUSTOMER_SEGMENTS, PRICE_COMPETITIVENESS, SALES_BY_TIME


def _one(df, col):
    return [r[col] for r in df.collect()]


def test_money_rounds_half_up_and_overflow_raises(spark):
    df = spark.createDataFrame([(1.005,), (0.004,), (19.995,), (2.675,)], "x double")
    assert _one(df.select(fx.to_money(F.col("x")).alias("m")), "m") == [
        Decimal("1.01"),
        Decimal("0.00"),
        Decimal("20.00"),
        Decimal("2.68"),
    ]
    big = spark.createDataFrame([(100_000_000.0,)], "x double")
    with pytest.raises(Exception):
        big.select(fx.to_money(F.col("x"))).collect()


def test_price_tier_bounds_are_strict(spark):
    rows = [(500.0,), (500.01,), (1000.0,), (1000.01,), (1000.004,)]
    df = spark.createDataFrame(rows, "x double").select(fx.price_tier(fx.to_money(F.col("x"))).alias("t"))
    assert _one(df, "t") == ["BASICO", "MEDIO", "MEDIO", "PREMIUM", "MEDIO"]


def test_name_cleaning_is_narrow(spark):
    # Made-up customer names for the test.
    names = ["Dra. ANA", " Dr. X", "dr. x", "Dr.X", "ANA-MARIA D'AVILA", "Srta.  LUIZA  melo", None, "Sr.\tJOÃO"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = _one(df.select(fx.normalize_name(F.col("n")).alias("c")), "c")
    assert out == ["Ana", "Dr. X", "Dr. X", "Dr.x", "Ana-maria D'avila", "Luiza  Melo", None, "João"]
    flags = _one(df.select(fx.starts_with_title(F.col("n")).alias("t")), "t")
    assert flags == [True, False, False, False, False, True, False, True]


def test_state_codes_upper_case_only(spark):
    raw = b.customers(spark, [b.customer("C1", state="sp"), b.customer("C2", state=" sp"), b.customer("C3", state="XX")])
    rows = {r["id_cliente"]: r for r in silver.clean_customers(raw).collect()}
    assert rows["C1"]["regiao"] == "Sudeste" and rows["C1"]["nome_estado"] == "São Paulo"
    assert rows["C2"]["estado"] == " SP" and rows["C2"]["regiao"] is None
    assert rows["C3"]["regiao"] is None
    counts = {r["regra"]: r["falsos"] for r in quality_rule_counts(silver.clean_customers(raw), "clientes")}
    assert counts["regiao_preenchida"] == 2


def quality_rule_counts(df, table):
    return rule_counts(df, silver.RULES[table], table).collect()


def test_revenue_uses_rounded_price_and_calendar_parts(spark):
    raw_products = b.products(spark, [b.product("P1")])
    raw_sales = b.sales(
        spark,
        [
            b.sale("V1", price=1.005, quantity=3, sold_at=dt.datetime(2025, 12, 13, 23, 59, 59)),
            b.sale("V2", sold_at=dt.datetime(2026, 1, 11, 0, 0, 0)),
        ],
    )
    rows = {r["id_venda"]: r for r in silver.clean_sales(raw_sales, silver.clean_products(raw_products)).collect()}
    assert rows["V1"]["preco_unitario"] == Decimal("1.01") and rows["V1"]["receita"] == Decimal("3.03")
    assert (rows["V1"]["dia_semana_num"], rows["V1"]["dia_semana"], rows["V1"]["hora"]) == (7, "Sábado", 23)
    assert (rows["V2"]["dia_semana_num"], rows["V2"]["dia_semana"], rows["V2"]["hora"]) == (1, "Domingo", 0)
    assert rows["V1"]["data"] == dt.date(2025, 12, 13)


def test_malformed_collection_time_fails(spark):
    raw = b.quotes(spark, [("P1", "Loja", 10.0, "13/12/2025")])
    products = silver.clean_products(b.products(spark, [b.product("P1")]))
    with pytest.raises(Exception):
        silver.clean_competitor_prices(raw, products).collect()


def test_registration_flags(spark):
    created = dt.datetime(2025, 6, 1, 12, 0, 0)
    raw_products = b.products(spark, [b.product("P1", created=created), b.product("P2", created=None)])
    raw_sales = b.sales(
        spark,
        [
            b.sale("V1", product_id="P1", sold_at=created - dt.timedelta(seconds=1)),
            b.sale("V2", product_id="P1", sold_at=created),
            b.sale("V3", product_id="P2"),
            b.sale("V4", product_id="P9"),
        ],
    )
    rows = {r["id_venda"]: r for r in silver.clean_sales(raw_sales, silver.clean_products(raw_products)).collect()}
    assert (rows["V1"]["produto_cadastrado"], rows["V1"]["venda_antes_do_cadastro"]) == (True, True)
    assert (rows["V2"]["produto_cadastrado"], rows["V2"]["venda_antes_do_cadastro"]) == (True, False)
    assert (rows["V3"]["produto_cadastrado"], rows["V3"]["venda_antes_do_cadastro"]) == (False, False)
    assert (rows["V4"]["produto_cadastrado"], rows["V4"]["venda_antes_do_cadastro"]) == (False, False)


def test_suspicious_price_is_decimal_and_null_for_unknown_product(spark):
    products = silver.clean_products(b.products(spark, [b.product("P1", price=5.15)]))
    raw = b.quotes(
        spark,
        [
            ("P1", "A", 3.08, "2025-12-01 10:00:00"),
            ("P1", "B", 3.09, "2025-12-01 10:00:00"),
            ("P9", "A", 1.00, "2025-12-01 10:00:00"),
        ],
    )
    rows = {(r["id_produto"], r["nome_concorrente"]): r["preco_suspeito"] for r in silver.clean_competitor_prices(raw, products).collect()}
    assert rows == {("P1", "A"): True, ("P1", "B"): False, ("P9", "A"): None}


def test_latest_quote_wins_and_null_time_loses(spark):
    products = silver.clean_products(b.products(spark, [b.product("P1")]))
    raw = b.quotes(
        spark,
        [
            ("P1", "A", 50.0, "2025-12-02 10:00:00"),
            ("P1", "A", 90.0, "2025-12-01 10:00:00"),
            ("P1", "A", 70.0, None),
            ("P1", "A ", 60.0, None),
        ],
    )
    rows = {r["nome_concorrente"]: r for r in silver.clean_competitor_prices(raw, products).collect()}
    assert rows["A"]["preco_concorrente"] == Decimal("50.00")
    assert rows["A"]["data_coleta"] == dt.datetime(2025, 12, 2, 10, 0)
    assert rows["A "]["preco_concorrente"] == Decimal("60.00") and rows["A "]["data_coleta"] is None


def test_customer_segment_bounds(spark):
    rows = [(Decimal("16999.99"),), (Decimal("17000.00"),), (Decimal("21999.99"),), (Decimal("22000.00"),)]
    df = spark.createDataFrame(rows, "r decimal(20,2)").select(fx.customer_segment(F.col("r")).alias("s"))
    assert _one(df, "s") == ["REGULAR", "TOP_TIER", "TOP_TIER", "VIP"]


def test_price_position_and_rounded_mean(spark):
    products = silver.clean_products(
        b.products(spark, [b.product(p, price=v) for p, v in [("P1", 111.0), ("P2", 110.0), ("P3", 100.0), ("P4", 90.0), ("P5", 89.0)]])
    )
    raw_quotes = b.quotes(
        spark,
        [(p, c, v, "2025-12-01 10:00:00") for p in ["P1", "P2", "P3", "P4", "P5"] for c, v in [("A", 90.0), ("B", 110.0)]]
        + [("P9", "A", 1.00, "2025-12-01 10:00:00"), ("P9", "B", 1.01, "2025-12-01 10:00:00")],
    )
    quotes = silver.clean_competitor_prices(raw_quotes, products)
    totals = gold.product_totals(silver.clean_sales(b.sales(spark, [b.sale("V1", product_id="P1")]), products))
    prices = {r["id_produto"]: r for r in gold.price_competitiveness(products, quotes, totals).collect()}
    assert {p: r["classificacao_preco"] for p, r in prices.items()} == {
        "P1": "MAIS_CARO_QUE_TODOS",
        "P2": "ACIMA_DA_MEDIA",
        "P3": "NA_MEDIA",
        "P4": "ABAIXO_DA_MEDIA",
        "P5": "MAIS_BARATO_QUE_TODOS",
    }
    assert prices["P1"]["diferenca_pct_vs_media"] == Decimal("11.00")
    assert prices["P5"]["diferenca_pct_vs_minimo"] == Decimal("-1.11")
    assert prices["P1"]["receita"] == Decimal("10.00") and prices["P2"]["receita"] == Decimal("0.00")
    stats = {r["id_produto"]: r for r in gold.quote_stats(quotes).collect()}
    assert stats["P9"]["preco_medio_concorrentes"] == Decimal("1.01")


def test_marts_on_built_rows(spark):
    raw = {
        "produtos": b.products(spark, [b.product("P1"), b.product("P2")]),
        "clientes": b.customers(spark, [b.customer("C1"), b.customer("C2"), b.customer("C3")]),
        "vendas": b.sales(
            spark,
            [
                b.sale("V1", "P1", "C1", price=50.0),
                b.sale("V2", "P2", "C2", price=50.0),
                b.sale("V2", "P2", "C2", price=50.0),
                b.sale("V3", "X1", "C1", price=5.0),
                b.sale("V4", "X2", "C1", price=5.0),
                b.sale("V5", "P1", "C9", price=7.0),
            ],
        ),
        "preco_competidores": b.quotes(spark, [("P1", "A", 50.0, "2025-12-01 10:00:00"), ("X1", "A", 5.0, "2025-12-01 10:00:00")]),
    }
    m = RetailModel(spark, raw=raw)
    by_product = {r["id_produto"]: r for r in m.sales_by_product.collect()}
    assert by_product["X1"]["nome_produto"] == "Produto não cadastrado"
    assert by_product["X2"]["categoria"] == "Não cadastrado"
    # P1 (57.00) first; P2 (50.00) second; equal revenues 5.00 break by ID.
    assert [by_product[p]["ranking_receita"] for p in ["P1", "P2", "X1", "X2"]] == [1, 2, 3, 4]
    segments = {r["id_cliente"]: r for r in m.customer_segments.collect()}
    assert set(segments) == {"C1", "C2", "C3"}
    assert (segments["C3"]["total_compras"], segments["C3"]["receita"], segments["C3"]["ticket_medio"]) == (0, Decimal("0.00"), Decimal("0.00"))
    assert segments["C3"]["segmento_cliente"] == "REGULAR" and segments["C3"]["primeira_compra"] is None
    # C1 and C2 both have 60.00 and 50.00; ties break by ID.
    assert segments["C1"]["ranking_receita"] == 1 and segments["C3"]["ranking_receita"] == 3
    prices = m.price_competitiveness.collect()
    assert [r["id_produto"] for r in prices] == ["P1"]
    detail = m.sales_detail.collect()
    assert len(detail) == 5
    assert {r["id_venda"]: r["segmento_cliente"] for r in detail}["V5"] is None
    silver_tables = {t: m.silver_table(t) for t in silver.RULES}
    gold_tables = {t: m.gold_table(t) for t in ["vendas_temporais", "vendas_produtos", "clientes_segmentacao", "vendas_detalhadas", "precos_competitividade"]}
    recon = {r["teste"]: r["status"] for r in quality.check_revenue_reconciliation(m.sales, gold_tables).collect()}
    assert recon["gold.clientes_segmentacao - receita = silver.vendas"] == "FAIL"
    assert recon["gold.vendas_temporais - receita = silver.vendas"] == "PASS"
    detail_checks = {r["teste"]: r["status"] for r in quality.check_detail_rows(m.sales_detail, m.sales).collect()}
    assert detail_checks["gold.vendas_detalhadas - toda venda com segmento e região"] == "FAIL"
    assert all(r["status"] == "PASS" for r in quality.silver_unique_keys(silver_tables).collect())


def test_check_semantics(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert ck.check_unique(keys, ["k"], "t").collect()[0]["valor"] == 2.0

    def rate(bad, total):
        rows = [(True,)] * bad + [(False,)] * (total - bad)
        df = spark.createDataFrame(rows, "f boolean") if rows else spark.createDataFrame([], "f boolean")
        return ck.check_rate(df, F.col("f"), "t").collect()[0]["status"]

    assert (rate(1, 101), rate(1, 100), rate(0, 0)) == ("PASS", "FAIL", "FAIL")
    money = spark.createDataFrame([(Decimal("10.00"),)], "receita decimal(10,2)")
    empty = spark.createDataFrame([], "receita decimal(10,2)")
    cent = spark.createDataFrame([(Decimal("10.01"),)], "receita decimal(10,2)")
    assert ck.check_totals(empty, money, "receita", "t").collect()[0]["status"] == "FAIL"
    assert ck.check_totals(cent, money, "receita", "t").collect()[0]["status"] == "FAIL"
    assert ck.check_totals(money, money, "receita", "t").collect()[0]["status"] == "PASS"
    derived = spark.createDataFrame([(Decimal("3.03"), 3, Decimal("1.01")), (None, 1, Decimal("1.00"))], "receita decimal(10,2), q bigint, p decimal(10,2)")
    assert ck.check_derived(derived, "receita", F.col("q") * F.col("p"), "t").collect()[0]["valor"] == 1.0
    segs = spark.createDataFrame([("VIP",), (None,), ("vip",)], "s string")
    assert ck.check_values(segs, "s", ["VIP"], "t").collect()[0]["valor"] == 2.0
    with pytest.raises(ck.ChecksFailed) as failure:
        ck.assert_passed(ck.union_all([ck.check_unique(keys, ["k"], "x1"), ck.check_values(segs, "s", ["VIP"], "x2")]))
    assert "x1" in str(failure.value) and "x2" in str(failure.value)


def test_ratios_round_half_up_at_exact_boundaries(spark):
    df = spark.createDataFrame(
        [(Decimal("100.01"), Decimal("200.00")), (Decimal("3.09"), Decimal("5.15")), (Decimal("89.00"), Decimal("90.00"))],
        "a decimal(10,2), b decimal(10,2)",
    )
    out = df.select(
        fx.ratio(F.col("a"), F.col("b")).alias("r"), fx.pct_difference(F.col("a"), F.col("b")).alias("p")
    ).collect()
    assert [r["r"] for r in out] == [Decimal("0.5001"), Decimal("0.6000"), Decimal("0.9889")]
    # -49.995 lies exactly between two cents; half up rounds away from zero.
    assert [r["p"] for r in out] == [Decimal("-50.00"), Decimal("-40.00"), Decimal("-1.11")]
    zero = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))], "a decimal(10,2), b decimal(10,2)")
    assert zero.select(fx.ratio(F.col("a"), F.col("b")).alias("r")).first()["r"] is None


def test_kpis_over_empty_inputs(spark):
    kpis = reports.sales_kpis(spark.createDataFrame([], SALES_BY_TIME)).first()
    assert (kpis["receita_total"], kpis["total_vendas"], kpis["vendas_ecommerce"], kpis["vendas_loja_fisica"]) == (
        Decimal("0.00"), 0, 0, 0
    )
    customers = reports.customer_kpis(spark.createDataFrame([], CUSTOMER_SEGMENTS)).first()
    assert (customers["total_clientes"], customers["clientes_vip"], customers["ticket_medio"]) == (0, 0, None)
    assert customers["maior_cliente"] is None
    pricing = reports.pricing_kpis(spark.createDataFrame([], PRICE_COMPETITIVENESS)).first()
    assert tuple(pricing) == (0, 0, 0, 0)
