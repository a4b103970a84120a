"""The revenue curve and the sales cube over rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tests import builders as b
from vitrine.plans import reports, silver
from vitrine.plans.model import RetailModel


def test_classes_follow_the_revenue_before_a_product(spark, monkeypatch):
    # Two ranks to a block, so the running sum crosses blocks.
    monkeypatch.setattr(reports, "ABC_BLOCK", 2)
    prices = {"P1": 79.0, "P2": 10.0, "P3": 6.0, "P4": 3.0, "P5": 2.0}
    raw = {
        "produtos": b.products(spark, [b.product(p) for p in prices]),
        "vendas": b.sales(spark, [b.sale(f"V{p}", product_id=p, price=price) for p, price in prices.items()]),
    }
    rows = reports.product_abc_curve(RetailModel(spark, raw=raw).first_products(None)).collect()
    assert [(r["id_produto"], r["classe_abc"], r["receita_acumulada"]) for r in rows] == [
        ("P1", "A", Decimal("79.00")), ("P2", "A", Decimal("89.00")), ("P3", "B", Decimal("95.00")),
        ("P4", "C", Decimal("98.00")), ("P5", "C", Decimal("100.00")),
    ]
    assert rows[-1]["participacao_acumulada"] == Decimal("100.00")


def test_a_buyer_counts_once_in_every_subtotal(spark):
    products = silver.clean_products(b.products(spark, [b.product("P1"), b.product("P2", category="Jogos")]))
    customers = silver.clean_customers(b.customers(spark, [b.customer("C1")]))
    lines = [b.sale("V1"), b.sale("V2", "P2", channel="loja_fisica"), b.sale("V3", "P9", "C9")]
    cube = reports.sales_cube(silver.clean_sales(b.sales(spark, lines), products), products, customers)
    found = {tuple(r)[:4]: (r["vendas"], r["clientes"]) for r in cube.collect()}
    assert found["todos", "todos", "todos", "todos"] == (3, 2)
    assert found["2025-06", "todos", "Sudeste", "todos"] == (2, 1)
    assert found["todos", "todos", None, "Não cadastrado"] == (1, 1)
    assert found["todos", "loja_fisica", "todos", "todos"] == (1, 1)


def test_the_cube_shuffles_cells_and_not_a_buyer_for_every_subtotal(spark):
    products = silver.clean_products(b.products(spark, [b.product("P1")]))
    customers = silver.clean_customers(b.customers(spark, [b.customer("C1")]))
    cube = reports.sales_cube(silver.clean_sales(b.sales(spark, [b.sale("V1")]), products), products, customers)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    after_subtotals = plan[: max(plan.rfind("Generate explode"), plan.rfind("Expand ["))]
    exchanges = [line for line in after_subtotals.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not [line for line in exchanges if "id_cliente" in line]
