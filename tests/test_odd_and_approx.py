"""Dirty input (nulls, repeated rows and keys) and approximate distinct counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from vitrine import jobs
from vitrine.operators.checks import ChecksFailed
from vitrine.operators.rules import RuleViolation
from vitrine.plans.model import RetailModel
from vitrine.plans.sql import oracle_queries

SQL = oracle_queries()

# Queries whose result is defined even when fail rules break.
ODD_SAFE = [
    "bronze_duplicate_report",
    "superseded_quotes",
    "rule_violation_counts",
    "customer_name_audit",
    "orphan_quotes",
    "suspicious_quotes",
    "sales_before_registration",
    "unregistered_product_sales",
    "unknown_customer_sales",
    "check_unique_keys",
    "check_revenue_formula",
    "check_unregistered_rate",
    "check_segment_values",
    "sales_by_product",
    "customer_segments",
    "price_competitiveness",
    "sales_by_time",
]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_odd_rows_match_expected_sql(spark, odd, name):
    compare(name, getattr(jobs, name)(spark, odd), SQL[name], odd)


@pytest.mark.parametrize(
    "name, rule",
    [
        ("clean_sales", "id_venda_preenchido|data_venda_preenchida|id_cliente_preenchido"),
        ("clean_products", "preco_atual_positivo"),
        ("clean_customers", "regiao_preenchida"),
        ("clean_competitor_prices", "preco_positivo"),
    ],
)
def test_silver_jobs_fail_on_broken_rules(spark, odd, name, rule):
    with pytest.raises(RuleViolation) as failure:
        getattr(jobs, name)(spark, odd)
    assert any(r in str(failure.value) for r in rule.split("|"))


def test_silver_checks_name_failures(spark, odd):
    with pytest.raises(ChecksFailed) as failure:
        jobs.silver_checks(spark, odd)
    assert "vendas - produto não cadastrado < 1%" in str(failure.value)


def _relative_error(approx, exact):
    """|approx - exact| / exact; a group with no known buyer must estimate 0."""
    return F.when(exact == 0, F.when(approx == 0, 0.0).otherwise(1.0)).otherwise(F.abs(approx - exact) / exact)


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_approximate_counts_within_five_percent(spark, request, source):
    folder = request.getfixturevalue(source)
    sales = RetailModel(spark, folder).sales
    exact = sales.groupBy("data").agg(F.count_distinct("id_cliente").alias("exact"))
    approx = jobs.approx_daily_unique_customers(spark, folder)
    joined = approx.join(exact, approx["data"].eqNullSafe(exact["data"]), "full")
    worst = joined.select(
        F.max(_relative_error(F.col("clientes_unicos_aprox"), F.col("exact"))).alias("w"),
        F.count_if(F.col("exact").isNull() | F.col("clientes_unicos_aprox").isNull()).alias("missing"),
    ).first()
    assert worst["missing"] == 0 and worst["w"] <= 0.05
    by_time = jobs.approx_unique_customers_by_time(spark, folder)
    exact_time = jobs.sales_by_time(spark, folder)
    keys = ["data", "hora", "canal_venda"]
    on = [by_time[k].eqNullSafe(exact_time[k]) for k in keys]
    cmp = by_time.join(exact_time, on, "full")
    worst = cmp.select(
        F.max(_relative_error(F.col("clientes_unicos_aprox"), F.col("clientes_unicos"))).alias("w"),
        F.count_if(F.col("clientes_unicos").isNull() | F.col("clientes_unicos_aprox").isNull()).alias("missing"),
        F.count_if(by_time["receita"] != exact_time["receita"]).alias("receita"),
    ).first()
    assert worst["missing"] == 0 and worst["w"] <= 0.05 and worst["receita"] == 0
