"""Salted lookups return exactly the plain join, however hot a key is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import builders as b
from vitrine.operators.skew import hot_keys, most_frequent, salted_lookup
from vitrine.plans import gold, refresh
from vitrine.plans.silver import clean_customers, clean_products, clean_sales, clean_sales_by_day, flagged_products


def test_hot_keys_are_bounded_and_found(spark):
    # Made-up rows: key "hot" holds half of them, NULL keys never count.
    rows = [(i, "hot" if i % 2 == 0 else f"k{i}") for i in range(1000)] + [(2000 + i, None) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string")
    assert hot_keys(df, "k", partitions=28) == {"hot": 10}
    assert hot_keys(df, "k", partitions=4) == {}
    assert hot_keys(df.limit(0), "k") == {}


def test_salted_lookup_equals_plain_join(spark):
    facts = [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(900, None), (901, "missing")]
    fact = spark.createDataFrame(facts, "id long, k string")
    dim = spark.createDataFrame([("hot", "H"), *[(f"k{i}", f"V{i}") for i in range(7)], (None, "N")], "k string, v string")
    for how in ["left", "inner"]:
        plain = fact.join(dim, "k", how)
        salted = salted_lookup(fact, dim, "k", F.col("id"), {"hot": 8, "k3": 2}, how=how)
        assert sorted(salted.collect(), key=str) == sorted(plain.collect(), key=str)
        assert salted.columns == plain.columns


def test_derived_sale_columns_are_made_after_the_product_join(spark):
    cleaned = clean_sales(b.sales(spark, [b.sale("V1")]), clean_products(b.products(spark, [b.product("P1")])))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS dia_semana#") < plan.index("Join LeftOuter")
    assert [tuple(r) for r in cleaned.select("id_venda", "receita", "produto_cadastrado").collect()] == [("V1", 10, True)]


def test_sale_lines_are_not_combined_or_sorted_before_their_first_shuffle(spark):
    cleaned = clean_sales(b.sales(spark, [b.sale("V1"), b.sale("V1")]), clean_products(b.products(spark, [b.product("P1")])))
    plan = cleaned.select("id_venda", "receita")._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange hashpartitioning(id_venda"):]
    assert "Aggregate" not in before_shuffle and "Sort [" not in before_shuffle
    assert cleaned.count() == 1


def test_sales_cleaned_by_day_equal_the_plain_build_with_one_shuffle(spark):
    products = clean_products(
        b.products(spark, [b.product("P1"), b.product("P2", created=dt.datetime(2025, 6, 1)), b.product("P3", created=None)])
    )
    sold = dt.datetime(2025, 3, 1, 9)
    lines = [
        b.sale("V1", "P1"), b.sale("V1", "P1"), b.sale("V2", "P2", sold_at=sold), b.sale("V3", "P2", sold_at=dt.datetime(2025, 7, 1)),
        b.sale("V4", "P3"), b.sale("V5", "unknown"), b.sale("V6", None), b.sale("V7", "P1", sold_at=None), b.sale(None, "P1"), b.sale(None, "P1"),
    ]
    raw = b.sales(spark, lines)
    flagged = flagged_products(raw, products).checkpoint()
    by_day = clean_sales_by_day(raw, flagged)
    assert sorted(by_day.collect(), key=str) == sorted(clean_sales(raw, products).collect(), key=str)
    assert {r["id_produto"] for r in flagged.collect()} >= {"P2", "P3", "unknown"}
    plan = clean_sales_by_day(raw, flagged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_detail_of_top_products_equals_the_plain_join(spark):
    products = clean_products(b.products(spark, [b.product("P1"), b.product("P2")]))
    customers = clean_customers(b.customers(spark, [b.customer("C1")]))
    sales = clean_sales(b.sales(spark, [b.sale("V1", "P1"), b.sale("V2", "P1"), b.sale("V3", "P2"), b.sale("V4", "none"), b.sale("V5", None)]), products)
    segments = gold.customer_totals(customers, sales)
    top = most_frequent(sales, "id_produto", 1)
    assert [r["id_produto"] for r in top.collect()] == ["P1"]
    plain = gold.sales_detail(sales, products, segments).collect()
    assert sorted(gold.sales_detail(sales, products, segments, top_products=top).collect(), key=str) == sorted(plain, key=str)
