"""Dashboard filters with parameters, checked by brute force over the time mart rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from vitrine import jobs


def test_filters_with_parameters(spark, sf0001):
    mart = jobs.sales_by_time(spark, sf0001).collect()
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    in_range = [r for r in mart if start <= r["data"] <= end]
    store_rows = [r for r in mart if r["canal_venda"] == "loja_fisica"]

    got = jobs.filter_dates(spark, sf0001, start, end).collect()
    assert sorted(got, key=str) == sorted(in_range, key=str)
    assert jobs.filter_dates(spark, sf0001, end, start).count() == 0
    assert jobs.filter_dates(spark, sf0001, inicio=start).count() == sum(r["data"] >= start for r in mart)

    got = jobs.filter_channels(spark, sf0001, ["loja_fisica"]).collect()
    assert sorted(got, key=str) == sorted(store_rows, key=str)
    assert jobs.filter_channels(spark, sf0001, ["nenhum"]).count() == 0
    assert jobs.filter_channels(spark, sf0001, []).count() == len(mart)

    # A range with no sales still lists every channel, with 0 rows.
    empty = {r["canal_venda"]: r["linhas"] for r in jobs.channel_filter_options(spark, sf0001, dt.date(2030, 1, 1), None).collect()}
    assert empty == {c: 0 for c in {r["canal_venda"] for r in mart}}
    options = {r["canal_venda"]: r["linhas"] for r in jobs.channel_filter_options(spark, sf0001, start, end).collect()}
    assert options == {c: Counter(r["canal_venda"] for r in in_range).get(c, 0) for c in empty}

    per_day = {r["data"]: r["linhas"] for r in jobs.date_filter_options(spark, sf0001, ["loja_fisica"]).collect()}
    expected = Counter(r["data"] for r in store_rows)
    assert per_day == {d: expected.get(d, 0) for d in {r["data"] for r in mart}}

    daily = jobs.filtered_revenue_by_date(spark, sf0001, ["loja_fisica"], start, end).collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in store_rows:
        if start <= r["data"] <= end:
            want[r["data"]][0] += r["receita"]
            want[r["data"]][1] += r["total_vendas"]
            want[r["data"]][2] += r["itens_vendidos"]
    assert {r["data"]: [r["receita"], r["total_vendas"], r["itens_vendidos"]] for r in daily} == dict(want)


def test_top_k_parameters(spark, sf0001):
    products = jobs.sales_by_product(spark, sf0001).collect()
    for k in (1, 5, 1000):
        got = {r["id_produto"] for r in jobs.top_products(spark, sf0001, k).collect()}
        assert got == {r["id_produto"] for r in products if r["ranking_receita"] <= k}
        per_cat = jobs.top_products_per_category(spark, sf0001, k).collect()
        counts = Counter(r["categoria"] for r in per_cat)
        sizes = Counter(r["categoria"] for r in products)
        assert counts == {c: min(k, n) for c, n in sizes.items()}
    customers = jobs.customer_segments(spark, sf0001).collect()
    top3 = jobs.top_customers(spark, sf0001, 3).collect()
    assert [r["id_cliente"] for r in sorted(top3, key=lambda r: r["ranking_receita"])] == [
        r["id_cliente"] for r in sorted(customers, key=lambda r: (-r["receita"], r["id_cliente"]))[:3]
    ]
    prices = jobs.price_competitiveness(spark, sf0001).collect()
    over = sorted(
        (r for r in prices if r["diferenca_pct_vs_media"] is not None and r["diferenca_pct_vs_media"] > 0),
        key=lambda r: (-r["diferenca_pct_vs_media"], r["id_produto"]),
    )[:4]
    got = jobs.most_overpriced(spark, sf0001, 4).collect()
    assert [(r["posicao"], r["id_produto"]) for r in got] == [(i + 1, r["id_produto"]) for i, r in enumerate(over)]
