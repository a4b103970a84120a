"""Published tables survive replays, second streams, failing inputs and late starts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests import builders as b
from vitrine.plans import reports, silver
from vitrine.streaming import streams


def _folder(purpose: str) -> str:
    return tempfile.mkdtemp(prefix=f"{purpose}-")


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _forget_last_commit(progress: str) -> None:
    """As if the stream had stopped after publishing and before recording its progress."""
    commits = os.path.join(progress, "commits")
    os.rename(commits, f"{progress}-finished")
    os.mkdir(commits)


@pytest.fixture()
def products(spark):
    return silver.clean_products(b.products(spark, [b.product("P1")]))


def test_repeat_purchases_worked_by_hand(spark, products):
    day = dt.timedelta(days=1)
    times = {
        "C1": [b.T0, b.T0 + dt.timedelta(hours=1)],  # again on the first day
        "C2": [b.T0, b.T0, b.T0 + 31 * day],  # two sales at the first moment are one purchase time
        "C3": [b.T0 + 40 * day],  # 60 days have not passed by the last sale
        "C4": [b.T0 - 40 * day, b.T0 + 75 * day],
    }
    rows = [b.sale(f"{c}-{k}", customer_id=c, sold_at=t) for c, own in times.items() for k, t in enumerate(own)]
    sales = silver.clean_sales(b.sales(spark, rows), products)
    found = {str(r[0]): tuple(r)[1:] for r in reports.repeat_purchase_rate(sales).collect()}
    half, one, none = Decimal("0.5000"), Decimal("1.0000"), Decimal("0.0000")
    assert found == {"2025-06-01": (2, half, one, None), "2025-07-01": (1, none, None, None), "2025-04-01": (1, none, none, none)}


def test_coverage_lists_pairs_without_quotes(spark):
    products = silver.clean_products(b.products(spark, [b.product("P1"), b.product("P2", category="Jogos")]))
    quotes = silver.clean_competitor_prices(
        b.quotes(spark, [("P1", "A", 9.0, "2025-06-01 10:00:00"), ("P2", "B", 9.0, "2025-06-01 10:00:00")]), products
    )
    found = {(r["categoria"], r["nome_concorrente"]): r["produtos_cotados"] for r in reports.competitor_coverage(products, quotes).collect()}
    assert found == {("Livros", "A"): 1, ("Livros", "B"): 0, ("Jogos", "A"): 0, ("Jogos", "B"): 1}
