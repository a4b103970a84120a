"""Decimal helpers equal plain Python Decimal arithmetic rounded half up."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine import functions as fx

CENTS = st.integers(min_value=1, max_value=2_500_000)


def _half_up(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CENTS, CENTS, st.integers(min_value=1, max_value=60)), min_size=1, max_size=60))
def test_decimal_helpers_match_python(spark, rows):
    data = [(Decimal(a) / 100, Decimal(b) / 100, n) for a, b, n in rows]
    df = spark.createDataFrame(data, "ours decimal(10,2), base decimal(10,2), n bigint")
    total = (F.col("ours") + F.col("base")).cast("decimal(20,2)")
    got = df.select(
        fx.pct_difference(F.col("ours"), F.col("base")).alias("pct"),
        fx.ratio(F.col("ours"), F.col("base")).alias("ratio"),
        fx.average_ticket(total, F.col("n")).alias("ticket"),
    ).collect()
    for (ours, base, n), row in zip(data, got):
        assert row["pct"] == _half_up(Decimal(100) * (ours - base) / base, "0.01")
        assert row["ratio"] == _half_up(ours / base, "0.0001")
        assert row["ticket"] == _half_up((ours + base) / n, "0.01")
