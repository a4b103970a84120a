"""Price changes, segment moves, baskets, forecasts and stored checks over rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests import builders as b
from vitrine import jobs
from vitrine.plans import quality, refresh, silver


def _sales(spark, lines):
    return silver.clean_sales(b.sales(spark, lines), silver.clean_products(b.products(spark, [b.product("P1")])))


def test_headline_figures_are_compared_to_the_cent(spark):
    figures = spark.sql("SELECT CAST(10.01 AS DECIMAL(20, 2)) AS a, 3L AS b, CAST(NULL AS BIGINT) AS c, 'x' AS name")
    found = quality.check_headline_numbers(figures, {"a": 10.01, "b": 4, "c": 0}).collect()
    assert {r["teste"]: r["status"] for r in found} == {"a": "PASS", "b": "FAIL", "c": "FAIL"}
    with pytest.raises(ValueError, match="name"):
        quality.check_headline_numbers(figures, {"name": 1})


def test_the_dictionary_names_columns_without_a_description(spark, sf0001):
    target = tempfile.mkdtemp(prefix="dictionary-")
    rows = jobs.gold_data_dictionary(spark, sf0001, target).collect()
    assert len({r["tabela"] for r in rows}) == 5 and not any(r["sem_descricao"] for r in rows)
    table = spark.sql("SELECT 1 AS a, CAST(NULL AS STRING) AS b")
    found = quality.gold_data_dictionary({"t": table}, {"t": table.schema}).orderBy("posicao").collect()
    assert [tuple(r) for r in found] == [("t", 1, "a", "int", None, True, 1, 0), ("t", 2, "b", "string", None, True, 1, 1)]
