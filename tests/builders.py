"""Small raw tables built by the tests, with the declared raw schemas.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import RAW_SCHEMAS

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def products(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, name, category, brand, price, created)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["produtos"])


def customers(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, name, state, country, signed_up)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["clientes"])


def sales(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, sold_at, customer, product, channel, quantity, unit_price)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["vendas"])


def quotes(spark: SparkSession, rows) -> DataFrame:
    """rows: (product, competitor, price, collected_text)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["preco_competidores"])


def product(pid: str, price: float = 100.0, created: dt.datetime | None = T0, category="Livros"):
    return (pid, f"Produto {pid}", category, "Marca", price, created)


def sale(sid: str, product_id: str = "P1", customer_id: str = "C1", price: float = 10.0,
         quantity: int = 1, sold_at: dt.datetime = T0, channel: str = "ecommerce"):
    return (sid, sold_at, customer_id, product_id, channel, quantity, price)


def customer(cid: str, name: str = "ANA SILVA", state: str = "SP"):
    return (cid, name, state, "Brasil", T0)
