"""Distinct buyers for any dates and channels, from small stored summaries.

Distinct counts do not add up over days. A sketch of each day's and channel's buyers
does: sketches unite into that of all their buyers together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import functions as fx
from vitrine.plans.reports import SKETCH_LG_K
from vitrine.sources.store import Staged, TableStore

#: The stored summaries, beside the time mart.
SUMMARIES = "gold.compradores_por_dia"
ALL_CHANNELS = "todos"
CHANNELS = ("ecommerce", "loja_fisica", ALL_CHANNELS)


def buyer_summaries(sales: DataFrame) -> DataFrame:
    """Per day and channel: sales, revenue and a sketch of the distinct buyers (at most 64 KiB)."""
    return sales.where("data is not null").groupBy("data", "canal_venda").agg(
        F.count(F.lit(1)).alias("total_vendas"),
        fx.money_total(F.col("receita")).alias("receita"),
        F.hll_sketch_agg("id_cliente", SKETCH_LG_K).alias("compradores"),
    )


def store_summaries(store: TableStore, sales: DataFrame) -> None:
    """Write and publish the summaries of all ``sales``."""
    staged = Staged()
    store.write(staged, SUMMARIES, buyer_summaries(sales))
    store.publish(staged)


def unique_customers_for_filter(
    summaries: DataFrame, filters: Iterable[tuple[dt.date, dt.date, str]] | None = None
) -> DataFrame:
    """Sales, revenue and estimated distinct buyers for each filter (first day, last day, channel).

    Both days count, and the channel ``todos`` takes in all, also sales without one.
    Without ``filters``, every period from the start of a month with sales to the
    last day is answered for each channel. Reads nothing but the summaries.
    """
    if filters is None:
        last = summaries.agg(F.max("data")).scalar()
        months = summaries.select(F.trunc("data", "month").alias("inicio")).distinct()
        asked = months.select("inicio", last.alias("fim"), F.explode(F.array(*map(F.lit, CHANNELS))).alias("canal_venda"))
    else:
        asked = summaries.sparkSession.createDataFrame([*filters], "inicio date, fim date, canal_venda string").distinct()
    keys = ["inicio", "fim", "canal_venda"]
    days = asked.where("inicio <= fim").select(*keys, F.explode(F.sequence("inicio", "fim")).alias("_day"))
    own = summaries.withColumnRenamed("canal_venda", "_channel")
    fits = (F.col("canal_venda") == ALL_CHANNELS) | (F.col("canal_venda") == F.col("_channel"))
    found = days.join(own, (F.col("_day") == F.col("data")) & fits).groupBy(*keys).agg(
        F.sum("total_vendas").alias("total_vendas"),
        fx.money_total(F.col("receita")).alias("receita"),
        F.hll_sketch_estimate(F.hll_union_agg("compradores")).cast("double").alias("clientes_unicos_aprox"),
    )
    return asked.join(found, on=keys, how="left").select(
        *keys,
        F.coalesce("total_vendas", F.lit(0)).cast("bigint").alias("total_vendas"),
        F.coalesce("receita", F.lit(0)).cast("decimal(20,2)").alias("receita"),
        F.coalesce("clientes_unicos_aprox", F.lit(0.0)).alias("clientes_unicos_aprox"),
    )
