"""Revenue per hour for a live screen: published once when the hour closes, later lines kept apart.

An hour closes when a sale has been read that is at least a tolerance later than
its end. Each batch of arriving lines adds to three stored tables together:

* ``LINES``: the lines seen so far, to recognise those delivered again;
* ``HOURS``: what each batch brought for each hour, on time or late;
* ``CLOSED``: each closed hour's figures, written once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money_total
from vitrine.operators.joins import drop_matching
from vitrine.plans.refresh import layout_by_day
from vitrine.schemas import MONEY_TOTAL
from vitrine.sources.store import Staged, TableStore

LINES = "live.vendas"
HOURS = "live.horas"
CLOSED = "live.horas_fechadas"
HOUR = ["data", "hora"]


def _over(newest: Column, tolerance: dt.timedelta) -> Column:
    """Whether a row's hour ended at least ``tolerance`` before ``newest``; false while nothing was read."""
    end = F.col("data").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hora") + 1)
    return F.coalesce(end + F.lit(tolerance) <= newest, F.lit(False))


def _close(store: TableStore, staged: Staged, closes: Column | None, batch: str | None) -> None:
    """Write the figures of the hours that close now; all open ones without ``closes``."""
    hours = store.read(HOURS, staged).where("not atrasada")
    if store.has(CLOSED, staged):
        hours = drop_matching(hours, store.read(CLOSED, staged), HOUR)
    if closes is not None:
        hours = hours.where(closes)
    figures = hours.groupBy(*HOUR).agg(F.sum("total_vendas").alias("total_vendas"), money_total(F.col("receita")).alias("receita"))
    store.write(staged, CLOSED, figures, append=True, batch=batch)


def add_lines(store: TableStore, sales: DataFrame, batch: str, tolerance: dt.timedelta) -> None:
    """Count a batch of cleaned sale lines and publish the hours that it closes.

    Lines without a time and lines delivered before are left out. A batch that
    has been published already changes nothing, so a restart may repeat it.
    """
    if store.has_batch(HOURS, batch):
        return
    staged = Staged()
    lines = sales.where("data_venda is not null").select(
        F.coalesce("id_venda", F.lit("")).alias("id_venda"), "data_venda", *HOUR, F.coalesce("receita", F.lit(0)).alias("receita")
    )
    late = F.lit(False)
    if store.has(HOURS, staged):
        seen = store.read(LINES, staged)
        lines = drop_matching(lines, seen, ["data", "id_venda"])
        closed = store.read(CLOSED, staged).select(*HOUR, F.lit(True).alias("_fechada"))
        lines = lines.join(closed, on=HOUR, how="left")
        late = F.col("_fechada").isNotNull() | _over(store.read(HOURS, staged).agg(F.max("ultima")).scalar(), tolerance)
    lines = lines.select("id_venda", "data_venda", *HOUR, "receita", late.alias("atrasada"))
    stored = store.write(staged, LINES, layout_by_day(lines), partition_by=("data",), append=True, batch=batch)
    added = store.read_stored(replace(stored, batches=stored.batches[-1:]))
    figures = added.groupBy(*HOUR, "atrasada").agg(
        F.count(F.lit(1)).alias("total_vendas"), money_total(F.col("receita")).alias("receita"), F.max("data_venda").alias("ultima")
    )
    store.write(staged, HOURS, figures, append=True, batch=batch)
    newest = store.read(HOURS, staged).agg(F.max("ultima")).scalar()
    _close(store, staged, _over(newest, tolerance), batch)
    store.publish(staged)


def close_open_hours(store: TableStore) -> None:
    """Publish the hours that are still open, once no more lines are expected."""
    staged = Staged()
    if store.has(HOURS, staged):
        _close(store, staged, None, None)
        store.publish(staged)


def hourly_revenue(store: TableStore) -> DataFrame:
    """Every closed hour with all of its sales, and the part that came after it had closed."""
    late = store.read(HOURS).where("atrasada")
    none = F.lit(0).cast("bigint")
    on_time = store.read(CLOSED).select(*HOUR, "total_vendas", "receita", none.alias("n"), none.cast(MONEY_TOTAL).alias("valor"))
    after = late.select(*HOUR, "total_vendas", "receita", F.col("total_vendas").alias("n"), F.col("receita").alias("valor"))
    return on_time.unionByName(after).groupBy(*HOUR).agg(
        F.sum("total_vendas").alias("total_vendas"), money_total(F.col("receita")).alias("receita"),
        F.sum("n").alias("vendas_atrasadas"), money_total(F.col("valor")).alias("receita_atrasada"),
    )
