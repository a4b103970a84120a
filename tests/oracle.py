"""Compare a Spark job's rows with its expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from vitrine.sources.raw import RAW_TABLES

ORDERED = {"customer_detail", "most_overpriced", "product_abc_curve"}


def duckdb_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def compare(name: str, spark_df, sql: str, source: str) -> None:
    """Assert the job's rows equal the SQL's rows (as a multiset, or in order)."""
    cols, expected = duckdb_rows(sql, source)
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: first difference\n spark:  {g}\n duckdb: {w}"
