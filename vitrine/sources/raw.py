"""Reading the four raw inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.schemas import RAW_SCHEMAS

RAW_TABLES = ("produtos", "clientes", "vendas", "preco_competidores")


class SchemaMismatch(ValueError):
    """A raw input's columns or types differ from the declared schema."""


def raw_path(source: str, name: str) -> str:
    """Location of raw table ``name`` under ``source`` (a folder or object-store prefix)."""
    return f"{source.rstrip('/')}/{name}.parquet"


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences in column names, order and types (nullability ignored)."""
    problems = []
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    if len(a) != len(d):
        problems.append(f"{len(a)} columns instead of {len(d)}")
    for i, ((an, at), (dn, dt)) in enumerate(zip(a, d)):
        if an != dn or at != dt:
            problems.append(f"column {i}: {an} {at.simpleString()} instead of {dn} {dt.simpleString()}")
    return problems


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`SchemaMismatch` before any work is done."""
    problems = schema_differences(df.schema, RAW_SCHEMAS[name])
    if problems:
        raise SchemaMismatch(f"raw table {name}: " + "; ".join(problems))
    return df


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan raw table ``name`` and verify it against the declared schema.

    Only the Parquet footers are read here; the scan itself stays lazy so
    projections and filters of later steps reach it.
    """
    return check_schema(spark.read.parquet(raw_path(source, name)), name)
