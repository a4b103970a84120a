"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the body of one query over the raw tables
``produtos``, ``clientes``, ``vendas`` and ``preco_competidores``; it may use the
silver and gold tables defined once in ``_tables.sql``. Tests compare each
Spark job with its SQL on small inputs.
"""

from __future__ import annotations

from importlib import resources

_TABLES = "_tables.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def with_tables(body: str) -> str:
    """A complete statement: the shared silver and gold definitions, then ``body``."""
    tables = _read(_TABLES).strip().rstrip(",")
    return f"WITH {tables}\n{body.strip()}"


def query_body(name: str) -> str:
    """The SQL of one query, without the shared definitions."""
    return _read(f"{name}.sql")


def oracle_queries() -> dict[str, str]:
    """Complete SQL per query name: the shared table definitions, then the query."""
    out = {}
    for item in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = item.name
        if not name.endswith(".sql") or name == _TABLES:
            continue
        out[name[: -len(".sql")]] = with_tables(_read(name))
    return out
