"""Drop lines that a site repeats on many of its pages, and long passages that documents share.

For every host the pages containing a line are counted and divided by the host's
pages. Lines above a ratio (menus, notices, licence lines) are boilerplate of
that host and go from all its pages; the same line stays elsewhere.

A long line is a passage that nobody writes twice. Whatever the hosts, it stays in
one document only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage, row_key, unused_name

#: Line keys (8 bytes each) up to which lines to drop are sent to every task.
BROADCAST_KEYS = 1_000_000
#: A line of more words is a passage.
PASSAGE_WORDS = 50

# Without spaces between words, a Chinese or Japanese character counts as one, and so do five of Thai and its neighbours.
_SINGLE, _FIVE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_SINGLE}]|[{_FIVE}]{{1,5}}|[^\s{_SINGLE}{_FIVE}]+"


def _line_keys(text: str) -> Column:
    """A 64-bit key of each line without outer spaces; 0 for a blank line."""
    return F.transform(
        F.split(F.col(text), "\n"),
        lambda line: F.when(F.trim(line) == "", F.lit(0).cast("long")).otherwise(F.xxhash64(F.trim(line))),
    )


def _is_passage(line: Column) -> Column:
    return F.regexp_count(line, F.lit(_WORD)) > PASSAGE_WORDS


def _without(text: str, keys: Column, stays: Callable[[Column], Column] = lambda line: F.trim(line) == "") -> Column:
    """The text without the lines that have one of the keys, unless a line ``stays``; as it is if ``keys`` is null."""
    kept = F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains(keys, F.xxhash64(F.trim(line))) | stays(line))
    return F.when(keys.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))


def boilerplate_lines(
    docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """The boilerplate of each host: ``host``, ``keys`` (line keys).

    A line is boilerplate if more than ``ratio`` of the host's pages and at least
    ``min_pages`` (a line on one page is not repeated) contain it. A host has at most 1 / ``ratio`` times as many such
    lines as an average page of it has lines, so ``keys`` stays short.
    """
    pages = docs.select(F.col(host).alias("host"), F.array_distinct(_line_keys(text)).alias("keys"))
    totals = pages.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("total"))
    return (
        pages.select("host", F.explode("keys").alias("key"))
        .where("key != 0")
        .groupBy("host", "key")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min_pages)
        .join(totals, F.col("host").eqNullSafe(F.col("_host")))
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("keys"))
    )


def drop_boilerplate(
    docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text``; all other columns and rows stay.

    Lines are compared without outer spaces, and the lines that stay keep their
    order and spelling. Blank lines stay. A page made only of boilerplate ends up
    with an empty text. Null texts stay null; rows without a host are one host of
    their own. Repeated rows count as pages of their own.
    """
    found = unused_name(docs, "_boilerplate")
    frequent = cut_lineage(boilerplate_lines(docs, host, text, ratio, min_pages).select(F.struct("host", "keys").alias(found)))
    # Sent to the texts where it is small; beyond that both sides shuffle by host.
    if (frequent.agg(F.sum(F.size(f"{found}.keys"))).first()[0] or 0) <= BROADCAST_KEYS:
        frequent = F.broadcast(frequent)
    cleaned = _without(text, F.col(f"{found}.keys"))
    joined = docs.join(frequent, F.col(host).eqNullSafe(F.col(f"{found}.host")), "left")
    return joined.select(*[(cleaned if c == text else F.col(f"`{c}`")).alias(c) for c in docs.columns])


def drop_shared_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep each line of over :data:`PASSAGE_WORDS` words in one document only; all columns and rows stay.

    It stays in the document with the lowest ``doc_id`` (null IDs last), and there as
    often as it was. Lines are compared without outer spaces. Rows equal in ID
    and text are one document. ``docs`` is read three times.
    """
    # So many words take more bytes than this. Words are only counted in the few lines that would go.
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: F.octet_length(line) > 2 * PASSAGE_WORDS)
    keys = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(F.trim(line))))
    # The outer form spares a filter that would work the keys out twice.
    held = docs.select("doc_id", row_key("doc_id", text).alias("row"), F.explode_outer(keys).alias("key")).where("key is not null")
    document = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    # Stored, so that both sides of the join below shuffle and Spark can split a very common passage.
    shared = cut_lineage(
        held.groupBy(F.col("key").alias("_key"))
        .agg(F.min(document).alias("first"), F.max(document).alias("other"))
        .where("first != other")
        .select("_key", F.col("first.row").alias("_first"))
    )
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    row, gone = unused_name(docs, "_row"), unused_name(docs, "_surplus")
    surplus = cut_lineage(
        held.join(shared, F.col("key") == F.col("_key"))
        .where("row != _first")
        .groupBy(F.col("row").alias(row))
        .agg(F.collect_set("key").alias(gone))
    )
    if (surplus.agg(F.sum(F.size(gone))).first()[0] or 0) <= BROADCAST_KEYS:
        surplus = F.broadcast(surplus)
    cleaned = _without(text, F.col(gone), lambda line: ~_is_passage(line))
    joined = docs.join(surplus, row_key("doc_id", text) == F.col(row), "left")
    return joined.select(*[(cleaned if c == text else F.col(f"`{c}`")).alias(c) for c in docs.columns])
