"""Every text operator on odd rows: nulls, empty and very long texts, ties, repeats, clashing names, no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.llm import (
    boilerplate, conversations, decontamination, near_duplicates, packing, quality, search, secret_scan, sharding, spelling,
    toxicity, url_filter, word_pieces,
)

SCHEMA = "doc_id long, text string, source string, n_chars long, score double, shard int, component_id long, label int"
LONG = "word" + " and more" * 60_000
ROWS = [
    (1, "a plain text of a few words that repeats", "s", 1, 0.5, 1, 1, 1),
    (1, "a plain text of a few words that repeats", "s", 1, 0.5, 1, 1, 1),
    (2, "a plain text of a few words that repeats", None, None, None, None, None, None),
    (2, "another text under the same number", "s", 1, 0.5, 1, 1, 1),
    (None, "a text without a number", "s", 1, 0.5, 1, 1, 1),
    (3, None, "s", None, None, None, None, None),
    (4, "", "s", 0, 0.0, 0, 0, 0),
    (5, " \n\t ", "s", 4, 0.0, 0, 0, 0),
    (6, LONG, "s", len(LONG), 0.0, 0, 0, 0),
    (None, None, None, None, None, None, None, None),
]
LABELS = [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (4, 1), (5, 0), (6, 1), (99, 1)]


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, label int")


def test_quality(docs, labels):
    scores = [r[0] for r in docs.select(quality.quality(quality.train(docs, labels, "label"))).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_toxicity(docs, labels):
    scores = [r[0] for r in docs.select(toxicity.train(docs, labels, "label").toxicity()).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_packing(docs):
    rows = packing.pack(docs, packing.default_ranks_file(), longest=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert sum(r["start"] == 0 for r in rows) == docs.count()
    assert all(len(r["ids"]) == 4 * r["length"] <= 256 for r in rows)


def test_decontamination(spark, docs):
    items = [(1, "a plain text of a few words that repeats"), (2, None), (3, ""), (None, "x"), (4, "too short")]
    found = decontamination.contamination(spark.createDataFrame(items, "item_id long, text string"))
    hits = [r for r in docs.select("doc_id", found.alias("items")).collect() if r["items"]]
    assert sorted(r["doc_id"] for r in hits) == ([1, 1, 2] if docs.count() else [])


def test_boilerplate(docs):
    cleaned = boilerplate.drop_boilerplate(docs, ratio=0.2, min_pages=2)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = [r["text"] for r in cleaned.where("doc_id = 1").collect()]
    assert texts == ["", ""] * bool(docs.count())
    assert all(r["text"] == ROWS[2][1] for r in cleaned.where("doc_id = 2 and source is null").collect())


def test_secrets(docs):
    assert all(r[0] == [] for r in docs.select(secret_scan.secret_spans()).collect())


def test_sharding(docs):
    rows = sharding.shard_records(docs, [1.0, 2.0]).collect()
    assert len(rows) == docs.count()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_search(docs):
    queries = docs.select(F.col("doc_id").alias("query_id"), "text").distinct()
    rows = search.search(docs, queries, k=2).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == 1] == [1, 1] * bool(docs.count())


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["component_id"] == (1 if r["n_shingles"] == 5 and r["doc_id"] == 2 else r["doc_id"]) for r in rows)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # Of the three copies one stays; the texts without words are no copies of each other.
    assert kept.count() == (8 if docs.count() else 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "no scheme"), (2, "http://"), (2, "HTTP://A.ORG"), (3, "x://a.com/de/")]])
def test_url_filter(spark, rows):
    rules = [url_filter.Rule("block", "com", "/de/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({"verdict": F.lit(1), "rule": F.lit("x")})
    judged = {(r["page_id"], r["host"], r["rule"]): r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(judged) == len(rows)
    assert set(judged.values()) <= {"block", "allow"}
    assert not rows or judged[3, "a.com", "com/de/"] == "block" and (2, "a.org", None) in judged


def test_word_pieces(spark, docs):
    codec = word_pieces.Codec(spark, word_pieces.default_vocabulary_file())
    rows = docs.select("doc_id", "text", codec.encode("text").alias("ids")).withColumn("back", codec.decode("ids")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["back"].replace("</w>", "").split() == (r["text"] or "").split()


def test_spelling_variants(docs):
    words = {r["word"]: r for r in spelling.spelling_variants(docs, least_letters=4, least_count=2).collect()}
    if not docs.count():
        assert words == {}
        return
    # "word" occurs once in the long text; "words" in each of the three copies.
    assert set(words) == {"plain", "text", "words", "that", "repeats", "more", "number"}
    assert words["more"]["n"] == 60_000
    assert all(r["root"] == r["word"] and r["form"] is None and r["n_near"] == 0 for r in words.values())


@pytest.mark.parametrize("rows", [[], [
    (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, None, None, None), (1, 5, "assistant", "x" * 100_000), (None, None, "tool", "."), (2, 1, "", "")
]])
def test_conversations(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"at": F.lit(1), "fault": F.lit("x")})
    found = {r["conv_id"]: r for r in conversations.report_repairs(turns).collect()}
    if rows:
        # Without number and text, sound, repeated, cut off: the last may stay for 5 or leave a gap that costs as much.
        assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["truncated"]) == (4, 1, 1, 1)
        assert (found[1]["audit"], found[1]["cost"]) == ("DDDD", 8)
        assert (found[None]["audit"], found[None]["cost"]) == ("D", 2)
        assert (found[2]["audit"], found[2]["blank"], found[2]["gaps"]) == ("D", 1, 0)
    else:
        assert found == {}
