"""Cases at the limits of the text operators: short benchmark items, small sites, busy texts, clashing names."""

from __future__ import annotations

import os
import random
import sys

import pytest
from pyspark.sql import functions as F

from vitrine.llm import boilerplate, decontamination, jobs, near_duplicates, packing, secret_scan, url_filter


def test_a_common_word_is_no_contamination(spark):
    # Benchmark answers made up for the test.
    items = spark.createDataFrame([(1, "The"), (2, "Yes"), (3, "a red house by the sea")], "item_id long, text string")
    texts = [(1, "Yes, the dog is here."), (2, "Yes."), (3, "It was a red house by the sea, they said.")]
    found = decontamination.contamination(items)
    rows = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.size(found).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {1: 0, 2: 1, 3: 1}


def test_a_small_site_loses_its_menu(spark):
    docs = spark.createDataFrame([(k, "s", f"menu\npage {k}") for k in range(9)] + [(9, "t", "menu\nalone")], "doc_id long, source string, text string")
    cleaned = {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(docs).collect()}
    assert cleaned == {**{k: f"page {k}" for k in range(9)}, 9: "menu\nalone"}


def test_separators_do_not_hide_a_secret():
    # Random strings made up for the test.
    draw, letters = random.Random(2), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    found = 0
    for _ in range(100):
        key = "".join(draw.choices(letters, k=24))
        text = "\n".join(["-" * 30, "=" * 40] * 50 + [key]).encode()
        found += any(kind == "random" and text[a:b].decode() == key for kind, a, b in secret_scan.find_secrets(text))
    assert found >= 90


@pytest.mark.parametrize("names", [["_row", "_kept"], ["_ROW", "_row_"], ["_boilerplate", "_surplus"]])
def test_no_column_name_clashes(spark, names):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(k, "s", f"menu\n{passage}\nown {k} " + f"x{k} " * 60, "a", "b") for k in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "text", *names])
    for clean in (boilerplate.drop_boilerplate, boilerplate.drop_shared_passages, near_duplicates.keep_one_of_each):
        result = clean(docs)
        assert result.columns == docs.columns
        assert {(r[3], r[4]) for r in result.collect()} == {("a", "b")} and result.count() == 3


def test_the_url_model_beats_the_commonest_verdict(spark, data_dir):
    pages = jobs.read(spark, os.path.join(data_dir, "sf0.1"), "pages")
    urls = url_filter._decided(pages, jobs.URL_RULES).where("decided is not null")
    half = F.xxhash64(F.lit("half"), "url") % 2 == 0
    model = url_filter.UrlModel(url_filter.labelled_urls(urls.where(half), url_filter.FIT_ROWS))
    right, commonest = model.judge(urls.where(~half)).agg(
        F.avg(((F.col("prediction") == 1) == (F.col("decided") == "block")).cast("int")), F.avg((F.col("decided") == "allow").cast("int"))
    ).first()
    assert right > 0.93 and commonest < 0.8


def test_remembered_words_are_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 20_000)
    encoder = packing.WordTokenizer(packing.default_ranks_file())
    for n in range(60):
        text = f"the start {chr(0x4E00 + n) * 1000} and {n} the end"
        assert encoder.encode(text) == encoder._encode(text)
        assert sum(map(sys.getsizeof, encoder._known)) < 30_000
