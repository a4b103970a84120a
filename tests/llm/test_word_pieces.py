"""The word-piece encoder against the tokenizer of the same vocabulary file."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import word_pieces

FILE = word_pieces.default_vocabulary_file()


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return word_pieces.WordPieces(file.read())


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(FILE)


def _same(own, plain, text):
    ids = plain.encode(text, add_special_tokens=False).ids
    found = own.encode(text)
    assert np.frombuffer(found, "<u4").tolist() == ids, text
    assert own.decode(found) == plain.decode(ids, skip_special_tokens=False), text


def test_sample_texts(spark, sf0001, own, plain):
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect():
        _same(own, plain, row["text"] or "")


def test_random_characters(own, plain):
    draw = random.Random(4)
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    pools = [every, every[:0x600], " '\x1c\x85tsTSeE\N{GREEK CAPITAL LETTER SIGMA}\N{COMBINING ACUTE ACCENT}", "<|endoftext|> start.'ll"]
    for _ in range(2000):
        _same(own, plain, "".join(draw.choices(draw.choice(pools), k=30)))
    _same(own, plain, "one<|endoftext|>Two <|startoftext|><|endoftext|>")


@pytest.mark.parametrize("letters", [1, 2, word_pieces.SCANNED - 1, word_pieces.SCANNED, word_pieces.SCANNED + 1, 3000])
def test_long_words(own, plain, letters):
    draw = random.Random(letters)
    _same(own, plain, "".join(draw.choices("etaoinshr", k=letters)))
    _same(own, plain, "ab" * letters)


def test_workers_forget_words(own, plain, monkeypatch):
    monkeypatch.setattr(word_pieces, "REMEMBERED", 5)
    for text in ("several words in here", "several other words", "words"):
        _same(own, plain, text)
