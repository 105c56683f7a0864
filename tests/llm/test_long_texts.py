"""Long texts, small sets and unusual letters; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from ballotline.llm import neardup, pii, quality
from ballotline.llm.common import read_text, tokenizer_path
from ballotline.llm.subwords import SubwordEncoder

DOCS = "doc_id bigint, text string, quality int"


def test_many_addresses_in_one_text(spark):
    text = " and ".join(f"a{i}@example.org" for i in range(50_000))
    begun = time.monotonic()
    row = pii.find_spans(spark.createDataFrame([(1, text, 1), (2, "none", 1)], DOCS)).where("doc_id = 1").first()
    expected = [m.span() for m in re.finditer(r"[\w.]+@[\w.]+", text)]
    assert [(s["start"], s["stop"]) for s in row["base"]] == expected
    model = pii.SpanModel({name: (0.8, 0.2) for name in pii.LABELERS}, 0.5, {})
    clean = pii.redact(spark.createDataFrame([(1, text, 1)], DOCS), model).first()["text"]
    assert clean == " and ".join(["<email>"] * 50_000)
    assert time.monotonic() - begun < 120


def test_redaction_of_overlapping_spans(spark):
    texts = ["é +49 10.20.30.40 b 10.0.0.1, x@y.org", "", None, "+1 (202) 555-0100"]
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], DOCS)
    model = pii.SpanModel({name: (0.8, 0.2) for name in pii.LABELERS}, 0.5, {})
    got = [r["text"] for r in pii.redact(table, model).orderBy("doc_id").collect()]
    assert got == ["é <phone> b <ip>, <email>", "", None, "<phone>"]


def test_every_part_of_a_long_run_counts(spark):
    good = [(i, "some plain words in order", 1) for i in range(40)]
    model = quality.learn(spark.createDataFrame(good + [(i, "X9 Y8 " * 5, 0) for i in range(40, 80)], DOCS))
    probabilities = quality.scorer(model)(["語" * 60, "語" * 50 + "9" * 10])
    assert probabilities[0] != probabilities[1]


def test_learning_from_a_text_of_a_million_words(spark):
    rows = [(0, "word other " * 500_000, 1), (1, "9 8 7", 0), (2, "word other", 1)]
    model = quality.learn(spark.createDataFrame(rows, DOCS))
    assert np.isfinite(model.vectors).all()


@pytest.mark.parametrize("union", [5, 10, 25, 250])
def test_no_link_is_lost_at_the_threshold(union):
    rng, likeness = np.random.default_rng(union), neardup.Likeness(80)
    for _ in range(2500):
        whole = np.sort(rng.integers(0, 2**64, union, np.uint64))
        part = np.delete(whole, rng.choice(union, union // 5, replace=False))
        a, b = neardup.sketch(whole), neardup.sketch(part)
        assert likeness.promising(a.tobytes(), b.tobytes(), whole.tobytes())[0]
        assert likeness.linked(whole.tobytes(), part.tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_that_change_in_lower_case(name):
    rng = random.Random(2)
    encoder, library = SubwordEncoder(read_text(tokenizer_path(name))), Tokenizer.from_file(tokenizer_path(name))
    texts = ["KİŞİ.", "İ!", "İİ, ÉÈ?"] + ["".join(rng.choices("aİıßÉé.,!?) 1ǅΣς", k=12)) for _ in range(3000)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_remembered_without_what_surrounds_them(name):
    rng = random.Random(3)
    encoder, library = SubwordEncoder(read_text(tokenizer_path(name))), Tokenizer.from_file(tokenizer_path(name))
    encoder.encode("something different.\nthree elephants***\nsomething")
    assert {*encoder.first, *encoder.rest} == {"something", "different", ".", "\n", "three", "elephants", "***"}
    texts = ["a\n" * 20_000 + "b"] + ["".join(rng.choices("abÉΣ\u0301\n\n\t\r .,'s*%_<|>1²", k=14)) for _ in range(3000)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text
