"""Corpus operators against plain Python versions, on small made-up rows."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotline.llm import bpe, exactdup, fuzzyhash, langid, neardup, packing, pii, quality, tokenstore, toxicity
from ballotline.llm.common import read_text, tokenizer_path
from ballotline.session import fresh_dir

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = [
    None, "", " ", "a  b \n c", "don't STOP", "İ é ́ x", "日本語 😀", "<|endoftext|> x", "word " * 3000, "a" * 5000,
    "same text", "same text", "SAME text",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with nulls, blanks, repeats and long runs, and columns with names the operators use."""
    return spark.createDataFrame(
        [(i, text, "x", 1) for i, text in enumerate(ODD)], "doc_id bigint, text string, score string, n int"
    )


def library_ids(name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD]


def test_codec_equals_library(odd):
    rows = bpe.encode_and_decode(odd, read_text(tokenizer_path(BYTES))).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == library_ids(BYTES)
    assert [r["decoded"] for r in rows] == [text or "" for text in ODD]


def test_token_store_round_trip(spark, odd):
    path = fresh_dir(spark, "test-tokens")
    tokenstore.write_tokens(odd, path, read_text(tokenizer_path(BYTES)), 2, block_ids=100)
    rows = tokenstore.read_tokens(spark, path).orderBy("doc_id").collect()
    expected = [[*ids, 2] for ids in library_ids(BYTES)]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == expected
    assert [r["start"] for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_packing_places_every_token_once(odd):
    rows = packing.pack(odd, read_text(tokenizer_path(WORDS)), 2, tiers=(64, 128, 256)).collect()
    tokens = {(r["doc_id"], r["start"] + k) for r in rows for k in range(r["length"])}
    assert tokens == {(i, k) for i, ids in enumerate(library_ids(WORDS)) for k in range(len(ids) + 1)}
    assert len(tokens) == sum(r["length"] for r in rows)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


def test_packing_makes_full_sequences_of_every_tier():
    random = np.random.default_rng(5)
    lengths, times = np.unique(np.minimum(random.lognormal(5, 1.2, 50_000).astype(int) + 1, 4096), return_counts=True)
    counts = dict(zip(lengths.tolist(), times.tolist()))
    plan = packing.plan_windows(counts)
    placed, sizes, long_gap = Counter(), Counter(), 0
    for size, filling, n in plan:
        tokens = sum(length * side_by_side for length, side_by_side in filling)
        assert tokens == size or tokens < size == 4096
        long_gap += (size - tokens) * n
        sizes[size] += n
        for length, side_by_side in filling:
            placed[length] += side_by_side * n
    assert placed == counts
    assert set(sizes) == {512, 1024, 2048, 4096}
    assert long_gap < 0.002 * sum(length * n for length, n in counts.items())
    mixed = [f for size, f, _ in plan if size == 4096 and f[0][0] > 2048 and f[-1][0] <= 512]
    assert mixed  # gaps of long windows are filled from shorter tiers


def test_index_remembers_earlier_batches(spark, odd):
    index = exactdup.DigestIndex(spark, f"seen_{uuid.uuid4().hex[:8]}", fresh_dir(spark, "test-index"), buckets=4)
    first = {r["doc_id"]: r for r in exactdup.deduplicate(odd, index).collect()}
    assert (first[10]["keep_id"], first[10]["group_size"], first[12]["kept"]) == (12, 3, True)
    assert first[0]["keep_id"] == first[1]["keep_id"] == 1
    later = spark.createDataFrame([(100, "Same Text"), (101, "new")], "doc_id bigint, text string")
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exactdup.deduplicate(later, index).collect()}
    assert again == {100: (12, False), 101: (101, True)}
    assert index.read().count() == len({(text or "").lower() for text in ODD}) + 1


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "One", "two words", "two words here"]
    for _ in range(120):  # copies of one text with up to nine changed words
        words = list(base)
        for at in random.integers(0, 40, random.integers(0, 10)):
            words[at] = f"x{random.integers(0, 5)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {*words})
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = neardup.near_duplicates(docs, words=2).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in rows] == list(map(len, sets))
    assert [r["component_id"] for r in rows] == component
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_within_a_template(spark):
    """Made-up texts share a template and are 0.78 alike; each is linked to one other only."""
    template, texts = [f"t{k}" for k in range(876)], []
    for i in range(100):
        pair = [f"p{i % 50}x{k}" for k in range(13)]
        texts.append(" ".join(template + pair + [f"u{i}x{k}" for k in range(111)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = neardup.near_duplicates(docs, words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i % 50 for i in range(100)}


def test_fingerprints():
    random = np.random.default_rng(1)
    words = [f"w{x}" for x in random.integers(0, 10**6, 900)]
    text, other = " ".join(words[:600]), " ".join(words[600:])
    edited = " ".join(words[:300] + words[600:700] + words[300:600])
    marks = [fuzzyhash.fingerprint(x) for x in (text, edited, other, "")]
    near, far, same, empty = fuzzyhash.likeness([marks[0], marks[0], marks[0], marks[3]], [marks[1], marks[2], marks[0], marks[3]])
    assert near > 0.5 > far and same == empty == 1


def test_personal_data_and_redaction(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example, +1 (212) 555-0100; 10.0.0.1 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z")], "doc_id bigint, text string, strict string")
    found = {r["doc_id"]: [text[s["start"] : s["stop"]] for s in r["base"]] for r in pii.find_spans(docs).collect()}
    assert found == {1: ["a.b@c.example", "10.0.0.1", "+1 (212) 555-0100"], 2: [], 3: []}
    clean = pii.redact(docs, pii.learn(pii.candidates(docs)))
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 1").first()["text"].startswith("é <email>, <phone>; <ip> 300.1.1.1")


def test_more_languages_than_bits_in_a_word(spark):
    """Seventy made-up languages, each with words of its own."""
    random = np.random.default_rng(4)
    words = [["".join(random.choice([*"abcdefghijklmnopqrstuvwxyz"], 7)) for _ in range(12)] for _ in range(70)]
    rows = [(i, " ".join(random.permutation(words[i % 70])), f"x{i % 70:02}") for i in range(280)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = langid.identify(docs, *langid.learn(docs)).collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {i: lang for i, _, lang in rows}


def test_models_learn_and_accept_odd_rows(spark, odd):
    random = np.random.default_rng(2)
    pick = lambda words: " ".join(random.choice(words, 60))
    good, other = ["river", "stone", "cloud", "meadow", "walk", "light"], ["fluss", "stein", "wolke", "wiese", "gehen", "licht"]
    rows = []
    for i in range(400):  # an insult made up for the test marks toxic texts, punctuation noise bad ones
        text = pick(other if i % 2 else good)
        toxic, bad = i % 5 == 0, i % 3 == 0
        text = text.replace(" ", " grumblefink ", 9) if toxic else text
        rows.append((i, re.sub(" ", " ## ", text) if bad else text, "de" if i % 2 else "en", int(toxic), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int, quality int")
    languages, table = langid.learn(docs)
    named = langid.identify(docs, languages, table).join(docs.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert named.where("lang != truth").count() == 0
    assert langid.identify(odd, languages, table).where("doc_id < 3 and lang = 'und'").count() == 3
    lexicon = toxicity.learn(docs)
    assert list(lexicon.weights) == [toxicity.fold("grumblefink")]
    disguised = spark.createDataFrame([(1, "a gr0mble GRUMBLEF1NK grumblefink grumblеfink walk")], "doc_id bigint, text string")
    assert toxicity.score(disguised, lexicon).first()["score"] > 0.5
    assert toxicity.score(odd, lexicon).where("score < 0.5").count() == len(ODD)
    model = quality.learn(docs)
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, _, _, q in rows]) > 0.98
    assert quality.score(odd, model).where("score between 0 and 1").count() == len(ODD)
