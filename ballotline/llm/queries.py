"""Corpus jobs over a folder of tables, one function per report.

Each takes the session and the folder, applies one operator to the whole
``documents`` table, and returns one row per document (or piece of one).
"""

from __future__ import annotations

import uuid
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm import (
    bpe, exactdup, fuzzyhash, langid, mixing, neardup, packing, pii, quality, tokenstore, toxicity,
)
from ballotline.llm.common import crc_mod, labelled_texts, read_documents, read_text, tokenizer_path
from ballotline.llm.successors import map_with_next
from ballotline.session import fresh_dir

END_ID = 2


def sha256_text(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    vocabulary = read_text(tokenizer_path("byte_bpe_50k.json"))
    coded = bpe.encode_and_decode(read_documents(spark, folder), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_text(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        sha256_text(F.col("decoded")).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, against a new index."""
    name = f"digests_{uuid.uuid4().hex[:12]}"
    index = exactdup.DigestIndex(spark, name, fresh_dir(spark, "digest-index"))
    found = exactdup.deduplicate(read_documents(spark, folder), index)
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    vocabulary = read_text(tokenizer_path("word_bpe_49k.json"))
    return packing.pack(read_documents(spark, folder), vocabulary, END_ID)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a token store and check what it gives back."""
    vocabulary = read_text(tokenizer_path("byte_bpe_50k.json"))
    path = fresh_dir(spark, "tokens")
    tokenstore.write_tokens(read_documents(spark, folder), path, vocabulary, END_ID)
    return tokenstore.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / tokenstore.ID_BYTES).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from learning."""
    docs = read_documents(spark, folder)
    held_out = crc_mod(F.col("doc_id"), 3) == 1
    languages, table = langid.learn(docs.where(~held_out))
    return langid.identify(docs, languages, table).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


LABELLED_DOCS = 12_000


def labelled_documents(spark: SparkSession, folder: str, label: str, usable: Column) -> DataFrame:
    """A bounded sample of documents that have the given label, for learning."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(usable)
    return labelled_texts(read_documents(spark, folder), labels, label, LABELLED_DOCS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of them are held out from learning."""
    held_out = crc_mod(F.col("doc_id"), 5) == 0
    lexicon = toxicity.learn(labelled_documents(spark, folder, "toxic", ~held_out))
    return toxicity.score(read_documents(spark, folder), lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text; a quarter of them are held out from learning."""
    held_out = crc_mod(F.col("doc_id"), 4) == 2
    model = quality.learn(labelled_documents(spark, folder, "quality", ~held_out))
    return quality.score(read_documents(spark, folder), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive losing half the text.

    The edited text keeps the first half of a document and goes on with the
    beginning of the next one.
    """

    def compare(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, following)]
        own, changed = [list(map(fuzzyhash.fingerprint, x)) for x in (texts, edited)]
        # Mostly the next text is the next row's own, whose fingerprint is there already.
        after = [
            mark if text is own_text else fuzzyhash.fingerprint(text)
            for text, own_text, mark in zip(following, [*texts[1:], None], [*own[1:], ""])
        ]
        return pa.RecordBatch.from_pydict({
            "doc_id": ids,
            "n_chars": list(map(len, texts)),
            "edited_sha256": [sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": own,
            "edited_fingerprint": changed,
            "near_edited": fuzzyhash.likeness(own, changed),
            "near_next": fuzzyhash.likeness(own, after),
        })

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_with_next(read_documents(spark, folder), compare, schema, ranges)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the positions of all spans."""
    found = pii.find_spans(read_documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), sha256_text(listed("base")).alias("base_sha256"), listed("spans").alias("spans")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles."""
    return neardup.near_duplicates(read_documents(spark, folder), words=2, percent=80)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture half as large again as the corpus; sources weigh 3, 1 and 2 in turn and are taken twice at most."""
    return mixing.mix(read_documents(spark, folder), weights=(3, 1, 2), share=1.5, passes=2).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
