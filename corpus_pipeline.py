"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns them
with the columns of the ``documents`` table; only the last returns the layout
of training sequences instead.  Every stage's result is stored before the next
begins, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm import exactdup, neardup, packing, pii, quality
from ballotline.llm.common import flag_possible, labelled_texts, read_documents, read_text, stored, tokenizer_path
from ballotline.session import fresh_dir

LEAST_QUALITY = 0.5
LABELLED_DOCS = 12_000
END_ID = 2


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected; rows without an id stay.

    Only the few texts that may be rejected are moved to find out.
    """
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")), "rejected")
    flagged = flag_possible(docs, docs["doc_id"], ids, "_doubtful")
    checked = flagged.where("_doubtful").join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")
    return flagged.where("not _doubtful").unionByName(checked).drop("_doubtful")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad text than good, by a model of the folder's labels."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.learn(labelled_texts(docs, labels, "quality", LABELLED_DOCS))
    return quality.keep(docs, model, LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    index = exactdup.DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", fresh_dir(spark, "digest-index"))
    return without(docs, exactdup.deduplicate(docs, index).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return without(docs, neardup.near_duplicates(docs).where("not kept"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew."""
    model = pii.learn(stored(pii.candidates(docs.select("text")).select("strict", "proposed"), "spans"))
    return pii.redact(docs, model).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences."""
    return packing.pack(docs, read_text(tokenizer_path("word_bpe_49k.json")), END_ID)


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
