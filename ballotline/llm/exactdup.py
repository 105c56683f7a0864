"""Exact duplicates against a persistent index of text digests.

The index is a table with one row per distinct text: its digest and the id of
the document that stands for it.  It is bucketed and sorted by digest, so a
new batch, reduced to one row per digest, meets it in a sort-merge anti-join
without moving the index, and what is new is appended.  Texts themselves are
never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, stored, with_group_facts, with_group_parts


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A to Z only."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class DigestIndex:
    """The digests of all texts kept so far, as a bucketed table at ``path``."""

    def __init__(self, spark: SparkSession, table: str, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add digests that the index doesn't hold yet."""
        (
            rows.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.path).saveAsTable(self.table)
        )


def deduplicate(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Match a batch with the index, append its new texts, and label every row.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  A text that the index holds keeps the document named there; of a
    new text's rows the largest id stays.  Columns: ``doc_id``, ``keep_id``,
    ``group_size`` (rows of the batch with this text), ``kept`` and ``digest``.
    One row per input row; repeated rows with one id are all kept or all not.
    A null id stays only if no row with this text has an id.
    """
    rows = id_and_text(docs, id_col, text_col)
    digests = stored(rows.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    known = index.read()
    new = batch.join(known, "digest", "left_anti")
    seen = stored(known.join(batch.select("digest"), "digest", "left_semi"), "known-digests")
    index.append(new)
    held = index.read().join(batch.select("digest"), "digest", "left_semi")
    old = seen.select("digest", F.lit(True).alias("old"))
    sized = with_group_facts(digests, ["digest"], F.col("doc_id"), {})
    named = with_group_parts(sized, held.join(old, "digest", "left"), ["digest"])
    return named.select(
        "doc_id",
        "keep_id",
        F.col("n").alias("group_size"),
        (F.col("old").isNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "digest",
    )
