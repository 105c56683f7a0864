"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotline.session import fresh_dir

BATCH_ROWS = 1000
FILTER_BITS = 1 << 23


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to the shared work folder and read it back.

    Used where several later steps need the same costly rows.  Unlike a cache
    it survives lost executors: the rows lie in shared files.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; null texts become empty."""
    return docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )


def with_group_facts(
    df: DataFrame,
    keys: list[str],
    spread_by: Column,
    facts: dict[str, tuple[Callable, Column]],
    where: str = "true",
    parts: int = 64,
) -> DataFrame:
    """Attach to every row the size ``n`` of its group and aggregates over the group.

    ``facts`` maps a new column to an aggregate that can be applied to its own
    results (min, max, sum) and what it aggregates.  Only groups that satisfy
    ``where`` are kept.  A group may hold any share of the rows: it is counted
    and joined in ``parts`` parts, so no task gets more than one of them.
    """
    rows = df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    partial = rows.groupBy(*keys, "_part").agg(
        F.count("*").alias("_n"), *[f(x).alias(name) for name, (f, x) in facts.items()]
    )
    whole = partial.groupBy(*keys).agg(
        F.sum("_n").alias("n"), *[f(F.col(name)).alias(name) for name, (f, _) in facts.items()]
    )
    by_part = partial.select(*keys, "_part").join(whole.where(where), keys)
    return rows.join(by_part, [*keys, "_part"]).drop("_part")


def with_group_parts(rows: DataFrame, named: DataFrame, keys: list[str], parts: int = 64) -> DataFrame:
    """Left join of rows to one row per key, where a key may hold any share of the rows.

    Each key's rows are joined in up to ``parts`` parts, to as many copies of its row.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    rows = rows.withColumn("_part", part)
    copies = rows.select(*keys, "_part").distinct().join(named, keys)
    return rows.join(copies, [*keys, "_part"], "left").drop("_part")


def flag_possible(df: DataFrame, column: Column, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean that is true for every row whose ``column`` is among ``ids``, and for few others.

    The ids (one column) are hashed into a bitmap of fixed size, so it can be
    broadcast at any scale; the more ids, the more other rows pass as well.
    """
    def place(x: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(x), F.lit(FILTER_BITS))
        return F.floor(slot / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))

    word, bit = place(F.col(ids.columns[0]))
    words = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    word, bit = place(column)
    hit = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return df.join(F.broadcast(words), word == F.col("_word"), "left").withColumn(flag, hit).drop("_word", "_bits")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_docs: int) -> DataFrame:
    """``doc_id``, ``text`` and a label of about ``most_docs`` labelled documents.

    They are chosen by a hash of their id from the labels alone, so that only
    their texts are moved.  Rows without a label are left out.
    """
    labels = labels.select("doc_id", label).dropna()
    share = min(1.0, most_docs / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = flag_possible(docs.select("doc_id", "text"), F.col("doc_id"), chosen.select("doc_id"), "_chosen")
    return stored(texts.where("_chosen").drop("_chosen").join(chosen, "doc_id"), "labelled")


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType,
    batch_rows: int | None = None,
) -> DataFrame:
    """Apply a function to every Arrow batch; ``make`` builds it once per task.

    Batches are kept to BATCH_ROWS rows, since a single text can be long.
    Rows that are themselves large can be handed to ``make``'s function in
    slices of ``batch_rows``.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, batch_rows or BATCH_ROWS):
                yield work(batch.slice(at, batch_rows or BATCH_ROWS))

    return df.mapInArrow(run, schema)


def crc_mod(column: Column, n: int) -> Column:
    """crc32 of a value's text, modulo n: a fixed way to split rows into folds."""
    return F.crc32(column.cast("string").cast("binary")) % n


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    """A small local file read on the driver, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
