"""A compact store of token ids: byte planes of fixed-size blocks.

Documents are encoded in ascending id order and their ids, each followed by an
end id, run on through blocks of a fixed number of ids.  In a block the first
bytes of all ids are stored together, then the second bytes, and so on; each
such plane is compressed by itself with zstandard.  High bytes are nearly all
alike, so they cost almost nothing.

A store is a folder with two Parquet tables.  ``blocks`` has the planes and
the documents that begin in each block; ``index`` has every block's position
in the whole sequence of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.llm.common import BATCH_ROWS, id_and_text
from ballotline.llm.subwords import subword_encoder

BLOCK_IDS = 1 << 16
ID_BYTES = 4
BATCH_BLOCKS = 16


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """Little-endian 32-bit ids as one compressed plane for each of their bytes."""
    table = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    pack = zstandard.ZstdCompressor(level=level)
    return [pack.compress(np.ascontiguousarray(table[:, k]).tobytes()) for k in range(ID_BYTES)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every whole text and write a token store to a new folder.

    A null or empty text is its end id alone.  Repeated rows are documents of
    their own; null ids come first.  An empty table gives an empty store.
    """
    rows = id_and_text(docs, id_col, text_col)
    spark = rows.sparkSession
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        "shard int, block int, n_ids bigint, planes array<binary>, "
        f"docs array<struct<doc_id: {kind}, begin: bigint, n_tokens: bigint>>"
    )
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer_json)
        shard, block, size = TaskContext.get().partitionId(), 0, block_ids * ID_BYTES
        waiting, begun = bytearray(), []
        arrow_schema = None

        def record(ids: bytes, docs_here: list[dict]) -> pa.RecordBatch:
            row = {"shard": shard, "block": block, "n_ids": len(ids) // ID_BYTES, "planes": to_planes(ids), "docs": docs_here}
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            arrow_schema = arrow_schema or pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
                ("docs", pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("begin", pa.int64()), ("n_tokens", pa.int64())]))),
            ])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                begun.append({"doc_id": doc_id, "begin": len(waiting) // ID_BYTES, "n_tokens": len(ids) // ID_BYTES})
                waiting += ids
                while len(waiting) >= size:
                    yield record(bytes(waiting[:size]), begun)
                    del waiting[:size]
                    block, begun = block + 1, []
        if waiting:
            yield record(bytes(waiting), begun)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")

    blocks = spark.read.schema(schema).parquet(f"{path}/blocks").select("shard", "block", "n_ids")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    # One row per written file, so the running sum over all of them is small.
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    (
        blocks.withColumn("inside", inside)
        .join(shards.select("shard", before.alias("before")), "shard")
        .select("shard", "block", "n_ids", (F.col("before") + F.col("inside")).alias("start"))
        .write.parquet(f"{path}/index")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store back, one row per document.

    Columns: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (binary, little-endian 32-bit, the end id included).  A shard's
    blocks are read in order as a stream, so a task holds one block and the
    document that runs into it.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").select("shard", "block", "start")
    kind = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_doc, parts, missing = None, [], 0
        for batch in batches:
            doc_type = batch.schema.field("docs").type.value_type.field("doc_id").type
            for k in range(batch.num_rows):
                row, out = batch.slice(k, 1).to_pylist()[0], []
                ids = from_planes(row["planes"])
                if missing:
                    parts.append(ids[: missing * ID_BYTES])
                    missing -= len(parts[-1]) // ID_BYTES
                    if not missing:
                        out.append((*open_doc, b"".join(parts)))
                for doc in row["docs"]:
                    open_doc = (doc["doc_id"], row["start"] + doc["begin"])
                    parts = [ids[doc["begin"] * ID_BYTES : (doc["begin"] + doc["n_tokens"]) * ID_BYTES]]
                    missing = doc["n_tokens"] - len(parts[0]) // ID_BYTES
                    if not missing:
                        out.append((*open_doc, parts[0]))
                if out:
                    columns = [pa.array(x, t) for x, t in zip(zip(*out), (doc_type, pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_BLOCKS)
    ordered = blocks.join(index, ["shard", "block"]).repartition("shard").sortWithinPartitions("shard", "block")
    return ordered.mapInArrow(decode, f"doc_id {kind}, start bigint, ids binary")
