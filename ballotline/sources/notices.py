"""Reply notices: writing our own and reading those an indexer stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.hexcodec import decode_bare_hex


def notices_from_replies(replies: DataFrame) -> DataFrame:
    """Each reply, given as bare hex, as a notice; one notice per input, so index 0."""
    return replies.select(
        "seq",
        "epoch_index",
        "input_index",
        F.lit(0).cast("bigint").alias("notice_index"),
        F.concat(F.lit("0x"), F.col("reply")).alias("payload"),
    )


def write_notices(notices: DataFrame, path: str) -> None:
    """Write notices partitioned by ``epoch_index`` to a new folder.

    Existing data is never replaced: a rerun writes its own new folder, so
    every folder holds one run's notices, each exactly once.
    """
    notices.write.partitionBy("epoch_index").parquet(path)


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Read notices written by ``write_notices``, columns in table order."""
    df = spark.read.schema(schemas.NOTICES).parquet(path)
    return df.select(*[f.name for f in schemas.NOTICES.fields])


def read_indexed_notices(spark: SparkSession, path: str) -> DataFrame:
    """Notices an indexer stored, positions as decimal text."""
    return spark.read.schema(schemas.INDEXED_NOTICES).parquet(path)


def notices_by_epoch(indexed: DataFrame, session_id: str | None = None, epoch_index: int | None = None) -> DataFrame:
    """Stored notices of one session and epoch, or all when none is given.

    Re-indexed copies count once.  Positions become BIGINT; ``text`` is the
    hex payload decoded as UTF-8, null when that fails.  The session filter
    reaches the Parquet scan; epochs are stored as text and compared as numbers.
    """
    df = indexed
    if session_id is not None:
        df = df.where(F.col("session_id") == session_id)
    if epoch_index is not None:
        df = df.where(F.col("epoch_index").try_cast("bigint") == F.lit(epoch_index))
    keys = ["session_id", "epoch_index", "input_index", "notice_index"]
    distinct = df.groupBy(*keys).agg(F.min("payload").alias("payload"))
    return distinct.select(
        "session_id",
        F.col("epoch_index").try_cast("bigint").alias("epoch_index"),
        F.col("input_index").try_cast("bigint").alias("input_index"),
        F.col("notice_index").try_cast("bigint").alias("notice_index"),
        "payload",
        decode_bare_hex(F.col("payload")).alias("text"),
    )


# SQL stating the expected result (DuckDB), checked by the tests.
NOTICES_BY_EPOCH_SQL = """
SELECT *, try(decode(unhex(payload))) AS text FROM (
  SELECT session_id, CAST(epoch_index AS BIGINT) AS epoch_index, CAST(input_index AS BIGINT) AS input_index,
    CAST(notice_index AS BIGINT) AS notice_index, min(payload) AS payload
  FROM indexed_notices GROUP BY session_id, epoch_index, input_index, notice_index
)
"""
