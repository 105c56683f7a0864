"""The request log: reading it, collapsing redelivered copies, splitting it.

The log is the largest table.  Redelivered copies share a ``seq``; they are
collapsed with one hash-partitioned aggregation on ``seq`` (no hot keys: a seq
has a handful of copies at most).  Every later operator starts from the
collapsed log, so its order is ``seq`` alone, never the storage order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.buckets import work_partitions

ADVANCE = "advance_state"
INSPECT = "inspect_state"
BAD_REQUEST_TYPE = "bad_request_type"

METADATA_FIELDS = ("msg_sender", "epoch_index", "input_index", "block_number", "timestamp")


def read_raw_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing log with its declared schema, inferring nothing."""
    return spark.read.schema(schemas.RAW_INPUTS).parquet(path)


INPUT_LOG_COLUMNS = (
    "seq", "request_type", "msg_sender", "epoch_index", "input_index", "block_number", "timestamp",
    "payload", "received_at", "copies",
)


def input_log(raw: DataFrame) -> DataFrame:
    """One typed row per distinct ``seq``, in the declared column order."""
    return collapse_copies(raw).select(*INPUT_LOG_COLUMNS)


def collapse_copies(raw: DataFrame, near: str | None = None) -> DataFrame:
    """One typed row per distinct ``seq``, plus ``has_metadata``.

    ``received_at`` is the earliest landing time among the copies and
    ``copies`` their number; every other value comes from the earliest-landing
    copy (ties broken by the values themselves, so the result is the same for
    any storage order).  Nothing is trimmed or case-folded.  ``near`` names a column
    that depends on ``seq`` alone; it is kept, and rows that share it stay in one
    task, ready to be joined by it.
    """
    first = F.min(
        F.struct(
            F.col("received_at"),
            F.col("request_type"),
            F.col("payload"),
            F.col("metadata").isNotNull().alias("has_metadata"),
            *[F.col("metadata")[f].alias(f) for f in METADATA_FIELDS],
        )
    )
    if near is None:
        # decoding runs right after this exchange: give it a task per core at least
        keys, spread = ["seq"], raw.repartition(work_partitions(raw.sparkSession), "seq")
    else:
        keys, spread = [near, "seq"], raw.repartition(near)
    collapsed = spread.groupBy(*keys).agg(first.alias("c"), F.count(F.lit(1)).alias("copies"))
    return collapsed.select(
        *keys,
        F.col("c.request_type").alias("request_type"),
        *[F.col(f"c.{f}").alias(f) for f in METADATA_FIELDS],
        F.col("c.payload").alias("payload"),
        F.col("c.received_at").alias("received_at"),
        "copies",
        F.col("c.has_metadata").alias("has_metadata"),
    )


def load_input_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing log at ``path`` and collapse its copies."""
    return collapse_copies(read_raw_inputs(spark, path))


def request_class(request_type):
    """``advance``, ``inspect`` or ``bad_request_type``; exact match only."""
    return (
        F.when(request_type == ADVANCE, F.lit("advance"))
        .when(request_type == INSPECT, F.lit("inspect"))
        .otherwise(F.lit(BAD_REQUEST_TYPE))
    )


def split_requests(raw: DataFrame) -> DataFrame:
    """Class of every input: case and spacing of the request type are never forgiven.

    Takes the raw log and collapses its copies as ``collapse_copies`` does, but
    reads only the columns that decide the request type.
    """
    first = raw.groupBy("seq").agg(F.min(F.struct("received_at", "request_type")).alias("c"))
    request_type = F.col("c.request_type")
    return first.select("seq", request_type.alias("request_type"), request_class(request_type).alias("class"))


def inspect_reports(log: DataFrame) -> DataFrame:
    """Every inspect request's payload, exactly as stored and never decoded."""
    return log.where(F.col("request_type") == INSPECT).select("seq", "payload")


# SQL stating the expected results over the raw table (DuckDB), checked by the tests.
FIRST_COPIES_SQL = """
first_copies AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY seq ORDER BY received_at, request_type NULLS FIRST, payload NULLS FIRST) AS rn,
      count(*) OVER (PARTITION BY seq) AS copies,
      min(received_at) OVER (PARTITION BY seq) AS first_received_at
    FROM rollup_inputs
  ) WHERE rn = 1
)"""

INPUT_LOG_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT seq, request_type, metadata.msg_sender AS msg_sender, metadata.epoch_index AS epoch_index,
  metadata.input_index AS input_index, metadata.block_number AS block_number, metadata.timestamp AS "timestamp",
  payload, first_received_at AS received_at, copies
FROM first_copies
"""

SPLIT_REQUESTS_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT seq, request_type,
  CASE WHEN request_type = 'advance_state' THEN 'advance'
       WHEN request_type = 'inspect_state' THEN 'inspect'
       ELSE 'bad_request_type' END AS class
FROM first_copies
"""

INSPECT_REPORTS_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT seq, payload FROM first_copies WHERE request_type = 'inspect_state'
"""
