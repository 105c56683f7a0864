"""Commands typed into the command-line client, turned into input payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.functions.hexcodec import encode_text
from ballotline.operators.commands import route_payloads


def encode_submissions(subs: DataFrame) -> DataFrame:
    """The payload each submission becomes: hex passes through, text is encoded.

    Input starting with ``0x`` (lower-case x) passes unchanged, nothing else
    checked; anything else is encoded as UTF-8 hex, untrimmed.  Null stays
    null.
    """
    raw = F.col("input")
    passes = raw.startswith("0x")
    payload = F.when(raw.isNull(), F.lit(None).cast("string")).when(passes, raw).otherwise(encode_text(raw))
    encoded = F.when(raw.isNotNull(), ~passes)
    return subs.select("submission_id", "signer", payload.alias("payload"), encoded.alias("encoded"))


def preflight(subs: DataFrame) -> DataFrame:
    """How the service would treat each submission, sent by its signer.

    The encoded payload goes through the same decoding, parsing and routing
    as a logged advance input.
    """
    encoded = encode_submissions(subs).withColumnRenamed("signer", "user")
    routed = route_payloads(encoded, payload="payload", user="user")
    return routed.select("submission_id", "kind", F.col("route_reason").alias("reason"))


# SQL stating the expected result (DuckDB), checked by the tests.
ENCODE_SUBMISSIONS_SQL = """
SELECT submission_id, signer,
  CASE WHEN input IS NULL THEN NULL WHEN starts_with(input, '0x') THEN input
       ELSE '0x' || lower(hex(encode(input))) END AS payload,
  CASE WHEN input IS NULL THEN NULL ELSE NOT starts_with(input, '0x') END AS encoded
FROM cli_submissions
"""
