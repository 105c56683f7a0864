"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ballotline import schemas

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def hex_of(text: str) -> str:
    return "0x" + text.encode("utf-8").hex()


def raw_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A landing log from (seq, sender, text-or-None-for-inspect[, request_type]) tuples."""
    out = []
    for i, row in enumerate(rows):
        seq, sender, text = row[0], row[1], row[2]
        request_type = row[3] if len(row) > 3 else ("advance_state" if sender is not None else "inspect_state")
        md = None if sender is None else (sender, seq // 100, seq % 100, 1000 + seq, 1772400000 + seq)
        payload = text if text is None or text.startswith("0x") or text.startswith("XX") else hex_of(text)
        out.append((seq, request_type, md, payload, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(out, schemas.RAW_INPUTS)


def payload_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A landing log of advance inputs from (seq, sender, payload as stored) tuples."""
    out = [
        (seq, "advance_state", (sender, 0, seq, 1000 + seq, 1772400000 + seq), payload, T0 + dt.timedelta(seconds=seq))
        for seq, sender, payload in rows
    ]
    return spark.createDataFrame(out, schemas.RAW_INPUTS)
