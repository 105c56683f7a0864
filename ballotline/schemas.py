"""Declared schemas of every table the library reads or writes.

Every reader applies one of these; nothing is inferred.
"""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

METADATA = StructType(
    [
        StructField("msg_sender", StringType()),
        StructField("epoch_index", LongType()),
        StructField("input_index", LongType()),
        StructField("block_number", LongType()),
        StructField("timestamp", LongType()),
    ]
)

# The raw request log as it lands: redelivered copies share a seq.
RAW_INPUTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("request_type", StringType()),
        StructField("metadata", METADATA),
        StructField("payload", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

# One typed row per input after redelivered copies are collapsed.
INPUT_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("request_type", StringType()),
        StructField("msg_sender", StringType()),
        StructField("epoch_index", LongType()),
        StructField("input_index", LongType()),
        StructField("block_number", LongType()),
        StructField("timestamp", LongType()),
        StructField("payload", StringType()),
        StructField("received_at", TimestampType()),
        StructField("copies", LongType()),
    ]
)

ROSTER = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("votes", LongType()),
        StructField("image", StringType()),
        StructField("brief_introduction", StringType()),
    ]
)

BALLOTS = StructType(
    [
        StructField("user", StringType()),
        StructField("candidate_id", StringType()),
        StructField("seq", LongType()),
    ]
)

SUBMISSIONS = StructType(
    [
        StructField("submission_id", LongType()),
        StructField("signer", StringType()),
        StructField("submitted_at", TimestampType()),
        StructField("network", StringType()),
        StructField("input", StringType()),
    ]
)

INDEXED_NOTICES = StructType(
    [
        StructField("session_id", StringType()),
        StructField("epoch_index", StringType()),
        StructField("input_index", StringType()),
        StructField("notice_index", StringType()),
        StructField("payload", StringType()),
    ]
)

SESSION_INPUTS = StructType(
    [
        StructField("session_id", StringType()),
        StructField("epoch_index", LongType()),
        StructField("input_index", LongType()),
        StructField("msg_sender", StringType()),
        StructField("payload", StringType()),
    ]
)

SESSION_NOTICES = StructType(
    [
        StructField("session_id", StringType()),
        StructField("epoch_index", LongType()),
        StructField("input_index", LongType()),
        StructField("notice_index", LongType()),
        StructField("payload", StringType()),
    ]
)

NOTICES = StructType(
    [
        StructField("seq", LongType()),
        StructField("epoch_index", LongType()),
        StructField("input_index", LongType()),
        StructField("notice_index", LongType()),
        StructField("payload", StringType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("seq", LongType()),
        StructField("request_type", StringType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
)

REPORTS = StructType([StructField("seq", LongType()), StructField("payload", StringType())])

TALLY = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("votes", LongType()),
    ]
)

COMMIT = StructType([StructField("batch", LongType()), StructField("max_seq", LongType()), StructField("done", BooleanType())])
