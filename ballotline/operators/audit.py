"""Data-quality audits of the log, the client submissions and stored notices.

None of these change state; they flag what the rules would treat differently
from what a reader might expect: redelivered and late rows, malformed
metadata, look-alike senders, out-of-order positions, repeated submissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.functions.hexcodec import decode_prefixed_hex
from ballotline.functions.jsoncmd import strict_json
from ballotline.operators.buckets import key_span, strict_prefix
from ballotline.session import configure
from ballotline.sources.inputs import ADVANCE, FIRST_COPIES_SQL, INSPECT

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_SENDER = r"\A0x[0-9a-f]{40}\z"


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """Inputs delivered more than once, and whether their copies agree.

    Two aggregations: distinct full rows per seq, then per seq.  Copies agree
    when the smallest and largest of (request_type, metadata, payload) are
    equal, nulls equal to nulls.
    """
    body = F.struct("request_type", "metadata", "payload")
    rows = raw.groupBy("seq", "request_type", "metadata", "payload", "received_at").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_seq = rows.groupBy("seq").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
    )
    return per_seq.where(F.col("copies") >= 2).select(
        "seq",
        F.col("copies").cast("bigint").alias("copies"),
        "first_received_at",
        "last_received_at",
        (F.col("copies") - F.col("_distinct")).cast("bigint").alias("exact_copies"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("consistent"),
    )


def late_arrivals(raw: DataFrame, seq_span: int | None = None, time_span: int | None = None) -> DataFrame:
    """Rows that landed after a row with a higher seq had already landed.

    Over distinct (seq, received_at) pairs: the earliest landing among higher
    seqs (a strict prefix over descending seq) and the highest seq among
    earlier landings (a strict prefix over landing time).
    """
    pairs = raw.select("seq", "received_at").distinct().withColumns(
        {"_neg_seq": -F.col("seq"), "_micros": F.unix_micros("received_at")}
    )
    if seq_span is None:
        seq_span = key_span(pairs, F.col("_neg_seq"))
    if time_span is None:
        time_span = key_span(pairs, F.col("_micros"))
    with_min = strict_prefix(pairs, "_neg_seq", "_micros", "min", "_earliest_higher", seq_span)
    with_max = strict_prefix(with_min, "_micros", "seq", "max", "overtaken_by", time_span)
    late = with_max.where(F.col("_earliest_higher") < F.col("_micros"))
    return late.select(
        "seq",
        "received_at",
        "overtaken_by",
        ((F.col("_micros") - F.col("_earliest_higher")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def _zero_or_null(name: str):
    return F.coalesce(F.col(name), F.lit(0)) == 0


def validate_metadata(log: DataFrame) -> DataFrame:
    """Advance inputs whose metadata is missing or malformed; the first failed check.

    ``log`` is the collapsed log with ``has_metadata`` (``collapse_copies``).
    """
    sender = F.col("msg_sender")
    problem = (
        F.when(~F.col("has_metadata"), F.lit("no_metadata"))
        .when(sender.isNull(), F.lit("no_sender"))
        .when(~sender.rlike(_SENDER), F.lit("bad_sender"))
        .when(F.col("epoch_index").isNull() | F.col("input_index").isNull(), F.lit("no_epoch"))
        .when(_zero_or_null("timestamp") | _zero_or_null("block_number"), F.lit("zero_time"))
    )
    advance = log.where(F.col("request_type") == ADVANCE)
    return advance.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "seq", "msg_sender", "problem"
    )


def sender_case_variants(log: DataFrame) -> DataFrame:
    """Sender addresses seen under more than one letter-case spelling."""
    senders = log.where((F.col("request_type") == ADVANCE) & F.col("msg_sender").isNotNull())
    address = F.translate(F.col("msg_sender"), _UPPER, _LOWER)
    spellings = senders.groupBy(address.alias("address"), "msg_sender").agg(F.count(F.lit(1)).alias("_n"))
    grouped = spellings.groupBy("address").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("inputs")
    )
    return grouped.where(F.col("spellings") >= 2)


def index_consistency(log: DataFrame, seq_span: int | None = None) -> DataFrame:
    """Inputs whose epoch and input positions disagree with log order.

    Problems, first one wins: ``duplicate_position`` (another seq holds the
    same position), ``epoch_backwards`` (a lower seq has a higher epoch),
    ``index_backwards`` (a lower seq of the same epoch has a higher or equal
    input index).
    """
    placed = log.where(F.col("epoch_index").isNotNull() & F.col("input_index").isNotNull()).select(
        "seq", "epoch_index", "input_index"
    )
    if seq_span is None:
        seq_span = key_span(placed, F.col("seq"))
    shared = placed.groupBy("epoch_index", "input_index").agg(F.count(F.lit(1)).alias("_holders"))
    with_dup = placed.join(shared, ["epoch_index", "input_index"])
    with_epoch = strict_prefix(with_dup, "seq", "epoch_index", "max", "_max_epoch_before", seq_span)
    with_index = strict_prefix(with_epoch, "seq", "input_index", "max", "_max_index_before", seq_span,
                               partition=("epoch_index",))
    problem = (
        F.when(F.col("_holders") > 1, F.lit("duplicate_position"))
        .when(F.col("_max_epoch_before") > F.col("epoch_index"), F.lit("epoch_backwards"))
        .when(F.col("_max_index_before") >= F.col("input_index"), F.lit("index_backwards"))
    )
    return with_index.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "seq", "epoch_index", "input_index", "problem"
    )


def inspect_payload_summary(log: DataFrame) -> DataFrame:
    """Inspect requests counted by their payload decoded to text (null if it fails)."""
    inspects = log.where(F.col("request_type") == INSPECT)
    text = decode_prefixed_hex(F.col("payload"))["text"]
    return inspects.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("requests"))


def duplicate_submissions(subs: DataFrame) -> DataFrame:
    """Client submissions repeating an earlier one of the same signer, network and text.

    The group's first submission (earliest time, then lowest id) comes from a
    map-side-combined aggregate; rows are joined back on the null-safe group key.
    """
    keyed = subs.withColumns({"_input_key": F.coalesce(F.col("input"), F.lit("")), "_input_null": F.col("input").isNull()})
    keys = ["signer", "network", "_input_key", "_input_null"]
    first = keyed.groupBy(*keys).agg(
        F.min(F.struct("submitted_at", "submission_id")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= 2)
    joined = keyed.join(first, keys)
    repeat = joined.where(F.col("submission_id") != F.col("_first.submission_id"))
    seconds = (F.unix_micros("submitted_at") - F.unix_micros(F.col("_first.submitted_at"))) / F.lit(1_000_000.0)
    return repeat.select(
        "submission_id", F.col("_first.submission_id").alias("first_submission_id"), seconds.alias("seconds_after")
    )


def notice_reply_summary(decoded: DataFrame) -> DataFrame:
    """Stored replies per session, epoch and reply kind.

    Text that isn't exactly one JSON value counts as ``other``.
    """
    configure(decoded.sparkSession)
    v = strict_json(F.col("text"))
    schema = F.schema_of_variant(v)
    message = F.try_variant_get(v, "$.message", "string")
    error = F.try_variant_get(v, "$.error", "string")
    as_string = F.when(schema == "STRING", F.try_variant_get(v, "$", "string"))
    is_object = schema.startswith("OBJECT")
    category = (
        F.when(v.isNull(), F.lit("other"))
        .when(is_object & (schema == "OBJECT<message: STRING>") & (message == "Success"), F.lit("success"))
        .when(is_object & (schema == "OBJECT<message: STRING>") & (message == "Default request"), F.lit("default"))
        .when(is_object & (schema == "OBJECT<error: STRING>") & (error == "Invalid candidate id"), F.lit("invalid_candidate"))
        .when(is_object & (schema == "OBJECT<error: STRING>") & (error == "You can only vote for one candidate"),
              F.lit("already_voted"))
        .when(is_object & (schema == "OBJECT<error: STRING>") & (error == "You did not vote yet"), F.lit("not_voted"))
        .when(is_object & F.try_variant_get(v, "$.user", "variant").isNotNull(), F.lit("ballot"))
        .when(schema == "OBJECT<>", F.lit("empty_object"))
        .when(as_string.startswith("EXCEPTION: "), F.lit("exception"))
        .when(schema.startswith("ARRAY"), F.lit("list"))
        .otherwise(F.lit("other"))
    )
    return decoded.groupBy("session_id", "epoch_index", category.alias("category")).agg(
        F.count(F.lit(1)).alias("notices")
    )


# SQL stating the audits' expected results (DuckDB), checked by the tests.
DEDUPE_REDELIVERIES_SQL = """
SELECT seq, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(*) - count(DISTINCT row(request_type, metadata, payload, received_at)) AS exact_copies,
  count(DISTINCT row(request_type, metadata, payload)) = 1 AS consistent
FROM rollup_inputs GROUP BY seq HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH pairs AS (SELECT DISTINCT seq, received_at FROM rollup_inputs),
scanned AS (
  SELECT seq, received_at,
    min(epoch_us(received_at)) OVER (ORDER BY seq DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earliest_higher,
    max(seq) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken_by
  FROM pairs
)
SELECT seq, received_at, overtaken_by, (epoch_us(received_at) - earliest_higher) / 1000000.0 AS lag_seconds
FROM scanned WHERE earliest_higher < epoch_us(received_at)
"""

VALIDATE_METADATA_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT * FROM (
  SELECT seq, metadata.msg_sender AS msg_sender,
    CASE WHEN metadata IS NULL THEN 'no_metadata'
         WHEN metadata.msg_sender IS NULL THEN 'no_sender'
         WHEN NOT regexp_full_match(metadata.msg_sender, '0x[0-9a-f]{{40}}') THEN 'bad_sender'
         WHEN metadata.epoch_index IS NULL OR metadata.input_index IS NULL THEN 'no_epoch'
         WHEN coalesce(metadata.timestamp, 0) = 0 OR coalesce(metadata.block_number, 0) = 0 THEN 'zero_time'
    END AS problem
  FROM first_copies WHERE request_type = 'advance_state'
) WHERE problem IS NOT NULL
"""

SENDER_CASE_VARIANTS_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT translate(metadata.msg_sender, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
  count(DISTINCT metadata.msg_sender) AS spellings, count(*) AS inputs
FROM first_copies WHERE request_type = 'advance_state' AND metadata.msg_sender IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT metadata.msg_sender) >= 2
"""

INDEX_CONSISTENCY_SQL = f"""
WITH {FIRST_COPIES_SQL},
placed AS (
  SELECT seq, metadata.epoch_index AS epoch_index, metadata.input_index AS input_index FROM first_copies
  WHERE metadata.epoch_index IS NOT NULL AND metadata.input_index IS NOT NULL
),
scanned AS (
  SELECT *, count(*) OVER (PARTITION BY epoch_index, input_index) AS holders,
    max(epoch_index) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_epoch_before,
    max(input_index) OVER (PARTITION BY epoch_index ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS max_index_before
  FROM placed
)
SELECT * FROM (
  SELECT seq, epoch_index, input_index,
    CASE WHEN holders > 1 THEN 'duplicate_position'
         WHEN max_epoch_before > epoch_index THEN 'epoch_backwards'
         WHEN max_index_before >= input_index THEN 'index_backwards' END AS problem
  FROM scanned
) WHERE problem IS NOT NULL
"""

DUPLICATE_SUBMISSIONS_SQL = """
SELECT submission_id, first_id AS first_submission_id,
  (epoch_us(submitted_at) - epoch_us(first_at)) / 1000000.0 AS seconds_after
FROM (
  SELECT *, first_value(submission_id) OVER w AS first_id, first_value(submitted_at) OVER w AS first_at,
    row_number() OVER w AS rn
  FROM cli_submissions
  WINDOW w AS (PARTITION BY signer, network, input ORDER BY submitted_at, submission_id)
) WHERE rn > 1
"""

INSPECT_PAYLOAD_SUMMARY_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT text, count(*) AS requests FROM (
  SELECT CASE WHEN payload IS NOT NULL AND length(payload) >= 2
                   AND regexp_full_match(substr(payload, 3), '([0-9a-fA-F]{{2}})*')
              THEN try(decode(unhex(substr(payload, 3)))) END AS text
  FROM first_copies WHERE request_type = 'inspect_state'
) GROUP BY text
"""


def quarantine_by_epoch(cmds: DataFrame) -> DataFrame:
    """Quarantined inputs per epoch and reason, and their share of the epoch's inputs.

    A monitor for the data feeding the service: a jump in one reason in one
    epoch points at a broken client or a bad deployment.  Inputs without an
    epoch form their own group (``epoch_index`` null).
    """
    per_epoch = cmds.groupBy("epoch_index").agg(F.count(F.lit(1)).alias("_inputs"))
    bad = cmds.where(F.col("kind") == "quarantined").groupBy("epoch_index", "reason").agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    joined = bad.join(per_epoch, bad["epoch_index"].eqNullSafe(per_epoch["epoch_index"])).drop(per_epoch["epoch_index"])
    return joined.select(
        "epoch_index", "reason", F.col("quarantined").cast("bigint").alias("quarantined"),
        (F.col("quarantined") / F.col("_inputs")).alias("share"),
    )
