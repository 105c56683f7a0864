"""From raw inputs to routed commands.

``commands`` is the one typed table every other operator starts from: one row
per input with its class, decoded text, parsed fields, ``kind`` and, for
unusable inputs, the quarantine ``reason``.  It is a chain of projections
over the collapsed log, so it runs map-side with no shuffle of its own and
every expression stays inside whole-stage code generation.

Kinds: ``vote``, ``voted_candidate``, ``top_candidates``, ``list_all``,
``empty``, ``unknown`` and ``bad_quantity`` answer with a reply;
``quarantined`` never does; ``inspect`` inputs get a report instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.functions import hexcodec, jsoncmd, render
from ballotline.session import configure
from ballotline.sources.inputs import BAD_REQUEST_TYPE, request_class

VOTE = "VOTE"
VOTED_CANDIDATE = "VOTED_CANDIDATE"
TOP_CANDIDATES = "TOP_CANDIDATES"
LIST_ALL = "LIST_ALL"
ACTIONS = (LIST_ALL, VOTED_CANDIDATE, TOP_CANDIDATES, VOTE)

MISSING_FIELD = "missing_field"
BAD_CANDIDATE_TYPE = "bad_candidate_type"
MISSING_SENDER = "missing_sender"

REPLY_KINDS = ("vote", "voted_candidate", "top_candidates", "list_all", "empty", "unknown", "bad_quantity")
QUARANTINE_REASONS = (
    BAD_REQUEST_TYPE,
    hexcodec.BAD_HEX,
    hexcodec.BAD_UTF8,
    jsoncmd.BAD_JSON,
    jsoncmd.NOT_OBJECT,
    jsoncmd.MISSING_ACTION,
    MISSING_FIELD,
    BAD_CANDIDATE_TYPE,
    MISSING_SENDER,
)

# the columns replies are computed from
REPLY_INPUTS = ("seq", "class", "kind", "user", "candidate_id", "quantity", "epoch_index", "input_index")


def _null_str():
    return F.lit(None).cast("string")


def route_payloads(df: DataFrame, payload: str = "payload", user: str = "user") -> DataFrame:
    """Add decode, parse and routing columns for advance payloads.

    ``df`` holds one advance input per row with a hex ``payload`` column and
    the sender in ``user``.  Added columns: ``text``, ``empty``, ``reason``,
    ``action``, ``action_type``, ``candidate_id``, ``candidate_id_type``,
    ``quantity``, ``quantity_type``, ``claimed_user`` (a string ``user`` key
    inside the payload, which the rules ignore) and ``kind``.
    """
    configure(df.sparkSession)  # duplicate JSON keys must parse, last value winning
    # what several expressions use is a column of its own, so that each row's is worked out once
    text, v, at = F.col("text"), F.col("_v"), F.col("_m_action")
    decoded = df.withColumn("_shaped", hexcodec.prefixed_hex_ok(F.col(payload))).withColumn(
        "text", hexcodec.hex_text(F.col(payload), F.col("_shaped"))
    )
    parsed = decoded.withColumn("_array", F.when(text != "", jsoncmd.in_array(text))).withColumn(
        "_v", jsoncmd.only_value(text, F.col("_array"))
    ).withColumn("_m_action", F.when(jsoncmd.is_object(text), jsoncmd.member(v, "action")))
    reason = (
        F.when(text.isNull(), hexcodec.decode_reason(F.col("_shaped"), text))
        .when(text == "", _null_str())
        .when(v.isNull(), F.lit(jsoncmd.BAD_JSON))
        .when(~jsoncmd.is_object(text), F.lit(jsoncmd.NOT_OBJECT))
        .when(at.isNull(), F.lit(jsoncmd.MISSING_ACTION))
    )
    others = ("candidate_id", "quantity", "user")
    members = parsed.withColumns(
        {"reason": reason} | {f"_m_{key}": F.when(at.isNotNull(), jsoncmd.member(v, key)) for key in others}
    )
    keys = ("action", *others)
    typed = members.withColumns(
        {"empty": F.when(F.col("reason").isNull(), text == "")}
        | {f"_s_{key}": jsoncmd.variant_type(F.col(f"_m_{key}")) for key in keys}
    ).withColumns({f"{key}_type": jsoncmd.json_type(F.col(f"_m_{key}"), F.col(f"_s_{key}")) for key in keys})
    step6 = typed.withColumns(
        {
            "action": jsoncmd.string_value(at, F.col("action_type")),
            "_candidate_id": jsoncmd.string_value(F.col("_m_candidate_id"), F.col("candidate_id_type")),
            "_quantity": jsoncmd.integral_quantity(F.col("_m_quantity"), F.col("quantity_type"), F.col("_s_quantity")),
            "claimed_user": jsoncmd.string_value(F.col("_m_user"), F.col("user_type")),
        }
    ).drop("_shaped", "_array", "_v", "user_type", *[f"_{x}_{key}" for x in "ms" for key in keys])

    action = F.col("action")
    sender = F.col(user)
    known = (F.col("action_type") == "string") & action.isin(*ACTIONS)
    kind = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .when(F.col("empty"), F.lit("empty"))
        .when(~known, F.lit("unknown"))
        .when(
            action == VOTE,
            F.when(F.col("candidate_id_type").isNull(), F.lit("quarantined"))
            .when(F.col("candidate_id_type") != "string", F.lit("quarantined"))
            .when(sender.isNull(), F.lit("quarantined"))
            .otherwise(F.lit("vote")),
        )
        .when(
            action == TOP_CANDIDATES,
            F.when(F.col("quantity_type").isNull(), F.lit("quarantined"))
            .when(F.col("_quantity").isNull(), F.lit("bad_quantity"))
            .otherwise(F.lit("top_candidates")),
        )
        .when(
            action == VOTED_CANDIDATE,
            F.when(sender.isNull(), F.lit("quarantined")).otherwise(F.lit("voted_candidate")),
        )
        .otherwise(F.lit("list_all"))
    )
    route_reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("empty") | ~known, _null_str())
        .when(
            action == VOTE,
            F.when(F.col("candidate_id_type").isNull(), F.lit(MISSING_FIELD))
            .when(F.col("candidate_id_type") != "string", F.lit(BAD_CANDIDATE_TYPE))
            .when(sender.isNull(), F.lit(MISSING_SENDER)),
        )
        .when((action == TOP_CANDIDATES) & F.col("quantity_type").isNull(), F.lit(MISSING_FIELD))
        .when((action == VOTED_CANDIDATE) & sender.isNull(), F.lit(MISSING_SENDER))
    )
    routed = step6.withColumns({"kind": kind, "route_reason": route_reason})
    return routed.withColumns(
        {
            "candidate_id": F.when(F.col("kind") == "vote", F.col("_candidate_id")),
            "quantity": F.when(F.col("kind") == "top_candidates", F.col("_quantity")),
            "parsed_candidate_id": F.col("_candidate_id"),
            "parsed_quantity": F.col("_quantity"),
        }
    ).drop("_candidate_id", "_quantity")


def commands(log: DataFrame) -> DataFrame:
    """Route every input of the collapsed log.

    Returns one row per ``seq`` with the log's columns (``msg_sender`` as
    ``user``), ``class``, the decode and parse columns of ``route_payloads``
    (null for non-advance inputs), ``kind`` (``inspect`` for inspect inputs,
    ``quarantined`` for unknown request types) and ``reason``, set only for
    quarantined inputs.
    """
    base = log.withColumnRenamed("msg_sender", "user").withColumn("class", request_class(F.col("request_type")))
    advance = F.col("class") == "advance"
    routed = route_payloads(base.withColumn("_p", F.when(advance, F.col("payload"))), payload="_p", user="user")
    kind = (
        F.when(F.col("class") == "inspect", F.lit("inspect"))
        .when(F.col("class") == BAD_REQUEST_TYPE, F.lit("quarantined"))
        .otherwise(F.col("kind"))
    )
    reason = (
        F.when(F.col("class") == "inspect", _null_str())
        .when(F.col("class") == BAD_REQUEST_TYPE, F.lit(BAD_REQUEST_TYPE))
        .otherwise(F.col("route_reason"))
    )
    return routed.withColumns({"kind": kind, "reason": reason}).drop("_p", "route_reason")


def materialize(cmds: DataFrame, path: str) -> DataFrame:
    """Write the routed commands to the new folder ``path`` and read them back.

    Downstream filters on ``kind`` or ``reason`` then read stored columns
    instead of re-deriving them; without this, the optimizer pushes such
    filters below the parsing projections and inlines the whole decoding
    expression into every predicate.
    """
    cmds.write.parquet(path)
    return cmds.sparkSession.read.parquet(path)


def essentials(cmds: DataFrame) -> DataFrame:
    """What replies, reports and quarantine need of the commands, for jobs that store them.

    ``payload`` is kept only where a report or the quarantine shows it.
    """
    shown = F.when(F.col("kind").isin("inspect", "quarantined"), F.col("payload"))
    return cmds.select(*REPLY_INPUTS, "request_type", "reason", shown.alias("payload"))


def decode_payloads(cmds: DataFrame) -> DataFrame:
    """Decoded UTF-8 text of every advance input, or why it cannot be decoded."""
    decode_reason = F.when(F.col("reason").isin(hexcodec.BAD_HEX, hexcodec.BAD_UTF8), F.col("reason"))
    return cmds.where(F.col("class") == "advance").select("seq", "text", decode_reason.alias("reason"))


def parse_commands(cmds: DataFrame) -> DataFrame:
    """Parsed JSON fields of every advance input, with their JSON types."""
    parse_reasons = (hexcodec.BAD_HEX, hexcodec.BAD_UTF8, jsoncmd.BAD_JSON, jsoncmd.NOT_OBJECT, jsoncmd.MISSING_ACTION)
    reason = F.when(F.col("reason").isin(*parse_reasons), F.col("reason"))
    return cmds.where(F.col("class") == "advance").select(
        "seq",
        "user",
        "empty",
        reason.alias("reason"),
        "action",
        "action_type",
        F.col("parsed_candidate_id").alias("candidate_id"),
        "candidate_id_type",
        F.col("parsed_quantity").alias("quantity"),
        "quantity_type",
    )


def route_actions(cmds: DataFrame) -> DataFrame:
    """The reply-deciding kind of every advance input."""
    return cmds.where(F.col("class") == "advance").select("seq", "user", "kind", "reason", "candidate_id", "quantity")


def quarantine_inputs(cmds: DataFrame) -> DataFrame:
    """Every input that cannot be processed, with its reason."""
    return cmds.where(F.col("kind") == "quarantined").select("seq", "request_type", "payload", "reason")


def fallback_replies(cmds: DataFrame) -> DataFrame:
    """Fixed replies to empty payloads and to unknown or non-string actions."""
    reply = F.when(F.col("kind") == "empty", F.lit(render.DEFAULT_REQUEST)).otherwise(F.lit(render.EMPTY_OBJECT))
    return cmds.where(F.col("kind").isin("empty", "unknown")).select("seq", "kind", reply.alias("reply"))


def spoofed_user_fields(cmds: DataFrame) -> DataFrame:
    """Commands whose payload names a ``user`` other than the real sender.

    The rules ignore that field: such commands are voted, answered and tallied
    for the sender.  Compared exactly; a null sender never matches.
    """
    claimed = F.col("claimed_user")
    differs = ~claimed.eqNullSafe(F.col("user"))
    return cmds.where((F.col("class") == "advance") & claimed.isNotNull() & differs).select(
        "seq", F.col("user").alias("sender"), claimed.alias("claimed"), "kind"
    )
