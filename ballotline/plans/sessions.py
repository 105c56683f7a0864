"""Replaying many separate logs at once: recorded sessions, and networks of typed commands.

Each session began from empty state and never affects another.  All sessions
are replayed in one job: their inputs get positions in one common order, and
the ballot rule and the tallies are kept apart by the session's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.functions.hexcodec import decode_bare_hex
from ballotline.operators import ballots as B
from ballotline.operators import commands as C
from ballotline.operators.buckets import default_span
from ballotline.operators.positions import with_positions
from ballotline.plans import replay as R
from ballotline.session import fresh_dir
from ballotline.sources.submissions import encode_submissions

PLACE = ["session_id", "epoch_index", "input_index"]
NOTICE = [*PLACE, "notice_index"]


def routed(inputs: DataFrame, order: list[str]) -> DataFrame:
    """Inputs (``user``, ``payload`` and others) with ``seq`` and everything routing adds, stored once."""
    placed = with_positions(inputs, order)
    return C.materialize(C.route_payloads(placed), fresh_dir(inputs.sparkSession, "routed"))


def session_commands(inputs: DataFrame) -> DataFrame:
    """Routed commands of recorded sessions; rows that name the same input are copies."""
    distinct = inputs.dropDuplicates(PLACE).withColumnRenamed("msg_sender", "user")
    return routed(distinct, PLACE)


def stored_replies(notices: DataFrame) -> DataFrame:
    """Stored notices, copies once, with the decoded ``text``; null if it can't be decoded."""
    return notices.dropDuplicates(NOTICE).select(*NOTICE, decode_bare_hex(F.col("payload")).alias("text"))


def notice_diff(inputs: DataFrame, notices: DataFrame, roster: DataFrame) -> DataFrame:
    """Where a fresh replay of recorded sessions and their stored notices differ.

    ``change`` is ``missing`` where no notice is stored, ``extra`` where the replay gives
    no reply, else ``changed``.
    """
    cmds = session_commands(inputs)
    fresh = R.replies(cmds, roster, span=default_span(cmds), by=("session_id",)).select(
        *PLACE, F.lit(0).cast("bigint").alias("notice_index"), F.col("reply").alias("fresh_reply")
    )
    stored = stored_replies(notices).select(*NOTICE, F.col("text").alias("stored_reply"), F.lit(True).alias("_stored"))
    change = (
        F.when(F.col("_stored").isNull(), "missing").when(F.col("fresh_reply").isNull(), "extra").otherwise("changed")
    )
    both = fresh.join(stored, NOTICE, "full_outer")
    same = F.col("_stored").isNotNull() & (F.col("stored_reply") == F.col("fresh_reply"))
    return both.where(~F.coalesce(same, F.lit(False))).select(
        *NOTICE, change.alias("change"), "stored_reply", "fresh_reply"
    )


def submission_replies(submissions: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reply each typed command gets on its network, and the ballots it leaves there.

    Every network starts from empty state and takes its commands by time, then
    id.  Replies: ``submission_id``, ``network``, ``reply``, and ``reason`` where there is none.
    Ballots: ``network``, ``user``, ``candidate_id``, ``seq``.
    """
    encoded = encode_submissions(submissions).select("submission_id", F.col("signer").alias("user"), "payload")
    inputs = submissions.select("submission_id", "network", "submitted_at").join(encoded, "submission_id")
    cmds = routed(inputs, ["network", "submitted_at", "submission_id"]).withColumns(
        {"epoch_index": F.lit(None).cast("bigint"), "input_index": F.col("submission_id")}
    )
    by = ("network",)
    path = fresh_dir(cmds.sparkSession, "decided")
    B.decide(cmds, roster, by=by).write.parquet(path)
    decided = cmds.sparkSession.read.parquet(path)
    answered = R.replies(cmds, roster, span=default_span(cmds), decided=decided, by=by).select(
        F.col("input_index").alias("submission_id"), "network", "reply", F.lit(None).cast("string").alias("reason")
    )
    refused = cmds.where(F.col("kind") == "quarantined").select(
        "submission_id", "network", F.lit(None).cast("string").alias("reply"), F.col("route_reason").alias("reason")
    )
    return answered.unionByName(refused), B.accepted_ballots(decided, by).drop("epoch_index")
