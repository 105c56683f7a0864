"""What the published replies of recorded sessions prove about their votes.

Replies outlive the service's own database.  They tell which votes were taken, whom a
voter's ballot named, and which counts each candidate list showed.  Ballots can
be rebuilt from them, and the counts checked against the votes.

Sessions never affect each other.  An input and its reply share a position; either
may be lost.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.functions import jsoncmd, render
from ballotline.operators import ballots as B
from ballotline.operators import commands as C
from ballotline.operators import skew
from ballotline.operators.buckets import default_span, sums_before
from ballotline.plans.sessions import PLACE, routed, stored_replies
from ballotline.session import configure, fresh_dir
from ballotline.sources.roster import for_each_candidate

# What a reply tells.
TAKEN = "taken"
NO_BALLOT = "no_ballot"
BALLOT = "ballot"
COUNTS = "counts"

# Where a restored ballot comes from, the surest first.
SOURCES = ("lookup", "accepted", "unanswered")


def equals_json(value: Column, text: str) -> Column:
    """Whether a parsed object is the one that ``text`` writes, whatever its spacing."""
    return F.to_json(value) == json.dumps(json.loads(text), separators=(",", ":"))


def read_replies(notices: DataFrame) -> DataFrame:
    """Each input's reply in typed columns, by its position.

    ``told`` is what it tells, null for anything else; ``told_user`` and ``told_candidate``
    name a ballot; ``told_counts`` holds ``id`` and ``votes`` of a candidate list.
    Entries without a string id or whole votes are left out.
    """
    configure(notices.sparkSession)
    replies = stored_replies(notices).where(F.col("notice_index") == 0)
    parsed = replies.select(*PLACE, jsoncmd.strict_json(F.col("text")).alias("_v"))
    value, kind = F.col("_v"), jsoncmd.json_type(F.col("_v"))
    told = (
        F.when(kind == "array", COUNTS)
        .when(kind != "object", None)
        .when(F.schema_of_variant(value) == "OBJECT<candidate_id: STRING, user: STRING>", BALLOT)
        .when(equals_json(value, render.SUCCESS), TAKEN)
        .when(equals_json(value, render.NOT_VOTED), NO_BALLOT)
    )

    def entry(item: Column) -> Column:
        name, votes = jsoncmd.member(item, "id"), jsoncmd.member(item, "votes")
        whole = F.when(jsoncmd.json_type(votes) == "number", jsoncmd.integral_quantity(votes, F.lit("number")))
        return F.struct(jsoncmd.string_value(name, jsoncmd.json_type(name)).alias("id"), whole.alias("votes"))

    entries = F.transform(F.try_variant_get(value, "$", "array<variant>"), entry)
    return parsed.select(
        *PLACE,
        F.lit(True).alias("answered"),
        told.alias("told"),
        F.when(told == BALLOT, F.try_variant_get(value, "$.user", "string")).alias("told_user"),
        F.when(told == BALLOT, F.try_variant_get(value, "$.candidate_id", "string")).alias("told_candidate"),
        F.when(told == COUNTS, F.filter(entries, lambda e: e["id"].isNotNull() & e["votes"].isNotNull())).alias("told_counts"),
    )


def transcripts(inputs: DataFrame, notices: DataFrame) -> DataFrame:
    """Every position of the recorded sessions once: the routed input and what its reply told.

    ``sent`` is null where the input is lost, ``answered`` where the reply is.
    """
    replies = C.materialize(read_replies(notices), fresh_dir(notices.sparkSession, "told"))
    sent = inputs.dropDuplicates(PLACE).withColumnRenamed("msg_sender", "user").withColumn("sent", F.lit(True))
    return routed(sent.join(replies, PLACE, "full_outer"), PLACE)


def restore_ballots(steps: DataFrame, roster: DataFrame, skew_settings: B.SkewSettings = B.DEFAULT_SKEW) -> DataFrame:
    """The ballot of each voter in each session, from its ``transcripts``.

    The surest source decides, by its earliest position: a reply that names the
    ballot (``lookup``), a vote answered with success (``accepted``), or a vote for a
    roster candidate whose reply is lost (``unanswered``), unless the voter was told
    later that they had no ballot.  Published replies stand even if the roster
    lacks the candidate.
    """
    voter = ["session_id", "user"]
    votes = steps.where(F.col("kind") == "vote")
    unanswered = votes.where("answered is null").join(B.roster_keys(roster), "candidate_id", "left_semi").select(
        *PLACE, "user", "seq", "candidate_id"
    )
    denied = steps.where((F.col("told") == NO_BALLOT) & F.col("user").isNotNull()).groupBy(*voter).agg(
        F.max("seq").alias("denied_seq")
    )
    per_voter = unanswered.groupBy(*voter).agg(F.count(F.lit(1)).alias("_rows"))
    hot = skew.hot_keys(per_voter, voter, "_rows", skew_settings.hot_key_rows, skew_settings.max_hot_keys)
    standing = skew.salted_join(unanswered, denied, voter, hot, "seq", skew_settings.salts).where(
        "denied_seq is null or denied_seq < seq"
    )
    found = [
        steps.where(F.col("told") == BALLOT).select(
            *PLACE, F.col("told_user").alias("user"), "seq", F.col("told_candidate").alias("candidate_id")
        ),
        votes.where(F.col("told") == TAKEN).select(*PLACE, "user", "seq", "candidate_id"),
        standing.drop("denied_seq"),
    ]
    ranked = [rows.withColumns({"rank": F.lit(n), "source": F.lit(SOURCES[n])}) for n, rows in enumerate(found)]
    claims = ranked[0].unionByName(ranked[1]).unionByName(ranked[2])
    first = F.min(F.struct("rank", "seq", "candidate_id", "source", "epoch_index", "input_index"))
    return claims.groupBy(*voter).agg(first.alias("_b")).select(
        *voter, *[F.col(f"_b.{c}").alias(c) for c in ("candidate_id", "source", "epoch_index", "input_index", "seq")]
    )


def session_counters(inputs: DataFrame, ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Votes of every roster candidate in each session, and of other ids that ballots name."""
    counts = ballots.groupBy("session_id", F.col("candidate_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    grid = for_each_candidate(inputs.select("session_id").distinct(), roster)
    return grid.join(counts, ["session_id", "id"], "full_outer").select(
        "session_id", "id", F.coalesce("n", F.lit(0)).cast("bigint").alias("votes")
    )


def wrong_counts(steps: DataFrame, span: int | None = None) -> DataFrame:
    """Candidates whose published votes can't be right, from ``transcripts``.

    The votes in a list must be at least the earlier votes that were answered
    with success (``confirmed``), and at most these and the voters whose earlier vote
    has no reply and who never were answered with success (``possible``).  So a lost
    reply alone never makes a count wrong.  One row per session and id with a wrong
    count: how many lists are wrong, and the earliest of them.
    """
    target = ["session_id", "id"]
    # A missing sender is a voter like any other.
    voter = F.coalesce(F.concat(F.lit("="), "user"), F.lit("")).alias("voter")
    named = (F.col("action") == C.VOTE) & (F.col("candidate_id_type") == "string")
    votes = steps.where(named).select("session_id", F.col("parsed_candidate_id").alias("id"), voter, "seq", "answered", "told")
    taken = votes.where(F.col("told") == TAKEN).select(*target, "seq", F.lit(1).alias("confirmed"), F.lit(1).alias("possible"))
    settled = steps.where((F.col("told") == TAKEN) & F.col("sent")).select("session_id", voter).distinct()
    unsettled = (
        votes.where("answered is null").groupBy(*target, "voter").agg(F.min("seq").alias("seq"))
        .join(settled, ["session_id", "voter"], "left_anti")
        .select(*target, "seq", F.lit(0).alias("confirmed"), F.lit(1).alias("possible"))
    )
    listed = steps.where(F.col("told") == COUNTS).select(*PLACE, "seq", F.posexplode("told_counts").alias("at", "entry"))
    entries = listed.groupBy(*PLACE, "seq", F.col("entry.id").alias("id")).agg(F.min_by("entry.votes", "at").alias("votes")).withColumns(
        {"confirmed": F.lit(0), "possible": F.lit(0)}
    )
    events = entries.unionByName(taken.unionByName(unsettled), allowMissingColumns=True)
    counted = sums_before(events, "seq", ["confirmed", "possible"], span or default_span(steps), target)
    wrong = counted.where("votes < confirmed or votes > possible")
    first = F.min(F.struct("seq", "epoch_index", "input_index", "votes", "confirmed", "possible"))
    return wrong.groupBy(*target).agg(F.count(F.lit(1)).alias("wrong_lists"), first.alias("_f")).select(
        *target, "wrong_lists", *[F.col(f"_f.{c}").alias(c) for c in ("epoch_index", "input_index", "votes", "confirmed", "possible")]
    )
