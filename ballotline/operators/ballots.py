"""Ballots: which vote each sender's one ballot is, and every vote's outcome.

The rule: a sender's ballot is their lowest-``seq`` vote that names a roster
candidate; invalid votes never use it up; a stored ballot, placed before the
log, blocks every vote in it.  The log-wide form is one aggregation per sender
(combined map-side, so a hot sender costs one row per map task) and one join of
the sender's commands back to that aggregate, salted for hot senders.  There
is no window over a sender's history and no sequential loop.

Outcomes, checked in order: ``invalid_candidate`` when the id matches no roster
id exactly; ``already_voted`` when the sender holds a stored ballot or has a
valid vote with a lower seq; else ``accepted``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.operators import skew

ACCEPTED = "accepted"
ALREADY_VOTED = "already_voted"
INVALID_CANDIDATE = "invalid_candidate"


@dataclass(frozen=True)
class SkewSettings:
    """When a sender counts as hot, and how widely their rows are spread."""

    hot_key_rows: int = skew.HOT_KEY_ROWS
    max_hot_keys: int = skew.MAX_HOT_KEYS
    salts: int = skew.SALTS


DEFAULT_SKEW = SkewSettings()


def roster_keys(roster: DataFrame) -> DataFrame:
    """Roster ids marked valid, for an exact, case-sensitive lookup.

    Spark broadcasts the roster if it is small enough.
    """
    return roster.select(F.col("id").alias("candidate_id"), F.lit(True).alias("valid"))


def validate_candidates(cmds: DataFrame, roster: DataFrame) -> DataFrame:
    """Every vote command with ``valid``: does its candidate exist exactly?"""
    votes = cmds.where(F.col("kind") == "vote")
    return votes.join(roster_keys(roster), "candidate_id", "left").withColumn(
        "valid", F.coalesce(F.col("valid"), F.lit(False))
    )


def hot_senders(cmds: DataFrame, skew_settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Senders of very many commands, as a small constant table.

    For jobs that decide one log part by part, so that they look only once.
    """
    per_user = cmds.where(F.col("kind").isin("vote", "voted_candidate")).groupBy("user").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    hot = skew.hot_keys(per_user, ["user"], "_rows", skew_settings.hot_key_rows, skew_settings.max_hot_keys)
    return cmds.sparkSession.createDataFrame(hot.toArrow())


def decide(cmds: DataFrame, roster: DataFrame, stored: DataFrame | None = None,
           skew_settings: SkewSettings = DEFAULT_SKEW, hot: DataFrame | None = None,
           by: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes of votes and answers of ballot lookups, for the whole log.

    Returns one row per command of kind ``vote`` or ``voted_candidate`` with
    the command's columns plus ``valid`` and ``outcome`` (vote rows), and
    ``ballot_candidate_id`` and ``found`` (lookup rows: the ballot seen by a
    request, from a stored ballot or a new one with a lower seq).
    ``stored`` holds ballots placed before the log (``user``, ``candidate_id``).
    ``hot`` names the senders to spread, if these are known (``hot_senders``).
    ``by`` names columns that tell separate logs apart; a sender has a ballot in each.
    """
    voter = [*by, "user"]
    user_cmds = cmds.where(F.col("kind").isin("vote", "voted_candidate"))
    user_cmds = user_cmds.join(roster_keys(roster), "candidate_id", "left").withColumn(
        "valid", (F.col("kind") == "vote") & F.coalesce(F.col("valid"), F.lit(False))
    )
    first_valid = F.min(F.when(F.col("valid"), F.struct(F.col("seq").alias("seq"), F.col("candidate_id").alias("cid"))))
    per_user = user_cmds.groupBy(*voter).agg(F.count(F.lit(1)).alias("_rows"), first_valid.alias("_first"))
    if stored is not None:
        held = stored.select(*voter, F.col("candidate_id").alias("_stored_cid"), F.lit(True).alias("_has_stored"))
        per_user = per_user.join(held, voter, "left")
    else:
        per_user = per_user.withColumns(
            {"_stored_cid": F.lit(None).cast("string"), "_has_stored": F.lit(False)}
        )
    per_user = per_user.select(
        *voter,
        "_rows",
        F.col("_first.seq").alias("_first_seq"),
        F.col("_first.cid").alias("_first_cid"),
        "_stored_cid",
        F.coalesce(F.col("_has_stored"), F.lit(False)).alias("_has_stored"),
    )
    if hot is None:
        hot = skew.hot_keys(per_user, voter, "_rows", skew_settings.hot_key_rows, skew_settings.max_hot_keys)
    joined = skew.salted_join(user_cmds, per_user.drop("_rows"), voter, hot, "seq", skew_settings.salts)
    is_vote = F.col("kind") == "vote"
    outcome = F.when(
        is_vote,
        F.when(~F.col("valid"), F.lit(INVALID_CANDIDATE))
        .when(F.col("_has_stored"), F.lit(ALREADY_VOTED))
        .when(F.col("seq") == F.col("_first_seq"), F.lit(ACCEPTED))
        .otherwise(F.lit(ALREADY_VOTED)),
    )
    seen = F.when(~is_vote, F.when(F.col("_has_stored"), F.col("_stored_cid")).when(
        F.col("_first_seq") < F.col("seq"), F.col("_first_cid")))
    return (
        joined.withColumns({"outcome": outcome, "ballot_candidate_id": seen})
        .withColumn("found", F.when(~is_vote, F.col("ballot_candidate_id").isNotNull()))
        .withColumn("final_candidate_id", F.coalesce(F.col("_stored_cid"), F.col("_first_cid")))
        .withColumn("final_seq", F.when(~F.col("_has_stored"), F.col("_first_seq")))
        .drop("_first_seq", "_first_cid", "_stored_cid", "_has_stored")
    )


def vote_outcomes(decided: DataFrame) -> DataFrame:
    """Every vote attempt with its outcome."""
    return decided.where(F.col("kind") == "vote").select("seq", "user", "candidate_id", "outcome")


def accepted_ballots(decided: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each sender's one new ballot: their accepted vote."""
    return decided.where(F.col("outcome") == ACCEPTED).select(*by, "user", "candidate_id", "seq", "epoch_index")


def voted_candidate_asof(decided: DataFrame) -> DataFrame:
    """Each VOTED_CANDIDATE request answered from the ballots before it."""
    return decided.where(F.col("kind") == "voted_candidate").select(
        "seq", "user", "found", F.col("ballot_candidate_id").alias("candidate_id")
    )


def voted_candidate(cmds: DataFrame, ballots: DataFrame) -> DataFrame:
    """Whom each asking sender voted for, on the state after the whole log."""
    askers = cmds.where(F.col("kind") == "voted_candidate").groupBy("user").agg(F.count(F.lit(1)).alias("_n"))
    found = askers.join(ballots.select("user", "candidate_id"), "user", "left")
    return found.select("user", F.col("candidate_id").isNotNull().alias("voted"), "candidate_id")


def exclude_prior_voters(valid_votes: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid votes from senders holding no stored ballot (exact match)."""
    good = valid_votes.where(F.col("valid"))
    return good.join(stored.select("user"), "user", "left_anti").select("seq", "user", "candidate_id")


def blocked_by_stored_ballot(valid_votes: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid votes refused because the sender already held a stored ballot."""
    good = valid_votes.where(F.col("valid"))
    held = stored.select("user", F.col("candidate_id").alias("stored_candidate_id"), F.col("seq").alias("stored_seq"))
    return good.join(held, "user", "inner").select(
        "seq",
        "user",
        "candidate_id",
        "stored_candidate_id",
        "stored_seq",
        (F.col("candidate_id") == F.col("stored_candidate_id")).alias("same_candidate"),
    )


def append_ballots(stored: DataFrame, new_ballots: DataFrame) -> DataFrame:
    """All ballots after the log: stored rows unchanged, plus the new ones.

    ``new_ballots`` must come from ``decide`` with the same stored ballots, so
    no user appears in both; appending the same log again adds nothing.
    """
    kept = stored.select("user", "candidate_id", "seq", F.lit("stored").alias("source"))
    fresh = new_ballots.join(stored.select("user"), "user", "left_anti").select(
        "user", "candidate_id", "seq", F.lit("log").alias("source")
    )
    return kept.unionByName(fresh)


def candidate_by_id(cmds: DataFrame, roster: DataFrame) -> DataFrame:
    """Each distinct candidate id named in votes, with its roster row or nothing."""
    named = cmds.where(F.col("kind") == "vote").groupBy("candidate_id").agg(F.count(F.lit(1)).alias("attempts"))
    rows = roster.select(
        F.col("id").alias("candidate_id"), "name", "image", "brief_introduction", F.lit(True).alias("found")
    )
    return named.join(rows, "candidate_id", "left").select(
        "candidate_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "name",
        "image",
        "brief_introduction",
        "attempts",
    )


def orphan_ballots(stored: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored ballots naming no roster candidate (exact match)."""
    ids = roster.select(F.col("id").alias("candidate_id"))
    return stored.join(ids, "candidate_id", "left_anti").select("user", "candidate_id", "seq")


# SQL stating the expected result (DuckDB), checked by the tests.
ORPHAN_BALLOTS_SQL = """
SELECT "user", candidate_id, seq FROM voter_ballots WHERE candidate_id NOT IN (SELECT id FROM roster)
"""
