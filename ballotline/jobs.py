"""Jobs over a folder of the service's tables, one function per report.

Each function takes a ``SparkSession`` and the folder holding the tables
(``rollup_inputs``, ``roster``, ``voter_ballots``, ``cli_submissions`` and
``indexed_notices``, each as ``<name>.parquet``) and returns a DataFrame.
Jobs that must write tables (notices, ballots, replays) write below the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.

"From empty state" jobs ignore stored ballots and the roster's counters;
"from stored state" jobs continue from both.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import session
from ballotline.operators import activity as A
from ballotline.operators import audit as AU
from ballotline.operators import ballots as B
from ballotline.operators import commands as C
from ballotline.operators import influence as IN
from ballotline.operators import leaders as L
from ballotline.operators import links as LI
from ballotline.operators import spelling as SP
from ballotline.operators import tallies as T
from ballotline.operators.buckets import SeqRange, seq_range
from ballotline.plans import batches as BA
from ballotline.plans import nightly as NI
from ballotline.plans import published as PU
from ballotline.plans import replay as R
from ballotline.plans import sessions as SE
from ballotline.schemas import QUARANTINE, SESSION_INPUTS, SESSION_NOTICES
from ballotline.sources import inputs as I
from ballotline.sources import notices as N
from ballotline.sources import roster as RO
from ballotline.sources import state as S
from ballotline.sources import store as ST
from ballotline.sources import submissions as SUB
from ballotline.sources.roster import for_each_candidate


SUBMISSION_REPLIES = "submission_id BIGINT, network STRING, reply STRING, reason STRING"
RESTORED_BALLOTS = (
    "session_id STRING, user STRING, candidate_id STRING, source STRING, epoch_index BIGINT, input_index BIGINT, "
    "seq BIGINT, session STRING"
)

_COMMANDS: dict[tuple, str] = {}


def _log_version(path: str) -> tuple | None:
    """Paths, sizes and modification times of a local log's files; None elsewhere."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.exists(local):
        return None
    files = [local] if os.path.isfile(local) else sorted(
        os.path.join(d, f) for d, _, names in os.walk(local) for f in names if not f.startswith((".", "_"))
    )
    return tuple((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files)


@dataclass
class Tables:
    """The service's tables under one folder, read with declared schemas."""

    spark: SparkSession
    base_dir: str
    skew: B.SkewSettings = B.DEFAULT_SKEW

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        session.configure(self.spark)
        return I.read_raw_inputs(self.spark, self.path("rollup_inputs"))

    @cached_property
    def log(self) -> DataFrame:
        """The collapsed log, one row per seq."""
        return I.collapse_copies(self.raw)

    @cached_property
    def cmds(self) -> DataFrame:
        """The routed commands, decoded once and stored as a typed table.

        Decoding and JSON parsing are the costliest per-row work, and many
        branches read the result; reading it back also lets each branch scan
        only its columns, with filters on ``kind`` pushed into the scan.  The
        table is reused by later jobs of the same session while the log's
        files are unchanged (same paths, sizes and modification times).
        """
        version = _log_version(self.path("rollup_inputs"))
        key = (id(self.spark), version)
        if version is not None and key in _COMMANDS:
            return self.spark.read.parquet(_COMMANDS[key])
        path = self.work_dir("commands")
        table = C.materialize(C.commands(self.log), path)
        if version is not None:
            _COMMANDS[key] = path
        return table

    @cached_property
    def roster(self) -> DataFrame:
        return RO.check_roster(RO.read_roster(self.spark, self.path("roster")))

    @cached_property
    def stored(self) -> DataFrame:
        return S.read_ballots(self.spark, self.path("voter_ballots"))

    @cached_property
    def submissions(self) -> DataFrame:
        return S.read_submissions(self.spark, self.path("cli_submissions"))

    @cached_property
    def indexed(self) -> DataFrame:
        return N.read_indexed_notices(self.spark, self.path("indexed_notices"))

    @cached_property
    def session_inputs(self) -> DataFrame:
        session.configure(self.spark)
        return self.spark.read.schema(SESSION_INPUTS).parquet(self.path("session_inputs"))

    @cached_property
    def session_notices(self) -> DataFrame:
        return self.spark.read.schema(SESSION_NOTICES).parquet(self.path("session_notices"))

    @cached_property
    def seqs(self) -> SeqRange:
        """Seq range of the raw log; reads only the seq column."""
        return seq_range(self.raw.select("seq"))

    @cached_property
    def span(self) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return self.seqs.span(min_buckets=2 * cores)

    @cached_property
    def decided(self) -> DataFrame:
        """Vote outcomes and lookup answers from empty state."""
        return B.decide(self.cmds, self.roster, None, self.skew)

    @cached_property
    def decided_from_state(self) -> DataFrame:
        return B.decide(self.cmds, self.roster, self.stored, self.skew)

    @cached_property
    def ballots(self) -> DataFrame:
        """New ballots from empty state: user, candidate_id, seq, epoch_index."""
        return B.accepted_ballots(self.decided)

    @cached_property
    def new_ballots_after_stored(self) -> DataFrame:
        return B.accepted_ballots(self.decided_from_state)

    @cached_property
    def tallies(self) -> DataFrame:
        return T.tally(self.ballots, self.roster)

    def work_dir(self, name: str) -> str:
        return session.fresh_dir(self.spark, name)


# Sources and routing


def input_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log, one typed row per distinct seq."""
    return I.input_log(Tables(spark, base_dir).raw)


def split_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every input: advance, inspect or bad_request_type."""
    return I.split_requests(Tables(spark, base_dir).raw)


def decode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_payloads(Tables(spark, base_dir).cmds)


def parse_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.parse_commands(Tables(spark, base_dir).cmds)


def route_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.route_actions(Tables(spark, base_dir).cmds)


def quarantine_inputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table, written anew by every run and read back."""
    out = out_dir or ST.standing_folder(spark, "quarantine", base_dir)
    ST.publish(C.quarantine_inputs(Tables(spark, base_dir).cmds), out)
    return spark.read.schema(QUARANTINE).parquet(ST.published(spark, out))


def fallback_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fallback_replies(Tables(spark, base_dir).cmds)


def spoofed_user_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.spoofed_user_fields(Tables(spark, base_dir).cmds)


def inspect_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspect payloads echoed as reports; written as a table and read back."""
    t = Tables(spark, base_dir)
    out = t.work_dir("reports")
    I.inspect_reports(t.log).write.parquet(out)
    return spark.read.parquet(out)


def load_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked roster; the default is seeded only where no roster exists."""
    return RO.roster_table(RO.load_roster(spark, Tables(spark, base_dir).path("roster")))


def encode_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return SUB.encode_submissions(Tables(spark, base_dir).submissions)


def preflight_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return SUB.preflight(Tables(spark, base_dir).submissions)


def notices_by_epoch(spark: SparkSession, base_dir: str, session_id: str | None = None,
                     epoch_index: int | None = None) -> DataFrame:
    return N.notices_by_epoch(Tables(spark, base_dir).indexed, session_id, epoch_index)


def notice_reply_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = N.notices_by_epoch(Tables(spark, base_dir).indexed)
    return AU.notice_reply_summary(decoded)


# Ballots


def validate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.validate_candidates(t.cmds, t.roster).select("seq", "user", "candidate_id", "valid")


def exclude_prior_voters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.exclude_prior_voters(B.validate_candidates(t.cmds, t.roster), t.stored)


def blocked_by_stored_ballot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.blocked_by_stored_ballot(B.validate_candidates(t.cmds, t.roster), t.stored)


def accepted_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).ballots


def vote_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.vote_outcomes(Tables(spark, base_dir).decided)


def voted_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.voted_candidate(t.cmds, t.ballots)


def voted_candidate_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.voted_candidate_asof(Tables(spark, base_dir).decided)


def candidate_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.candidate_by_id(t.cmds, t.roster)


def updated_store(t: Tables, state_dir: str | None = None) -> tuple[ST.BallotStore, str]:
    """The store after the folder's log was applied to it, and the log's name there.

    The store at ``state_dir`` begins with the folder's stored ballots and
    counters; later logs continue from what earlier ones left.  Without
    ``state_dir`` the folder's tables have a store of their own, found again as
    long as they stay the same.
    """
    counters = t.roster.select("id", "votes")
    log = ST.fingerprint(t.cmds.where(F.col("kind") == "vote").select("seq", "user", "candidate_id"))
    if state_dir is None:
        state_dir = f"{session.checkpoint_root(t.spark)}/state-{log}-{ST.fingerprint(t.stored, counters)}"
    store = ST.BallotStore(t.spark, state_dir)
    store.open(t.stored, counters)
    store.apply(log, t.cmds, t.roster)
    return store, log


def append_ballots(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """All ballots in the store once the log's new ones are added; a second run adds none."""
    store, _ = updated_store(Tables(spark, base_dir), state_dir)
    return store.ballots().select("user", "candidate_id", "seq", "source")


def orphan_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.orphan_ballots(t.stored, t.roster)


# Tallies


def tally(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).tallies


def top_candidates(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """From the raw log: candidates ranked by votes, top ``k``."""
    return T.top_candidates(Tables(spark, base_dir).tallies, k)


def list_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.list_candidates(t.tallies, t.roster)


def vote_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.vote_share(Tables(spark, base_dir).tallies)


def increment_tally(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored counters plus the log's new ballots, stored as the next counters."""
    store, log = updated_store(Tables(spark, base_dir), state_dir)
    return store.counters(log).select("id", "stored_votes", "new_votes", "votes")


def tally_asof(spark: SparkSession, base_dir: str, at_seq: int | None = None) -> DataFrame:
    """Tallies as of ``at_seq``; by default the middle of the log's seq range."""
    t = Tables(spark, base_dir)
    if at_seq is None:
        at_seq = (t.seqs.low + t.seqs.high) // 2
    return T.tally_asof(t.ballots, t.roster, at_seq)


def reconcile_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.reconcile_tallies(t.roster, t.stored)


def running_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.running_tally(t.ballots, t.span)


def list_candidates_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    reads = t.cmds.where(F.col("kind") == "list_all")
    return T.list_candidates_asof(T.standings_asof(reads, t.ballots, t.roster, span=t.span))


def top_candidates_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    reads = t.cmds.where(F.col("kind") == "top_candidates")
    return T.top_candidates_asof(T.standings_asof(reads, t.ballots, t.roster, span=t.span, keep=("quantity",)))


def standings_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    epochs = t.cmds.where((F.col("class") == "advance") & F.col("epoch_index").isNotNull()).select("epoch_index")
    return T.standings_by_epoch(t.ballots, epochs, t.roster)


def standings_without_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each candidate, how the others would stand had they never run."""
    t = Tables(spark, base_dir)
    return T.standings_without_candidate(B.validate_candidates(t.cmds, t.roster), t.roster)


def standings_seen_by_voters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which standings each voter had last been shown when they voted."""
    t = Tables(spark, base_dir)
    return IN.standings_seen_by_voters(t.cmds, t.ballots, t.roster, t.span)


def lead_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.lead_changes(t.ballots, t.roster, t.span)


def daily_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = Tables(spark, base_dir).decided.where(F.col("outcome") == B.ACCEPTED)
    return T.daily_votes(accepted)


# Replies and replays


def render_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.replies(t.cmds, t.roster, R.EMPTY, t.span, t.skew, decided=t.decided).select("seq", "reply")


def write_notices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notices from empty state, partitioned by epoch; a rerun replaces those of the run before."""
    t = Tables(spark, base_dir)
    out = out_dir or ST.standing_folder(spark, "notices", base_dir)
    ST.publish(R.notices(t.cmds, t.roster, R.EMPTY, t.span, t.skew, t.decided), out, ("epoch_index",))
    return N.read_notices(spark, ST.published(spark, out))


def replay_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the raw log from empty state; returns the notices it wrote."""
    t = Tables(spark, base_dir)
    paths = R.replay(t.cmds, t.roster, out_dir or t.work_dir("replay"), R.EMPTY, t.span, t.skew)
    return N.read_notices(spark, paths["notices"])


def replay_from_state(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      state_dir: str | None = None) -> DataFrame:
    """Continue from the stored counters and ballots; returns every reply.

    New ballots and counters go to the store, where the next log finds them.
    """
    t = Tables(spark, base_dir)
    store, log = updated_store(t, state_dir)
    ballots, opening = store.before(log)
    out = out_dir or t.work_dir("replay-from-state")
    state = R.State(ballots, opening)
    paths = R.replay(t.cmds, t.roster, out, state, t.span, t.skew)
    # the replies are rendered again: few bytes to read, where the notices hold each one in full
    cmds, decided = (spark.read.parquet(paths[name]) for name in ("commands", "decisions"))
    return R.replies(cmds, t.roster, state, t.span, t.skew, decided=decided).select("seq", "reply")


def replay_in_batches(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replay epoch by epoch with stored state and commit markers; all notices."""
    t = Tables(spark, base_dir)
    return BA.replay_in_batches(t.cmds, t.roster, root or t.work_dir("batches"), t.span, t.skew)


def epoch_rollforward(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Standings per epoch, each epoch rolled forward from the stored state."""
    t = Tables(spark, base_dir)
    return BA.epoch_rollforward(t.cmds, t.roster, root or t.work_dir("rollforward"), t.skew)


def nightly_corrections(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        since: dt.date | None = None) -> DataFrame:
    """Run the service once per landing day; returns the published replies that later runs corrected.

    Every run's replies and the ballots and counters after the last one are
    kept in ``out_dir``.  With ``since``, only that day's run and later ones are done
    (again), from the ballots that the earlier runs stored there.
    """
    t = Tables(spark, base_dir)
    roster = RO.load_roster(spark, t.path("roster"))
    out = out_dir or ST.standing_folder(spark, "nights", base_dir)
    first, earlier = None, None
    if since is not None:
        first = since.toordinal() - dt.date(1970, 1, 1).toordinal()
        earlier = spark.read.schema(NI.HISTORY).parquet(ST.published(spark, f"{out}/ballots")).where(F.col("run") < first)
    nights = NI.run_nights(t.cmds, roster, t.span, first, earlier, t.skew)
    ST.publish(R.rendered(nights.answers.sortWithinPartitions("run"), roster), f"{out}/replies", ("run",))
    ST.publish(nights.history, f"{out}/ballots")
    current = nights.history.groupBy("user").agg(F.min_by("candidate_id", "seq").alias("candidate_id"))
    ST.publish(T.tally(current, roster), f"{out}/counters")
    told = spark.read.schema("seq BIGINT, reply STRING, corrected BOOLEAN, run INT").parquet(ST.published(spark, f"{out}/replies"))
    return told.where("corrected").select(F.date_from_unix_date("run").alias("run_date"), "seq", "reply")


def notice_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies of recorded sessions that a fresh replay gives differently."""
    t = Tables(spark, base_dir)
    return SE.notice_diff(t.session_inputs, t.session_notices, t.roster)


def restore_ballots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ballots of every recorded session, rebuilt from its inputs and published replies.

    Each session's ballots and vote counters are written apart from those of
    others; ``restored_state`` reads them for a run that continues the session.
    """
    t = Tables(spark, base_dir)
    out = out_dir or ST.standing_folder(spark, "restored", base_dir)
    steps = PU.transcripts(t.session_inputs, t.session_notices)
    ballots = PU.restore_ballots(steps, t.roster, t.skew)
    ST.publish(ballots.withColumn("session", F.col("session_id")), f"{out}/ballots", ("session",))
    restored = spark.read.schema(RESTORED_BALLOTS).parquet(ST.published(spark, f"{out}/ballots"))
    counters = PU.session_counters(steps, restored, t.roster)
    ST.publish(counters.withColumn("session", F.col("session_id")), f"{out}/counters", ("session",))
    return restored.drop("seq", "session")


def restored_state(spark: SparkSession, folder: str, session_id: str) -> tuple[DataFrame, DataFrame]:
    """A restored session's ballots and counters, as ``BallotStore.open`` takes them."""
    tables = {"ballots": RESTORED_BALLOTS, "counters": "session_id STRING, id STRING, votes BIGINT, session STRING"}
    ballots, counters = (
        spark.read.schema(schema).parquet(ST.published(spark, f"{folder}/{name}")).where(F.col("session") == session_id)
        for name, schema in tables.items()
    )
    return ballots.select("user", "candidate_id", "seq"), counters.select("id", "votes")


def verify_published_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote counts in published candidate lists that the published votes contradict."""
    t = Tables(spark, base_dir)
    return PU.wrong_counts(PU.transcripts(t.session_inputs, t.session_notices))


def submission_replies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reply every typed command gets on its network.

    Each network's notices, ballots and final tallies are written apart from
    those of others; a rerun replaces them.
    """
    t = Tables(spark, base_dir)
    out = out_dir or ST.standing_folder(spark, "networks", base_dir)
    replies, ballots = SE.submission_replies(t.submissions, t.roster)
    ST.publish(replies.withColumn("deployment", F.col("network")), f"{out}/replies", ("deployment",))
    ST.publish(ballots.withColumn("deployment", F.col("network")), f"{out}/ballots", ("deployment",))
    counts = ballots.groupBy("network", F.col("candidate_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    networks = for_each_candidate(t.submissions.select("network").distinct(), t.roster)
    tallies = networks.join(counts, ["network", "id"], "left").select(
        "network", "id", F.coalesce("n", F.lit(0)).cast("bigint").alias("votes"), F.col("network").alias("deployment")
    )
    ST.publish(tallies, f"{out}/tallies", ("deployment",))
    return spark.read.schema(SUBMISSION_REPLIES).parquet(ST.published(spark, f"{out}/replies"))


# Audits


def misspelt_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders left without a ballot only by the spelling of their vote."""
    t = Tables(spark, base_dir)
    return SP.misspelt_votes(C.parse_commands(t.cmds), t.ballots, t.roster)


def linked_voters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses linked by claimed identities, to see whether one person holds several ballots."""
    t = Tables(spark, base_dir)
    return LI.linked_voters(C.spoofed_user_fields(t.cmds), t.ballots)


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.dedupe_redeliveries(Tables(spark, base_dir).raw)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.late_arrivals(Tables(spark, base_dir).raw)


def validate_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.validate_metadata(Tables(spark, base_dir).log)


def sender_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.sender_case_variants(Tables(spark, base_dir).log)


def index_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AU.index_consistency(t.log, t.span)


def quarantine_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined inputs per epoch and reason, with their share of the epoch."""
    return AU.quarantine_by_epoch(Tables(spark, base_dir).cmds)


def inspect_payload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.inspect_payload_summary(Tables(spark, base_dir).log)


def duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.duplicate_submissions(Tables(spark, base_dir).submissions)


# Activity


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.outcome_counts(t.cmds, t.decided)


def turnout_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.turnout_by_epoch(t.cmds, t.ballots)


def sender_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.sender_activity(t.cmds, t.decided)


def top_senders(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return A.top_senders(Tables(spark, base_dir).cmds, k)


def repeat_vote_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.repeat_vote_attempts(Tables(spark, base_dir).decided)


def invalid_candidate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.invalid_candidate_ids(Tables(spark, base_dir).decided)


def voted_candidate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.voted_candidate_answers(Tables(spark, base_dir).decided)


def refusal_rate_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.refusal_rate_by_epoch(Tables(spark, base_dir).decided)


def approx_distinct_voters_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_voters_by_epoch(Tables(spark, base_dir).log)


def approx_top_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_top_senders(Tables(spark, base_dir).cmds)


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_arrival_delay_quantiles(Tables(spark, base_dir).log)


def sample_ballots(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return A.sample_ballots(Tables(spark, base_dir).ballots, fraction, seed)


def sender_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.sender_anomaly_scores(t.cmds, t.decided)
