"""Reports on votes, ballots and tallies agree with the sequential model."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotline import jobs
from ballotline.functions import jsoncmd
from ballotline.operators import audit
from tests import model


@pytest.fixture(scope="module")
def world(spark, small_dir):
    """The tables as Python rows, every vote in log order, and replays from empty and from stored state."""
    t = jobs.Tables(spark, small_dir)
    raw = [r.asDict(recursive=True) for r in t.raw.collect()]
    roster = [r.asDict() | {"image": "", "brief_introduction": ""} for r in t.roster.collect()]
    stored = [r.asDict() for r in t.stored.collect()]
    votes = {}
    for r in model.collapse(raw):
        user = (r["metadata"] or {}).get("msg_sender")
        routed = model.route(r["payload"], user) if r["request_type"] == "advance_state" else None
        if routed is not None and routed.kind == "vote":
            votes[r["seq"]] = (user, routed.candidate_id)
    return raw, roster, stored, votes, model.replay(raw, roster), model.replay(raw, roster, stored, opening=True)


def test_votes_against_roster_and_stored_ballots(spark, small_dir, world):
    _, roster, stored, votes, _, _ = world
    ids, held = {c["id"] for c in roster}, {b["user"]: b["candidate_id"] for b in stored}
    got = {r.seq: r.valid for r in jobs.validate_candidates(spark, small_dir).collect()}
    assert got == {seq: cid in ids for seq, (_, cid) in votes.items()}
    valid = {seq: v for seq, v in votes.items() if v[1] in ids}
    got = {r.seq: (r.user, r.candidate_id) for r in jobs.exclude_prior_voters(spark, small_dir).collect()}
    assert got == {seq: v for seq, v in valid.items() if v[0] not in held}
    got = {r.seq: (r.stored_candidate_id, r.same_candidate) for r in jobs.blocked_by_stored_ballot(spark, small_dir).collect()}
    assert got == {seq: (held[u], held[u] == cid) for seq, (u, cid) in valid.items() if u in held}
    got = {r.candidate_id: (r.found, r.attempts) for r in jobs.candidate_by_id(spark, small_dir).collect()}
    assert got == {cid: (cid in ids, n) for cid, n in Counter(cid for _, cid in votes.values()).items()}


def test_final_answers_and_fixed_replies(spark, small_dir, world):
    raw, _, _, _, empty, _ = world
    askers = {
        r["metadata"]["msg_sender"] for r in model.collapse(raw) if empty.kinds.get(r["seq"]) == "voted_candidate"
    }
    got = {r.user: (r.voted, r.candidate_id) for r in jobs.voted_candidate(spark, small_dir).collect()}
    assert got == {u: (u in empty.ballots, empty.ballots.get(u, (None,))[0]) for u in askers}
    got = {r.seq: (r.kind, r.reply) for r in jobs.fallback_replies(spark, small_dir).collect()}
    assert got == {seq: (k, empty.replies[seq]) for seq, k in empty.kinds.items() if k in ("empty", "unknown")}


def test_ballots_and_counters_continue_from_stored_state(spark, small_dir, world):
    _, roster, stored, _, _, after = world
    rows = jobs.append_ballots(spark, small_dir).collect()
    assert len(rows) == len(stored) + len(after.ballots)
    assert {r.user: (r.candidate_id, r.seq) for r in rows if r.source == "log"} == after.ballots
    got = {r.id: (r.stored_votes, r.votes) for r in jobs.increment_tally(spark, small_dir).collect()}
    assert got == {c["id"]: (c["votes"], after.counts[c["id"]]) for c in roster}


def test_tallies(spark, small_dir, world):
    _, roster, _, votes, empty, _ = world
    rows = jobs.list_candidates(spark, small_dir).collect()
    assert [(r.id, r.votes) for r in rows] == sorted(empty.counts.items())
    total = sum(empty.counts.values())
    got = {r.id: r.share for r in jobs.vote_share(spark, small_dir).collect()}
    assert got == pytest.approx({cid: n / total for cid, n in empty.counts.items()})
    middle = sorted(votes)[len(votes) // 2]
    before = Counter(cid for cid, seq in empty.ballots.values() if seq < middle)
    got = {r.id: r.votes for r in jobs.tally_asof(spark, small_dir, middle).collect()}
    assert got == {c["id"]: before[c["id"]] for c in roster}


def test_standings_without_each_candidate(spark, small_dir, world):
    _, roster, _, votes, empty, _ = world
    expected = {}
    for gone in empty.counts:
        counts, voted = {cid: 0 for cid in empty.counts if cid != gone}, set()
        for _, (user, cid) in sorted(votes.items()):
            if cid in counts and user not in voted:
                voted.add(user)
                counts[cid] += 1
        for rank, (cid, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 1):
            expected[gone, cid] = (n, n - empty.counts[cid], rank)
    rows = jobs.standings_without_candidate(spark, small_dir).collect()
    assert {(r.withdrawn, r.id): (r.votes, r.gained, r["rank"]) for r in rows} == expected
    assert len(rows) == len(roster) * (len(roster) - 1)


def test_quantities_with_tiny_fractions(spark):
    numbers = {"2.0": 2, "-3.000": -3, "2.00000000000000000001": None, "2.5": None, "12345678901234567890123": None, "1e2": 100}
    value = F.try_parse_json(F.col("n"))
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select(
        "n", jsoncmd.integral_quantity(value, jsoncmd.json_type(value)).alias("q")
    )
    assert {r.n: r.q for r in rows.collect()} == numbers


def test_reply_summary_is_strict(spark):
    texts = {"{}": "empty_object", "{} junk": "other", '{"message": "Success"}': "success", "[]": "list", None: "other"}
    decoded = spark.createDataFrame([(str(t), 1, t) for t in texts], "session_id string, epoch_index bigint, text string")
    got = {r.session_id: r.category for r in audit.notice_reply_summary(decoded).collect()}
    assert got == {str(t): category for t, category in texts.items()}
