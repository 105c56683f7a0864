"""Activity reports agree with counts taken from the sequential model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ballotline import jobs
from ballotline.operators.activity import sender_anomaly_scores
from ballotline.operators.ballots import decide
from ballotline.operators.commands import commands, materialize
from ballotline.session import fresh_dir
from ballotline.sources.inputs import collapse_copies
from ballotline.sources.roster import default_roster
from tests import model
from tests.helpers import raw_log


@pytest.fixture(scope="module")
def world(spark, small_dir):
    t = jobs.Tables(spark, small_dir)
    raw = [r.asDict(recursive=True) for r in t.raw.collect()]
    roster = [r.asDict() for r in t.roster.collect()]
    result = model.replay(raw, roster)
    rows = {}
    for r in model.collapse(raw):
        md = r["metadata"] or {}
        routed = model.route(r["payload"], md.get("msg_sender")) if r["request_type"] == "advance_state" else None
        rows[r["seq"]] = (r, md, routed)
    return result, rows


def _votes(world):
    result, rows = world
    for seq, outcome in result.outcomes.items():
        r, md, routed = rows[seq]
        yield seq, md["msg_sender"], routed.candidate_id, outcome, md.get("epoch_index")


def test_sender_activity(spark, small_dir, world):
    result, rows = world
    expected = defaultdict(lambda: [0, 0, False, 0, 0, None, None])
    for seq, (r, md, routed) in rows.items():
        if r["request_type"] != "advance_state" or md.get("msg_sender") is None:
            continue
        e = expected[md["msg_sender"]]
        e[0] += 1
        e[1] += routed.kind == "vote"
        e[5] = seq if e[5] is None else min(e[5], seq)
        e[6] = seq if e[6] is None else max(e[6], seq)
    for seq, user, _, outcome, _ in _votes(world):
        e = expected[user]
        e[2] |= outcome == "accepted"
        e[3] += outcome == "already_voted"
        e[4] += outcome == "invalid_candidate"
    got = {r.msg_sender: list(r)[1:] for r in jobs.sender_activity(spark, small_dir).collect()}
    assert got == {k: v for k, v in expected.items()}


def test_repeat_votes_and_invalid_ids(spark, small_dir, world):
    result, _ = world
    repeat = defaultdict(lambda: [None, 0, 0, None])
    invalid = defaultdict(lambda: [0, set()])
    for seq, user, cid, outcome, _ in _votes(world):
        if outcome == "already_voted":
            e = repeat[user]
            e[0] = result.ballots[user][0]
            e[1] += 1
            e[2] += cid == result.ballots[user][0]
            e[3] = seq if e[3] is None else min(e[3], seq)
        if outcome == "invalid_candidate":
            invalid[cid][0] += 1
            invalid[cid][1].add(user)
    got = {r.user: list(r)[1:] for r in jobs.repeat_vote_attempts(spark, small_dir).collect()}
    assert got == dict(repeat)
    got = {r.candidate_id: (r.attempts, r.users) for r in jobs.invalid_candidate_ids(spark, small_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in invalid.items()}


def test_lookup_answers_and_refusals(spark, small_dir, world):
    result, rows = world
    answers = defaultdict(lambda: [0, set()])
    for seq, (r, md, routed) in rows.items():
        if routed is not None and routed.kind == "voted_candidate":
            user = md["msg_sender"]
            ballot = result.ballots.get(user)
            answer = "never" if ballot is None else ("found" if ballot[1] < seq else "votes_later")
            answers[answer][0] += 1
            answers[answer][1].add(user)
    got = {r.answer: (r.requests, r.users) for r in jobs.voted_candidate_answers(spark, small_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in answers.items()}
    per = defaultdict(Counter)
    for _, _, _, outcome, epoch in _votes(world):
        per[epoch][outcome] += 1
    got = {r.epoch_index: (r.attempts, r.accepted, r.already_voted, r.invalid_candidate)
           for r in jobs.refusal_rate_by_epoch(spark, small_dir).collect()}
    assert got == {e: (sum(c.values()), c["accepted"], c["already_voted"], c["invalid_candidate"])
                   for e, c in per.items() if e is not None}


def test_turnout_daily_and_running(spark, small_dir, world):
    result, rows = world
    epoch_of = {seq: md.get("epoch_index") for seq, (r, md, _) in rows.items()}
    turnout = defaultdict(lambda: [0, set(), 0, 0])
    for seq, (r, md, routed) in rows.items():
        e = md.get("epoch_index")
        if e is None:
            continue
        turnout[e][0] += 1
        if md.get("msg_sender") is not None:
            turnout[e][1].add(md["msg_sender"])
        turnout[e][2] += routed is not None and routed.kind == "vote"
    for user, (cid, seq) in result.ballots.items():
        turnout[epoch_of[seq]][3] += 1
    running, expected = 0, {}
    for e in sorted(turnout):
        running += turnout[e][3]
        expected[e] = (turnout[e][0], len(turnout[e][1]), turnout[e][2], turnout[e][3], running)
    got = {r.epoch_index: tuple(r)[1:] for r in jobs.turnout_by_epoch(spark, small_dir).collect()}
    assert got == expected
    daily = Counter()
    for user, (cid, seq) in result.ballots.items():
        ts = rows[seq][1].get("timestamp")
        if ts and ts > 0:
            daily[(dt.datetime.fromtimestamp(ts, dt.timezone.utc).date(), cid)] += 1
    got = {(r.day, r.candidate_id): r.ballots for r in jobs.daily_votes(spark, small_dir).collect()}
    assert got == dict(daily)
    counts, running_rows = Counter(), {}
    for user, (cid, seq) in sorted(result.ballots.items(), key=lambda kv: kv[1][1]):
        counts[cid] += 1
        running_rows[seq] = (cid, counts[cid])
    got = {r.seq: (r.candidate_id, r.votes) for r in jobs.running_tally(spark, small_dir).collect()}
    assert got == running_rows


def test_sender_profiles_are_worked_out_once(spark):
    # made-up inputs: one sender polls, the others vote once
    log = raw_log(spark, [(n, f"0x{n % 4 * (n < 8)}", '{"action": "LIST_ALL"}' if n > 3 else '{"action": "VOTE", "candidate_id": "C01"}')
                          for n in range(40)])
    cmds = materialize(commands(collapse_copies(log)), fresh_dir(spark, "commands"))
    scores = sender_anomaly_scores(cmds, decide(cmds, default_roster(spark)))
    assert {r["msg_sender"]: (r["inputs"], r["votes"], r["reads"]) for r in scores.collect()} == {
        "0x0": (34, 1, 33), "0x1": (2, 1, 1), "0x2": (2, 1, 1), "0x3": (2, 1, 1)
    }
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
