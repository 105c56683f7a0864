"""The operators agree with the sequential model on real and odd tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ballotline import jobs
from ballotline.operators import ballots as B
from tests import model


def _model_inputs(spark, base):
    t = jobs.Tables(spark, base)
    raw = [r.asDict(recursive=True) for r in t.raw.collect()]
    roster = [r.asDict() for r in t.roster.collect()]
    stored = [r.asDict() for r in t.stored.collect()]
    return t, raw, roster, stored


@pytest.fixture(scope="module")
def small(spark, small_dir):
    t, raw, roster, stored = _model_inputs(spark, small_dir)
    return t, model.replay(raw, roster), model.replay(raw, roster, stored, opening=True)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    t, raw, roster, stored = _model_inputs(spark, odd_dir)
    return t, model.replay(raw, roster), model.replay(raw, roster, stored, opening=True)


def test_kinds_quarantine_and_reports(small):
    t, expected, _ = small
    kinds = {r.seq: r.kind for r in t.cmds.where(F.col("class") == "advance").select("seq", "kind").collect()}
    assert kinds == expected.kinds
    quarantine = {r.seq: r.reason for r in t.cmds.where(F.col("kind") == "quarantined").collect()}
    assert quarantine == expected.quarantine
    reports = {r.seq: r.payload for r in t.cmds.where(F.col("kind") == "inspect").collect()}
    assert reports == expected.reports


def test_outcomes_ballots_and_tally(small):
    t, expected, _ = small
    assert {r.seq: r.outcome for r in B.vote_outcomes(t.decided).collect()} == expected.outcomes
    assert {r.user: (r.candidate_id, r.seq) for r in t.ballots.collect()} == expected.ballots
    assert {r.id: r.votes for r in t.tallies.collect()} == expected.counts


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_odd_tables_quarantine(odd):
    t, expected, _ = odd
    quarantine = {r.seq: r.reason for r in t.cmds.where(F.col("kind") == "quarantined").collect()}
    assert quarantine == expected.quarantine


def test_quarantine_by_epoch(small, spark, small_dir):
    t, expected, _ = small
    epochs = {r.seq: r.epoch_index for r in t.log.select("seq", "epoch_index").collect()}
    counts, inputs = {}, {}
    for seq, epoch in epochs.items():
        inputs[epoch] = inputs.get(epoch, 0) + 1
    for seq, reason in expected.quarantine.items():
        key = (epochs[seq], reason)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.epoch_index, r.reason): (r.quarantined, round(r.share, 9)) for r in jobs.quarantine_by_epoch(spark, small_dir).collect()}
    assert got == {k: (v, round(v / inputs[k[0]], 9)) for k, v in counts.items()}


def test_lead_changes_brute_force(small, spark, small_dir):
    t, expected, _ = small
    ids = sorted((r.id for r in t.roster.collect()), key=lambda s: s.encode("utf-8"))
    counts = {i: 0 for i in ids}
    leader, changes = ids[0], {}
    for user, (cid, seq) in sorted(expected.ballots.items(), key=lambda kv: kv[1][1]):
        counts[cid] += 1
        best = min(ids, key=lambda i: (-counts[i], i.encode("utf-8")))
        if best != leader:
            changes[seq] = (best, leader, counts[best])
            leader = best
    got = {r.seq: (r.leader, r.previous_leader, r.leader_votes) for r in jobs.lead_changes(spark, small_dir).collect()}
    assert got == changes
