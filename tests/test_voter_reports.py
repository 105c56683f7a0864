"""Misspelt votes, and the standings voters had seen, against plain Python."""

from __future__ import annotations

import json
import unicodedata

import pytest

from ballotline import jobs, schemas
from ballotline.operators import ballots as B
from ballotline.operators import commands as C
from ballotline.operators.ballots import SkewSettings
from ballotline.operators.influence import last_reads
from ballotline.operators.spelling import misspelt_votes
from ballotline.session import fresh_dir
from ballotline.sources.inputs import collapse_copies
from tests import model
from tests.helpers import raw_log


def lenient(text):
    kept = (c for c in unicodedata.normalize("NFKC", text) if unicodedata.category(c) not in ("Zs", "Zl", "Zp", "Cc", "Cf"))
    return "".join(c.upper() if c.isascii() else c for c in kept)


def _world(spark, base):
    t = jobs.Tables(spark, base)
    raw = [r.asDict(recursive=True) for r in t.raw.collect()]
    return raw, [r.asDict() for r in t.roster.collect()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_misspelt_votes(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw, roster = _world(spark, base)
    ballots = model.replay(raw, roster).ballots
    expected = {}
    for r in model.collapse(raw):
        user = (r["metadata"] or {}).get("msg_sender")
        if r["request_type"] != "advance_state" or user is None or user in ballots or user in expected:
            continue
        text, reason = model.decode(r["payload"])
        try:
            value = json.loads(text) if text and not reason else None
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        action, named = value.get("action"), value.get("candidate_id")
        if isinstance(action, str) and isinstance(named, str) and lenient(action) == "VOTE":
            meant = [c["id"] for c in roster if lenient(c["id"]) == lenient(named)]
            if len(meant) == 1:
                expected[user] = (r["seq"], action, named, meant[0])
    got = {r.user: tuple(r)[1:] for r in jobs.misspelt_votes(spark, base).collect()}
    assert got == expected


def test_misspelt_votes_of_every_kind(spark):
    def vote(action, named):
        return json.dumps({"action": action, "candidate_id": named})

    # Made-up commands; the roster has two ids that differ only in case.
    rows = [
        (1, "a", vote("vote", "C01")), (2, "b", vote("VOTE", " c01​")), (3, "c", vote("ＶＯＴＥ", "Ｃ０１")),
        (4, "d", vote("VOTE", "c02")), (5, "e", vote("VOTE", "C01")), (6, "e", vote("vote", "C01")),
        (7, "f", vote("VOTES", "C01")), (8, "a", vote("VOTE", "c01")), (9, "g", vote("V OTE\n", "É")),
        (10, "h", vote("VOTE", "é")), (11, "i", json.dumps({"action": "vote", "candidate_id": 1})), (12, "j", ""),
    ]
    roster = spark.createDataFrame([(i, i, 0, None, None) for i in ("C01", "C02", "c02", "É")], schemas.ROSTER)
    cmds = C.materialize(C.commands(collapse_copies(raw_log(spark, rows))), fresh_dir(spark, "commands"))
    ballots = B.accepted_ballots(B.decide(cmds, roster))
    got = {r.user: (r.seq, r.meant_id) for r in misspelt_votes(C.parse_commands(cmds), ballots, roster).collect()}
    assert got == {"a": (1, "C01"), "b": (2, "C01"), "c": (3, "C01"), "g": (9, "É")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_standings_seen_by_voters(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw, roster = _world(spark, base)
    result = model.replay(raw, roster)
    won = {seq: (user, cid) for user, (cid, seq) in result.ballots.items()}
    counts = {c["id"]: 0 for c in roster}
    last, expected = {}, {}
    for r in model.collapse(raw):
        user, kind = (r["metadata"] or {}).get("msg_sender"), result.kinds.get(r["seq"])
        if kind in ("list_all", "top_candidates"):
            order = sorted(counts, key=lambda i: (-counts[i], i.encode()))
            quantity = model.route(r["payload"], user).quantity
            if quantity is not None and quantity >= 0:
                order = order[:quantity]
            last[user] = (r["seq"], {i: (counts[i], n) for n, i in enumerate(order, 1)})
        if r["seq"] in won:
            user, cid = won[r["seq"]]
            read_seq, shown = last.get(user, (None, {}))
            expected[user] = (r["seq"], cid, read_seq, *shown.get(cid, (None, None)))
            counts[cid] += 1
    got = {r.user: tuple(r)[1:] for r in jobs.standings_seen_by_voters(spark, base).collect()}
    assert got == expected
    assert any(row[2] is not None for row in got.values())


def test_last_reads_of_a_busy_sender(spark):
    reads = [(n, "busy", "list_all", None) for n in range(200)] + [(90, "x", "top_candidates", 3), (95, None, "list_all", None)]
    cmds = spark.createDataFrame(reads, "seq BIGINT, user STRING, kind STRING, quantity BIGINT")
    ballots = spark.createDataFrame([("busy", "C01", 150), ("x", "C01", 90), ("y", "C02", 7)], schemas.BALLOTS)
    got = {r.user: r.read_seq for r in last_reads(cmds, ballots, SkewSettings(hot_key_rows=50, max_hot_keys=5, salts=4)).collect()}
    assert got == {"busy": 149, "x": None, "y": None}
