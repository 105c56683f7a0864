"""Sessions and networks replayed side by side, and linked addresses, against plain Python."""

from __future__ import annotations

import pytest

from ballotline import jobs, schemas
from ballotline.operators.ballots import SkewSettings
from ballotline.operators.links import groups, linked_voters
from tests import model


def _as_log(rows):
    """Rows (order, sender, payload) of one session as a raw log for the model."""
    return [
        {"seq": n, "request_type": "advance_state", "metadata": {"msg_sender": sender}, "payload": payload,
         "received_at": n, "place": place}
        for n, (place, sender, payload) in enumerate(sorted(rows, key=lambda r: r[0]))
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_notice_diff_equals_a_replay_of_each_session(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = jobs.Tables(spark, base)
    roster = [r.asDict() for r in t.roster.collect()]
    sessions, fresh = {}, {}
    for r in {tuple(r) for r in t.session_inputs.collect()}:
        sessions.setdefault(r[0], {})[r[1:3]] = (r[1:3], r[3], r[4])
    for name, rows in sessions.items():
        log = _as_log(rows.values())
        replies = model.replay(log, roster).replies
        fresh |= {(name, *row["place"], 0): replies[row["seq"]] for row in log if row["seq"] in replies}
    stored = {}
    for r in t.session_notices.collect():
        try:
            stored[tuple(r)[:4]] = bytes.fromhex(r.payload).decode()
        except ValueError:
            stored[tuple(r)[:4]] = None
    expected = {}
    for key in fresh.keys() | stored.keys():
        if key not in stored or stored[key] is None or stored[key] != fresh.get(key):
            change = "missing" if key not in stored else "extra" if key not in fresh else "changed"
            expected[key] = (change, stored.get(key), fresh.get(key))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.notice_diff(spark, base).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert got == expected
    assert got


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_submission_replies_equal_a_replay_of_each_network(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = jobs.Tables(spark, base)
    roster = [r.asDict() for r in t.roster.collect()]
    networks, expected = {}, {}
    for r in {tuple(r) for r in t.submissions.collect()}:
        submission_id, signer, at, network, text = r
        payload = text if text is None or text.startswith("0x") else "0x" + text.encode().hex()
        networks.setdefault(network, []).append(((at, submission_id), signer, payload))
    for network, rows in networks.items():
        log = _as_log(rows)
        replay = model.replay(log, roster)
        for row in log:
            reply, reason = replay.replies.get(row["seq"]), replay.quarantine.get(row["seq"])
            expected[row["place"][1]] = (network, reply, reason)
    got = {r.submission_id: (r.network, r.reply, r.reason) for r in jobs.submission_replies(spark, base).collect()}
    assert got == expected


def test_groups_of_any_length(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(150)]
    star = [("m", f"p{i}") for i in range(300)] + [("z", f"q{i}") for i in range(300)]
    pairs = spark.createDataFrame([*chain, *star, ("p3", "q3"), ("x", "x"), ("b", "a"), ("a", "b")], "a STRING, b STRING")
    got = {r.member: r.group_id for r in groups(pairs, SkewSettings(hot_key_rows=50, max_hot_keys=10, salts=4)).collect()}
    expected = {name: "n0000" for pair in chain for name in pair} | {"a": "a", "b": "a"}
    expected |= {name: "m" for pair in star for name in pair}
    assert got == expected


def test_linked_voters_count_every_spelling(spark):
    spoofed = spark.createDataFrame(
        [("0xAB", "0xcd"), ("0xCD", "someone"), ("0xEE", "0xee"), (None, "0xab"), ("0xF1", "É"), ("0xF2", "é")],
        "sender STRING, claimed STRING",
    )
    ballots = spark.createDataFrame([("0xab", "C01", 1), ("0xAb", "C02", 2), ("0xEE", "C01", 3)], schemas.BALLOTS)
    assert {tuple(r) for r in linked_voters(spoofed, ballots).collect()} == {
        ("0xab", "0xab", 2), ("0xcd", "0xab", 0), ("someone", "0xab", 0),
        ("0xf1", "0xf1", 0), ("É", "0xf1", 0), ("0xf2", "0xf2", 0), ("é", "0xf2", 0),
    }
