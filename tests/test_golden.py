"""A hand-made log covering each rule of the service, and edge payloads.

All senders, ids and payloads here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotline.operators import ballots as B
from ballotline.operators import commands as C
from ballotline.operators import tallies as T
from ballotline.sources.inputs import collapse_copies
from ballotline.sources.roster import default_roster
from tests import model
from tests.helpers import hex_of, payload_log, raw_log

GOLDEN = [
    (0, "0xaa", ""),
    (1, "0xaa", '{"action":"VOTED_CANDIDATE"}'),
    (2, "0xaa", '{"action":"VOTE","candidate_id":"C99"}'),
    (3, "0xaa", '{"action":"VOTE","candidate_id":"C10"}'),
    (4, "0xaa", '{"action":"VOTE","candidate_id":"C02"}'),
    (5, "0xaa", '{"action":"VOTE","candidate_id":"C10"}'),
    (6, "0xaa", '{"action":"VOTE","candidate_id":"C99"}'),
    (7, "0xbb", '{"action":"VOTE","candidate_id":"c10"}'),
    (8, "0xbb", '{"action":"VOTE","candidate_id":"C10","user":"0xaa"}'),
    (9, "0xcc", '{"action":"TOP_CANDIDATES","quantity":2}'),
    (10, "0xcc", '{"action":"VOTE","candidate_id":"C02"}'),
    (11, "0xcc", '{"action":"TOP_CANDIDATES","quantity":2}'),
    (12, "0xaa", '{"action":"VOTED_CANDIDATE"}'),
    (13, "0xdd", '{"action":"LIST_ALL"}'),
    (14, "0xdd", '{"action":"TOP_CANDIDATES","quantity":0}'),
    (15, "0xdd", '{"action":"TOP_CANDIDATES","quantity":-1}'),
    (16, "0xdd", '{"action":"vote"}'),
    (17, "0xdd", '{"action":"TOP_CANDIDATES"}'),
    (18, None, "0xff"),
]


@pytest.fixture(scope="module")
def golden(spark):
    raw = raw_log(spark, GOLDEN)
    cmds = C.materialize(C.commands(collapse_copies(raw)), spark.conf.get("spark.checkpoint.dir") + "/golden-cmds")
    return raw, cmds, default_roster(spark)


def test_golden_state(golden):
    _, cmds, roster = golden
    decided = B.decide(cmds, roster)
    assert sorted(tuple(r) for r in B.accepted_ballots(decided).select("user", "candidate_id", "seq").collect()) == [
        ("0xaa", "C10", 3), ("0xbb", "C10", 8), ("0xcc", "C02", 10)]
    quarantine = {r.seq: r.reason for r in C.quarantine_inputs(cmds).collect()}
    assert quarantine == {17: "missing_field"}
    assert [r.seq for r in cmds.where(F.col("kind") == "inspect").collect()] == [18]
    votes = {r.id: r.votes for r in T.tally(B.accepted_ballots(decided), roster).collect()}
    assert votes["C10"] == 2 and votes["C02"] == 1 and sum(votes.values()) == 3


EDGES = [
    ("0xabc", "quarantined", "bad_hex"),
    ("0xzz", "quarantined", "bad_hex"),
    ("0x61 62", "quarantined", "bad_hex"),
    (None, "quarantined", "bad_hex"),
    ("0", "quarantined", "bad_hex"),
    ("0xff", "quarantined", "bad_utf8"),
    ("0xc080", "quarantined", "bad_utf8"),
    ("0xeda080", "quarantined", "bad_utf8"),
    ("XX7b7d", "quarantined", "missing_action"),
    ("Hello there!", "quarantined", "bad_json"),
    (" ", "quarantined", "bad_json"),
    ("{'action':'VOTE'}", "quarantined", "bad_json"),
    ('{"action":"LIST_ALL"} x', "quarantined", "bad_json"),
    ('{"action":NaN}', "quarantined", "bad_json"),
    ('﻿{"action":"LIST_ALL"}', "quarantined", "bad_json"),
    ('{"action":"LIST_ALL",}', "quarantined", "bad_json"),
    ("null", "quarantined", "not_object"),
    ("5", "quarantined", "not_object"),
    ('[{"action":"LIST_ALL"}]', "quarantined", "not_object"),
    ("{}", "quarantined", "missing_action"),
    ('{"Action":"LIST_ALL"}', "quarantined", "missing_action"),
    ('{"action":"VOTE"}', "quarantined", "missing_field"),
    ('{"action":"VOTE","candidate_id":10}', "quarantined", "bad_candidate_type"),
    ('{"action":"VOTE","candidate_id":null}', "quarantined", "bad_candidate_type"),
    ('{"action":null}', "unknown", None),
    ('{"action":5}', "unknown", None),
    ('{"action":" LIST_ALL"}', "unknown", None),
    ('{"action":"VOTE","action":"LIST_ALL"}', "list_all", None),
    (' \n{"action" : "LIST_ALL"}\t', "list_all", None),
    ('{"action":"\\u004cIST_ALL"}', "list_all", None),
    ('{"action":"VOTE","candidate_id":"id"}', "vote", None),
    ('{"action":"TOP_CANDIDATES","quantity":"3"}', "top_candidates", None),
    ('{"action":"TOP_CANDIDATES","quantity":" +3 "}', "top_candidates", None),
    ('{"action":"TOP_CANDIDATES","quantity":3.0}', "top_candidates", None),
    ('{"action":"TOP_CANDIDATES","quantity":1e1}', "top_candidates", None),
    ('{"action":"TOP_CANDIDATES","quantity":2.5}', "bad_quantity", None),
    ('{"action":"TOP_CANDIDATES","quantity":null}', "bad_quantity", None),
    ('{"action":"TOP_CANDIDATES","quantity":true}', "bad_quantity", None),
    ('{"action":"TOP_CANDIDATES","quantity":"1 offset 2"}', "bad_quantity", None),
    ('{"action":"TOP_CANDIDATES","quantity":99999999999999999999}', "bad_quantity", None),
]


# These payloads are given as stored; every other edge text is hex-encoded first.
AS_STORED = {"0xabc", "0xzz", "0x61 62", None, "0", "0xff", "0xc080", "0xeda080", "XX7b7d"}


def test_edge_payloads(spark):
    sender = "0x" + "ab" * 20
    payloads = [text if text in AS_STORED else hex_of(text) for text, _, _ in EDGES]
    raw = payload_log(spark, [(i, sender, p) for i, p in enumerate(payloads)])
    got = {r.seq: (r.kind, r.reason) for r in C.commands(collapse_copies(raw)).select("seq", "kind", "reason").collect()}
    for i, (text, kind, reason) in enumerate(EDGES):
        assert got[i] == (kind, reason), text
        routed = model.route(payloads[i], sender)
        assert (routed.kind, routed.reason) == (kind, reason), text


def test_quantity_values(spark):
    texts = ['{"action":"TOP_CANDIDATES","quantity":%s}' % q for q in ('"3"', "3.0", "1e1", "-1", '" 7 "')]
    raw = raw_log(spark, [(i, "0xaa", t) for i, t in enumerate(texts)])
    got = {r.seq: r.quantity for r in C.commands(collapse_copies(raw)).collect()}
    assert got == {0: 3, 1: 3, 2: 10, 3: -1, 4: 7}
