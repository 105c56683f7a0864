"""A small sequential model of the service, written from its rules.

It processes one input at a time in seq order, with Python's own hex, UTF-8
and JSON handling, so it shares no code with the Spark operators.  Tests
compare the operators' results with it on small tables.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

ACTIONS = ("LIST_ALL", "VOTED_CANDIDATE", "TOP_CANDIDATES", "VOTE")
_HEX = re.compile(r"[0-9a-fA-F]*")
_QTY = re.compile(r"[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*")
BIG = 2**63


def _no_constants(name):
    raise ValueError(name)


def decode(payload):
    """(text, reason) of a payload."""
    if payload is None or len(payload) < 2:
        return None, "bad_hex"
    body = payload[2:]
    if len(body) % 2 or not _HEX.fullmatch(body):
        return None, "bad_hex"
    try:
        return bytes.fromhex(body).decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


def jtype(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    if v is None:
        return "null"
    if isinstance(v, list):
        return "array"
    return "object"


def quantity_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -BIG <= v < BIG else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")) or v != int(v):
            return None
        return int(v) if -BIG <= int(v) < BIG else None
    if isinstance(v, str) and _QTY.fullmatch(v):
        n = int(v.strip(" \t\n\r\x0b\x0c"))
        return n if -BIG <= n < BIG else None
    return None


@dataclass
class Routed:
    kind: str
    reason: str | None = None
    candidate_id: str | None = None
    quantity: int | None = None
    claimed: str | None = None


_MISSING = object()


def route(payload, user) -> Routed:
    text, reason = decode(payload)
    if reason:
        return Routed("quarantined", reason)
    if text == "":
        return Routed("empty")
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return Routed("quarantined", "bad_json")
    if not isinstance(value, dict):
        return Routed("quarantined", "not_object")
    if "action" not in value:
        return Routed("quarantined", "missing_action")
    claimed = value.get("user") if isinstance(value.get("user"), str) else None
    action = value["action"]
    if not isinstance(action, str) or action not in ACTIONS:
        return Routed("unknown", claimed=claimed)
    if action == "VOTE":
        cid = value.get("candidate_id", _MISSING)
        if cid is _MISSING:
            return Routed("quarantined", "missing_field")
        if not isinstance(cid, str):
            return Routed("quarantined", "bad_candidate_type")
        if user is None:
            return Routed("quarantined", "missing_sender")
        return Routed("vote", candidate_id=cid, claimed=claimed)
    if action == "TOP_CANDIDATES":
        q = value.get("quantity", _MISSING)
        if q is _MISSING:
            return Routed("quarantined", "missing_field")
        n = quantity_of(q)
        if n is None:
            return Routed("bad_quantity", claimed=claimed)
        return Routed("top_candidates", quantity=n, claimed=claimed)
    if action == "VOTED_CANDIDATE":
        if user is None:
            return Routed("quarantined", "missing_sender")
        return Routed("voted_candidate", claimed=claimed)
    return Routed("list_all", claimed=claimed)


def collapse(raw_rows):
    """One row per seq: the earliest-landing copy, with copies counted."""
    by_seq = {}
    for r in raw_rows:
        key = (r["received_at"], r["request_type"] or "", r["payload"] or "")
        cur = by_seq.get(r["seq"])
        if cur is None:
            by_seq[r["seq"]] = [key, r, 1]
        else:
            cur[2] += 1
            if key < cur[0]:
                cur[0], cur[1] = key, r
    return [dict(v[1], copies=v[2]) for _, v in sorted(by_seq.items())]


def dumps(obj) -> str:
    return json.dumps(obj)


@dataclass
class Replay:
    """Result of a sequential replay."""

    replies: dict = field(default_factory=dict)
    kinds: dict = field(default_factory=dict)
    outcomes: dict = field(default_factory=dict)
    ballots: dict = field(default_factory=dict)
    counts: dict = field(default_factory=dict)
    quarantine: dict = field(default_factory=dict)
    reports: dict = field(default_factory=dict)


def replay(raw_rows, roster_rows, stored=None, opening=False) -> Replay:
    """Replay the log in seq order from empty or stored state."""
    roster = sorted(roster_rows, key=lambda r: r["id"].encode("utf-8"))
    ids = {r["id"] for r in roster}
    counts = {r["id"]: (r["votes"] if opening else 0) for r in roster}
    held = {b["user"]: b["candidate_id"] for b in (stored or [])}
    out = Replay(counts=counts)
    for row in collapse(raw_rows):
        seq, rt = row["seq"], row["request_type"]
        md = row["metadata"]
        user = md["msg_sender"] if md else None
        if rt == "inspect_state":
            out.reports[seq] = row["payload"]
            continue
        if rt != "advance_state":
            out.quarantine[seq] = "bad_request_type"
            continue
        r = route(row["payload"], user)
        out.kinds[seq] = r.kind
        if r.kind == "quarantined":
            out.quarantine[seq] = r.reason
            continue
        if r.kind == "empty":
            reply = {"message": "Default request"}
        elif r.kind == "unknown":
            reply = {}
        elif r.kind == "bad_quantity":
            reply = "EXCEPTION: datatype mismatch"
        elif r.kind == "vote":
            if r.candidate_id not in ids:
                out.outcomes[seq] = "invalid_candidate"
                reply = {"error": "Invalid candidate id"}
            elif user in held or user in out.ballots:
                out.outcomes[seq] = "already_voted"
                reply = {"error": "You can only vote for one candidate"}
            else:
                out.outcomes[seq] = "accepted"
                out.ballots[user] = (r.candidate_id, seq)
                counts[r.candidate_id] += 1
                reply = {"message": "Success"}
        elif r.kind == "voted_candidate":
            if user in held:
                reply = {"user": user, "candidate_id": held[user]}
            elif user in out.ballots:
                reply = {"user": user, "candidate_id": out.ballots[user][0]}
            else:
                reply = {"error": "You did not vote yet"}
        else:
            rows = [
                {"id": c["id"], "name": c["name"], "votes": counts[c["id"]], "image": c["image"],
                 "brief_introduction": c["brief_introduction"]}
                for c in roster
            ]
            if r.kind == "top_candidates":
                rows.sort(key=lambda x: (-x["votes"], x["id"].encode("utf-8")))
                if r.quantity >= 0:
                    rows = rows[: r.quantity]
            reply = rows
        out.replies[seq] = dumps(reply)
    return out
