"""Requests over a roster of ten thousand candidates."""

from __future__ import annotations

import json
import random

import pytest

from ballotline import schemas
from ballotline.operators import tallies as T

SIZE = 10_001


@pytest.fixture(scope="module")
def roster(spark):
    rows = [(f"C{i:05d}", f"Name {i}", 0, None, "Intro") for i in range(SIZE)]
    return spark.createDataFrame(rows, schemas.ROSTER)


def test_first_ranks_equal_a_full_count(spark, roster):
    rng = random.Random(3)
    ballots = [(f"u{seq}", f"C{min(SIZE - 1, int(rng.expovariate(0.01))):05d}", seq) for seq in range(0, 6000, 2)]
    reads = [(seq, rng.choice([0, 1, 2, 3, 10, 17])) for seq in range(1, 6000, 40)]
    standings = T.standings_asof(
        spark.createDataFrame(reads, "seq BIGINT, quantity BIGINT"), spark.createDataFrame(ballots, schemas.BALLOTS),
        roster, span=500, keep=("quantity",),
    ).cache()
    expected, votes, at = set(), {}, 0
    for seq, quantity in reads:
        while at < len(ballots) and ballots[at][2] < seq:
            votes[ballots[at][1]] = votes.get(ballots[at][1], 0) + 1
            at += 1
        unnamed = (f"C{i:05d}" for i in range(SIZE) if f"C{i:05d}" not in votes)
        best = sorted([(-n, i) for i, n in votes.items()] + [(0, next(unnamed)) for _ in range(quantity)])[:quantity]
        expected |= {(seq, rank, i, -n) for rank, (n, i) in enumerate(best, 1)}
    assert set(map(tuple, T.top_candidates_asof(standings).collect())) == expected
    assert standings.count() < len(reads) * 1000  # far from a row per request and candidate
