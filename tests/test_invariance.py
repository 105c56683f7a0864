"""Bucket sizes, skew settings and storage order never change an answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotline import jobs
from ballotline.operators import ballots as B
from ballotline.operators import tallies as T
from ballotline.operators.leaders import lead_changes
from ballotline.sources.inputs import collapse_copies


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return jobs.Tables(spark, small_dir)


def _set(df):
    return set(map(tuple, df.collect()))


def test_asof_standings_same_for_any_bucket_span(tables):
    reads = tables.cmds.where(F.col("kind").isin("list_all", "top_candidates"))
    results = [
        _set(T.standings_asof(reads, tables.ballots, tables.roster, span=span).select("seq", "id", "votes", "rank"))
        for span in (7, 1_000_003, 2**40, tables.span)
    ]
    assert all(r == results[0] for r in results[1:])


def test_asof_standings_match_naive_join(tables):
    reads = tables.cmds.where(F.col("kind") == "list_all").select("seq")
    b = tables.ballots.select("candidate_id", F.col("seq").alias("bseq"))
    naive = (
        reads.join(tables.roster.select("id"), how="cross")
        .join(b, (F.col("candidate_id") == F.col("id")) & (F.col("bseq") < F.col("seq")), "left")
        .groupBy("seq", "id").agg(F.count("bseq").alias("votes"))
    )
    fast = T.standings_asof(reads, tables.ballots, tables.roster, span=97).select("seq", "id", "votes")
    assert _set(fast) == _set(naive)


def test_running_tally_and_leaders_same_for_any_span(tables):
    runs = [_set(T.running_tally(tables.ballots, span)) for span in (3, 10_000_019, 2**41)]
    assert runs[0] == runs[1] == runs[2]
    leaders = [_set(lead_changes(tables.ballots, tables.roster, span)) for span in (3, 2**41)]
    assert leaders[0] == leaders[1]
    final = {r.id: r.votes for r in tables.tallies.collect()}
    last = {}
    for seq, cid, votes in sorted(runs[0]):
        last[cid] = votes
    assert all(final[c] == v for c, v in last.items())


def test_salted_join_gives_same_decisions(tables):
    plain = B.decide(tables.cmds, tables.roster)
    salted = B.decide(tables.cmds, tables.roster, None, B.SkewSettings(hot_key_rows=5, max_hot_keys=50, salts=7))
    cols = ["seq", "outcome", "found", "ballot_candidate_id"]
    assert _set(plain.select(*cols)) == _set(salted.select(*cols))
