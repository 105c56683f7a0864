"""Ballots and counters from one run to the next; the votes are made up."""

from __future__ import annotations

from ballotline import jobs
from ballotline.sources.roster import default_roster

CMDS = "seq BIGINT, kind STRING, user STRING, candidate_id STRING, epoch_index BIGINT"


def _votes(spark, *votes):
    return spark.createDataFrame([(seq, "vote", user, cid, 0) for seq, user, cid in votes], CMDS)


def _ballots(store):
    return {r.user: (r.candidate_id, r.seq, r.source) for r in store.ballots().collect()}


def test_jobs_rerun_without_adding(spark, small_dir):
    assert jobs.append_ballots(spark, small_dir).count() == jobs.append_ballots(spark, small_dir).count()
    first, second = ({tuple(r) for r in jobs.increment_tally(spark, small_dir).collect()} for _ in range(2))
    assert first == second and len(first) == 36
    assert jobs.write_notices(spark, small_dir).count() == jobs.write_notices(spark, small_dir).count()
