"""Queries agree with SQL stating their expected results, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from ballotline import jobs
from ballotline.operators import activity, audit, ballots, tallies
from ballotline.sources import inputs, notices, roster, submissions
from tests.conftest import data_dir

TABLES = ("rollup_inputs", "roster", "voter_ballots", "cli_submissions", "indexed_notices")

CASES = {
    "input_log": (jobs.input_log, inputs.INPUT_LOG_SQL),
    "split_requests": (jobs.split_requests, inputs.SPLIT_REQUESTS_SQL),
    "inspect_reports": (jobs.inspect_reports, inputs.INSPECT_REPORTS_SQL),
    "dedupe_redeliveries": (jobs.dedupe_redeliveries, audit.DEDUPE_REDELIVERIES_SQL),
    "late_arrivals": (jobs.late_arrivals, audit.LATE_ARRIVALS_SQL),
    "validate_metadata": (jobs.validate_metadata, audit.VALIDATE_METADATA_SQL),
    "sender_case_variants": (jobs.sender_case_variants, audit.SENDER_CASE_VARIANTS_SQL),
    "index_consistency": (jobs.index_consistency, audit.INDEX_CONSISTENCY_SQL),
    "duplicate_submissions": (jobs.duplicate_submissions, audit.DUPLICATE_SUBMISSIONS_SQL),
    "inspect_payload_summary": (jobs.inspect_payload_summary, audit.INSPECT_PAYLOAD_SUMMARY_SQL),
    "orphan_ballots": (jobs.orphan_ballots, ballots.ORPHAN_BALLOTS_SQL),
    "reconcile_tallies": (jobs.reconcile_tallies, tallies.RECONCILE_TALLIES_SQL),
    "encode_submissions": (jobs.encode_submissions, submissions.ENCODE_SUBMISSIONS_SQL),
    "notices_by_epoch": (jobs.notices_by_epoch, notices.NOTICES_BY_EPOCH_SQL),
    "load_roster": (jobs.load_roster, roster.LOAD_ROSTER_SQL),
    "top_senders": (jobs.top_senders, activity.TOP_SENDERS_SQL),
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    base = data_dir(folder)
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, base).collect())
    assert got == expected
