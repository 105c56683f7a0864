"""Nightly runs against a plain replay of everything landed by each day; the log is made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ballotline import jobs, schemas
from ballotline.sources.roster import default_roster
from tests import model
from tests.helpers import hex_of

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _request(rng):
    candidate = rng.choice(["C01", "C02", "C03", "C99"])
    return rng.choice([
        f'{{"action":"VOTE","candidate_id":"{candidate}"}}', f'{{"action":"VOTE","candidate_id":"{candidate}"}}',
        '{"action":"VOTED_CANDIDATE"}', '{"action":"LIST_ALL"}', f'{{"action":"TOP_CANDIDATES","quantity":{rng.randrange(-1, 4)}}}',
        '{"action":"?"}', "nothing",
    ])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Four hundred inputs over five days; a quarter land up to three days late, some twice."""
    rng, rows = random.Random(11), []
    for seq in range(400):
        late = rng.choice([0, 0, 0, rng.randrange(3 * 24)])
        landed = START + dt.timedelta(minutes=seq * 18, hours=late)
        row = (seq, "advance_state", (f"u{rng.randrange(90)}", seq // 80, seq, 1, 1), hex_of(_request(rng)), landed)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append((*row[:4], landed + dt.timedelta(days=1)))
    base = tmp_path_factory.mktemp("nights")
    spark.createDataFrame(rows, schemas.RAW_INPUTS).write.parquet(f"{base}/rollup_inputs.parquet")
    default_roster(spark).write.parquet(f"{base}/roster.parquet")
    return str(base)


def _expected(spark, folder):
    t = jobs.Tables(spark, folder)
    raw, roster = [r.asDict(recursive=True) for r in t.raw.collect()], [r.asDict() for r in t.roster.collect()]
    days = {}
    for r in raw:
        day = r["received_at"].replace(tzinfo=dt.timezone.utc).date()
        days[r["seq"]] = min(day, days.get(r["seq"], day))
    corrections, standing = {}, {}
    for day in sorted(set(days.values())):
        now = model.replay([r for r in raw if days[r["seq"]] <= day], roster).replies
        corrections |= {(day, seq): reply for seq, reply in now.items() if standing.get(seq, reply) != reply}
        standing |= now
    return corrections, standing


def _got(df):
    return {(r.run_date, r.seq): r.reply for r in df.collect()}


def test_corrections_equal_a_replay_per_day(spark, folder, tmp_path):
    expected, standing = _expected(spark, folder)
    out = str(tmp_path / "out")
    corrections = _got(jobs.nightly_corrections(spark, folder, out))
    assert corrections == expected and len(expected) > 20
    told = spark.read.parquet(jobs.ST.published(spark, f"{out}/replies"))
    last = told.groupBy("seq").agg(F.max_by("reply", "run").alias("reply"), F.count_if(~F.col("corrected")).alias("first"))
    assert {r.seq: (r.reply, r.first) for r in last.collect()} == {seq: (reply, 1) for seq, reply in standing.items()}

    again = _got(jobs.nightly_corrections(spark, folder, out, since=dt.date(2026, 3, 5)))
    assert again == {key: reply for key, reply in expected.items() if key[0] >= dt.date(2026, 3, 5)}
