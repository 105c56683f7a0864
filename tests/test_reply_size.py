"""Long texts of the roster in replies: kept out of sorts and shuffles, and stored small."""

from __future__ import annotations

import os
import random

from ballotline import schemas
from ballotline.operators import commands as C
from ballotline.session import configure
from ballotline.sources import inputs as I
from tests.helpers import raw_log

LIST_ALL = '{"action": "LIST_ALL"}'


def long_roster(spark):
    # an introduction made up for the test, long and without repeats of its own
    rng = random.Random(5)
    intro = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(40_000))
    return spark.createDataFrame([("C1", "One", 0, None, intro), ("C2", "Two", 0, None, "é")], schemas.ROSTER)


def commands(spark, tmp_path):
    rows = [(0, "0xa", '{"action": "VOTE", "candidate_id": "C2"}'), *[(seq, "0xb", LIST_ALL) for seq in range(1, 300)]]
    return C.materialize(C.commands(I.collapse_copies(raw_log(spark, rows))), f"{tmp_path}/commands")


def test_pages_hold_many_list_replies(spark):
    configure(spark)
    assert int(spark.conf.get("parquet.page.size")) > 100 * 2 * 40_000
