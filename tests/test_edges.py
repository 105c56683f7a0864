"""Texts that end in a line break, and rosters that change or are large."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ballotline.functions import jsoncmd
from ballotline.operators.commands import commands
from ballotline.sources import roster as R
from ballotline.sources.inputs import collapse_copies
from tests.helpers import hex_of, payload_log


def test_roster_is_read_anew(spark, tmp_path):
    path = str(tmp_path / "roster.parquet")
    every = R.default_roster(spark)
    every.limit(2).write.parquet(path)
    assert len(R.roster_ids(R.load_roster(spark, path))) == 2
    every.where("id = 'C09'").write.mode("append").parquet(path)
    assert R.roster_ids(R.load_roster(spark, path))[-1] == "C09"


def test_large_roster_loads(spark, tmp_path):
    path = str(tmp_path / "roster.parquet")
    spark.range(10_001).select(
        F.col("id").cast("string").alias("id"), F.lit("n").alias("name"), F.lit(0).cast("bigint").alias("votes"),
        F.lit(None).cast("string").alias("image"), F.lit(None).cast("string").alias("brief_introduction"),
    ).write.parquet(path)
    assert R.load_roster(spark, path).count() == 10_001


def test_text_after_a_value_is_refused_with_and_without_brackets(spark):
    # made-up texts: each closes, or seems to close, what the parser wraps around it
    texts = ['{"action":"VOTE"}', ' {"a":[1,2]} ', '{"a":"]"}', "1,2", "null,null", "1],[2", '{"a":1}]x', '1,"y":2', '1}', "", "[1", "[1]]"]
    rows = spark.createDataFrame([(t,) for t in texts], "text STRING")
    found = rows.select("text", jsoncmd.strict_json(F.col("text")).isNotNull().alias("whole")).collect()
    assert [r["text"] for r in found if r["whole"]] == texts[:3]


def test_each_member_is_looked_at_once(spark):
    log = payload_log(spark, [(1, "0xaa", hex_of('{"action":"VOTE","candidate_id":"C01"}'))])
    plan = commands(collapse_copies(log))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") == 4
