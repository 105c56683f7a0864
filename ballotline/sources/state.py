"""Stored ballots and client submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotline import schemas


def read_ballots(spark: SparkSession, path: str) -> DataFrame:
    """Ballots stored before the log: one per user; ``seq`` may be null."""
    return spark.read.schema(schemas.BALLOTS).parquet(path)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Commands as typed into the command-line client."""
    return spark.read.schema(schemas.SUBMISSIONS).parquet(path)


def empty_ballots(spark: SparkSession) -> DataFrame:
    """No stored ballots: the state of a fresh service."""
    return spark.createDataFrame([], schemas.BALLOTS)
