"""The candidate roster: a small dimension table, loaded and checked once.

No job adds or removes a candidate.  The roster is checked for null or
repeated ids and null or negative counters before any operator uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ballotline import schemas

# The default roster seeded when none exists: C01 to C20 with zero votes,
# named "Name n", "Image n" and "Intro n".
DEFAULT_SIZE = 20


class RosterError(ValueError):
    """The roster breaks a rule every operator relies on."""


def default_roster(spark: SparkSession) -> DataFrame:
    """The seeded roster, built by rule."""
    n = F.col("id")
    return spark.range(1, DEFAULT_SIZE + 1).select(
        F.format_string("C%02d", n).alias("id"),
        F.concat(F.lit("Name "), n.cast("string")).alias("name"),
        F.lit(0).cast("bigint").alias("votes"),
        F.concat(F.lit("Image "), n.cast("string")).alias("image"),
        F.concat(F.lit("Intro "), n.cast("string")).alias("brief_introduction"),
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the roster at ``path`` with its declared schema."""
    return spark.read.schema(schemas.ROSTER).parquet(path)


def check_roster(roster: DataFrame) -> DataFrame:
    """Fail when an id is null or repeated, or a counter is null or negative."""
    stats = roster.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("votes").isNull() | (F.col("votes") < 0)).alias("bad_votes"),
    ).first()
    if stats["null_ids"]:
        raise RosterError(f"roster has {stats['null_ids']} null ids")
    if stats["ids"] != stats["rows"]:
        raise RosterError(f"roster has {stats['rows'] - stats['ids']} repeated ids")
    if stats["bad_votes"]:
        raise RosterError(f"roster has {stats['bad_votes']} null or negative vote counters")
    return roster


def load_roster(spark: SparkSession, path: str, seed_if_missing: bool = True) -> DataFrame:
    """Load and check the roster, seeding the default only when none exists.

    An existing roster is used as it is.  When ``path`` holds no table and
    ``seed_if_missing`` is set, the default roster is written there first
    (``mode('ignore')``, so a roster written meanwhile is kept).
    """
    try:
        roster = read_roster(spark, path)
        roster.schema  # resolves the path
        roster.limit(1).count()
    except AnalysisException:
        if not seed_if_missing:
            raise
        default_roster(spark).coalesce(1).write.mode("ignore").parquet(path)
        roster = read_roster(spark, path)
    return check_roster(roster)


def roster_table(roster: DataFrame) -> DataFrame:
    """The roster as the load job reports it: ``votes`` as ``opening_votes``."""
    return roster.select("id", "name", F.col("votes").alias("opening_votes"), "image", "brief_introduction")


def roster_ids(roster: DataFrame) -> list[str]:
    """Roster ids in code-point order, as the table has them now."""
    return sorted((r["id"] for r in roster.select("id").collect()), key=lambda s: s.encode("utf-8"))


def candidate_list(roster: DataFrame, value: Column | None = None) -> Column:
    """An array with every candidate's ``value`` (by default the id), in id order.

    It is a scalar subquery: Spark reads the roster once when the job runs and
    hands the array to the tasks, whatever its length.
    """
    value = F.col("id") if value is None else value
    entries = F.array_sort(F.collect_list(F.struct(F.col("id").alias("id"), value.alias("value"))))
    return roster.agg(F.transform(entries, lambda entry: entry["value"]).alias("values")).scalar()


def candidate_places(roster: DataFrame) -> DataFrame:
    """``id`` and ``place``: each candidate's place in id order, from 0."""
    one = roster.sparkSession.range(1).select(candidate_list(roster).alias("_ids"))
    return one.select(F.posexplode("_ids").alias("place", "id"))


def for_each_candidate(df: DataFrame, roster: DataFrame, name: str = "id") -> DataFrame:
    """One row per input row and roster candidate, the candidate in ``name``."""
    return df.withColumn("_ids", candidate_list(roster)).withColumn(name, F.explode("_ids")).drop("_ids")


# SQL stating the expected result (DuckDB), checked by the tests.
LOAD_ROSTER_SQL = """
SELECT id, name, votes AS opening_votes, image, brief_introduction FROM roster
"""
