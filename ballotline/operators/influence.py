"""What voters had been shown before they voted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.operators import skew
from ballotline.operators.ballots import DEFAULT_SKEW, SkewSettings
from ballotline.operators.tallies import standings_asof
from ballotline.session import fresh_dir


def last_reads(cmds: DataFrame, ballots: DataFrame, skew_settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Each ballot with its voter's last request for standings before it.

    Adds ``read_seq`` and ``quantity`` (null for whole lists); both are null for voters who never asked.
    A sender of very many requests is spread over several tasks.
    """
    reads = cmds.where(F.col("kind").isin("list_all", "top_candidates") & F.col("user").isNotNull()).select(
        "user", F.col("seq").alias("read_seq"), "quantity"
    )
    per_user = reads.groupBy("user").agg(F.count(F.lit(1)).alias("_rows"))
    hot = skew.hot_keys(per_user, ["user"], "_rows", skew_settings.hot_key_rows, skew_settings.max_hot_keys)
    cast = ballots.select("user", "seq", "candidate_id")
    met = skew.salted_join(reads, cast.select("user", "seq"), ["user"], hot, "read_seq", skew_settings.salts, "inner")
    last = met.where(F.col("read_seq") < F.col("seq")).groupBy("user").agg(
        F.max(F.struct("read_seq", "quantity")).alias("_last")
    )
    return cast.join(last, "user", "left").select(*cast.columns, "_last.*")


def standings_seen_by_voters(cmds: DataFrame, ballots: DataFrame, roster: DataFrame, span: int | None = None) -> DataFrame:
    """For each ballot, the votes and rank its candidate had in the last standings its voter was shown.

    ``votes_seen`` and ``rank_seen`` are null if the voter never asked, or if that reply was too
    short to show the candidate.
    """
    spark = cmds.sparkSession
    path = fresh_dir(spark, "last-reads")
    last_reads(cmds, ballots).write.parquet(path)
    voters = spark.read.parquet(path)
    reads = voters.where("read_seq is not null").select(F.col("read_seq").alias("seq"), "quantity")
    shown = standings_asof(reads, ballots, roster, span=span, keep=("quantity",)).where(
        "quantity is null or quantity < 0 or rank <= quantity"
    )
    seen = shown.select(
        F.col("seq").alias("read_seq"), F.col("id").alias("candidate_id"),
        F.col("votes").alias("votes_seen"), F.col("rank").alias("rank_seen"),
    )
    return voters.join(seen, ["read_seq", "candidate_id"], "left").select(
        "user", "seq", "candidate_id", "read_seq", "votes_seen", "rank_seen"
    )
