"""Groups of linked addresses: who may be one person behind several.

A command can claim another user than its sender.  The rules ignore that, but
each claim links two addresses, and chains of links form groups.  Groups of any
length are found by two steps in turn, each one aggregation and one join over
all links: everything linked to an address from above is tied to the lowest
address below it, then everything below an address is tied to the lowest of
them.  The number of rounds grows with the logarithm of the longest chain.  An
address with very many links is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.operators import skew
from ballotline.operators.ballots import DEFAULT_SKEW, SkewSettings
from ballotline.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def one_spelling(address: Column) -> Column:
    """An address with ASCII letters in lower case and everything else as it is."""
    return F.translate(address, UPPER, LOWER)


def _tied_to_lowest(links: DataFrame, end: str, skew_settings: SkewSettings) -> DataFrame:
    """Links with ``_lowest``: the lowest address linked from below to their ``end``, if there is one."""
    per_end = links.groupBy(F.col("high").alias(end)).agg(F.min("low").alias("_lowest"))
    sizes = links.groupBy(end).agg(F.count(F.lit(1)).alias("_links"))
    hot = skew.hot_keys(sizes, [end], "_links", skew_settings.hot_key_rows, skew_settings.max_hot_keys)
    other = "high" if end == "low" else "low"
    return skew.salted_join(links, per_end, [end], hot, other, skew_settings.salts)


def groups(pairs: DataFrame, skew_settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """``member`` and ``group_id`` for pairs (``a``, ``b``) of linked names; the id is the group's lowest name.

    Each round is stored in the shared work folder.  Names linked to themselves
    alone are in no group.
    """
    spark = pairs.sparkSession
    links = pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()
    work, number, before = fresh_dir(spark, "linked"), 0, None

    def kept(table: DataFrame) -> DataFrame:
        path = f"{work}/round-{number}"
        table.write.parquet(path)
        return spark.read.schema("high STRING, low STRING").parquet(path)

    while True:
        links = kept(links)
        row = F.xxhash64("high", "low")
        now = links.agg(F.count(F.lit(1)), F.sum(row % 1_000_003), F.bit_xor(row)).first()
        if now == before:
            break
        before, number = now, number + 1
        links = kept(_tied_to_lowest(links, "low", skew_settings).select(
            "high", F.coalesce("_lowest", "low").alias("low")
        ).distinct())
        number += 1
        tied = _tied_to_lowest(links, "high", skew_settings)
        ends = F.explode(F.array(F.col("high"), F.col("low")))
        links = tied.select(ends.alias("high"), F.col("_lowest").alias("low")).where("high != low").distinct()
    lowest = links.select(F.col("low").alias("member"), F.col("low").alias("group_id")).distinct()
    return links.select(F.col("high").alias("member"), F.col("low").alias("group_id")).unionByName(lowest)


def linked_voters(spoofed: DataFrame, ballots: DataFrame) -> DataFrame:
    """Addresses linked by claims, with their group and the number of ballots of all their spellings.

    ``spoofed`` has ``sender`` and ``claimed``, ``ballots`` has ``user``.
    """
    pairs = spoofed.where(F.col("sender").isNotNull()).select(
        one_spelling(F.col("sender")).alias("a"), one_spelling(F.col("claimed")).alias("b")
    )
    held = ballots.groupBy(one_spelling(F.col("user")).alias("address")).agg(F.count(F.lit(1)).alias("ballots"))
    found = groups(pairs).withColumnRenamed("member", "address")
    return found.join(held, "address", "left").select(
        "address", "group_id", F.coalesce("ballots", F.lit(0)).cast("bigint").alias("ballots")
    )
