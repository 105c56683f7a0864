"""Mixing sources to target weights, by weighted sampling without replacement.

Each source gets a target number of words from its weight.  A source that is
asked for more than its limit of whole passes is held there, and what it
can't give is shared among the others.  A source's documents are first taken in whole
passes; for the rest of the target, documents are drawn.  Every document gets
an exponential key that is divided by its quality weight, and documents are
taken in order of their keys until the target is reached, which draws them in
proportion to their weights.  The last one is cut to fit.

Keys are hashes of the document's id, so the same documents are drawn every
time.  A source can hold any share of the corpus: its words are summed by
ranges of keys, and only the documents of the one range in which the target is
reached are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.llm.common import stored

KEY_RANGES = 4096
LEAST_QUALITY = 0.05


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A simple quality weight: the share of letters and white space in a text, from 0.05 to 1."""
    others = F.try_divide(F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.coalesce(1 - others, F.lit(0.0)), F.lit(LEAST_QUALITY))


def draw_key(quality: Column, seed: int) -> Column:
    """An exponential random number with the given rate, fixed by the document's id, as its distribution from 0 to 1."""
    uniform = (F.call_function("shiftrightunsigned", F.xxhash64("doc_id", F.lit(seed)), F.lit(11)) + 0.5) / 2.0**53
    return 1 - F.pow(uniform, 1 / quality)


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, passes: int) -> DataFrame:
    """Add each source's ``target``; ``sizes`` has one row per ``source`` with its ``source_size``.

    Weights are given to the sources in order of their names, over and over.
    Sources reach their limit in order of size by weight.  So for each source,
    what is left once all before it are at their limits tells whether it is
    held as well, and the last such level is what the others get per weight.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (by_name - 1) % len(weights) + 1)
    weighted = sizes.withColumn("_weight", weight).withColumn("_limit", passes * F.col("source_size"))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    held_before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - held_before) / weight_left
    levels = weighted.withColumn("_level", level)
    common = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    target = F.least(F.col("_limit").cast("double"), common * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[int] = (1,), share: float = 1.0, passes: int = 2,
    quality: Column | None = None, seed: int = 0,
) -> DataFrame:
    """How many words of every document a mixture takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  The sources' targets add up to
    ``share`` times all words, unless the limit of ``passes`` times each source's
    words allows less.  ``quality`` is a positive weight per document, by default
    the share of letters.  Returns ``doc_id``, ``source``, ``size`` and ``source_size`` in
    words, ``target`` (the source's) and ``taken``, repeats counted.  Documents without
    a source form one of their own, named last.  Missing and empty texts have
    size 0 and give nothing.  Repeated rows are documents of their own.  An
    empty table gives no rows.
    """
    quality = letter_share(F.col("text")) if quality is None else quality
    keyed = docs.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), draw_key(quality, seed).alias("_key"),
        F.xxhash64("text").alias("_tie"),
    ).withColumn("_range", F.floor(F.col("_key") * KEY_RANGES))
    drawn = stored(keyed, "mixing-keys")

    ranges = drawn.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = source_targets(sizes, weights, share, passes).withColumns({
        "_passes": F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)),
        "_rest": F.coalesce(F.try_mod(budget, F.col("source_size")), F.lit(0)),
    })
    up_to = Window.partitionBy("source").orderBy("_range")
    summed = ranges.withColumn("_until", F.sum("_words").over(up_to)).withColumnRenamed("source", "_source")
    reached = F.when(F.col("_until") > F.col("_rest"), F.struct("_range", (F.col("_until") - F.col("_words")).alias("_before")))
    plan = stored(
        targets.join(summed, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy(F.col("source").alias("_source"), "source_size", "target", "_passes", "_rest")
        .agg(F.min(reached).alias("_cut")),
        "mixing-plan",
    )

    planned = drawn.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    whole = F.col("_passes") * F.col("size")
    cut = F.col("_cut")["_range"]
    outside = planned.where(cut.isNull() | (F.col("_range") != cut)).withColumn(
        "taken", whole + F.when(F.col("_range") < cut, F.col("size")).otherwise(0)
    )
    earlier = Window.partitionBy("source").orderBy("_key", "doc_id", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.col("_cut")["_before"] - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    inside = planned.where(F.col("_range") == cut).withColumn(
        "taken", whole + F.greatest(F.lit(0), F.least(left, F.col("size")))
    )
    return outside.unionByName(inside).select(
        "doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken")
    )
