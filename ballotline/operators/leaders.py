"""Lead changes: every ballot after which the leading candidate differs.

After each ballot only the candidate it names gains a vote, so the standings'
maximum of (votes, then lowest id) over all candidates equals the running
maximum of that pair over the ballots so far.  That running maximum is
computed in two levels (per seq bucket, then inside the bucket), so no window
covers the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotline.operators.buckets import bucket_of, default_span
from ballotline.operators.tallies import running_tally
from ballotline.sources.roster import candidate_list, candidate_places


def _score(votes, order, id_):
    # larger is better: more votes, then an earlier id (a smaller order)
    return F.struct(votes.alias("votes"), (-order).alias("neg_order"), id_.alias("id"))


def lead_changes(ballots: DataFrame, roster: DataFrame, span: int | None = None) -> DataFrame:
    """``seq``, ``leader``, ``previous_leader`` and ``leader_votes`` at each change."""
    if span is None:
        span = default_span(ballots)
    order = candidate_places(roster).select(F.col("id").alias("candidate_id"), F.col("place").alias("_order"))
    counted = running_tally(ballots, span).join(order, "candidate_id")
    scored = counted.withColumns(
        {"_bucket": bucket_of(F.col("seq"), span), "_s": _score(F.col("votes"), F.col("_order"), F.col("candidate_id"))}
    )
    opening = _score(F.lit(0).cast("bigint"), F.lit(0), F.element_at(candidate_list(roster), 1))
    per_bucket = scored.groupBy("_bucket").agg(F.max("_s").alias("_bmax"))
    # one row per bucket: a small table, scanned in bucket order
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_start", F.greatest(F.max("_bmax").over(earlier), opening)).drop("_bmax")
    inside = Window.partitionBy("_bucket").orderBy("seq")
    walked = scored.join(starts, "_bucket").withColumns(
        {
            "_after": F.greatest(F.col("_start"), F.max("_s").over(inside.rowsBetween(Window.unboundedPreceding, 0))),
            "_before": F.greatest(F.col("_start"), F.max("_s").over(inside.rowsBetween(Window.unboundedPreceding, -1))),
        }
    )
    changed = walked.where(F.col("_after.id") != F.col("_before.id"))
    return changed.select(
        "seq",
        F.col("_after.id").alias("leader"),
        F.col("_before.id").alias("previous_leader"),
        F.col("_after.votes").alias("leader_votes"),
    )
