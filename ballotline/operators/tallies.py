"""Tallies: counts per candidate now, at any point of the log, and per epoch.

Counts are derived from ballots, never kept as a separate counter, so the two
can never disagree.  Per-candidate aggregations combine map-side, so a
candidate holding a third of all ballots costs one row per map task.

The as-of operators answer every read in the log with the counts of the
ballots before it.  Joining reads to ballots on ``ballot.seq < read.seq`` is
quadratic, and a window per candidate puts a front-runner's whole history in
one task.  They use a two-level prefix sum instead (see ``buckets``): per
bucket and candidate, the count of ballots in earlier buckets (the carry) plus
a running count inside the bucket.  Carries enter the window as extra rows, so
reads, ballots and carries meet after a single exchange on the bucket, and the
window per (bucket, candidate) and the ranking per (bucket, request) both
reuse that partitioning.  A request for the first few is compared only with the
candidates who can come that far within its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotline.operators.buckets import bucket_of, work_partitions, default_span
from ballotline.sources.roster import candidate_list, candidate_places, for_each_candidate

_LONG_MIN = -(2**63)


def _rank_window(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("votes").desc(), F.col("id").asc())


def ballot_counts(ballots: DataFrame) -> DataFrame:
    """Ballots per candidate id."""
    return ballots.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("n"))


def tally(ballots: DataFrame, roster: DataFrame, opening: bool | DataFrame = False) -> DataFrame:
    """Votes per roster candidate; candidates with none stay at 0.

    ``opening`` gives the counters the tallies open at: ``True`` for the
    roster's own ``votes``, a table of (``id``, ``votes``) for stored counters,
    ``False`` for 0 everywhere.
    """
    counts = ballot_counts(ballots).withColumnRenamed("candidate_id", "id")
    base = roster.select("id", "name", "votes")
    if isinstance(opening, DataFrame):
        base = base.drop("votes").join(opening.select("id", "votes"), "id", "left")
    joined = base.join(counts, "id", "left")
    start = F.coalesce(F.col("votes"), F.lit(0)) if opening is not False else F.lit(0).cast("bigint")
    return joined.select("id", "name", (start + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("votes"))


def ranked(standings: DataFrame, *partition: str) -> DataFrame:
    """Add ``rank``: votes descending, then id ascending by code point; no ties."""
    return standings.withColumn("rank", F.row_number().over(_rank_window(*partition)).cast("bigint"))


def top_candidates(tallies: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` candidates; ``k`` 0 gives none, a negative ``k`` all."""
    out = ranked(tallies).select("rank", "id", "name", "votes")
    return out if k < 0 else out.where(F.col("rank") <= k)


def list_candidates(tallies: DataFrame, roster: DataFrame) -> DataFrame:
    """Every candidate with all roster columns and current votes, in id order."""
    cols = roster.select("id", "image", "brief_introduction")
    return tallies.join(cols, "id").select("id", "name", "votes", "image", "brief_introduction").orderBy("id")


def vote_share(tallies: DataFrame) -> DataFrame:
    """Each candidate's share of all ballots; 0 when there are none."""
    total = F.sum("votes").over(Window.partitionBy())
    return tallies.select(
        "id", "votes", F.when(total > 0, F.col("votes") / total).otherwise(F.lit(0.0)).alias("share")
    )


def increment_tally(new_ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored counters plus the new ballots, without recounting history."""
    counts = ballot_counts(new_ballots).withColumnRenamed("candidate_id", "id")
    joined = roster.select("id", F.col("votes").alias("stored_votes")).join(counts, "id", "left")
    new = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("id", "stored_votes", new.alias("new_votes"), (F.col("stored_votes") + new).alias("votes"))


def tally_asof(ballots: DataFrame, roster: DataFrame, at_seq: int) -> DataFrame:
    """Each candidate's votes from ballots with seq below ``at_seq``, ranked."""
    before = ballots.where(F.col("seq") < F.lit(at_seq))
    return ranked(tally(before, roster)).select("id", "votes", "rank")


def reconcile_tallies(roster: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored counters against the count of stored ballots, per id."""
    counts = ballot_counts(stored).withColumnRenamed("candidate_id", "id")
    joined = roster.select("id", F.col("votes").alias("stored_votes")).join(counts, "id", "full_outer")
    ballots_n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    difference = F.col("stored_votes") - ballots_n
    return joined.select(
        "id", "stored_votes", ballots_n.alias("ballots"), difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("agrees"),
    )


def daily_votes(ballots_with_time: DataFrame) -> DataFrame:
    """New ballots per candidate per UTC day of the block time (seconds > 0)."""
    timed = ballots_with_time.where(F.col("timestamp") > 0)
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    return timed.groupBy(day.alias("day"), "candidate_id").agg(F.count(F.lit(1)).alias("ballots"))


def standings_by_epoch(ballots: DataFrame, epochs: DataFrame, roster: DataFrame) -> DataFrame:
    """Cumulative votes and rank of every candidate at the end of each epoch.

    ``ballots`` carry ``epoch_index``; ``epochs`` lists the epochs to report.
    Per-epoch counts are small (epochs times candidates), so the running sum
    over epochs is a window per candidate.
    """
    per_epoch = ballots.where(F.col("epoch_index").isNotNull()).groupBy(
        "epoch_index", F.col("candidate_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("n"))
    return standings_from_counts(per_epoch, epochs, roster)


def standings_from_counts(per_epoch: DataFrame, epochs: DataFrame, roster: DataFrame) -> DataFrame:
    """As ``standings_by_epoch``, from ballots already counted (``epoch_index``, ``id``, ``n``)."""
    grid = for_each_candidate(epochs.select("epoch_index").distinct(), roster).withColumn("n", F.lit(0).cast("bigint"))
    rows = grid.withColumn("_grid", F.lit(1)).unionByName(per_epoch.withColumn("_grid", F.lit(0)))
    running = Window.partitionBy("id").orderBy("epoch_index", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("votes", F.sum("n").over(running)).where(F.col("_grid") == 1)
    return ranked(summed.select("epoch_index", "id", "votes"), "epoch_index").select("epoch_index", "id", "votes", "rank")


def standings_without_candidate(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """How the others would stand had each candidate never been on the roster.

    ``votes`` are vote commands with ``valid``.  Without a candidate, a voter's
    ballot goes to the next other roster candidate they named, if any; so each
    voter's first two choices decide every case at once.  Votes are first
    reduced to one per voter and candidate, combined map-side, so a sender of
    very many votes stays small.
    """
    first = votes.where(F.col("valid")).groupBy("user", "candidate_id").agg(F.min("seq").alias("seq"))
    choice = F.row_number().over(Window.partitionBy("user").orderBy("seq"))
    choices = first.withColumn("_choice", choice).where(F.col("_choice") <= 2)
    voters = choices.groupBy("user").agg(
        F.max(F.when(F.col("_choice") == 1, F.col("candidate_id"))).alias("withdrawn"),
        F.max(F.when(F.col("_choice") == 2, F.col("candidate_id"))).alias("id"),
    )
    passed = voters.groupBy("withdrawn", "id").agg(F.count(F.lit(1)).alias("n"))
    held = passed.groupBy(F.col("withdrawn").alias("id")).agg(F.sum("n").alias("held"))
    others = for_each_candidate(roster.select(F.col("id").alias("withdrawn")), roster).where("id != withdrawn")
    gained = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    standings = others.join(held, "id", "left").join(passed, ["withdrawn", "id"], "left").select(
        "withdrawn", "id", (F.coalesce(F.col("held"), F.lit(0)) + gained).cast("bigint").alias("votes"),
        gained.alias("gained"),
    )
    return ranked(standings, "withdrawn")


def _bucket_starts(counts: DataFrame, read_buckets: DataFrame, roster: DataFrame, opening: DataFrame | None,
                   by: tuple[str, ...]) -> DataFrame:
    """Per bucket with reads and candidate: ``carry``, the votes before it, and ``gain``, those inside it."""
    listed = read_buckets.withColumn("_ids", candidate_list(roster)).select(*by, "bucket", F.posexplode("_ids").alias("place", "_id"))
    grid = listed.select(*by, "bucket", "place", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("_read"))
    rows = grid.unionByName(counts.select(*by, "bucket", "place", "n", F.lit(False).alias("_read")))
    summed = rows.groupBy(*by, "bucket", "place").agg(F.sum("n").alias("gain"), F.max("_read").alias("_read"))
    earlier = Window.partitionBy(*by, "place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = summed.withColumn("carry", F.coalesce(F.sum("gain").over(earlier), F.lit(0))).where("_read").drop("_read")
    if opening is not None:
        start = candidate_places(roster).join(opening.select("id", F.col("votes").alias("_open")), "id")
        starts = starts.join(start.drop("id"), "place").withColumn("carry", F.col("carry") + F.col("_open")).drop("_open")
    return starts


def _contenders(starts: DataFrame, reads: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per bucket and ``_level``: the places of all candidates that can be among so many first in the bucket.

    Votes only grow.  At its best, a candidate has all its votes of the bucket
    while the others have those they began with, so the number of candidates
    that began ahead of that says how far up it can come.
    """
    ends = starts.select(*by, "bucket", "place", (F.col("carry") + F.col("gain")).alias("votes"), F.lit(0).alias("_start"))
    begins = starts.select(*by, "bucket", "place", F.col("carry").alias("votes"), F.lit(1).alias("_start"))
    ahead = Window.partitionBy(*by, "bucket").orderBy(F.desc("votes"), "place", "_start").rowsBetween(Window.unboundedPreceding, -1)
    best = ends.unionByName(begins).withColumn("_ahead", F.coalesce(F.sum("_start").over(ahead), F.lit(0))).where("_start = 0")
    levels = reads.where(F.col("_level").isNotNull()).select(*by, "bucket", "_level").distinct()
    within = best.join(levels, [*by, "bucket"]).where(F.col("_ahead") < F.col("_level"))
    return within.groupBy(*by, "bucket", "_level").agg(F.collect_list("place").alias("_places"))


def standings_asof(reads: DataFrame, ballots: DataFrame, roster: DataFrame, span: int | None = None,
                   opening: DataFrame | None = None, keep: tuple[str, ...] = (), partitions: int | None = None,
                   by: tuple[str, ...] = (), counts: DataFrame | None = None) -> DataFrame:
    """Every read with the candidates' votes before it, and the rank.

    ``reads`` has ``seq`` and the columns named in ``keep``; ``ballots`` has
    ``candidate_id`` and ``seq``.  Returns ``seq``, ``id``, ``place`` (in id order),
    ``votes`` (the ``opening`` counter (``id``, ``votes``), if given, plus ballots with a
    lower seq), ``rank`` and the ``keep`` columns.  If ``quantity`` is kept, a read with one
    of 0 or more may lack candidates below that rank: only those who can
    reach it in the read's bucket are counted.

    Logs that don't affect each other can be answered together; ``by`` names
    the columns that tell them apart.  ``counts`` (``by``, ``bucket``, ``place``, ``n``) replaces
    the ballots' own counts per bucket where votes can also be taken away; then
    every read gets all candidates.
    """
    if span is None:
        span = default_span(reads.select("seq").unionByName(ballots.select("seq")))
    reads_b = reads.select(*by, "seq", *keep).withColumn("bucket", bucket_of(F.col("seq"), span))
    places = candidate_places(roster).withColumnRenamed("id", "candidate_id")
    change = F.col("change") if "change" in ballots.columns else F.lit(1)
    ballots_b = ballots.withColumns({"bucket": bucket_of(F.col("seq"), span), "d": change.cast("bigint")}).join(
        places, "candidate_id"
    )
    pruned = "quantity" in keep and counts is None
    if counts is None:
        counts = ballots_b.groupBy(*by, "bucket", "place").agg(F.sum("d").alias("n"))
    starts = _bucket_starts(counts, reads_b.select(*by, "bucket").distinct(), roster, opening, by)

    if pruned:
        # asked ranks are rounded up to powers of two, so that few lists serve all reads of a bucket
        asked, everyone = F.greatest(F.col("quantity"), F.lit(1)), F.size(candidate_list(roster))
        level = F.pow(F.lit(2), F.ceil(F.log2(asked))).cast("bigint")
        reads_b = reads_b.withColumn("_level", F.when((F.col("quantity") >= 0) & (F.col("quantity") < everyone), level))
        reads_b = reads_b.join(_contenders(starts, reads_b, by), [*by, "bucket", "_level"], "left").drop("_level")
    else:
        reads_b = reads_b.withColumn("_places", F.lit(None).cast("array<int>"))

    keep_nulls = {c: F.lit(None).cast(reads.schema[c].dataType) for c in keep}
    keep_nulls["_places"] = F.lit(None).cast("array<int>")
    read_rows = reads_b.withColumns({"_role": F.lit(2), "place": F.lit(None).cast("int"), "d": F.lit(0).cast("bigint")})
    ballot_rows = ballots_b.select(*by, "bucket", "seq", "place", F.lit(1).alias("_role"), "d").withColumns(keep_nulls)
    carry_rows = starts.select(
        *by, "bucket", F.lit(_LONG_MIN).cast("bigint").alias("seq"), "place", F.lit(0).alias("_role"),
        F.col("carry").cast("bigint").alias("d"),
    ).withColumns(keep_nulls)
    cols = [*by, "bucket", "seq", "place", "_role", "d", *keep, "_places"]
    # The rows crossing this exchange are few bytes each, but every read becomes
    # one row per candidate after it; an explicit partition count keeps adaptive
    # execution from merging the buckets into a handful of tasks.
    events = (
        read_rows.select(*cols).unionByName(ballot_rows.select(*cols)).unionByName(carry_rows.select(*cols))
        .repartition(partitions or work_partitions(reads.sparkSession), *by, "bucket")
    )
    # a read becomes one row per candidate after the exchange, map-side
    expanded = _expand_reads(events, roster)
    running = Window.partitionBy(*by, "bucket", "place").orderBy("seq", "_role").rowsBetween(Window.unboundedPreceding, 0)
    counted = expanded.withColumn("votes", F.sum("d").over(running)).where(F.col("_role") == 2)
    best_first = Window.partitionBy(*by, "bucket", "seq").orderBy(F.col("votes").desc(), F.col("place").asc())
    placed = counted.withColumn("rank", F.row_number().over(best_first).cast("bigint"))
    return placed.withColumn("_ids", candidate_list(roster)).select(
        *by, "seq", F.element_at("_ids", F.col("place") + 1).alias("id"), "place", "votes", "rank", "bucket", *keep
    )


def _expand_reads(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Give each read one row per candidate it needs; other rows pass through."""
    everyone = F.sequence(F.lit(0), F.size(candidate_list(roster)) - 1)
    needed = F.when(F.col("_role") == 2, F.coalesce(F.col("_places"), F.col("_all"))).otherwise(F.array(F.col("place")))
    return events.withColumn("_all", everyone).withColumn("place", F.explode(needed)).drop("_all", "_places")


def list_candidates_asof(standings: DataFrame) -> DataFrame:
    """Each LIST_ALL request answered with every candidate's votes before it."""
    return standings.select("seq", "id", "votes")


def top_candidates_asof(standings: DataFrame) -> DataFrame:
    """Each TOP_CANDIDATES request with its own quantity, ranks kept as asked."""
    q = F.col("quantity")
    return standings.where((q < 0) | (F.col("rank") <= q)).select("seq", "rank", "id", "votes")


def running_tally(ballots: DataFrame, span: int | None = None) -> DataFrame:
    """A candidate's vote count right after each of its ballots.

    Two-level like the as-of reads: counts of earlier buckets per candidate,
    plus the running count inside the ballot's bucket.
    """
    if span is None:
        span = default_span(ballots)
    b = ballots.select("candidate_id", "seq").withColumn("bucket", bucket_of(F.col("seq"), span))
    per_bucket = b.groupBy("bucket", "candidate_id").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("candidate_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("carry", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("bucket", "candidate_id").orderBy("seq")
    counted = b.withColumn("inside", F.row_number().over(within))
    return counted.join(carry, ["bucket", "candidate_id"]).select(
        "seq", "candidate_id", (F.col("carry") + F.col("inside")).cast("bigint").alias("votes")
    )


# SQL stating the expected result (DuckDB), checked by the tests.
RECONCILE_TALLIES_SQL = """
SELECT coalesce(r.id, b.candidate_id) AS id, r.votes AS stored_votes, coalesce(b.n, 0) AS ballots,
  r.votes - coalesce(b.n, 0) AS difference, coalesce(r.votes - coalesce(b.n, 0) = 0, false) AS agrees
FROM roster r FULL OUTER JOIN (SELECT candidate_id, count(*) AS n FROM voter_ballots GROUP BY 1) b
  ON r.id = b.candidate_id
"""
