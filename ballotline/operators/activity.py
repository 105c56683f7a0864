"""Activity reports over the log: counts, turnout, senders, refusals, sketches.

Every report is an aggregation that combines map-side before its shuffle, so
a sender holding a third of the log costs one partial row per map task.
Approximate reports use Spark's sketches (HyperLogLog++, frequent items,
Greenwald-Khanna quantiles) and state their error bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.operators import ballots as B
from ballotline.operators.commands import QUARANTINE_REASONS, REPLY_KINDS
from ballotline.session import fresh_dir
from ballotline.sources.inputs import FIRST_COPIES_SQL

def _one():
    return F.lit(1)


def _stack(wide: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row table of named measures into (measure, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names])
    return wide.select(F.inline(pairs))


def outcome_counts(cmds: DataFrame, decided: DataFrame) -> DataFrame:
    """Counts of inputs, kinds, quarantine reasons, vote outcomes and lookups.

    Laws: inputs = notices + reports + quarantined; kind counts sum to notices.
    """
    kind = F.col("kind")
    measures: dict[str, Column] = {
        "inputs": F.count(_one()),
        "advance": F.count_if(F.col("class") == "advance"),
        "inspect": F.count_if(F.col("class") == "inspect"),
        "quarantined": F.count_if(kind == "quarantined"),
        "notices": F.count_if(kind.isin(*REPLY_KINDS)),
        "reports": F.count_if(kind == "inspect"),
    }
    for k in REPLY_KINDS:
        measures[f"kind_{k}"] = F.count_if(kind == k)
    for r in QUARANTINE_REASONS:
        measures[f"reason_{r}"] = F.count_if(F.col("reason") == r)
    decisions: dict[str, Column] = {
        f"outcome_{o}": F.count_if(F.col("outcome") == o) for o in (B.ACCEPTED, B.ALREADY_VOTED, B.INVALID_CANDIDATE)
    }
    decisions["voted_found"] = F.count_if((kind == "voted_candidate") & F.col("found"))
    decisions["voted_not_found"] = F.count_if((kind == "voted_candidate") & ~F.col("found"))
    left = _stack(cmds.agg(*[v.alias(k) for k, v in measures.items()]), list(measures))
    right = _stack(decided.agg(*[v.alias(k) for k, v in decisions.items()]), list(decisions))
    return left.unionByName(right)


def turnout_by_epoch(cmds: DataFrame, ballots: DataFrame) -> DataFrame:
    """Per epoch: inputs, distinct senders, vote attempts, new and cumulative ballots."""
    per_epoch = cmds.where(F.col("epoch_index").isNotNull()).groupBy("epoch_index").agg(
        F.count(_one()).alias("inputs"),
        F.count_distinct("user").alias("senders"),
        F.count_if(F.col("kind") == "vote").alias("votes"),
    )
    new = ballots.groupBy("epoch_index").agg(F.count(_one()).alias("ballots"))
    joined = per_epoch.join(new, "epoch_index", "left").withColumn("ballots", F.coalesce(F.col("ballots"), F.lit(0)))
    return turnout_from_counts(joined)


def turnout_from_counts(per_epoch: DataFrame) -> DataFrame:
    """As ``turnout_by_epoch``, from one row per epoch (``inputs``, ``senders``, ``votes``, ``ballots``)."""
    # a small table, scanned in epoch order
    running = Window.orderBy("epoch_index").rowsBetween(Window.unboundedPreceding, 0)
    return per_epoch.select(
        "epoch_index",
        F.col("inputs").cast("bigint").alias("inputs"),
        F.col("senders").cast("bigint").alias("senders"),
        F.col("votes").cast("bigint").alias("votes"),
        F.col("ballots").cast("bigint").alias("ballots"),
        F.sum("ballots").over(running).cast("bigint").alias("cumulative_ballots"),
    )


def sender_activity(cmds: DataFrame, decided: DataFrame) -> DataFrame:
    """A profile of every sender of advance inputs."""
    advance = cmds.where((F.col("class") == "advance") & F.col("user").isNotNull())
    sent = advance.groupBy("user").agg(
        F.count(_one()).alias("inputs"),
        F.count_if(F.col("kind") == "vote").alias("votes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    outcomes = decided.where(F.col("kind") == "vote").groupBy("user").agg(
        F.count_if(F.col("outcome") == B.ACCEPTED).alias("_accepted"),
        F.count_if(F.col("outcome") == B.ALREADY_VOTED).alias("already_voted"),
        F.count_if(F.col("outcome") == B.INVALID_CANDIDATE).alias("invalid_candidate"),
    )
    joined = sent.join(outcomes, "user", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("user").alias("msg_sender"),
        F.col("inputs").cast("bigint").alias("inputs"),
        F.col("votes").cast("bigint").alias("votes"),
        (F.coalesce(F.col("_accepted"), zero) > 0).alias("has_ballot"),
        F.coalesce(F.col("already_voted"), zero).cast("bigint").alias("already_voted"),
        F.coalesce(F.col("invalid_candidate"), zero).cast("bigint").alias("invalid_candidate"),
        "first_seq",
        "last_seq",
    )


def sender_inputs(cmds: DataFrame) -> DataFrame:
    """Advance inputs per non-null sender."""
    advance = cmds.where((F.col("class") == "advance") & F.col("user").isNotNull())
    return advance.groupBy(F.col("user").alias("msg_sender")).agg(F.count(_one()).alias("inputs"))


def top_senders(cmds: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest senders by advance inputs; ties by address."""
    counts = sender_inputs(cmds)
    # a top-k: Spark keeps k rows per task before the single final merge
    top = counts.orderBy(F.col("inputs").desc(), F.col("msg_sender").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("inputs").desc(), F.col("msg_sender").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "msg_sender", F.col("inputs").cast("bigint").alias("inputs"))


def repeat_vote_attempts(decided: DataFrame) -> DataFrame:
    """Voters who kept voting after their ballot, and how often for the same candidate."""
    refused = decided.where(F.col("outcome") == B.ALREADY_VOTED)
    same = F.col("candidate_id") == F.col("final_candidate_id")
    return refused.groupBy("user").agg(
        F.first("final_candidate_id").alias("candidate_id"),
        F.count(_one()).cast("bigint").alias("refused"),
        F.count_if(same).cast("bigint").alias("same_candidate"),
        F.min("seq").alias("first_refused_seq"),
    )


def invalid_candidate_ids(decided: DataFrame) -> DataFrame:
    """Vote attempts per exact id text naming no candidate."""
    bad = decided.where(F.col("outcome") == B.INVALID_CANDIDATE)
    return bad.groupBy("candidate_id").agg(
        F.count(_one()).cast("bigint").alias("attempts"), F.count_distinct("user").cast("bigint").alias("users")
    )


def voted_candidate_answers(decided: DataFrame) -> DataFrame:
    """VOTED_CANDIDATE requests split into found, votes_later and never."""
    asks = decided.where(F.col("kind") == "voted_candidate")
    answer = (
        F.when(F.col("final_seq") < F.col("seq"), F.lit("found"))
        .when(F.col("final_seq").isNotNull(), F.lit("votes_later"))
        .otherwise(F.lit("never"))
    )
    return asks.groupBy(answer.alias("answer")).agg(
        F.count(_one()).cast("bigint").alias("requests"), F.count_distinct("user").cast("bigint").alias("users")
    )


def refusal_rate_by_epoch(decided: DataFrame) -> DataFrame:
    """Per epoch: vote attempts, outcomes and the share refused."""
    votes = decided.where((F.col("kind") == "vote") & F.col("epoch_index").isNotNull())
    per = votes.groupBy("epoch_index").agg(
        F.count(_one()).cast("bigint").alias("attempts"),
        F.count_if(F.col("outcome") == B.ACCEPTED).cast("bigint").alias("accepted"),
        F.count_if(F.col("outcome") == B.ALREADY_VOTED).cast("bigint").alias("already_voted"),
        F.count_if(F.col("outcome") == B.INVALID_CANDIDATE).cast("bigint").alias("invalid_candidate"),
    )
    rate = (F.col("already_voted") + F.col("invalid_candidate")) / F.col("attempts")
    return per.withColumn("refusal_rate", rate)


def approx_distinct_voters_by_epoch(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct senders per epoch by HyperLogLog++ (relative standard deviation ``rsd``).

    With ``rsd`` 0.01 an estimate is off by more than 5% only beyond five
    standard deviations.
    """
    placed = log.where(F.col("epoch_index").isNotNull())
    return placed.groupBy("epoch_index").agg(
        F.approx_count_distinct("msg_sender", rsd).cast("double").alias("senders_estimate")
    )


def approx_top_senders(cmds: DataFrame, share: float = 0.01, max_tracked: int = 10_000) -> DataFrame:
    """Senders with at least ``share`` of advance inputs, by a frequent-items sketch.

    The sketch tracks ``max_tracked`` items; its count error is a few
    hundredths of a percent of the total, far inside the 10% allowed and the
    gap between ``share`` and half of it.  Senders are kept at 0.75 ``share``.
    """
    advance = cmds.where((F.col("class") == "advance") & F.col("user").isNotNull())
    k = int(1 / share) * 2
    sketch = advance.agg(
        F.expr(f"approx_top_k(user, {k}, {max_tracked})").alias("top"), F.count(_one()).alias("n")
    )
    items = sketch.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("n")).select(
        F.col("t.item").alias("msg_sender"), F.col("t.count").cast("double").alias("inputs_estimate")
    )


def approx_arrival_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of landing delay per epoch.

    ``percentile_approx`` with ``accuracy`` 10,000 has a rank error of at most
    1/10,000, inside the 1% allowed.
    """
    timed = log.where((F.col("request_type") == "advance_state") & (F.col("timestamp") > 0)
                      & F.col("epoch_index").isNotNull())
    delay = (F.unix_micros("received_at") / F.lit(1_000_000.0)) - F.col("timestamp")
    q = timed.groupBy("epoch_index").agg(
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("epoch_index", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sample_ballots(ballots: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each ballot independently with probability ``fraction``.

    The draw is a hash of the user and the seed, so the same seed and input
    give the same rows whatever the partitioning or the task retries.
    """
    draw = F.xxhash64(F.col("user"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return ballots.where(draw < F.lit(fraction)).select("user", "candidate_id", "seq")


def sender_anomaly_scores(cmds: DataFrame, decided: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Score senders by how far their activity sits from the typical sender.

    Features per sender: advance inputs, vote attempts, refused votes, ballot
    lookups, list and top-k reads, malformed inputs, active epochs and the
    share of their inputs that are reads.  Each feature is compared with the
    learned profile of all senders, its median and median absolute deviation
    (approximate quantiles), as a robust z-score of its logarithm; the score is
    the largest of them.  Spamming votes, polling lists and sending junk all
    stand out.  ``reason`` names the feature behind the score.
    """
    advance = cmds.where((F.col("class") == "advance") & F.col("user").isNotNull())
    kind = F.col("kind")
    features = advance.groupBy(F.col("user").alias("msg_sender")).agg(
        F.count(_one()).alias("inputs"),
        F.count_if(kind == "vote").alias("votes"),
        F.count_if(kind == "voted_candidate").alias("lookups"),
        F.count_if(kind.isin("list_all", "top_candidates")).alias("reads"),
        F.count_if(kind.isin("quarantined", "unknown", "bad_quantity")).alias("malformed"),
        F.count_distinct("epoch_index").alias("epochs"),
    )
    refused = decided.where(F.col("outcome").isin(B.ALREADY_VOTED, B.INVALID_CANDIDATE)).groupBy(
        F.col("user").alias("msg_sender")
    ).agg(F.count(_one()).alias("refused"))
    table = features.join(refused, "msg_sender", "left").withColumn("refused", F.coalesce(F.col("refused"), F.lit(0)))
    names = ["inputs", "votes", "refused", "lookups", "reads", "malformed", "epochs"]
    # one row per sender, stored since it is read three times: for the medians, the deviations and the scores
    path = fresh_dir(cmds.sparkSession, "profiles")
    table.select("msg_sender", *names).write.parquet(path)
    stored = cmds.sparkSession.read.parquet(path)
    logged = stored.select("*", *[F.log1p(F.col(n)).alias(f"_l_{n}") for n in names])
    accuracy = int(1 / relative_error)
    # the learned profile is a few numbers per feature, read back as scalars
    medians = logged.agg(*[F.percentile_approx(f"_l_{n}", 0.5, accuracy).alias(n) for n in names]).first()
    if medians is None or medians[names[0]] is None:
        return _scored(logged, names, {n: 0.0 for n in names}, {n: 1.0 for n in names})
    devs = logged.select(*[F.abs(F.col(f"_l_{n}") - F.lit(float(medians[n]))).alias(n) for n in names])
    mads = devs.agg(*[F.percentile_approx(n, 0.5, accuracy).alias(n) for n in names]).first()
    return _scored(logged, names, {n: float(medians[n]) for n in names}, {n: float(mads[n]) for n in names})


def _scored(logged: DataFrame, names: list[str], medians: dict[str, float], mads: dict[str, float]) -> DataFrame:
    # 1.4826 scales a median absolute deviation to a standard deviation; the
    # floor keeps features where most senders agree from dividing by zero
    z = {n: (F.col(f"_l_{n}") - F.lit(medians[n])) / F.lit(max(mads[n] * 1.4826, 0.1)) for n in names}
    best = F.greatest(*[F.struct(F.abs(z[n]).alias("z"), F.lit(n).alias("feature")) for n in names])
    out = logged.withColumn("_best", best)
    return out.select(
        "msg_sender", *[F.col(n).cast("bigint").alias(n) for n in names],
        F.col("_best.z").alias("score"), F.col("_best.feature").alias("reason"),
    )


# SQL stating the expected result (DuckDB), checked by the tests.
TOP_SENDERS_SQL = f"""
WITH {FIRST_COPIES_SQL},
counts AS (
  SELECT metadata.msg_sender AS msg_sender, count(*) AS inputs FROM first_copies
  WHERE request_type = 'advance_state' AND metadata.msg_sender IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY inputs DESC, msg_sender) AS rank, msg_sender, inputs FROM counts
) WHERE rank <= 20
"""
