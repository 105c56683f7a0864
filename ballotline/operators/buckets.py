"""Splitting an ordered log into seq ranges for two-level prefix scans.

A running count or maximum over the whole log in seq order would be a window
with no partition key: one task for the whole log.  Instead the log is cut
into ``bucket = floor(seq / span)`` ranges.  Per-bucket totals are small and
are scanned in bucket order; rows then combine their bucket's carry with a
window inside their own bucket.  The span is chosen from the log's seq range
so that buckets hold a bounded number of rows and there are enough of them to
keep every core busy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target inputs per bucket.  A LIST_ALL request becomes one row per candidate
# inside its bucket, so this bounds the rows a window task sorts.
ROWS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class SeqRange:
    """Seq statistics of a log: enough to choose a bucket span."""

    low: int
    high: int
    rows: int

    def span(self, rows_per_bucket: int = ROWS_PER_BUCKET, min_buckets: int = 1) -> int:
        """Seq width of one bucket."""
        if self.rows <= 0:
            return 1
        buckets = max(min_buckets, -(-self.rows // rows_per_bucket))
        width = self.high - self.low + 1
        return max(1, -(-width // buckets))


def seq_range(df: DataFrame) -> SeqRange:
    """Lowest and highest seq and the row count of ``df`` (one small job)."""
    row = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0 or row["lo"] is None:
        return SeqRange(0, 0, 0)
    return SeqRange(int(row["lo"]), int(row["hi"]), int(row["n"]))


def default_span(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """A bucket span for ``df``, with at least two buckets per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return seq_range(df).span(rows_per_bucket, min_buckets=2 * cores)


def work_partitions(spark) -> int:
    """Tasks for CPU-heavy work after a shuffle: two per core, or the shuffle setting if larger.

    Adaptive execution sizes post-shuffle tasks by bytes; where a few bytes
    per row turn into much work per row (decoding, one row per candidate),
    operators repartition to this count explicitly instead.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * cores, configured)


def bucket_of(seq: Column, span: int) -> Column:
    """The bucket of a seq: exact integer floor division, also for negatives."""
    return ((seq - F.pmod(seq, F.lit(span))) / F.lit(span)).cast("bigint")


def key_span(df: DataFrame, key: Column, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """A bucket span for an arbitrary integer ordering key of ``df``."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0 or row["lo"] is None:
        return 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    return SeqRange(int(row["lo"]), int(row["hi"]), int(row["n"])).span(rows_per_bucket, min_buckets=2 * cores)


def strict_prefix(df: DataFrame, key: str, value: str, fn: str, out: str, span: int,
                  partition: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: ``fn`` ('min' or 'max') of ``value`` over rows with a lower ``key``.

    Only rows with the same ``partition`` values and a strictly lower integer
    ``key`` count; null when there are none.  Two levels: a window over the
    per-bucket table (one row per bucket) gives each bucket the result of all
    lower buckets, and a range window inside the bucket adds the lower keys
    of its own bucket.  No window spans the whole table.
    """
    agg = F.min if fn == "min" else F.max
    combine = F.least if fn == "min" else F.greatest
    with_b = df.withColumn("_bucket", bucket_of(F.col(key), span))
    per_bucket = with_b.groupBy(*partition, "_bucket").agg(agg(value).alias("_bv"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", agg("_bv").over(earlier)).drop("_bv")
    inside = Window.partitionBy(*partition, "_bucket").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = with_b.withColumn("_inside", agg(value).over(inside))
    return (
        scanned.join(carry, [*partition, "_bucket"], "left")
        .withColumn(out, combine(F.col("_carry"), F.col("_inside")))
        .drop("_bucket", "_carry", "_inside")
    )


def sums_before(df: DataFrame, key: str, values: list[str], span: int, partition: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over rows with a lower ``key``.

    Only rows with the same ``partition`` values count; these are never null.
    Works on two levels, as ``strict_prefix`` does.
    """
    with_b = df.withColumn("_bucket", bucket_of(F.col(key), span))
    per_bucket = with_b.groupBy(*partition, "_bucket").agg(*[F.sum(v).alias(f"_carry_{v}") for v in values])
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumns({f"_carry_{v}": F.sum(f"_carry_{v}").over(earlier) for v in values})
    inside = Window.partitionBy(*partition, "_bucket").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = with_b.withColumns({v: F.sum(v).over(inside) for v in values})
    total = {v: F.coalesce(v, F.lit(0)) + F.coalesce(f"_carry_{v}", F.lit(0)) for v in values}
    return scanned.join(carry, [*partition, "_bucket"]).withColumns(total).drop("_bucket", *[f"_carry_{v}" for v in values])
