"""Dense log positions for tables whose order is spread over several columns.

Recorded sessions are ordered by epoch and input, typed commands by time and
id.  The operators of this package order a log by one number, ``seq``.  Numbering
rows with a window would sort each session in one task, and one session can
hold most rows.  Here all rows are sorted once across the cluster, every
sorted part is numbered by itself, and the parts' sizes, one small row each,
say where each part begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.operators.buckets import work_partitions
from ballotline.session import fresh_dir


def with_positions(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add ``seq``, numbering all rows from 0 in the given order.

    Rows of one session are next to each other if the order begins with the
    session.  The order must tell all rows apart.  The sorted rows are stored in
    the shared work folder, so a lost task can't cut them anew.
    """
    spark = rows.sparkSession
    parts = rows.repartitionByRange(work_partitions(spark), *order).sortWithinPartitions(*order)
    path = fresh_dir(spark, "positions")
    parts.withColumns({
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    }).write.parquet(path)
    numbered = spark.read.parquet(path)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    placed = numbered.join(F.broadcast(starts), "_part")  # one row per sorted part
    return placed.withColumn("seq", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")
