"""Joins that stay balanced when one key holds a large share of the rows.

One sender can send a third of a log.  Per-key aggregates are safe because
Spark combines map-side before the shuffle; joining the rows back to those
aggregates is not, since every row of the hot key lands in one task.  Here the
hot keys are found from the aggregate itself, their rows are spread over
``salts`` tasks, and only their aggregate rows are copied to match.  The hot
set is a top-k of the aggregate, so its broadcast size is bounded by
``max_hot_keys`` whatever the data; keys beyond it still join exactly, just
without the spread.  Adaptive execution's skew-join splitting stays on as a
second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it has at least this many rows.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are broadcast.
MAX_HOT_KEYS = 10_000
# Tasks a hot key's rows are spread over.
SALTS = 64


def hot_keys(per_key: DataFrame, keys: Sequence[str], rows_col: str, min_rows: int = HOT_KEY_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """The keys of ``per_key`` with at least ``min_rows`` rows, at most ``max_keys`` of them."""
    return (
        per_key.where(F.col(rows_col) >= min_rows)
        .orderBy(F.col(rows_col).desc(), *keys)
        .limit(max_keys)
        .select(*keys)
    )


def salted_join(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], hot: DataFrame,
                spread_by: str, salts: int = SALTS, how: str = "left") -> DataFrame:
    """Join ``rows`` to one-row-per-key ``per_key``, spreading hot keys.

    ``hot`` lists the hot keys (bounded, see ``hot_keys``).  Rows of a hot key
    take a salt from a hash of ``spread_by`` (a column that varies within the
    key, such as ``seq``); the hot key's aggregate row is copied once per salt.
    Other keys keep salt 0 and join as usual.
    """
    keys = list(keys)
    flag = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    salted_rows = (
        rows.join(flag, keys, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
        )
        .drop("_hot")
    )
    copied = (
        per_key.join(flag, keys, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hot")
    )
    return salted_rows.join(copied, keys + ["_salt"], how).drop("_salt")
