"""Hard negatives: rows of another label that score nearly as high as a true match.

Every anchor is scored against all rows, block against block, as one matrix
product per pair of blocks.  Scores are exact integers.  A first pass finds
each anchor's best rows of its own label, its positives.  A second pass knows
their scores, so each pair of blocks passes on only the few rows that could
still be among an anchor's answers, never all pairs.

What is passed on is shuffled by anchor and sorted inside the shuffle by
descending score and id (a secondary sort).  One iterator then reads the rows
in that order: a positive opens a window of scores below its own, each row of
another label is given to every open window, and a window closes when it is
full or the scores leave it.  No anchor's rows are ever held together.

Rows without an id, a label or a vector, and vectors with a missing or
non-finite component, take no part.  A short vector counts as ending in zeros.
Rows that share an id count once: the one with the smallest label, then the
smallest vector.  Ties in score go to the smaller id.  Scores beyond 64 bits
are held at the largest or smallest 64-bit value.  Without anchors, or without
rows, there is no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.llm.common import stored

ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 16384
ANCHORS_AT_ONCE = 256
INT64 = np.iinfo(np.int64)


def usable_rows(vectors: DataFrame, anchor: Column) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``is_anchor`` of the rows that take part."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").alias("id"), F.col("label").cast("long"), F.col("embedding").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & fine)


class Block:
    """Rows with distinct ids in ascending order, their components as whole numbers."""

    def __init__(self, table: pa.Table, scale: int):
        ids, labels = (table[name].to_numpy() for name in ("id", "label"))
        vectors = table["vector"].combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(ids), lengths.max(initial=0)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        if np.any(np.diff(ids[order]) == 0):
            order = np.lexsort((*matrix.T[::-1], labels, ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))]
        self.ids, self.labels, self.order = ids[order], labels[order], order
        self.matrix = np.floor(scale * matrix[order])

    def scores(self, other: Block) -> Iterator[tuple[int, np.ndarray]]:
        """Inner products with all rows of another block, for one row of this block after the other."""
        width = min(self.matrix.shape[1], other.matrix.shape[1])
        a, b = self.matrix[:, :width], other.matrix[:, :width]
        most = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
        if most < 2**53:  # every partial sum is then exact in floating point
            kind = np.float32 if most < 2**24 else np.float64
            a, b = a.astype(kind), b.astype(kind)
        else:
            a, b = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (a, b))
        for start in range(0, len(a), ANCHORS_AT_ONCE):
            part = a[start : start + ANCHORS_AT_ONCE] @ b.T
            if part.dtype == object:
                part = np.clip(part, INT64.min, INT64.max)
            yield from enumerate(part.astype(np.int64), start)


def first_places(scores: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` places with the highest scores; equal scores in ascending order of place."""
    if len(places) > n:
        least = np.partition(scores[places], len(places) - n)[len(places) - n]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")][:n]


def best_of_same_label(anchors: Block, rows: Block, wanted: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i, scores in anchors.scores(rows):
        same = np.flatnonzero((rows.labels == anchors.labels[i]) & (rows.ids != anchors.ids[i]))
        yield i, first_places(scores, same, wanted), scores


def best_in_windows(
    anchors: Block, rows: Block, tops: list[list[int]], wanted: int, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of another label that are first in the window below any of an anchor's positives."""
    for i, scores in anchors.scores(rows):
        windows = [(-(-percent * top // 100), top) for top in set(tops[anchors.order[i]]) if top >= 0]
        if windows:
            low, high = min(windows)[0], max(windows)[1]
            near = np.flatnonzero((scores >= low) & (scores <= high) & (rows.labels != anchors.labels[i]))
            found = [first_places(scores, near[(scores[near] >= a) & (scores[near] <= b)], wanted) for a, b in windows]
            yield i, np.unique(np.concatenate(found)), scores


def score_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], choose: Callable, scale: int) -> DataFrame:
    """Every block of anchors against every block of rows; ``choose`` says what is passed on of each pair."""
    anchor_blocks, row_blocks = blocks

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Renewed columns keep both sides apart where they come from the same table.
        renewed = df.select(*[F.col(name).alias(name) for name in df.columns])
        placed = renewed.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
        copied = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
        return copied.repartition(4 * anchor_blocks * row_blocks, "a", "r").groupBy("a", "r")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, row_ids, found = [], [], []
        if left.num_rows and right.num_rows:
            own, other = Block(left, scale), Block(right, scale)
            for i, places, scores in choose(own, other, left):
                anchor_ids.append(np.full(len(places), own.ids[i]))
                row_ids.append(other.ids[places])
                found.append(scores[places])
        columns = [np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (anchor_ids, row_ids, found)]
        return pa.table(dict(zip(("anchor_id", "id", "score"), columns)))

    grouped = dealt(anchors, "a", anchor_blocks, "r", row_blocks)
    return grouped.cogroup(dealt(rows, "r", row_blocks, "a", anchor_blocks)).applyInArrow(
        compare, "anchor_id bigint, id bigint, score bigint"
    )


def fill_windows(batches: Iterator[pa.RecordBatch], wanted: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Give each anchor's positives their negatives, in one pass over rows in order of score."""
    names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, is_negative, row in zip(*(column.to_pylist() for column in batch.columns)):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not is_negative:
                windows.append([row, score, 0])
                continue
            windows = [w for w in windows if w[2] < wanted and percent * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], row, window[1], score))
        columns = zip(*out) if out else [()] * len(names)
        types = [pa.int32() if name == "rank" else pa.int64() for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the first rows of another label in its window.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` tells
    which rows are anchors.  Components are multiplied by ``scale`` and rounded
    down before scoring.  Positives are an anchor's best ``positives`` other rows
    of its label.  A window holds scores from ``percent`` percent of the
    positive's score up to that score.
    """
    usable = usable_rows(vectors, anchor)
    sizes = usable.agg(F.count_if("is_anchor").alias("anchors"), F.count("*").alias("rows")).first()
    blocks = 1 + sizes["anchors"] // ANCHORS_PER_BLOCK, 1 + sizes["rows"] // ROWS_PER_BLOCK
    rows = usable.drop("is_anchor")
    anchors = usable.where("is_anchor").drop("is_anchor")

    same = score_blocks(anchors, rows, blocks, lambda a, r, _: best_of_same_label(a, r, positives), scale)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    tops = stored(same.withColumn("_place", place).where(F.col("_place") <= positives).drop("_place"), "positives")

    per_anchor = tops.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("tops"))
    others = score_blocks(
        anchors.join(per_anchor, "id"), rows, blocks,
        lambda a, r, table: best_in_windows(a, r, table["tops"].to_pylist(), negatives, percent), scale,
    )
    keyed = tops.withColumn("is_negative", F.lit(False)).unionByName(others.withColumn("is_negative", F.lit(True)))
    in_order = keyed.select("anchor_id", "score", "is_negative", "id").repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "is_negative", "id"
    )
    return in_order.mapInArrow(
        lambda batches: fill_windows(batches, negatives, percent),
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint",
    )
