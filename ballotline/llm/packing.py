"""Packing documents into training sequences of several lengths.

Documents belong to tiers by the context they need (the smallest tier that
holds them); those beyond the longest tier are cut into whole windows and a
rest.  Tier by tier, from the longest, a window is opened with the longest
pieces left and its gap filled with the longest pieces that still fit, from the
same or shorter tiers.  The longest tier's windows may end in padding.  A
shorter tier's window is only used where its pieces fill it exactly, so short
sequences are never padded; pieces without such a match fill longest windows.

The plan is made from the number of pieces of each length, which is at most one
number per token position of a window, however many documents there are.  The
same filling is repeated as often as the counts allow.  Pieces are then dealt to
their places by their rank among pieces of equal length.

Sequences are numbered by their attention work, and steps take every k-th one,
so that all steps of a training run get a like share of every tier and of long
and short documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, map_batches, stored
from ballotline.llm.subwords import subword_encoder

TIERS = (512, 1024, 2048, 4096)
STEP_SEQUENCES = 256
ID_BYTES = 4


def encode_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, window: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's tokens, cut into pieces of at most a window.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``.  Every document ends with ``end_id``, so an empty or null
    text is one piece of one token.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def make():
        encoder = subword_encoder(tokenizer_json)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), window * ID_BYTES):
                    piece = ids[at : at + window * ID_BYTES]
                    row.append(i)
                    start.append(at // ID_BYTES)
                    length.append(len(piece) // ID_BYTES)
                    crc.append(crc32(piece))
                    total.append(len(ids) // ID_BYTES)
            numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *numbers],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(
        rows, make, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


Filling = list[tuple[int, int]]  # (length of a piece, how many side by side)


def fill_window(window: int, lengths: list[int], left: dict[int, int]) -> tuple[Filling, int]:
    """The longest pieces that fit, one length after the other, and the gap that stays."""
    gap, filling, top = window, [], len(lengths)
    while gap and (top := bisect_right(lengths, gap, hi=top)):
        length = lengths[top - 1]
        side_by_side = min(gap // length, left[length])
        filling.append((length, side_by_side))
        gap -= length * side_by_side
        top -= 1
    return filling, gap


def plan_windows(counts: dict[int, int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, Filling, int]]:
    """Windows as (size, filling, how often it is used).

    ``counts`` has the number of pieces of each length.  Every piece is placed
    exactly once, and windows below the longest size are full.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths = sorted(left)
    plan = []
    for size, shorter in zip(tiers[::-1], [*tiers[-2::-1], 0]):
        while lengths and lengths[-1] > shorter:
            used = size
            filling, gap = fill_window(size, lengths, left)
            if gap and size < tiers[-1]:
                used = tiers[-1]
                filling, gap = fill_window(used, lengths, left)
            times = min(left[length] // n for length, n in filling)
            plan.append((used, filling, times))
            for length, n in filling:
                left[length] -= n * times
                if not left[length]:
                    lengths.remove(length)
    return plan


def places(plan: list[tuple[int, Filling, int]]) -> np.ndarray:
    """Where pieces go: rows of (length, first rank, side by side, first window, offset, window size).

    Windows with the most attention work come first, so that dealing them out
    in turn balances the steps.
    """
    rank: dict[int, int] = {}
    rows: list[tuple[int, int, int, int, int, int]] = []
    first = 0
    for size, filling, times in sorted(plan, key=lambda x: -sum(n * length**2 for length, n in x[1])):
        offset = 0
        for length, n in filling:
            rows.append((length, rank.get(length, 0), n, first, offset, size))
            rank[length] = rank.get(length, 0) + n * times
            offset += length * n
        first += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_sequences: int = STEP_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
    parts: int = 256,
) -> DataFrame:
    """Pack all documents into sequences as long as one of the tiers (ascending).

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset``, ``tier`` (length of the
    sequence) and ``step``.  Repeated rows are packed as often as they
    occur; an empty table gives no rows.  ``parts`` splits pieces of one
    length among tasks, as many documents can have the same length.
    """
    pieces = encode_pieces(docs, tokenizer_json, end_id, tiers[-1], id_col, text_col)
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int")
    pieces = stored(pieces.withColumn("part", part), "pieces")
    sizes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    # At most one row per length of a window.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(counts, tiers)
    table = places(plan)
    steps = max(1, -(-sum(times for *_, times in plan) // step_sequences))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    ranked = (
        pieces.withColumn("within", within)
        .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            if not batch.num_rows:
                continue
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first_rank, n, first, offset, size = table[np.searchsorted(starts, length << 48 | rank, side="right") - 1].T
            window, slot = np.divmod(rank - first_rank, n)
            sequence = first + window
            new = [sequence, offset + slot * length, size, sequence % steps]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *[pa.array(x, pa.int64()) for x in new]],
                [*batch.schema.names[:5], "sequence_id", "offset", "tier", "step"],
            )

    kind = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(
        place,
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, tier bigint, step bigint",
    )
