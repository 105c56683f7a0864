"""Each document beside the next one in id order, for texts made from two documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import BATCH_ROWS, id_and_text


def map_with_next(
    docs: DataFrame,
    work: Callable[[list, list[str], list[str]], pa.RecordBatch],
    schema: str,
    ranges: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply ``work(ids, texts, next texts)`` to all documents, in batches.

    The last document is followed by the first.  Ids must be numbers that are
    neither null nor repeated.  The table is cut into ``ranges`` ranges of ids of about equal size, and
    the first document of each range is also sent to the range before it, so
    every text moves once and no task sees more than its range.
    """
    ids = docs.select(docs[id_col].alias("doc_id"))
    edges = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    inner = F.array(*[F.lit(x) for x in sorted(set(edges))]) if edges else F.array().cast("array<double>")
    number = F.size(F.filter(inner, lambda edge: edge <= F.col("doc_id")))
    firsts = ids.groupBy(number.alias("range")).agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    before = {row["first"]: firsts[i - 1]["range"] for i, row in enumerate(firsts)}
    guest = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.lit(None).cast("map<bigint,int>")
    rows = (
        id_and_text(docs, id_col, text_col)
        .withColumn("guest_of", guest[F.col("doc_id")])
        .withColumn("place", F.explode(F.filter(F.array(
            F.struct(number.alias("range"), F.lit(False).alias("guest")),
            F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest")),
        ), lambda x: x["range"].isNotNull())))
        .select("doc_id", "text", "place.range", "place.guest")
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest"))):
                if waiting and waiting[2] == row[2]:
                    done.append((waiting[0], waiting[1], row[1]))
                waiting = None if row[3] else row
            if done:
                yield work(*map(list, zip(*done)))

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return rows.repartition(ranges, "range").sortWithinPartitions("range", "guest", "doc_id").mapInArrow(pair, schema)
