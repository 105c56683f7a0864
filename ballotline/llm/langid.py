"""Language identification with bit-sliced Bloom filters of n-grams.

One Bloom filter per language would need a look-up in each.  Here the filters
lie side by side: a slot holds one bit for every language, in as many words of
64 bits as that takes, so the bitwise AND of an n-gram's slots gives all
languages that contain it at once.  For every
language the n-grams of a text that it contains are counted, the hits to be
expected by chance are taken off, and the best language wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, map_batches

SIZES = (3, 4)
SLOT_BITS = 20
WORD_BITS = 64
PROBES = 2
SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """Hashes of all n-grams of a text's letters; anything else counts as one space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    letters = points.copy()
    plain = points < 128
    letters[plain & ~((points >= 97) & (points <= 122))] = 32
    letters = letters[(letters != 32) | np.append(True, letters[:-1] != 32)]
    found = []
    for n in SIZES:
        if len(letters) >= n:
            value = np.full(len(letters) - n + 1, n, np.uint64)
            for k in range(n):
                value = value * np.uint64(1_000_003) + letters[k : len(letters) - n + 1 + k]
            found.append(value)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def slots(values: np.ndarray) -> np.ndarray:
    """The slots of each n-gram, one row per probe."""
    return (values[None, :] * SEEDS[:PROBES, None]) >> np.uint64(64 - SLOT_BITS)


def place(language: int) -> tuple[int, np.uint64]:
    """The word of a slot that belongs to a language, and its bit there."""
    return language // WORD_BITS, np.uint64(1 << language % WORD_BITS)


def learn(
    labelled: DataFrame,
    docs_per_language: int = 3000,
    least_share: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> tuple[list[str], np.ndarray]:
    """Languages and filter table from labelled documents.

    About ``docs_per_language`` documents of each language are used, chosen by
    a hash of their id, which bounds the work at any table size.  An n-gram
    belongs to a language if at least ``least_share`` of its documents have it.
    Rows without a language or text teach nothing.
    """
    rows = labelled.select(
        labelled[id_col].alias("doc_id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang")
    ).dropna(subset=["text", "lang"])
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    table = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // WORD_BITS))), np.uint64)
    if not languages:
        return [], table
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, docs_per_language / n))]),
        F.col("lang"),
    )
    sample = rows.where(chance < share)

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            per_lang: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                per_lang.setdefault(lang, []).append(np.unique(grams(text)))
            langs, values, counts = [], [], []
            for lang, found in per_lang.items():
                value, count = np.unique(np.concatenate(found), return_counts=True)
                langs += [lang] * len(value)
                values.append(value)
                counts.append(count)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(counts))],
                ["lang", "gram", "n"],
            )

        return work

    used = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    least = F.element_at(
        F.create_map(*[F.lit(x) for lang, n in used.items() for x in (lang, max(min(2.0, n), least_share * n))]), F.col("lang")
    ) if used else F.lit(0.0)
    common = (
        map_batches(sample.select("text", "lang"), make, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .select("lang", "gram")
    )
    for row in common.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect():
        # Bounded by 1 / least_share times the n-grams of an average document.
        word, bit = place(languages.index(row["lang"]))
        for probe in slots(np.array(row["grams"], np.int64).view(np.uint64)):
            table[probe, word] |= bit
    return languages, table


def identify(
    docs: DataFrame, languages: list[str], table: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text.

    Columns: ``doc_id``, ``lang`` and ``score`` (0 to 1: the margin over the
    runner-up, relative to the winner).  A text that is null or has no letter,
    and any text where nothing was learned, is ``und`` with score 0.  Ties go
    to the alphabetically first language.
    """
    bits = [place(i) for i in range(len(languages))]
    chance = np.array([np.mean(table[:, word] & bit != 0) ** PROBES for word, bit in bits])

    def one(text: str) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        probes = slots(grams(text))
        held = table[probes[0]]
        for probe in probes[1:]:
            held = held & table[probe]
        hits = np.array([np.count_nonzero(held[:, word] & bit) for word, bit in bits]) / max(1, len(held))
        real = np.clip((hits - chance) / (1 - np.minimum(chance, 0.99)), 0, 1)
        best = int(real.argmax())
        second = max([*np.delete(real, best), 0.0])
        return languages[best], float((real[best] - second) / real[best]) if real[best] else 0.0

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [one(text) for text in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                ["doc_id", "lang", "score"],
            )

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, make, f"doc_id {kind}, lang string, score double")
