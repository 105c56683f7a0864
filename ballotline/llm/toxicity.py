"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain letters.  An Aho-Corasick automaton
finds all lexicon terms in one pass; a term counts only as a whole word, and
not inside an exception phrase.  The weights found are summed, set against the
length of the text, and turned into a probability.

The lexicon is learned from labelled documents.  A word's evidence is the
number of different words it follows, not the number of documents it is in, so
a passage copied into many documents counts once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, map_batches

# Letters of other scripts that look like Latin ones, and digits and signs
# used in their place.
LOOK_ALIKES = str.maketrans(
    "абвгеёзіїјкмнорстухѕԁԛԝαβεικνορτυχ" "013457@$" "l",
    "abbreeziijkmhopctyxsdqwabeiknoptux" "oieastas" "i",
)
WORD = re.compile(r"[^\W_]+")
LEAST_SCORED_WORDS = 50


class Lexicon(NamedTuple):
    """Terms and exception phrases with weights, and the logistic curve over them."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float
    offset: float


def fold(text: str) -> str:
    """Lower case with look-alikes replaced; as long as the text but for rare letters."""
    return text.lower().translate(LOOK_ALIKES)


def matcher(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        found.add_word(fold(term), (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def evidence(text: str, terms: ahocorasick.Automaton) -> float:
    """Summed weight of the terms in a text per root of its length in words."""
    folded = fold(text)
    hits, spared = [], []
    for last, (length, weight) in terms.iter(folded) if len(terms) else ():
        start, end = last + 1 - length, last + 1
        if (start and folded[start - 1].isalnum()) or folded[end : end + 1].isalnum():
            continue
        (spared if weight is None else hits).append((start, end, weight))
    total = sum(w for s, e, w in hits if not any(a <= s and e <= b for a, b, _ in spared))
    return total / math.sqrt(max(LEAST_SCORED_WORDS, folded.count(" ") + 1) / LEAST_SCORED_WORDS) ** 0.5


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def learn(
    labelled: DataFrame,
    most_docs: int = 20_000,
    most_terms: int = 1000,
    least_contexts: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Lexicon, exceptions and curve from labelled documents.

    About ``most_docs`` of them are used, chosen by a hash of their id.  Rows
    without a text or label teach nothing; without any toxic document the
    lexicon is empty and every text scores 0.
    """
    rows = labelled.select(
        labelled[id_col].alias("doc_id"), labelled[text_col].alias("text"), labelled[label_col].alias("toxic")
    ).dropna(subset=["text", "toxic"])
    share = min(1.0, most_docs / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = WORD.findall(fold(text))
                pairs.update((before, word, int(toxic)) for before, word in {*zip(["", *words], words)})
            before, word, toxic = zip(*pairs) if pairs else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(before, pa.string()), pa.array(word, pa.string()), pa.array(toxic, pa.int32()), pa.array(pairs.values(), pa.int64())],
                ["before", "word", "toxic", "n"],
            )

        return work

    pairs = map_batches(sample.select("text", "toxic"), make, "before string, word string, toxic int, n bigint")
    contexts = pairs.groupBy("word", "before").agg(
        F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean")
    )
    words = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_toxic, all_clean = sample.agg(F.sum(F.col("toxic").cast("long")), F.sum(1 - F.col("toxic").cast("long"))).first()
    if not all_toxic or not all_clean:
        return Lexicon({}, [], 0.0, -30.0)
    weight = F.log(((F.col("toxic") + 0.5) / all_toxic) / ((F.col("clean") + 0.5) / all_clean))
    top = (
        words.where(F.col("toxic") >= least_contexts).withColumn("weight", weight)
        .where(F.col("weight") >= math.log(10)).orderBy(F.desc("weight"), "word").limit(most_terms)
    )
    weights = {r["word"]: r["weight"] for r in top.collect()}
    # A term after a word with which it is seen often, and never in toxic documents.
    harmless = (
        pairs.where(F.col("word").isin(*weights) & (F.col("before") != "")).groupBy("before", "word")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") == 0) & (F.col("n") >= least_contexts)).orderBy(F.desc("n"), "before", "word").limit(most_terms)
    ) if weights else None
    exceptions = [f"{r['before']} {r['word']}" for r in harmless.collect()] if harmless else []
    lexicon = Lexicon(weights, exceptions, 1.0, 0.0)
    scored = measure(sample, lexicon).join(sample.select("doc_id", "toxic"), "doc_id").select("evidence", "toxic").toPandas()
    return lexicon._replace(**dict(zip(("slope", "offset"), fit_curve(scored["evidence"].to_numpy(float), scored["toxic"].to_numpy(float)))))


def measure(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``evidence`` of every whole text."""

    def make():
        terms = matcher(lexicon)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [evidence(text, terms) for text in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "evidence"])

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, make, f"doc_id {kind}, evidence double")


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts score as clean ones."""
    logit = F.lit(lexicon.slope) * F.col("evidence") + F.lit(lexicon.offset)
    return measure(docs, lexicon, id_col, text_col).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
