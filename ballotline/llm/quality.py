"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed random index vector and describes it
by the sum of the index vectors around it.  A document is the mean of its
words' vectors.  Words outside the vocabulary share a vector with all words of
the same shape (case, digits, punctuation), and immediate repetitions count as
a word of their own, so invented or damaged text is seen as well.

A network of two layers scores the document vector; its logits are divided by
a temperature fitted on documents that it was not trained on, which makes the
probabilities honest.
"""

from __future__ import annotations

import re
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, map_batches
from ballotline.llm.subwords import forget_words, trim

SHAPES = 256
DIMENSIONS = 64
REMEMBERED = 200_000
# Longer runs, as in scripts without spaces, count as several words.
LONGEST = 40
PAIRS_AT_ONCE = 50_000
UPPER, LOWER, DIGIT = re.compile(r"[^\W\d_a-z]+"), re.compile(r"[a-zß-ÿ]+"), re.compile(r"\d+")


class Rows(dict):
    """Word -> row of the vector table: its own, or that of its shape."""

    def __init__(self, vocabulary: list[str]):
        super().__init__({word: i for i, word in enumerate(vocabulary)})
        self.words = len(vocabulary)

    def __missing__(self, word: str) -> int:
        shape = UPPER.sub("A", LOWER.sub("a", DIGIT.sub("0", word)))
        row = self[word] = self.words + crc32(shape.encode()) % SHAPES
        return row


class QualityModel(NamedTuple):
    vocabulary: list[str]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float


def word_rows(text: str, rows: Rows) -> np.ndarray:
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        words = [word[at : at + LONGEST] for word in words for at in range(0, len(word), LONGEST)]
    trim(rows, rows.words + REMEMBERED)
    again = rows.words + SHAPES
    return np.array([*map(rows.__getitem__, words), *[again] * sum(map(eq, words, words[1:]))], np.int64)


def pool(text: str, rows: Rows, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text's words; zeros for a text without any."""
    found = word_rows(text, rows)
    return np.bincount(found, minlength=len(vectors)).astype(np.float32) @ vectors / max(1, len(found))


def logits(x: np.ndarray, model: QualityModel) -> np.ndarray:
    inner = np.maximum((x - model.mean) / model.scale @ model.hidden + model.hidden_bias, 0)
    return inner @ model.out + model.out_bias


def index_vectors(n: int) -> np.ndarray:
    """Sparse random index vectors: a few entries of 1 or -1 each."""
    random = np.random.default_rng(7)
    return random.choice([-1, 0, 1], size=(n, DIMENSIONS), p=[0.05, 0.9, 0.05]).astype(np.float32)


def context_vectors(sample: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Every word's summed index vectors of its neighbours, plus its own, at unit length."""
    n = len(vocabulary) + SHAPES + 1

    def make():
        forget_words()
        index, rows = index_vectors(n), Rows(vocabulary)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [word_rows(text, rows) for text in batch.column("text").to_pylist()]
            words, beside = [], []
            for step in (1, 2):
                words += [x for f in found for x in (f[step:], f[:-step])]
                beside += [x for f in found for x in (f[:-step], f[step:])]
            words, beside, total = np.concatenate(words), np.concatenate(beside), np.zeros((n, DIMENSIONS))
            for at in range(0, len(words), PAIRS_AT_ONCE):
                some, vectors = words[at : at + PAIRS_AT_ONCE], index[beside[at : at + PAIRS_AT_ONCE]]
                total += np.stack([np.bincount(some, column, n) for column in vectors.T], axis=1)
            return pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

        return work

    total = np.zeros((n, DIMENSIONS), np.float32)
    # One small table per 200 texts of a bounded sample.
    for row in map_batches(sample.select("text").coalesce(8), make, "total binary", batch_rows=200).collect():
        total += np.frombuffer(row["total"], np.float32).reshape(n, DIMENSIONS)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    return unit(total) + unit(index_vectors(n))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 600) -> dict:
    """Two layers by Adam on four fifths of the rows, the temperature on the rest."""
    random = np.random.default_rng(11)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    held = np.arange(len(x)) % 5 == 4
    fit_x, fit_y = x[~held], y[~held]
    weights = [random.normal(0, 0.2, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.2, hidden), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        inner = np.maximum(fit_x @ weights[0] + weights[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - fit_y) / max(1, len(fit_y))
        back = np.outer(error, weights[2]) * (inner > 0)
        slopes = [fit_x.T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], error.sum()]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            weights[k] = weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    z = np.maximum(x[held] @ weights[0] + weights[1], 0) @ weights[2] + weights[3]
    sign = np.where(y[held] > 0, 1, -1)
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, -sign * z / t).sum() for t in choices]
    temperature = float(choices[int(np.argmin(losses))]) if held.any() else 1.0
    return dict(zip(("hidden", "hidden_bias", "out", "out_bias"), weights)) | {"mean": mean, "scale": scale, "temperature": temperature}


def learn(
    labelled: DataFrame,
    most_docs: int = 12_000,
    most_words: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """A model from labelled documents.

    About ``most_docs`` of them are used, chosen by a hash of their id.  Rows
    without a text or label teach nothing; with no row left, every text
    scores one half.
    """
    rows = labelled.select(
        labelled[id_col].alias("doc_id"), labelled[text_col].alias("text"), labelled[label_col].cast("int").alias("label")
    ).dropna(subset=["text", "label"])
    share = min(1.0, most_docs / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    common = (
        sample.select(F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word")).where("word != ''")
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_words)
    )
    vocabulary = [r["word"] for r in common.collect()]
    vectors = context_vectors(sample, vocabulary)
    pooled = pooled_vectors(sample, vocabulary, vectors, "label").orderBy("doc_id", "label").collect()
    if not pooled:
        zero = np.zeros(DIMENSIONS)
        return QualityModel(vocabulary, vectors, zero, zero + 1, np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    x = np.array([r["vector"] for r in pooled], np.float64)
    fitted = train(x, np.array([r["label"] for r in pooled], np.float64))
    return QualityModel(vocabulary, vectors, **fitted)


def pooled_vectors(rows: DataFrame, vocabulary: list[str], vectors: np.ndarray, label: str) -> DataFrame:
    def make():
        known = Rows(vocabulary)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [pool(text, known, vectors).tolist() for text in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.float32())), batch.column(label)], ["doc_id", "vector", label]
            )

        return work

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows.select("doc_id", "text", label), make, f"doc_id {kind}, vector array<float>, {label} int")


def scorer(model: QualityModel):
    """A function from texts to their probabilities of being good."""
    forget_words()
    known = Rows(model.vocabulary)

    def probabilities(texts: list[str | None]) -> np.ndarray:
        pooled = np.array([pool(text or "", known, model.vectors) for text in texts])
        return 1 / (1 + np.exp(-np.clip(logits(pooled, model) / model.temperature, -30, 30)))

    return probabilities


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``: the probability that each whole text is good.

    Null and empty texts have no words and get the score of a zero vector.
    """

    def make():
        probabilities = scorer(model)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = pa.array(probabilities(batch.column("text").to_pylist()), pa.float64())
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, make, f"doc_id {kind}, score double")


def keep(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def make():
        probabilities = scorer(model)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(pa.array(probabilities(batch.column(text_col).to_pylist()) >= least))

        return work

    return map_batches(docs, make, docs.schema)
