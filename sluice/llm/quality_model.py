"""Quality classification by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded by what its bytes
look like: shares of character classes, variety, and a fixed random projection
of its short byte runs.  Gated attention weighs the passages, and a logistic
unit scores their weighted average.  Attention and scoring are learned
together from document labels only; no passage is ever labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fold_of, labelled_passages
from sluice.llm.utf8 import LOWER, byte_grams, stretches, sums, utf8
from sluice.llm.word_ids import blocks
from sluice.session import load_table

PASSAGE = 1024  # bytes
PROJECTED = 16  # dimensions of the projected byte runs
GRAM, BUCKETS = 3, 1 << 12
VARIETY_GRAM, VARIETY_BUCKETS = 7, 1 << 12
HIDDEN = 12  # units of the attention layers
PER_LABEL = 1500  # training documents of a label, at most
TRAINING_LENGTH = 8000  # characters of a training document, at most
EPOCHS, RATE, DECAY = 150, 0.02, 1e-3

CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'", "!?", "#*$%&|<>", "()[]{}\"/\\-_=+~^`@")
CLASS_OF = np.full(256, len(CLASSES))  # the last class holds everything else, such as parts of non-ASCII characters
for number, members in enumerate(CLASSES):
    CLASS_OF[np.frombuffer(members.encode(), np.uint8)] = number
FEATURES = len(CLASSES) + 1 + PROJECTED + 2


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row per passage, and where each text's passages begin and end.  An empty text has one passage."""
    data, bounds = utf8(texts)
    counts = -(-np.diff(bounds) // PASSAGE)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    number = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    edges = np.concatenate((np.repeat(bounds[:-1], counts) + number * PASSAGE, bounds[-1:]))
    size = np.maximum(np.diff(edges), 1)[:, None]

    projection = np.random.default_rng(3).normal(size=(BUCKETS, PROJECTED)).astype(np.float32)
    shares, projected = np.zeros((len(size), len(CLASSES) + 1)), np.zeros((len(size), PROJECTED))
    seen = np.zeros(len(size))
    for part, length, within in stretches(data, edges, VARIETY_GRAM):
        touched = np.flatnonzero(np.diff(within))
        row = np.repeat(np.arange(len(touched)), np.diff(within)[touched])
        kinds = np.bincount(row * (len(CLASSES) + 1) + CLASS_OF[part[:length]], minlength=len(touched) * (len(CLASSES) + 1))
        shares[touched] += kinds.reshape(len(touched), -1)
        projected += sums(projection[byte_grams(LOWER[part], GRAM, BUCKETS)[:length]], within)
        present = np.zeros((len(touched), VARIETY_BUCKETS), bool)
        present[row, byte_grams(part, VARIETY_GRAM, VARIETY_BUCKETS)[:length]] = True
        seen[touched] += present.sum(axis=1)
    return np.hstack((shares / size, projected / size, seen[:, None] / size, np.log(size))), firsts


@dataclass
class QualityModel:
    """Weights of the gated attention (``gate``, ``content``, ``attention``) and of the score."""

    mean: np.ndarray
    spread: np.ndarray
    gate: np.ndarray
    content: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    def forward(self, rows: np.ndarray, firsts: np.ndarray):
        """The documents' scores, and the values that training needs on the way back."""
        rows = np.hstack((np.clip((rows - self.mean) / self.spread, -8, 8), np.ones((len(rows), 1))))
        shown, opened = np.tanh(rows @ self.content), sigmoid(rows @ self.gate)
        weights = np.exp(np.clip((shown * opened) @ self.attention, -30, 30))
        bag = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        weights /= np.add.reduceat(weights, firsts[:-1])[bag]
        average = np.add.reduceat(rows * weights[:, None], firsts[:-1], axis=0)
        return sigmoid(average @ self.output), rows, shown, opened, weights, bag, average

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*encode_passages(texts))[0] if len(texts) else np.zeros(0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def train(samples: list[tuple[int, str]], seed: int = 5) -> QualityModel:
    """Fit attention and score to (label, text) pairs by full-batch Adam.  Without any, every score is 0.5."""
    rng = np.random.default_rng(seed)
    if not samples:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), *(np.zeros((FEATURES + 1, HIDDEN)) for _ in range(2)), np.zeros(HIDDEN), np.zeros(FEATURES + 1))
    labels = np.array([label for label, _ in samples], dtype=float)
    rows, firsts = encode_passages(pa.array([text for _, text in samples], pa.string()))
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, *(rng.normal(0, 0.2, (FEATURES + 1, HIDDEN)) for _ in range(2)), rng.normal(0, 0.2, HIDDEN), np.zeros(FEATURES + 1))
    names = ("gate", "content", "attention", "output")
    first, second = ({name: np.zeros_like(getattr(model, name)) for name in names} for _ in range(2))
    for step in range(1, EPOCHS + 1):
        score, inputs, shown, opened, weights, bag, average = model.forward(rows, firsts)
        error = (score - labels) / len(labels)
        pull = error[bag] * weights * ((inputs - average[bag]) @ model.output)
        slopes = {
            "output": average.T @ error,
            "attention": (shown * opened).T @ pull,
            "content": inputs.T @ (pull[:, None] * model.attention * opened * (1 - shown ** 2)),
            "gate": inputs.T @ (pull[:, None] * model.attention * shown * opened * (1 - opened)),
        }
        for name, slope in slopes.items():
            value = getattr(model, name)
            slope = slope + DECAY * value
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope ** 2
            value -= RATE * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def scorer(spark: SparkSession, model: QualityModel):
    """A column function: text to quality between 0 and 1.  Null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)  # a few thousand numbers

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(block) for block in blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learned from four of five folds of the labels."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    known = labels.where(fold_of(F.col("doc_id"), 5) != 0)
    model = train(labelled_passages(docs, known, "quality", PER_LABEL, TRAINING_LENGTH))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
