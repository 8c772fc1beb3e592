"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
They share a base of ordinary language and differ in their last part, where
each holds the stretches of words that are typical of its class.  A window of
text that compresses better with the toxic dictionary is likelier to be toxic.

A window is one word, written several times, so that the fixed costs of a
compressed frame weigh the same on both sides and only the dictionaries'
knowledge of the word differs.  A document is judged by how many of its
windows pass each of several length differences; a logistic regression
calibrates those thresholds into one probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fold_of, labelled_passages
from sluice.llm.word_ids import Numbering, blocks
from sluice.session import load_table

REPEATS = 4  # times that a window holds its word
LONGEST_WORD = 40  # bytes of a window's word; a longer word makes several windows
BASE_BYTES, TYPICAL_BYTES = 8192, 2048  # parts of a dictionary
STRETCH = (5, 18)  # bytes of a word's beginning, with the blank before it
TYPICAL = 4.5  # standard errors between the classes' document shares
GAINS = np.arange(1, 10)  # bytes by which the toxic dictionary is better
PER_LABEL, TRAINING_LENGTH = 1500, 8000  # training documents of a label, and characters of each, at most
LEVEL = 9


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def gains(self, words: list[bytes]) -> np.ndarray:
        """For every word, the bytes that its window saves with the toxic dictionary."""
        ordinary, toxic = compressor(self.ordinary), compressor(self.toxic)
        windows = [(b" " + word) * REPEATS + b" " for word in words]
        return np.array([len(ordinary.compress(window)) - len(toxic.compress(window)) for window in windows], dtype=np.int64)

    def passes(self, texts: pa.Array) -> np.ndarray:
        """Per text, how many windows pass each gain, their shares and the text's length, all as logarithms."""
        number, rows = Numbering(), []
        for text in texts.to_pylist():
            found = windows_of(text)
            rows.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        gains = np.clip(self.gains(list(number)), 0, GAINS[-1])
        counts = np.array([np.bincount(gains[row], minlength=len(GAINS) + 1) for row in rows]).reshape(len(rows), len(GAINS) + 1)
        passed = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        total = passed[:, :1]
        return np.hstack((np.log1p(passed[:, 1:]), np.log((passed[:, 1:] + 0.5) / (total + 20)), np.log1p(total), np.ones((len(rows), 1))))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.passes(texts) @ self.weights, -40, 40)))


def windows_of(text: str | None) -> list[bytes]:
    words = (text or "").lower().encode().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[at: at + LONGEST_WORD] for word in words for at in range(0, len(word), LONGEST_WORD)]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=4, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def typical_stretches(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Beginnings of words that far more toxic than ordinary documents hold, the most typical first."""
    held = []
    for texts in (toxic, ordinary):
        held.append(Counter())
        for text in texts:
            words = {b" " + word[: STRETCH[1] - 2] + b" " for word in windows_of(text)}
            held[-1].update({word[:end] for word in words for end in range(STRETCH[0], len(word) + 1)})
    ranked = []
    for stretch, count in held[0].items():
        other, documents = held[1][stretch], len(toxic) + len(ordinary)
        share = (count + other + 1) / (documents + 2)
        error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(ordinary)))
        apart = (count / len(toxic) - other / len(ordinary)) / error
        if count >= 5 and apart > TYPICAL:
            ranked.append((-apart, -len(stretch), stretch))
    chosen: list[bytes] = []
    for _, _, stretch in sorted(ranked):
        if sum(map(len, chosen)) + len(stretch) > TYPICAL_BYTES:
            break
        if not any(stretch.startswith(other) or other.startswith(stretch) for other in chosen):
            chosen.append(stretch)
    return chosen


def trained_content(texts: list[str], size: int, piece: int) -> bytes:
    """The last ``size`` bytes of a dictionary trained on the texts in pieces; plain text if there is too little to train on."""
    data = [(" " + text.lower() + " ").encode() for text in texts]
    pieces = [text[at: at + piece] for text in data for at in range(0, len(text), piece)][:30_000]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def train(samples: list[tuple[int, str]]) -> ToxicityModel | None:
    """Learn dictionaries and thresholds from (label, text) pairs; None unless both labels occur."""
    toxic, ordinary = ([text for label, text in samples if label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return None
    np.random.default_rng(11).shuffle(ordinary)
    typical = b"".join(typical_stretches(toxic, ordinary)[::-1])
    base = trained_content(ordinary, BASE_BYTES, 64)
    other = trained_content(ordinary[len(ordinary) // 2:], 4096, 32)[-len(typical):] if typical else b""
    model = ToxicityModel(base + other, base + typical, np.zeros(0))
    rows = model.passes(pa.array(toxic + ordinary, pa.string()))
    labels = np.repeat((1.0, 0.0), (len(toxic), len(ordinary)))
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    mean[-1], spread[-1] = 0, 1  # the constant
    scaled, weights = (rows - mean) / spread, np.zeros(rows.shape[1])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -40, 40)))
        curve = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + np.eye(len(weights))
        weights -= np.linalg.solve(curve, scaled.T @ (chance - labels) + weights)
    model.weights = weights / spread
    model.weights[-1] -= (weights / spread * mean).sum()
    return model


def scorer(spark: SparkSession, model: ToxicityModel | None):
    """A column function: text to a toxicity between 0 and 1.

    Null texts score as empty ones.  Without a model every score is 0.
    """
    shared = spark.sparkContext.broadcast(model)  # two dictionaries of about 10 KB

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([0.0] * len(texts), pa.float64())
        found = [shared.value.scores(block) for block in blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four of five folds of the labels."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    known = labels.where(fold_of(F.col("doc_id"), 5) != 0)
    model = train(labelled_passages(docs, known, "toxic", PER_LABEL, TRAINING_LENGTH))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
