"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords: the hashed runs of
three and four UTF-8 bytes.  A linear softmax over that average gives the
languages.  Embeddings and softmax are learned together by stochastic gradient
descent on a bounded sample; a temperature, fitted on passages kept aside,
turns the scores into calibrated probabilities, and texts whose best
probability is low are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import distinct_sample, fold_of, fresh_name, passage_of
from sluice.llm.utf8 import LOWER, byte_grams, stretches, sums, utf8
from sluice.llm.word_ids import blocks
from sluice.session import load_table

BUCKETS = 1 << 15
SIZES = (3, 4)  # bytes of a subword
DIMENSIONS = 16
PASSAGE = 1000  # characters of a training passage
PER_LANGUAGE = 1500  # different training passages of a language
EPOCHS = 4
HELD_BACK = 5  # every fifth passage calibrates
LEAST_PROBABILITY = 0.5  # a text is rejected below it

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # softmax scores of each subword: embeddings times softmax weights
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row of language probabilities for every text."""
        data, bounds = utf8(texts)
        data = LOWER[data]
        scores = np.zeros((len(texts), len(self.languages)))
        for part, length, within in stretches(data, bounds, max(SIZES)):
            for size in SIZES:
                scores += sums(self.weights[byte_grams(part, size, BUCKETS)[:length]], within)
        scores /= np.maximum(np.diff(bounds), 1)[:, None] * len(SIZES)
        return softmax(scores / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(passages: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit a model to (language, passage) pairs.  Without any, the model knows no language."""
    languages = sorted({language for language, _ in passages})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(passages))
    subwords, labels = [], np.array([languages.index(language) for language, _ in passages])
    for _, text in passages:
        data = LOWER[np.frombuffer((text or "").encode() + b"\0", np.uint8)]
        subwords.append(np.concatenate([byte_grams(data, size, BUCKETS) for size in SIZES]))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    learn, calibrate = order[len(order) // HELD_BACK:], order[: len(order) // HELD_BACK]
    for epoch in range(EPOCHS):
        rate = 1.0 * (1 - epoch / EPOCHS)
        for row in rng.permutation(learn):
            found = subwords[row]
            if not len(found):
                continue
            average = embeddings[found].mean(axis=0)
            error = softmax(average @ weights)
            error[labels[row]] -= 1
            step = rate * (weights @ error)
            weights -= rate * np.outer(average, error)
            # subwords share the step in proportion to how often they occur
            np.subtract.at(embeddings, found, step * (50 / len(found)))
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), 1.0)
    kept = [passages[row] for row in calibrate]
    return LanguageModel(languages, model.weights, temperature_for(model, kept, labels[calibrate]))


def temperature_for(model: LanguageModel, passages: list[tuple[str, str]], labels: np.ndarray) -> float:
    """The temperature under which the passages' own languages are most likely."""
    if not passages:
        return 1.0
    scores = np.log(np.maximum(model.probabilities(pa.array([text for _, text in passages], pa.string())), 1e-30))
    loss = {t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-30)).mean() for t in 2.0 ** np.arange(-4, 5)}
    return float(min(loss, key=loss.get))


def fit_language_model(docs: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from the rows with a language and a text: about ``PER_LANGUAGE`` different
    passages of each language go to the driver, however many copies of a text there are."""
    known = docs.where(F.col(language).isNotNull() & (F.char_length(text) > 0))
    passages = known.select(F.col(language).alias("label"), passage_of(F.col(text), PASSAGE).alias("passage"))
    return train(sorted(map(tuple, distinct_sample(passages, "label", "passage", PER_LANGUAGE).collect())))


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function: text to struct(lang, score).

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)  # BUCKETS rows of one number per language
    names = [*model.languages, UNDETERMINED]

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        letter, lang, score = regex.compile(r"\p{L}").search, [], []
        for block in blocks(texts):
            if model_languages := len(shared.value.languages):
                chances = shared.value.probabilities(block)
                best, top = chances.argmax(axis=1), chances.max(axis=1)
            else:
                best, top = np.zeros(len(block), np.int64), np.zeros(len(block))
            lettered = np.array([bool(text) and letter(text) is not None for text in block.to_pylist()], dtype=bool)
            lettered &= model_languages > 0
            lang += [names[k] for k in np.where(lettered, best, len(names) - 1)]
            score += np.where(lettered, top, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict


def keep_identified(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents whose language is certain enough, with their columns unchanged.

    The model learns from the documents' own ``language`` column.  Texts that
    are null or have no letter go, and so do those whose calibrated
    probability is below ``LEAST_PROBABILITY``.
    """
    found = fresh_name("language")
    predict = predictor(docs.sparkSession, fit_language_model(docs, language, text))
    return docs.withColumn(found, predict(F.col(text))).where(F.col(found)["score"] >= LEAST_PROBABILITY).drop(found)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and confidence of every document, by a model that learned from three of four folds."""
    docs = load_table(spark, tables_dir, "documents")
    fold = fold_of(F.col("doc_id"), 4)
    predict = predictor(spark, fit_language_model(docs.where(fold != 2)))
    scored = docs.select("doc_id", (fold == 2).alias("held_out"), predict(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found")["lang"].alias("lang_pred"), F.col("found")["score"].alias("score"),
                         ((F.col("found")["score"] >= LEAST_PROBABILITY)).alias("accepted"))
