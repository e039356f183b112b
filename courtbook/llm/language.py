"""Language identification with a string kernel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from courtbook.llm.columns import text_slices, utf8

UNDETERMINED = "und"

#: Every byte folds to one of 32 symbols: 0 for ASCII that is no letter, 27 to 31 for all beyond ASCII.
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[ord("a"):ord("z") + 1] = _SYMBOLS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOLS[0x80:] = 27 + np.arange(128) % 5

#: Lengths of the n-grams, and where the table of each length begins.
_LENGTHS = (1, 2, 3)
_STARTS = np.concatenate([[0], np.cumsum([32 ** n for n in _LENGTHS])])


def gram_presence(column: pa.Array) -> np.ndarray:
    """For each text, which n-grams of 1 to 3 symbols occur in it; each length scaled to norm 1.

    The inner product of two rows is the blended-spectrum presence kernel of their texts.
    """
    data, bounds = utf8(column)
    symbols = _SYMBOLS[data]
    out = np.zeros((len(column), _STARTS[-1]), np.float32)
    for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
        own = symbols[start:end]
        grams = own
        for n, first, last in zip(_LENGTHS, _STARTS, _STARTS[1:]):
            if n > 1:
                grams = grams[:-1] * 32 + own[n - 1:]
            part = out[row, first:last]
            part[grams] = 1
            part /= max(1.0, np.sqrt(part.sum()))
    out /= np.float32(np.sqrt(len(_LENGTHS)))
    return out


@dataclass
class KernelClassifier:
    """One ridge regression per language on Nyström features of the kernel.

    The kernel is an inner product of gram rows, so landmarks and regressions fold into one matrix
    with a column for each language.
    """

    languages: list[str]
    directions: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1.0) -> KernelClassifier:
        """Learn from texts and their languages; the first texts, in the given order, are the landmarks."""
        names = sorted(set(languages))
        chosen = gram_presence(pa.array(texts[:landmarks]))
        values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
        kept = values > 1e-6 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        kernel = [gram_presence(pa.array(texts[k:k + 100])) @ chosen.T for k in range(0, len(texts), 100)]
        features = np.concatenate(kernel) @ whiten
        targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
        solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
        return cls(names, (chosen.T @ (whiten @ solved)).astype(np.float32))

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """A probability for each language: the regressions' margins through a softmax."""
        margins = grams @ self.directions
        exponents = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
        return exponents / exponents.sum(axis=1, keepdims=True)


def fit_language_classifier(labelled: DataFrame, per_language: int = 500) -> KernelClassifier:
    """Learn from ``text, lang`` rows, at most ``per_language`` of each language.

    Texts are taken in hash order, so equal tables give equal classifiers. Rows without a language
    or without a letter teach nothing; if no row is left, the classifier knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = usable.select("text", "lang", F.xxhash64("text").alias("at"))
    first = Window.partitionBy("lang").orderBy("at", "text")
    rows = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language).collect()
    if not rows:
        return KernelClassifier([], np.zeros((_STARTS[-1], 0), np.float32))
    rows.sort(key=lambda row: (row["at"], row["text"], row["lang"]))
    return KernelClassifier.fit([row["text"] for row in rows], [row["lang"] for row in rows])


def language(text: Column, classifier: KernelClassifier) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for whole texts.

    A text that is null or has no letter is ``und`` with score 0. Without a language to choose from,
    all other texts get null.
    """
    known = SparkSession.getActiveSession().sparkContext.broadcast(classifier)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = known.value
        scores = [model.scores(gram_presence(part["text"])) for part in
                  text_slices([pa.record_batch([pa.array(texts[k:k + 64], pa.string())], ["text"]) for k in range(0, len(texts), 64)])]
        scores = np.concatenate(scores)
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[scores.argmax(axis=1)], "score": scores.max(axis=1).astype(float)})

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    unknown = F.struct(F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score"))
    return F.when(~F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), undetermined).otherwise(predict(text) if classifier.languages else unknown)


def least_score(held_out: DataFrame, classifier: KernelClassifier, lost: float = 0.002) -> float:
    """The score that all but the share ``lost`` of ``text, lang`` rows reach that the classifier did not learn from.

    Texts in other languages and gibberish mostly score less. Without such rows it is 0.
    """
    usable = held_out.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    scores = usable.select(language(F.col("text"), classifier)["score"].alias("score"))
    return scores.agg(F.percentile_approx("score", lost, 10_000)).first()[0] or 0.0
