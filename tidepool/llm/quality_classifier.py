"""Ordinal quality classifier for texts.

A cumulative-link regression on graded ratings: all grades share one set of hashed-text weights, and
ordered thresholds on the resulting score separate them. The model gives each text an expected grade
and the probability of the top grade, by which texts are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
# Shares of a text's words from which a style feature is present.
STYLE_STEPS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)


def text_features(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of what a text contains: words, first letters of words, and style.

    A feature is present or absent, so one insult counts the same in a short and in a long text. A null
    text has no features.
    """
    text = text or ""
    found = set(LETTERS.findall(text.lower()))
    names = found | {"^" + w[:4] for w in found if len(w) > 4}
    words = text.split()
    if words:
        styles = {"capitals": sum(w.isupper() and len(w) > 1 for w in words),
                  "symbols": len(SYMBOL.findall(text)),
                  "repeats": sum(a == b for a, b in zip(words, words[1:], strict=False))}
        names |= {f" {name} {step}" for name, n in styles.items() for step in STYLE_STEPS
                  if n >= max(3, step * len(words))}
    return np.unique(np.array([crc32(x.encode("utf-8", "replace")) for x in names], np.uint32))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class OrdinalModel:
    """Weights of known feature hashes (sorted) and the thresholds between neighbouring grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, present: list[np.ndarray]) -> np.ndarray:
        """For each text the probabilities of reaching grade 1, 2 and so on."""
        scores = np.zeros(len(present))
        if len(self.features):
            for i, hashes in enumerate(present):
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                scores[i] = self.weights[at[self.features[at] == hashes]].sum()
        return _logistic(scores[:, None] - self.thresholds)


def fit(present: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 600,
        penalty: float = 0.02, min_texts: int = 4) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps with momentum.

    The penalty on absolute weights keeps only features that tell grades apart; features found in fewer
    than ``min_texts`` texts are left out. Without any rated text every text reaches the top grade.
    """
    if not len(grades):
        return OrdinalModel(np.array([], np.uint32), np.array([]), np.full(n_grades - 1, -60.0))
    features, column, counts = np.unique(np.concatenate(present), return_inverse=True,
                                         return_counts=True)
    row = np.repeat(np.arange(len(present)), [len(x) for x in present])
    known = counts >= min_texts
    row, column = row[known[column]], (np.cumsum(known) - 1)[column[known[column]]]
    features, counts = features[known], counts[known]

    reached = grades[:, None] >= np.arange(1, n_grades)
    share = (reached.sum(0) + 1) / (len(grades) + 2)
    thresholds = np.log((1 - share) / share)
    # Each feature steps by its own frequency, since rare ones have small gradients.
    rate = 0.5 / np.sqrt(counts / len(grades) + 1e-3)
    weights, moment, spread = np.zeros(len(features)), np.zeros(len(features)), 1e-8
    for step in range(1, rounds + 1):
        score = np.bincount(row, weights[column], len(grades))
        # The likelihood of cumulative links, as one shared score against every threshold.
        error = _logistic(score[:, None] - thresholds) - reached
        slope = np.bincount(column, error.sum(1)[row], len(features)) / len(grades)
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        size = 0.05 / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-4)
        size = np.minimum(size, 20 * rate) * (1 - step / (rounds + 1))  # smaller steps settle
        moved = weights - size * moment / (1 - 0.9 ** step)
        weights = np.sign(moved) * np.maximum(0, np.abs(moved) - size * penalty * 0.01)
        thresholds = np.sort(thresholds + 2.0 * error.mean(0))
    used = weights != 0
    return OrdinalModel(features[used], weights[used], thresholds)


def grade(quality: Column, toxic: Column) -> Column:
    """Grades from two labels: 0 toxic, 1 of low quality, 2 good. Null where a missing label decides."""
    return F.when(toxic == 1, 0).when((toxic == 0) & (quality == 0), 1).when(
        (toxic == 0) & (quality == 1), 2)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int = 3,
                   max_rated: int = 10_000) -> OrdinalModel:
    """Fit on at most ``max_rated`` rated documents, spread over all ids by hash.

    ``ratings`` has ``doc_id`` and ``grade`` (0 up to ``n_grades`` - 1); rows with a null are left out.
    """
    ship_package(docs.sparkSession)
    sample = (ratings.select("doc_id", "grade").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [text_features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())],
                                             ["grade", "features"])

    # The sample's size is bounded, so it can go to every executor, and its features to the driver.
    rated = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("grade").cast("int"), "text")
             .mapInArrow(featurize, "grade int, features binary").toArrow())
    present = [np.frombuffer(x, np.uint32) for x in rated.column("features").to_pylist()]
    return fit(present, rated.column("grade").to_numpy(), n_grades)


def rate(docs: DataFrame, model: OrdinalModel, min_probability: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of the top grade) and ``kept`` to every document.

    Columns of those names are replaced. ``kept`` is true from ``min_probability`` up. Null and empty
    texts have no features and are rated by the thresholds alone.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        tails = model.tails([text_features(t) for t in texts])
        return pd.DataFrame({"expected_grade": tails.sum(1), "tail_probability": tails[:, -1]})

    rest = [c for c in docs.columns if c not in ("expected_grade", "tail_probability", "kept")]
    return (docs.select(*rest, judge("text").alias("__rated"))
            .select(*rest, "__rated.expected_grade", "__rated.tail_probability",
                    (F.col("__rated.tail_probability") >= min_probability).alias("kept")))
