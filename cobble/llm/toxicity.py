"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

Grades run from 0 (none) upwards.  One weight per hashed word
(or beginning of a word) is shared by all grades; ordered thresholds cut the sum
of a text's weights into grades: P(grade <= k) = logistic(threshold_k - sum).  The
expected severity is the mean grade under these probabilities.

A word counts once per text.  Null and empty texts have no words and get what
the thresholds alone say.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import text_last
from .sampling import labelled_sample
from .words import WordHasher, utf8_slices

FEATURE_BITS = 20
#: A word is known by itself and by its first so many bytes, which inflected and compound forms share.
BEGINNINGS = (None, 5, 7)
#: Graded documents per grade that the model is fitted on.
SAMPLE_PER_GRADE = 2000
#: Sampled texts that a feature must occur in to get a weight.
LEAST_TEXTS = 5


class SeverityModel(NamedTuple):
    weights: np.ndarray  # one per hashed word
    thresholds: np.ndarray  # ascending, one fewer than grades


def text_features(texts: pa.Array, bits: int = FEATURE_BITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, distinct features of all texts, each text's range in them."""
    hasher = WordHasher.letters_and_digits()
    for first, end, data, offsets in utf8_slices(texts):
        found = []
        for upto in BEGINNINGS:
            words, ranges = hasher.words(data, offsets, upto)
            text = np.repeat(np.arange(end - first), np.diff(ranges))
            found.append((text << bits) | (words >> np.uint64(64 - bits)).astype(np.int64))
        keys = np.sort(np.concatenate(found))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        yield first, keys & ((1 << bits) - 1), np.searchsorted(keys, np.arange(end - first + 1) << bits)


def sums(weights: np.ndarray, features: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=float)])
    return total[ranges[1:]] - total[ranges[:-1]]


def grade_probabilities(total: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """One row per text, one column per grade."""
    upto = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - total[:, None], -40, 40)))
    return np.diff(np.concatenate([np.zeros((len(total), 1)), upto, np.ones((len(total), 1))], axis=1), axis=1)


def fit_thresholds_and_weights(features: np.ndarray, ranges: np.ndarray, grades: np.ndarray, n_grades: int,
                               size: int, penalty: float = 1e-4, steps: int = 300, rate: float = 0.05) -> SeverityModel:
    """Maximum likelihood with a lasso penalty, by Adam steps over the whole sample.

    The penalty leaves weights only to the words that tell grades apart, so that
    the many rare words of a long text don't add up to a grade.  The gaps between
    thresholds are kept positive by fitting their logarithms.
    """
    common = np.bincount(features, minlength=size) >= LEAST_TEXTS
    used, number = np.flatnonzero(common), np.cumsum(common, dtype=np.int32) - 1
    kept = common[features]
    ranges = np.concatenate([[0], np.cumsum(kept)])[ranges]
    features = number[features[kept]]
    text = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(ranges))
    weight = np.full(len(grades), 1 / max(1, len(grades)))
    params, n = np.zeros(len(used) + n_grades - 1), len(used)
    params[n + 1:] = np.log(1.0)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        cuts = params[n] + np.concatenate([[0.0], np.cumsum(np.exp(params[n + 1:]))])
        total = sums(params[:n], features, ranges)
        upto = 1 / (1 + np.exp(-np.clip(cuts[None, :] - total[:, None], -40, 40)))
        upto = np.concatenate([np.zeros((len(total), 1)), upto, np.ones((len(total), 1))], axis=1)
        slope = upto * (1 - upto)
        row = np.arange(len(grades))
        likely = np.maximum(upto[row, grades + 1] - upto[row, grades], 1e-9)
        above, below = weight * slope[row, grades + 1] / likely, weight * slope[row, grades] / likely
        by_cut = np.bincount(grades + 1, -above, n_grades + 1) + np.bincount(grades, below, n_grades + 1)
        by_cut = by_cut[1:-1]
        gaps = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(features, (above - below)[text], n),
                                   gaps[:1], gaps[1:] * np.exp(params[n + 1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        params -= pace * mean / (1 - 0.9**step)
        params[:n] = np.sign(params[:n]) * np.maximum(np.abs(params[:n]) - pace[:n] * penalty, 0)
    weights = np.zeros(size, np.float32)
    weights[used] = params[:n]
    return SeverityModel(weights, params[n] + np.concatenate([[0.0], np.cumsum(np.exp(params[n + 1:]))]))


def fit_severity(docs: DataFrame, grades: DataFrame, grade: str = "grade", text: str = "text", key: str = "doc_id",
                 per_grade: int = SAMPLE_PER_GRADE, bits: int = FEATURE_BITS) -> SeverityModel:
    """Fit on a bounded sample of graded texts; null grades are left out."""
    sample = labelled_sample(docs, grades.where(F.col(grade) >= 0), grade, key, text, per_grade)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, ranges in text_features(batch.column("text"), bits):
                lists = pa.ListArray.from_arrays(pa.array(ranges, pa.int32()), pa.array(features, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(first, len(lists)), lists], ["grade", "features"])

    rows = sample.select(F.col(grade).cast("int").alias("grade"), F.col(text).alias("text")).mapInArrow(
        extract, "grade int, features array<int>").toArrow()
    grades = rows["grade"].to_numpy().astype(int)
    lists = rows["features"].combine_chunks()
    ranges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(int))])
    return fit_thresholds_and_weights(lists.flatten().to_numpy(), ranges, grades, max(2, int(grades.max(initial=1)) + 1), 1 << bits)


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade) and ``grade`` (the median one) in place of the text."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))  # plain arrays, which a worker can read without this package
    kept, rest = text_last(docs, text, "severity", "grade")
    bits = int(np.log2(len(model.weights)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = sent.value
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, features, ranges in text_features(batch.column(text), bits):
                total[first:first + len(ranges) - 1] = sums(weights, features, ranges)
            likely = grade_probabilities(total, thresholds)
            grade = (np.cumsum(likely, axis=1) < 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(likely @ np.arange(likely.shape[1])),
                                              pa.array(grade, pa.int32())], [*rest, "severity", "grade"])

    return kept.mapInArrow(predict, kept.drop(text).schema.add("severity", "double").add("grade", "integer"))
