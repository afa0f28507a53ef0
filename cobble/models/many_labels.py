"""Multinomial logistic regression whose cost per row does not grow with the number of rare labels.

Labels that people type in have a long tail: the larger the table, the more
labels occur once or twice.  A fit that compares every row with every label
then takes rows times labels.  Here only the labels with a say of their own are
compared one by one.  The penalty keeps the weights w of a rare label near
zero, so its exp(w.x) is a short power series in the row x.  The series of all rare
labels add up to one polynomial, which each row evaluates once, and the rows'
sums of the same powers give every rare label's gradient.  No label is
left out or merged, and the error of a series stays below ``PRECISION``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_LABELS = 64  # up to so many, comparing each row with each label is cheap
RADIUS = 8.0  # rows further from the mean, in standard deviations, are compared with every label
PRECISION = 1e-8
LARGEST_DEGREE = 6


class Powers:
    """All products of features up to a degree, the constant first."""

    def __init__(self, n_features: int, degree: int):
        made = [c for d in range(degree + 1) for c in combinations_with_replacement(range(n_features), d)]
        place = {c: i for i, c in enumerate(made)}
        self.steps = [(place[c[:-1]], c[-1]) for c in made[1:]]
        self.scale = np.array([1 / np.prod([factorial(c.count(j)) for j in set(c)]) if c else 1.0 for c in made])
        lower = [c for c in made if len(c) < degree]
        self.raised = np.array([[place[tuple(sorted((*c, j)))] for j in range(n_features)] for c in lower], int).reshape(-1, n_features)

    def of(self, rows: np.ndarray) -> np.ndarray:
        """One line per product; ``rows`` has one line per feature."""
        found = np.ones((len(self.steps) + 1, rows.shape[1]))
        for i, (before, j) in enumerate(self.steps, 1):
            np.multiply(found[before], rows[j], out=found[i])
        return found


def rare_labels(weights: np.ndarray) -> tuple[int, np.ndarray]:
    """The cheapest degree and the labels whose series of that degree is precise within ``RADIUS``; degree 0 for none."""
    reach = np.linalg.norm(weights, axis=1) * RADIUS
    best = (4 * len(weights), 0, np.zeros(len(weights), bool))
    for degree in range(1, LARGEST_DEGREE + 1):
        rare = reach <= (PRECISION * factorial(degree + 1)) ** (1 / (degree + 1))
        best = min(best, (4 * int((~rare).sum()) + comb(weights.shape[1] + degree, degree), degree, rare), key=lambda x: x[0])
    return best[1], best[2]


def row_sums(rows: np.ndarray, weights: np.ndarray, constants: np.ndarray, degree: int = 0, series: np.ndarray | None = None) -> np.ndarray:
    """Sums over rows: log of the total, then probability and probability times row per label, then powers over the total.

    ``rows`` has one line per feature.  ``series`` has the coefficients of the polynomial that stands for further labels.
    """
    powers = Powers(len(rows), degree) if degree else None
    size = min(max(2**19 // (len(weights) + 1), 64), 2048)
    total, share, pull = 0.0, np.zeros(len(weights)), np.zeros(weights.shape)
    moments = np.zeros(len(series) if degree else 0)
    for start in range(0, rows.shape[1], size):
        x = np.ascontiguousarray(rows[:, start:start + size])
        p = weights @ x + constants[:, None]
        top = p.max(axis=0, initial=np.log(series[0]) if degree else -np.inf)
        p = np.exp(p - top, out=p)
        z = p.sum(axis=0)
        if degree:
            products, low = powers.of(x), np.exp(-top)
            z += low * (series @ products)
            moments += products @ (low / z)
        total += (np.log(z) + top).sum()
        share += p @ (1 / z)
        pull += p @ (x / z).T
    return np.concatenate([[total], share, pull.ravel(), moments])


def totals_of(blocks: DataFrame, weights: np.ndarray, constants: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The sum over all rows of the log of the total, and its gradients by constants and weights."""
    n_labels, width = weights.shape
    degree, rare = rare_labels(weights)
    powers = Powers(width, degree)
    terms = powers.of(weights[rare].T).T * powers.scale
    heights = np.exp(constants[rare])
    series = heights @ terms if degree else None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer()).reshape(width, -1)
                inside = (rows**2).sum(axis=0) <= RADIUS**2 if degree else np.ones(rows.shape[1], bool)
                sums["inside"] = sums.get("inside", 0) + row_sums(rows[:, inside], weights[~rare], constants[~rare], degree, series)
                if not inside.all():
                    sums["outside"] = sums.get("outside", 0) + row_sums(rows[:, ~inside], weights, constants)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["place", "sums"])

    total, share, pull = 0.0, np.zeros(n_labels), np.zeros(weights.shape)
    for part in blocks.mapInArrow(add, "place string, sums binary").collect():
        sums, labels = np.frombuffer(part.sums), np.flatnonzero(~rare) if part.place == "inside" else np.arange(n_labels)
        first, shares, pulls, moments = np.split(sums, np.cumsum([1, len(labels), len(labels) * width]))
        total += first[0]
        share[labels] += shares
        pull[labels] += pulls.reshape(-1, width)
        if len(moments):
            share[rare] += heights * (terms @ moments)
            pull[rare] += heights[:, None] * (terms[:, :len(powers.raised)] @ moments[powers.raised])
    return total, share, pull


def minimum(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float, memory: int = 10) -> np.ndarray:
    """Where a convex function with its gradient is least, by limited-memory BFGS steps; ends when a step gains less than ``tol`` of the value."""
    value, slope = f(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, used = -slope, []
        for s, y in reversed(past):
            used.append((s @ way) / (s @ y))
            way = way - used[-1] * y
        if past:
            way = way * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]))
        for (s, y), a in zip(past, reversed(used), strict=True):
            way = way + (a - (y @ way) / (s @ y)) * s
        step, fall = 1.0, slope @ way
        for _ in range(20):
            new_value, new_slope = f(x + step * way)
            if new_value <= value + 1e-4 * step * fall:
                break
            step /= 2
        else:
            return x
        s, y = step * way, new_slope - slope
        if s @ y > 0:
            past = [*past[1 - memory:], (s, y)]
        gain, x, value, slope = value - new_value, x + s, new_value, new_slope
        if gain <= tol * abs(value):
            break
    return x


def packed(dataset: DataFrame, features: str, mean: np.ndarray, turn: np.ndarray) -> DataFrame:
    """The rows' features less ``mean`` times ``turn``, many rows to a block of bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array([((rows - mean) @ turn).T.tobytes()], pa.binary())], ["block"])

    return dataset.select(vector_to_array(features).alias("x")).mapInArrow(pack, "block binary")


class ManyLabelRegression(LogisticRegression):
    """pyspark.ml's ``LogisticRegression``, with the same settings and fitted model, for any number of labels.

    Up to ``FEW_LABELS`` labels, and for other settings than an intercept, standardized features and an L2 penalty,
    the fit is pyspark.ml's too.
    """

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        label = self.getLabelCol()
        n_labels = len(dataset.schema[label].metadata.get("ml_attr", {}).get("vals", ()))
        n_labels = n_labels or int(dataset.agg(F.max(label)).first()[0] or 0) + 1
        usual = self.getFitIntercept() and self.getStandardization() and self.getRegParam() and not self.getElasticNetParam()
        if n_labels <= FEW_LABELS or not usual or self.isSet(self.weightCol):
            return super()._fit(dataset)
        return self._model(dataset, *self._weights(dataset, n_labels))

    def _weights(self, dataset: DataFrame, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
        """Weights and constants per label, for features as they are."""
        features = self.getFeaturesCol()
        width = len(dataset.select(features).first()[0])
        x = [F.get(vector_to_array(features), F.lit(j)) for j in range(width)]
        seen = dataset.agg(F.array(*map(F.avg, x)), F.array(*[F.covar_samp(a, b) for a in x for b in x])).first()
        mean, spread = np.array(seen[0]), np.array(seen[1]).reshape(width, width)
        scale = np.array([1 / v**0.5 if v > 0 else 0.0 for v in spread.diagonal()])
        sizes, axes = np.linalg.eigh(spread * np.outer(scale, scale))  # uncorrelated features need fewer rounds
        turn = scale[:, None] * axes

        counts, sums = np.zeros(n_labels), np.zeros((n_labels, width))
        by_label = dataset.groupBy(F.col(self.getLabelCol()).cast("int")).agg(F.count("*"), *[F.sum(c - float(m)) for c, m in zip(x, mean, strict=True)])
        for k, n_rows, *apart in by_label.collect():
            counts[k], sums[k] = n_rows, apart
        known, n_rows = counts > 0, counts.sum()
        counts, sums = counts[known], sums[known] @ turn

        share, penalty = counts / n_rows, self.getRegParam()
        varied = share * (1 - share)
        bend = np.column_stack([varied, np.outer(varied, np.maximum(sizes, 0)) + penalty]) ** 0.5  # gives all unknowns a like curvature
        blocks = packed(dataset, features, mean, turn).persist()  # read in every round

        def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
            at = flat.reshape(bend.shape) / bend
            constants, weights = at[:, 0], at[:, 1:]
            total, shares, pulls = totals_of(blocks, weights, constants)
            value = (total - counts @ constants - (sums * weights).sum()) / n_rows + penalty / 2 * (weights**2).sum()
            slope = np.column_stack([(shares - counts) / n_rows, (pulls - sums) / n_rows + penalty * weights])
            return value, (slope / bend).ravel()

        start = np.column_stack([np.log(share), np.zeros(sums.shape)]) * bend
        try:
            found = minimum(loss, start.ravel(), self.getMaxIter(), self.getTol()).reshape(bend.shape) / bend
        finally:
            blocks.unpersist()
        weights, constants = np.zeros((n_labels, width)), np.full(n_labels, found[:, 0].min() - 700)  # labels without rows have no chance
        weights[known] = found[:, 1:] @ turn.T
        constants[known] = found[:, 0] - weights[known] @ mean
        return weights, constants

    def _model(self, dataset: DataFrame, weights: np.ndarray, constants: np.ndarray) -> LogisticRegressionModel:
        """The pyspark.ml model with these numbers: a fit on two rows whose bounds leave it no choice."""
        label, features, (n_labels, width) = self.getLabelCol(), self.getFeaturesCol(), weights.shape
        matrix, vector = DenseMatrix(n_labels, width, weights.ravel(order="F")), Vectors.dense(constants)
        rows = dataset.sparkSession.createDataFrame([(0.0, Vectors.dense([0.5**0.5] * width)), (n_labels - 1.0, Vectors.dense([-(0.5**0.5)] * width))], [label, features])
        bounds = {"lowerBoundsOnCoefficients": matrix, "upperBoundsOnCoefficients": matrix, "lowerBoundsOnIntercepts": vector, "upperBoundsOnIntercepts": vector}
        model = LogisticRegression(family="multinomial", labelCol=label, featuresCol=features, **bounds).fit(rows)
        for name in bounds:
            model.clear(model.getParam(name))
        return self._copyValues(model)
