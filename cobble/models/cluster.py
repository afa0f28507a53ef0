"""K-means on specimen measures and on parsed points, cluster accuracy and cost curves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalized_label
from ..plans.points import cost_for_centers, parse_point_lines
from ..plans.specimens import MEASURES, specimens, usable_measures


def kmeans_assign_of(rows: DataFrame, features: Sequence[str], k: int = 3, seed: int = 1,
                     max_iter: int = 20) -> DataFrame:
    """Fit k-means on the listed columns (unscaled) and append ``cluster``."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows).persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(assembled)
    finally:
        assembled.unpersist()
    scored = model.transform(VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows))
    return scored.drop("_features").withColumn("cluster", F.col("cluster").cast("int"))


def specimen_kmeans_assign(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Usable specimens clustered into ``k`` groups on the four measures (seed 1, 20 rounds)."""
    rows = specimens(spark, base_dir).where(usable_measures())
    return kmeans_assign_of(rows, MEASURES, k, seed).select("specimen_id", "shape", "cluster")


def cluster_class_accuracy(assigned: DataFrame, label_col: str = "label",
                           mapping: dict[str, int] | None = None) -> DataFrame:
    """Per class: its expected cluster, rows, rows elsewhere and 1 - errors/rows.

    The expected cluster comes from ``mapping`` when given (classes missing
    from it get NULL and count every row as an error); otherwise it is the
    class's commonest cluster, the lower id on ties, so several classes may
    share one.  Counts per (class, cluster) are aggregated first, so the
    per-class step works on a table of at most classes x k rows.
    """
    cells = assigned.groupBy(label_col, "cluster").agg(F.count("*").alias("_n"))
    if mapping is not None:
        expected = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(int(kv[1])))])
        per = cells.withColumn("_expected", expected[F.col(label_col)]).groupBy(label_col).agg(
            F.first("_expected").alias("expected_cluster"), F.sum("_n").alias("n_rows"),
            F.sum(F.when(F.col("cluster") == F.col("_expected"), F.col("_n")).otherwise(0)).alias("_hit"))
        out = per.select(label_col, F.col("expected_cluster").cast("int"), F.col("n_rows").cast("bigint"),
                         (F.col("n_rows") - F.col("_hit")).cast("bigint").alias("errors"))
    else:
        per = cells.groupBy(label_col).agg(
            F.max(F.struct(F.col("_n"), (-F.col("cluster")).alias("_neg"))).alias("_best"),
            F.sum("_n").alias("n_rows"))
        out = per.select(
            label_col, (-F.col("_best._neg")).cast("int").alias("expected_cluster"), F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("_best._n")).cast("bigint").alias("errors"))
    return out.withColumn("accuracy", F.lit(1.0) - F.col("errors") / F.col("n_rows"))


def specimen_cluster_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized species: expected cluster, rows, rows outside it and the per-class accuracy."""
    assigned = specimen_kmeans_assign(spark, base_dir).where(F.col("shape").isNotNull()) \
        .withColumn("label", normalized_label("shape"))
    return cluster_class_accuracy(assigned)


def point_vectors(points: DataFrame) -> DataFrame:
    return points.select(array_to_vector("features").alias("features"))


def fit_point_kmeans(points: DataFrame, k: int, seed: int = 1, max_iter: int = 100):
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(point_vectors(points))


def point_kmeans_centers(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """``k`` centers of the parsed points (numbered by ascending x, y, z), points per center and total cost."""
    points = parse_point_lines(spark, base_dir).persist()
    try:
        model = fit_point_kmeans(points, k, seed)
    finally:
        points.unpersist()
    centers = sorted(tuple(float(v) for v in c) for c in model.clusterCenters())
    costs = cost_for_centers(parse_point_lines(spark, base_dir), centers)
    coords = spark.createDataFrame([(i, *c) for i, c in enumerate(centers)], "cluster int, x double, y double, z double")
    total = F.sum("cost").over(Window.partitionBy())
    joined = coords.join(costs.withColumnRenamed("center", "cluster"), "cluster")
    return joined.select("cluster", "x", "y", "z", "n_points", total.alias("cost"))


#: Points from which the first centers are chosen, and how many choices are tried on them.
START_SAMPLE, START_TRIES = 10_000, 16
#: Rounds over all points, which end earlier where they lower the cost by less than this share.
MAX_ROUNDS, MIN_GAIN = 40, 1e-5


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest center, the first one on ties, and the squared distance to it."""
    apart = sum((points[:, None, d] - centers[None, :, d]) ** 2 for d in range(points.shape[1]))
    number = apart.argmin(axis=1)
    return number, apart[np.arange(len(points)), number]


def moved(points: np.ndarray, centers: np.ndarray, rounds: int) -> np.ndarray:
    """The centers after up to ``rounds`` rounds of moving each to the mean of its points."""
    for _ in range(rounds):
        number, _ = nearest(points, centers)
        means = np.array([points[number == i].mean(axis=0) if (number == i).any() else center for i, center in enumerate(centers)])
        if np.array_equal(means, centers):
            break
        centers = means
    return centers


def start_centers(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centers that suit a sample: far points are likelier to be chosen, and the best of some tries is worked out."""
    found = []
    for attempt in range(START_TRIES if k > 1 else 1):
        rng = np.random.default_rng([seed, k, attempt])
        centers = sample[rng.integers(len(sample))][None]
        while len(centers) < k:
            weights = nearest(sample, centers)[1]
            total = weights.sum()
            centers = np.vstack([centers, sample[rng.choice(len(sample), p=weights / total if total else None)]])
        centers = moved(sample, centers, 8)
        found.append((nearest(sample, centers)[1].sum(), attempt, centers))
    return moved(sample, min(found, key=lambda option: option[:2])[2], 200)


def center_totals(points: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """For every k at once: number and sum of the points nearest to each center, and the cost.  One pass over the points."""
    size = len(next(iter(centers.values()))[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((k, size + 2)) for k in centers}
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            for k, own in centers.items():
                number, cost = nearest(x, own)
                for column, weights in enumerate([None, cost, *x.T]):
                    totals[k][:, column] += np.bincount(number, weights, k)
        rows = [(k, i, row.tolist()) for k, total in totals.items() for i, row in enumerate(total)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["k", "center", "totals"])

    parts = points.select("features").mapInArrow(add_up, "k bigint, center bigint, totals array<double>")
    sums = parts.groupBy("k", "center").agg(F.array(*[F.sum(F.get("totals", i)) for i in range(size + 2)]).alias("totals"))
    found = {k: np.zeros((k, size + 2)) for k in centers}
    for row in sums.collect():  # one row per center
        found[row.k][row.center] = row.totals
    return {k: (total[:, 0], total[:, 2:], float(total[:, 1].sum())) for k, total in found.items()}


def cost_curve(points: DataFrame, ks: Sequence[int], seed: int = 1) -> dict[int, float]:
    """The k-means cost (sum of squared distances to the nearest center) of ``features`` for each k.

    First centers are chosen on a sample of bounded size.  From then on every round
    is one pass over all points that serves all k that still gain by it.
    """
    sample = np.array([r.features for r in points.orderBy(F.xxhash64("features", F.lit(seed))).limit(START_SAMPLE).collect()])
    if not len(sample):
        return dict.fromkeys(ks, 0.0)
    moving, costs = {k: start_centers(sample, k, seed) for k in ks}, {}
    for _ in range(MAX_ROUNDS):
        for k, (n, sums, cost) in center_totals(points, moving).items():
            centers = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], moving[k])
            if k in costs and costs[k] - cost <= MIN_GAIN * cost:
                del moving[k]
            else:
                moving[k] = centers
            costs[k] = cost
        if not moving:
            break
    return costs


def kmeans_cost_curve(spark: SparkSession, base_dir: str, ks: Sequence[int] = range(1, 9), seed: int = 1) -> DataFrame:
    """Clustering cost of the parsed points for each k, to choose the number of groups."""
    points = parse_point_lines(spark, base_dir).select("features").persist()
    try:
        costs = cost_curve(points, ks, seed)
    finally:
        points.unpersist()
    return spark.createDataFrame([(int(k), costs[k]) for k in ks], "k int, cost double")
