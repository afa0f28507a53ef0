"""Point lines: parsing, clustering cost against given centers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.points import parse_points_of, rejected_points_of
from ..tables import read_table

DEFAULT_CENTERS = ((0.0, 0.0, 0.0), (9.0, 9.0, 9.0))


def parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid 3-dimensional points of the point lines."""
    return parse_points_of(read_table(spark, base_dir, "point_lines"))


def rejected_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_points_of(read_table(spark, base_dir, "point_lines"))


def squared_distance(features: Column, center: Sequence[float]) -> Column:
    total = None
    for i, c in enumerate(center):
        d = features[i] - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest_center(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Struct (dist, center) of the nearest center by squared distance, ties to the lower index."""
    options = [F.struct(squared_distance(features, c).alias("dist"), F.lit(i).alias("center"))
               for i, c in enumerate(centers)]
    return options[0] if len(options) == 1 else F.least(*options)


def cost_for_centers(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Per center: points nearest to it and the sum of their squared distances (empty centers give 0).

    The centers are a parameter list, so they travel inside the expression;
    the result is one aggregation with one row per center.
    """
    near = points.select(nearest_center(F.col(features), centers).alias("_n"))
    per = near.groupBy(F.col("_n.center").alias("center")).agg(
        F.count("*").alias("n_points"), F.sum("_n.dist").alias("cost"))
    spark = points.sparkSession
    all_centers = spark.createDataFrame([(i,) for i in range(len(centers))], "center int")
    return all_centers.join(F.broadcast(per), "center", "left").select(
        "center", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


def point_cost_for_centers(spark: SparkSession, base_dir: str,
                           centers: Sequence[Sequence[float]] = DEFAULT_CENTERS) -> DataFrame:
    """Clustering cost of all parsed points against the given centers."""
    return cost_for_centers(parse_point_lines(spark, base_dir), centers)
