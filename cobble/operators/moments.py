"""Count, mean and squared deviations that can be stored per file and merged later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number

MOMENTS_SCHEMA = "file_name string, column_name string, n bigint, mean double, squares double, low double, high double"


def file_moments(rows: DataFrame, columns: Sequence[str], file_col: str = "file_name") -> DataFrame:
    """Per file and column: count, mean, sum of squared deviations from it, minimum and maximum; NULL and NaN are skipped."""
    value = F.when(is_number("value"), F.col("value"))
    return rows.unpivot(file_col, list(columns), "column_name", "value").groupBy(F.col(file_col).alias("file_name"), "column_name").agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("low"), F.max(value).alias("high"))


def drift(moments: DataFrame, base: str = "") -> DataFrame:
    """Each file's count and mean beside those of all files with smaller names, and how many deviations lie between.

    file_name, column_name, n, mean, n_before, mean_before, stddev_before (population)
    and shift.  The file named ``base`` only counts as one that came before.  Means
    and deviations of no values are NULL, and so is the shift where fewer than two different values came before.
    """
    # Means are taken as distances from a mean of the same column, so that squares of large values don't swallow small deviations.
    column = Window.partitionBy("column_name")
    before = column.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    rows = moments.withColumn("_near", F.first("mean", ignorenulls=True).over(column.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).withColumn("_off", F.col("mean") - F.col("_near"))
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    off = F.try_divide(F.sum(F.col("n") * F.col("_off")).over(before), n)
    squares = F.sum(F.col("squares")).over(before) + F.sum(F.col("n") * F.col("_off") * F.col("_off")).over(before)
    merged = rows.select("file_name", "column_name", "n", "mean", n.alias("n_before"), (F.col("_near") + off).alias("mean_before"),
                         F.sqrt(F.greatest(F.try_divide(squares, n) - off * off, F.lit(0.0))).alias("stddev_before"),
                         (F.min("low").over(before) < F.max("high").over(before)).alias("_varied"))
    shift = F.when(F.col("_varied"), F.try_divide(F.col("mean") - F.col("mean_before"), "stddev_before"))
    return merged.withColumn("shift", shift).where(F.col("file_name") != base).drop("_varied")
