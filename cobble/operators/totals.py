"""Running totals within groups, also where one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import saved


def totals_before(rows: DataFrame, key: str, order: str, amount: str, name: str = "before") -> DataFrame:
    """``rows`` with the sum of ``amount`` over the earlier rows of the same ``key``; ``order`` is unique in a key.

    Rows are dealt out by ranges of key and order and written once, so a large
    group is summed range by range, and the ranges' own sums (one row each) tell where each one starts.
    """
    ranges = saved(rows.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy(key, "_range").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(key, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_range_start"))
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0))).join(starts, [key, "_range"])
            .withColumn(name, F.col(name) + F.col("_range_start")).drop("_range", "_range_start"))
