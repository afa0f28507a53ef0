"""Row numbers and running totals over a whole table, without putting it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import dense_index

#: Rows per window of a running total.
CHUNK = 4096


def numbered(rows: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``rows`` with their place (from 0, without gaps) when sorted by ``order``, which should be unique."""
    return dense_index(rows, order, name)


def running_total(rows: DataFrame, amount: str, position: str = "position", name: str = "before") -> DataFrame:
    """``rows`` with the sum of ``amount`` over all rows of a lower ``position``."""
    chunks = rows.withColumn("_chunk", F.expr(f"`{position}` div {CHUNK}"))
    totals = chunks.groupBy("_chunk").agg(F.sum(amount).alias("_total"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row per chunk
    starts = totals.select("_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0))).join(starts, "_chunk")
            .withColumn(name, F.col(name) + F.col("_start")).drop("_chunk", "_start"))
