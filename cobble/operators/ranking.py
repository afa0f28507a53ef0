"""Top-k, bottom-k and dense ranking without a global sort of the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import saved


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Per group this is a ``row_number`` filter, which Spark plans as a window
    group limit: each task keeps at most ``k`` rows per group before the
    shuffle.  Without groups it is an ``orderBy().limit()``, a bounded heap per
    task (no full sort), and the ``k`` survivors are numbered afterwards.
    ``order`` must end in a unique tie-break for the result to be exact.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    # k rows at most: a single-partition window over them is cheap.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def dense_index(df: DataFrame, order: Sequence[str | Column], index_col: str = "index") -> DataFrame:
    """Number all rows 0, 1, 2, ... under a total ``order`` without one-partition windows.

    Rows are dealt out by ranges of the order and written once, sorted.  Each
    range's rows are numbered as they were written, and the sizes of the earlier
    ranges (one row per range, broadcast) add up to the rest.  Counts and rows come
    from the same files: sorted anew, the ranges could be cut elsewhere.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(ranged.withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    # The upper bits of the id tell the range, the lower 33 the place in it.
    part = F.shiftright("_at", 33).alias("_part")
    sizes = rows.groupBy(part).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_start")
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(index_col, place).drop("_at", "_part", "_start")
