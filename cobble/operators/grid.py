"""Joint distribution of two columns as counts on a fixed grid (instead of plotting every point)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_number


def bucket(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """``floor(((x - lo) / (hi - lo)) * n) + 1``; the maximum goes to bucket n, a constant column to 1."""
    raw = F.floor(F.try_divide(x - lo, hi - lo) * F.lit(float(n))) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(n))).cast("int")


def scatter_grid(df: DataFrame, x: str, y: str, n: int = 20, count_col: str = "n") -> DataFrame:
    """Counts per non-empty cell of an ``n`` by ``n`` grid over the ranges of ``x`` and ``y``.

    Rows with a NULL or NaN in either column are left out.  The ranges are a
    one-row aggregate broadcast to every task; the grid has at most n*n rows.
    """
    usable = df.select(x, y).where(is_number(x) & is_number(y))
    rng = usable.agg(F.min(x).alias("_xlo"), F.max(x).alias("_xhi"), F.min(y).alias("_ylo"), F.max(y).alias("_yhi"))
    cells = usable.crossJoin(F.broadcast(rng)).select(
        bucket(F.col(x), F.col("_xlo"), F.col("_xhi"), n).alias("bx"),
        bucket(F.col(y), F.col("_ylo"), F.col("_yhi"), n).alias("by"))
    return cells.groupBy("bx", "by").agg(F.count("*").alias(count_col))
