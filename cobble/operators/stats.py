"""Descriptive statistics and filters relative to them.

Statistics are computed with one aggregation (partial aggregation on the map
side, one small shuffle) and joined back to the rows inside the same plan: a
global statistic is a one-row table broadcast to every task, a per-group one
is a table with one row per group that adaptive execution broadcasts only when
its measured size is under the broadcast threshold and otherwise joins by
shuffle.  No column is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_number
from .lookup import small_enough


def with_stats(df: DataFrame, aggs: Sequence[Column], by: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """Append aggregate columns computed over the whole table or over each group of ``by``.

    With ``few_groups`` the statistics are measured first and broadcast if they
    are small, so that the rows are not shuffled on a handful of keys.
    """
    if by and few_groups:
        return df.join(small_enough(df.groupBy(*by).agg(*aggs)), list(by), "inner")
    if by:
        return df.join(df.groupBy(*by).agg(*aggs), list(by), "inner")
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def relative_to_mean(df: DataFrame, column: str, by: Sequence[str] = (), mean_col: str = "_mean") -> DataFrame:
    """Rows with a usable value of ``column``, with the mean of their group appended."""
    usable = df.where(is_number(column))
    return with_stats(usable, [F.avg(column).alias(mean_col)], by)


def sigma_band(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), k: float = 1.0,
               few_groups: bool = False) -> DataFrame:
    """Rows strictly within mean +- k population standard deviations on every column.

    Rows with a NULL or NaN in any listed column are dropped first; the bounds
    come from all remaining rows of the group, not from rows already filtered.
    """
    usable = df
    for c in columns:
        usable = usable.where(is_number(c))
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    joined = with_stats(usable, aggs, by, few_groups)
    cond = F.lit(True)
    for c in columns:
        m, s = F.col(f"_mean_{c}"), F.col(f"_sd_{c}") * k
        cond = cond & (F.col(c) > m - s) & (F.col(c) < m + s)
    out = joined.where(cond)
    return out.drop(*[x for c in columns for x in (f"_mean_{c}", f"_sd_{c}")])


def _numeric_stats(c: str, prefix: str) -> list[Column]:
    return [
        F.count(c).alias(f"{prefix}n"),
        F.avg(c).alias(f"{prefix}mean"),
        F.stddev_samp(c).alias(f"{prefix}sd"),
        F.stddev_pop(c).alias(f"{prefix}sdp"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
    ]


def describe(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), by: Sequence[str] = (),
             population: bool = False) -> DataFrame:
    """One row per (group and) column: n, mean, stddev, min, max; text columns get min/max text.

    ``n`` counts non-NULL values (NaN counts); ``stddev`` is the sample form
    (NULL below two values), or also the population form when ``population``.
    All columns are described in one aggregation over the table, then the
    single wide row per group is turned into one row per column.
    """
    aggs: list[Column] = []
    for i, c in enumerate(numeric):
        aggs += _numeric_stats(c, f"_{i}_")
    for j, c in enumerate(text):
        aggs += [F.count(c).alias(f"_t{j}_n"), F.min(c).alias(f"_t{j}_min"), F.max(c).alias(f"_t{j}_max")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = []
    for i, c in enumerate(numeric):
        p = f"_{i}_"
        fields = [F.lit(c).alias("column_name"), F.col(f"{p}n").alias("n"), F.col(f"{p}mean").alias("mean"),
                  F.col(f"{p}sd").alias("stddev")]
        if population:
            fields.append(F.col(f"{p}sdp").alias("stddev_pop"))
        fields += [F.col(f"{p}min").cast("double").alias("min"), F.col(f"{p}max").cast("double").alias("max")]
        if text:
            fields += [F.lit(None).cast("string").alias("min_text"), F.lit(None).cast("string").alias("max_text")]
        entries.append(F.struct(*fields))
    for j, c in enumerate(text):
        p = f"_t{j}_"
        fields = [F.lit(c).alias("column_name"), F.col(f"{p}n").alias("n"),
                  F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev")]
        if population:
            fields.append(F.lit(None).cast("double").alias("stddev_pop"))
        fields += [F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"),
                   F.col(f"{p}min").alias("min_text"), F.col(f"{p}max").alias("max_text")]
        entries.append(F.struct(*fields))
    return wide.select(*by, F.inline(F.array(*entries)))


def extreme_rows(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose value equals its group's maximum or minimum, ties kept.

    NULL and NaN values are ignored and never match.  Adds ``kind`` ('max' or
    'min'); a row that is both (a constant group) appears twice.
    """
    usable = df.where(is_number(column))
    joined = with_stats(usable, [F.max(column).alias("_max"), F.min(column).alias("_min")], by)
    kinds = F.array(
        F.when(F.col(column) == F.col("_max"), F.lit("max")),
        F.when(F.col(column) == F.col("_min"), F.lit("min")),
    )
    return (joined.where((F.col(column) == F.col("_max")) | (F.col(column) == F.col("_min")))
            .withColumn("kind", F.explode(F.filter(kinds, lambda x: x.isNotNull())))
            .drop("_max", "_min"))


def extremes_of_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, kind, key, value) of every row at the maximum or minimum of any column, ties kept.

    One aggregation finds all extremes; as one broadcast row they meet the table in its second scan.
    """
    def usable(c: str) -> Column:
        return F.when(is_number(c), F.col(c))

    ends = df.agg(*[f(usable(c)).alias(f"_{kind}_{c}") for c in columns for kind, f in (("max", F.max), ("min", F.min))])
    hits = [F.when(F.col(c) == F.col(f"_{kind}_{c}"), F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), key, F.col(c).alias("value")))
            for c in columns for kind in ("max", "min")]
    return df.crossJoin(F.broadcast(ends)).select(F.inline(F.filter(F.array(*hits), lambda h: h.isNotNull())))
