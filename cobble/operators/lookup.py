"""Lookup of keys in a small side table shipped to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes up to which a table is sent to every task; a larger one is joined by shuffle.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def small_enough(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size, as text, is at most ``max_bytes``; else as it is."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def unique_keys(pairs: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a repeated key keeps its last value).

    An aggregation rather than a window, so a key repeated in many rows is
    reduced on the map side instead of being sorted in one task.
    """
    others = [c for c in pairs.columns if c not in (key, order)]
    best = pairs.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in [order, *others]]).select(*pairs.columns)


def lookup(df: DataFrame, pairs: DataFrame, key: str, order: str | None = None,
           max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Left join ``df`` to the side table on ``key``, keys made unique first.

    The side table is measured before the join and broadcast only up to
    ``max_broadcast_bytes``; a larger one is joined by shuffle.
    """
    side = unique_keys(pairs, key, order) if order else pairs.dropDuplicates([key])
    return df.join(small_enough(side, max_broadcast_bytes), key, "left")
