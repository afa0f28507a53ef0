"""Partitions read as streams of rows, for work that needs an order and little memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows that a task gathers before it hands them on.
ROWS = 1000


def map_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``function`` yields for the rows of each partition, which it gets one after another, in their order."""
    made = rows.sparkSession.createDataFrame([], schema)
    arrow = made.toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches))
        while part := list(islice(found, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), arrow.types, strict=True)], schema=arrow)

    return rows.mapInArrow(run, made.schema)
