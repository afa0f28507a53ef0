"""Caller-supplied Python functions applied to every row, with a declared result type.

This is the slow path, for logic that has no built-in expression.  The
function runs through Arrow batches (``useArrow=True``), which also converts
an integral float result such as ``5.0`` to the declared integer type instead
of giving NULL.  A NULL input is passed to the function as ``None``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType

from ..tables import read_table

RESULT_TYPES: dict[str, DataType] = {"int": IntegerType(), "float": FloatType(), "double": DoubleType()}


def row_function(fn: Callable, result_type: str | DataType = "double") -> Callable[..., Column]:
    """Wrap ``fn`` (of one or two values) as an Arrow-batched UDF with the declared result type."""
    dtype = RESULT_TYPES[result_type] if isinstance(result_type, str) else result_type
    return F.udf(fn, dtype, useArrow=True)


def apply_row_function_to(df: DataFrame, fn: Callable, columns: list[str], result_type: str | DataType = "double",
                          name: str = "result") -> DataFrame:
    """``df`` with ``name`` = ``fn(*columns)`` for every row."""
    if not 1 <= len(columns) <= 2:
        raise ValueError("a row function takes one or two columns")
    return df.withColumn(name, row_function(fn, result_type)(*[F.col(c) for c in columns]))


def simple_ratio(x, y):
    """``x / y`` as the nearest fraction of whole numbers with a denominator up to 8 (no built-in expression finds it).

    None when a value is missing or not finite, or ``y`` is zero.
    """
    if x is None or y is None or not y or not math.isfinite(x / y):
        return None
    return float(Fraction(x / y).limit_denominator(8))


def apply_row_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example use on the specimen table: the proportion m1 : m2 in small whole numbers, as a double."""
    df = read_table(spark, base_dir, "specimens").select("specimen_id", "m1", "m2")
    return apply_row_function_to(df, simple_ratio, ["m1", "m2"], "double", "value")
