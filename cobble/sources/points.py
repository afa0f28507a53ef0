"""Space-separated number lines parsed into fixed-length point vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DECIMAL_PATTERN


def _checked(lines: DataFrame, dims: int) -> DataFrame:
    tokens = F.split(F.trim(F.col("value")), " +")
    ok = (F.size("_tok") == dims) & F.forall("_tok", lambda t: t.rlike(DECIMAL_PATTERN))
    return lines.withColumn("_tok", tokens).withColumn("_ok", ok)


def parse_points_of(lines: DataFrame, dims: int = 3, on_error: str = "drop") -> DataFrame:
    """Valid lines as ``features array<double>`` of length ``dims``.

    A valid line, trimmed of spaces and split on runs of spaces, has exactly
    ``dims`` decimal numbers.  Other lines are dropped (``on_error='drop'``) or
    fail the job at the first one met (``on_error='fail'``).
    """
    checked = _checked(lines, dims)
    features = F.transform("_tok", lambda t: t.cast("double"))
    if on_error == "fail":
        features = F.when(~F.col("_ok"), F.raise_error(
            F.concat(F.lit("malformed point line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")))
        ).otherwise(features)
        return checked.select("file_name", "line_no", features.alias("features"))
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return checked.where("_ok").select("file_name", "line_no", features.alias("features"))


def rejected_points_of(lines: DataFrame, dims: int = 3) -> DataFrame:
    """Lines that are not ``dims`` decimal numbers, with their file and line number."""
    return _checked(lines, dims).where(~F.col("_ok")).select("file_name", "line_no", "value")
