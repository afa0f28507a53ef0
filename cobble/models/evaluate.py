"""Evaluation of scored tables: misclassified rows and accuracy with its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misclassified(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Rows whose prediction differs from the label (NULL-safe)."""
    return scored.where(~F.col(label).eqNullSafe(F.col(predicted)))


def accuracy_report(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: errors, total and ``1 - errors/total`` (NULL for an empty table), in one aggregation."""
    agg = scored.agg(F.count_if(~F.col(label).eqNullSafe(F.col(predicted))).alias("n_errors"),
                     F.count("*").alias("n_total"))
    return agg.withColumn("accuracy", F.lit(1.0) - F.try_divide(F.col("n_errors").cast("double"), F.col("n_total")))
