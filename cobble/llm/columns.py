"""Columns that an operator carries through beside those it makes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import saved


def text_last(docs: DataFrame, text: str, *made: str) -> tuple[DataFrame, list[str]]:
    """The columns of ``docs`` with the text last, and the names of the others; columns named as in ``made`` give way."""
    rest = [c for c in docs.columns if c.lower() not in {text.lower(), *made}]
    return docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`")), rest


def with_row_number(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a number of its own for every row, which is the same whenever the rows are read.

    It follows the files' names and the places in them.  Rows that don't come from files are written first.
    """
    docs = docs if docs.inputFiles() else saved(docs, "rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = placed.select("_file").distinct().select("_file", F.shiftleft(number, 40).alias("_first"))  # one row per file
    return placed.join(F.broadcast(files), "_file").withColumn(name, F.col("_first") + F.col("_index")).drop("_file", "_index", "_first")
