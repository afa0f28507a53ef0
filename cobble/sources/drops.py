"""Typed ingest of landed CSV files, given as line tables ``(file_name, line_no, value)``.

Fields are parsed with Spark's own CSV parser (``from_csv``: standard double
quote quoting, a quoted comma stays in the field) under a declared all-string
schema and bound by position, never by header name; numbers are then checked
against a decimal pattern and cast, so a bad cell becomes NULL while the row
is kept.  Parsing is a narrow projection: no shuffle, no schema inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parse_decimal, parse_long

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

SPECIMEN_PREFIX = "landing/specimens/"
QUOTE_PREFIX = "landing/quotes/"
CENSUS_FILE = "landing/districts/census.csv"

SPECIMEN_FIELDS = ["m1", "m2", "n1", "n2", "shape"]
QUOTE_FIELDS = ["trade_date", "open", "high", "low", "close", "volumn", "adjclose"]
CENSUS_FIELDS = ["city", "house_100", "people_100", "house_107", "people_107"]


def non_empty(lines: DataFrame) -> DataFrame:
    """Lines with something other than spaces."""
    return lines.where(F.trim(F.col("value")) != "")


def csv_fields(value: Column, names: Sequence[str]) -> Column:
    """The first ``len(names)`` CSV fields of ``value`` as a struct of strings (missing or empty: NULL)."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(value, schema, CSV_OPTIONS)


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


def untyped_scan_of(lines: DataFrame, n_fields: int = 5) -> DataFrame:
    """Every non-empty line as string columns ``_c0 ..``, the first line of a file included."""
    names = [f"_c{i}" for i in range(n_fields)]
    parsed = non_empty(lines).select("file_name", "line_no", csv_fields(F.col("value"), names).alias("_r"))
    return parsed.select("file_name", "line_no", *[F.col(f"_r.{n}").alias(n) for n in names])


def specimen_drops_of(lines: DataFrame) -> DataFrame:
    """Headerless specimen CSV lines as ``m1, m2, n1, n2`` doubles and ``shape`` as written."""
    parsed = non_empty(lines_under(lines, SPECIMEN_PREFIX)).select(
        "file_name", "line_no", csv_fields(F.col("value"), SPECIMEN_FIELDS).alias("_r"))
    return parsed.select("file_name", "line_no",
                         *[parse_decimal(F.col(f"_r.{c}")).alias(c) for c in SPECIMEN_FIELDS[:4]],
                         F.col("_r.shape").alias("shape"))


def null_cell_condition(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def quote_drops_of(lines: DataFrame) -> DataFrame:
    """Per-ticker daily bar CSV lines (header line skipped) as typed bars.

    Columns bind by position to trade_date and the six prices; the date must
    be ``YYYY-MM-DD`` or is NULL (the row is kept).  Ticker, as-of date and
    sequence number come from the base name ``TICKER-YYYYMMDD-NNNNN.csv``.
    """
    body = non_empty(lines_under(lines, QUOTE_PREFIX)).where(F.col("line_no") != 1)
    parsed = body.select("file_name", "line_no", csv_fields(F.col("value"), QUOTE_FIELDS).alias("_r"))
    base = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    raw_date = F.trim(F.col("_r.trade_date"))
    trade_date = F.when(raw_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw_date, "yyyy-MM-dd"))
    asof_text = F.regexp_extract(base, r"^[^-]*-([0-9]{8})-", 1)
    seq_text = F.regexp_extract(base, r"-([0-9]+)\.csv$", 1)
    return parsed.select(
        "file_name", "line_no",
        F.substring_index(base, "-", 1).alias("ticker"),
        F.when(asof_text != "", F.try_to_date(asof_text, "yyyyMMdd")).alias("asof"),
        F.when(seq_text != "", seq_text.try_cast("int")).alias("seq"),
        trade_date.alias("trade_date"),
        *[parse_decimal(F.col(f"_r.{c}")).alias(c) for c in QUOTE_FIELDS[1:]])


def census_csv_of(lines: DataFrame, file_name: str = CENSUS_FILE) -> DataFrame:
    """The census CSV (header line skipped) as city and four bigint counts; bad counts are NULL."""
    body = non_empty(lines.where(F.col("file_name") == file_name)).where(F.col("line_no") != 1)
    parsed = body.select("line_no", csv_fields(F.col("value"), CENSUS_FIELDS).alias("_r"))
    return parsed.select("line_no", F.col("_r.city").alias("city"),
                         *[parse_long(F.col(f"_r.{c}")).alias(c) for c in CENSUS_FIELDS[1:]])
