"""Parsing raw tab-separated rating lines into typed ratings, with a quarantine.

A line is ``user<TAB>item<TAB>rating[<TAB>unix_seconds[<TAB>...]]``.  One
trailing carriage return is removed first.  Every check is a native column
expression, so parsing is a narrow, shuffle-free projection over the raw
lines; valid and rejected rows come from the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ["empty", "too_few_fields", "bad_user", "bad_item", "bad_rating"]
MAX_ID = 2147483647
# Latest second that a timestamp can hold (it counts microseconds in 64 bits).
MAX_UNIX_SECONDS = 9223372036854


def _id_ok(field: Column) -> Column:
    s = F.trim(field)
    digits = F.ltrim(s, F.lit("0"))
    return (s.rlike("^[0-9]+$") & (F.length(digits) >= 1) & (F.length(digits) <= 10)
            & (digits.try_cast("bigint") <= MAX_ID))


def _id_value(field: Column) -> Column:
    return F.ltrim(F.trim(field), F.lit("0")).try_cast("int")


def without_trailing_cr(c: Column) -> Column:
    """The text with one trailing carriage return removed."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def parsed_fields(lines: DataFrame) -> DataFrame:
    """Raw lines with ``_parts`` (fields) and ``reason`` (NULL when the line is valid).

    The fields come out of a one-element generator, so each line is split
    once: the optimizer cannot copy the split into every branch of the
    validity filter, as it would with a plain projected column.
    """
    body = without_trailing_cr(F.col("value"))
    split_once = F.explode(F.array(F.split(body, "\t", -1))).alias("_parts")
    p = F.col("_parts")
    f1, f2, f3 = F.get(p, 0), F.get(p, 1), F.get(p, 2)
    # Without a tab the single field is the whole line, so "only spaces" is a test on it.
    reason = (F.when(p.isNull() | ((F.size(p) == 1) & (F.trim(f1) == "")), F.lit("empty"))
              .when(F.size(p) < 3, F.lit("too_few_fields"))
              .when(~_id_ok(f1), F.lit("bad_user"))
              .when(~_id_ok(f2), F.lit("bad_item"))
              .when(~F.trim(f3).rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit("bad_rating")))
    return lines.select(*lines.columns, split_once).withColumn("reason", reason)


def _rated_at(field: Column) -> Column:
    s = F.trim(field)
    secs = F.when(s.rlike("^-?[0-9]+$"), s.try_cast("bigint"))
    return F.when(secs.between(-MAX_UNIX_SECONDS, MAX_UNIX_SECONDS), F.timestamp_seconds(secs))


def typed_ratings(checked: DataFrame) -> DataFrame:
    """Valid rows of :func:`parsed_fields` as (file_name, line_no, user_id, item_id, rating, rated_at)."""
    p = F.col("_parts")
    return checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no",
        _id_value(F.get(p, 0)).alias("user_id"),
        _id_value(F.get(p, 1)).alias("item_id"),
        F.trim(F.get(p, 2)).try_cast("double").alias("rating"),
        _rated_at(F.get(p, 3)).alias("rated_at"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parsed_fields` with the raw value and the first failing reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def parse_rating_lines_of(lines: DataFrame) -> DataFrame:
    return typed_ratings(parsed_fields(lines))


def quarantine_rating_lines_of(lines: DataFrame) -> DataFrame:
    return rejected_lines(parsed_fields(lines))


def write_parsed_ratings(lines: DataFrame, ratings_path: str, quarantine_path: str) -> None:
    """Write valid rows as a typed table and rejected lines with reasons to a quarantine table.

    Two narrow passes over the lines, which may be far larger than the
    executors' memory.
    """
    checked = parsed_fields(lines)
    typed_ratings(checked).write.mode("overwrite").parquet(ratings_path)
    rejected_lines(checked).write.mode("overwrite").parquet(quarantine_path)


def file_quality_of(lines: DataFrame) -> DataFrame:
    """Per file: all lines, valid lines and rejected lines by first failing reason."""
    checked = parsed_fields(lines)
    aggs = [F.count("*").alias("n_lines"), F.count_if(F.col("reason").isNull()).alias("n_valid")]
    aggs += [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS]
    return checked.groupBy("file_name").agg(*aggs)
