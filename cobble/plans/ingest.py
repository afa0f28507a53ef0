"""Loading landed CSV files into typed tables, and merging them into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.moments import drift, file_moments, MOMENTS_SCHEMA
from ..sources.drops import (census_csv_of, lines_under, null_cell_condition, quote_drops_of, specimen_drops_of,
                             untyped_scan_of, SPECIMEN_PREFIX)
from ..session import scratch_path
from ..sources.sinks import append_new_files, read_appended, summarize_new_files, write_snapshot
from ..tables import read_table
from .quotes import current_bars, PRICE_COLUMNS
from .specimens import MEASURES


def drop_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "drop_lines")


def ingest_specimen_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed headerless specimen CSV lines as typed measurements, one row per non-empty line."""
    return specimen_drops_of(drop_lines(spark, base_dir))


def write_specimen_drops(spark: SparkSession, base_dir: str, out_path: str) -> int:
    """Write the typed specimen drops, replacing earlier output; returns the lines with a NULL cell."""
    obs = Observation("specimen_drops")
    df = ingest_specimen_drops(spark, base_dir)
    df.observe(obs, F.count_if(null_cell_condition(["m1", "m2", "n1", "n2", "shape"])).alias("null_cells")) \
        .write.mode("overwrite").parquet(out_path)
    return int(obs.get["null_cells"])


def ingest_quote_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed per-ticker bar CSV files as typed rows with ticker, as-of date and sequence number."""
    return quote_drops_of(drop_lines(spark, base_dir))


def write_quote_drops(spark: SparkSession, base_dir: str, out_path: str) -> int:
    """Write the typed quote drops, replacing earlier output; returns the rows with an unparsable date."""
    obs = Observation("quote_drops")
    ingest_quote_drops(spark, base_dir).observe(obs, F.count_if(F.col("trade_date").isNull()).alias("bad_dates")) \
        .write.mode("overwrite").parquet(out_path)
    return int(obs.get["bad_dates"])


def ingest_district_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed census CSV as city and two years of household and people counts."""
    return census_csv_of(drop_lines(spark, base_dir))


def write_district_csv(spark: SparkSession, base_dir: str, out_path: str) -> None:
    ingest_district_csv(spark, base_dir).write.mode("overwrite").parquet(out_path)


def untyped_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed specimen CSV lines as untyped string fields ``_c0 .. _c4``, first lines included."""
    return untyped_scan_of(lines_under(drop_lines(spark, base_dir), SPECIMEN_PREFIX))


APPEND_COLUMNS = ["specimen_id", "m1", "m2", "n1", "n2", "shape", "collected_at", "source_file"]


def specimen_rows_from_drops(drops: DataFrame) -> DataFrame:
    """Parsed drop rows in the measurement table's layout, tagged with their source file."""
    return drops.select(F.lit(None).cast("bigint").alias("specimen_id"), "m1", "m2", "n1", "n2", "shape",
                        F.lit(None).cast("timestamp").alias("collected_at"), F.col("file_name").alias("source_file"))


def specimen_drop_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measurement table with the landed drop rows appended to it, each file once.

    The appended rows are kept in a table of their own below the checkpoint folder.
    """
    base = read_table(spark, base_dir, "specimens").withColumn("source_file", F.lit(None).cast("string")).select(*APPEND_COLUMNS)
    root = scratch_path(spark, "specimen-append")
    append_specimen_drops(spark, ingest_specimen_drops(spark, base_dir), f"{root}/rows", f"{root}/ledger")
    return base.unionByName(read_appended(spark, f"{root}/rows", f"{root}/ledger", base.schema))


def append_specimen_drops(spark: SparkSession, drops: DataFrame, table_path: str, ledger_path: str) -> dict:
    """Append parsed drop rows to the table at ``table_path``; files of earlier complete loads are skipped."""
    return append_new_files(spark, specimen_rows_from_drops(drops), table_path, ledger_path, "source_file")


def keep_measure_moments(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Store count, mean and deviations of every measure for the files that ``path`` doesn't know yet; returns their number."""
    return summarize_new_files(spark, rows, lambda new: file_moments(new, MEASURES), f"{path}/moments", f"{path}/files")


def measure_drift(spark: SparkSession, path: str) -> DataFrame:
    """How far each landed file lies from all measurements before it, from the stored moments alone."""
    return drift(read_appended(spark, f"{path}/moments", f"{path}/files", MOMENTS_SCHEMA))


def landed_measure_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed specimen files compared with the measurement table and the files before them.

    The table counts as a file with an empty name, which comes before all others.
    """
    path = scratch_path(spark, "measure-moments")
    table = read_table(spark, base_dir, "specimens").withColumn("file_name", F.lit(""))
    keep_measure_moments(spark, table, path)
    keep_measure_moments(spark, ingest_specimen_drops(spark, base_dir), path)
    return measure_drift(spark, path)


LANDED_MEASURE_DRIFT_SQL = r"""
WITH landed AS (SELECT file_name, string_split(value, ',') AS f FROM drop_lines WHERE file_name LIKE 'landing/specimens/%' AND trim(value) <> ''),
cells AS (SELECT file_name, 'm1' AS column_name, trim(f[1]) AS c FROM landed UNION ALL SELECT file_name, 'm2', trim(f[2]) FROM landed
          UNION ALL SELECT file_name, 'n1', trim(f[3]) FROM landed UNION ALL SELECT file_name, 'n2', trim(f[4]) FROM landed),
v AS (SELECT file_name, column_name, CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(c AS DOUBLE) END AS x FROM cells
      UNION ALL SELECT '', c, CASE WHEN CAST(x AS VARCHAR) NOT IN ('nan', '-nan') THEN x END
      FROM (UNPIVOT specimens ON m1, m2, n1, n2 INTO NAME c VALUE x)),
files AS (SELECT file_name, column_name, count(x) AS n, avg(x) AS mean FROM v WHERE file_name <> '' GROUP BY ALL)
SELECT f.file_name, f.column_name, f.n, f.mean, count(b.x) AS n_before, avg(b.x) AS mean_before, stddev_pop(b.x) AS stddev_before,
       CASE WHEN min(b.x) < max(b.x) THEN (f.mean - avg(b.x)) / stddev_pop(b.x) END AS shift
FROM files f LEFT JOIN v b ON b.column_name = f.column_name AND b.file_name < f.file_name
GROUP BY f.file_name, f.column_name, f.n, f.mean
"""


MERGED_COLUMNS = ["ticker", "trade_date", *PRICE_COLUMNS, "loaded_at", "source"]


def merge_quote_drops(bars: DataFrame, drops: DataFrame) -> DataFrame:
    """Current bars with drop rows upserted by (ticker, trade_date).

    A drop row replaces the table's row; among drop rows of one day the one
    from the greatest (asof, seq, line_no) wins.  Drop rows without a trade
    date are skipped.  One aggregation keyed by (ticker, trade_date), so the
    result does not depend on file order.
    """
    table = bars.select("ticker", "trade_date", *PRICE_COLUMNS, "loaded_at",
                        F.struct(F.lit(0).alias("p"), F.lit(None).cast("date").alias("asof"),
                                 F.lit(None).cast("int").alias("seq"),
                                 F.lit(None).cast("bigint").alias("line_no")).alias("_prio"))
    dropped = drops.where(F.col("trade_date").isNotNull()).select(
        "ticker", "trade_date", *PRICE_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"),
        F.struct(F.lit(1).alias("p"), "asof", "seq", "line_no").alias("_prio"))
    both = table.unionByName(dropped)
    best = both.groupBy("ticker", "trade_date").agg(
        F.max(F.struct("_prio", *PRICE_COLUMNS, "loaded_at")).alias("_b"))
    return best.select("ticker", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS],
                       F.col("_b.loaded_at").alias("loaded_at"),
                       F.when(F.col("_b._prio.p") == 1, F.lit("drop")).otherwise(F.lit("table")).alias("source"))


def upsert_quote_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars merged with the landed quote files, a drop row replacing the table's row."""
    return merge_quote_drops(current_bars(spark, base_dir), ingest_quote_drops(spark, base_dir))


def write_upserted_quotes(spark: SparkSession, base_dir: str, table_root: str) -> dict:
    """Publish the merged bars as a new snapshot; returns its path and the skipped drop rows."""
    obs = Observation("quote_upsert")
    drops = ingest_quote_drops(spark, base_dir).observe(obs, F.count_if(F.col("trade_date").isNull()).alias("skipped"))
    path = write_snapshot(merge_quote_drops(current_bars(spark, base_dir), drops), table_root)
    return {"path": path, "skipped": int(obs.get["skipped"])}
